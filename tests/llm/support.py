"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their internal temporary columns.
COLLIDING_COLUMNS = (
    "found",
    "found_",
    "rank",
    "digest",
    "text_hash",
    "start",
    "count",
    "bucket",
    "home",
    "size",
    "a.b",
)


def table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_typed_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(schema, rows), schema).repartition(3)


def make_corpus(spark: SparkSession, texts: dict | list[tuple]) -> DataFrame:
    """Build a documents DataFrame from an id-to-text dict or a list of (id, text) pairs."""
    return make_typed_df(
        spark,
        "doc_id long, text string",
        list(texts.items()) if isinstance(texts, dict) else texts,
    )


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*COLLIDING_COLUMNS, *extra_columns))
    )


def colliding_columns_are_intact(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def write_table(folder: Path, name: str, schema: str, rows: list[tuple]) -> str:
    pq.write_table(table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    return " ".join(random_words(rng, count, alphabet))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` of its words replaced by random words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
