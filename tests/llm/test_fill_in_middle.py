import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from enrollsync.definitions import sql_definition
from enrollsync.llm import jobs
from enrollsync.llm.fill_in_middle import (
    CodePointIndex,
    Sentinels,
    fill_in_middle,
    restore,
)
from tests.llm.brute_force import apply_fill_in_middle
from tests.llm.support import (
    colliding_columns_are_intact,
    make_corpus,
    get_query_plan,
    with_colliding_columns,
)
from tests.support import to_multiset, records, rows

RESULT_COLUMNS = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")


def collect_with_restored(df, *sentinels):
    return records(
        df.withColumn("restored", restore(col("output"), col("form"), *sentinels))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("a\né€😀"))
def test_index_stores_only_multibyte_characters_and_converts_all_offsets(text):
    index = CodePointIndex.of(np.frombuffer(text.encode(), np.uint8))
    byte_offsets = np.array([len(text[:end].encode()) for end in range(len(text) + 1)])
    assert len(index.bytes) == sum(not character.isascii() for character in text)
    assert index.to_bytes(np.arange(len(text) + 1)).tolist() == byte_offsets.tolist()
    assert index.to_code_points(byte_offsets).tolist() == list(range(len(text) + 1))


@pytest.mark.parametrize("unit, percent", [("line", 100), ("character", 60)])
def test_matches_string_slicing_reference(spark, unit, percent):
    rng = random.Random(1)
    fragments = ["a", "\n", "\n", "\r", "é", "€", "😀", "<", "<S", "M>", ">", " "]
    texts = {
        i - 50: "".join(rng.choices(fragments, k=rng.randrange(30))) for i in range(600)
    }
    actual = collect_with_restored(
        fill_in_middle(make_corpus(spark, texts), unit, percent=percent)
    )
    assert rows(actual, *RESULT_COLUMNS) == to_multiset(
        *(
            (doc_id, *apply_fill_in_middle(doc_id, text, unit, percent))
            for doc_id, text in texts.items()
        )
    )
    assert {row["form"] for row in actual} == {"plain", "psm", "spm"}
    assert all(row["restored"] == row["text"] for row in actual)


def test_job_matches_sql_definition_without_shuffle(spark, data_dir, capsys):
    input_dir = data_dir / "sf0.001"
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{input_dir}/documents.parquet'")
    result_df = jobs.rearrange_for_infilling(spark, str(input_dir))
    plan = get_query_plan(result_df, capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert rows(result_df) == rows(
        pa.table(conn.sql(sql_definition("rearranged_lines")))
    )


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "a\nb\n"),
        (3, "é\nb"),
        (3, "é\nb"),
        (4, "a<M>\nb"),
        (5, "né😀\n" * 900_000),
    ]
    actual = collect_with_restored(
        fill_in_middle(
            with_colliding_columns(
                make_corpus(spark, edge_cases), "n", "form", "output"
            )
        )
    )
    assert rows(actual, *RESULT_COLUMNS) == to_multiset(
        *((doc_id, *apply_fill_in_middle(doc_id, text)) for doc_id, text in edge_cases)
    )
    assert all(
        row["restored"] == (row["text"] or "") for row in actual
    ) and colliding_columns_are_intact(actual)
    assert fill_in_middle(make_corpus(spark, [])).isEmpty()

    # The input is deliberately invalid UTF-8.
    [malformed_row] = collect_with_restored(
        fill_in_middle(
            spark.sql("SELECT 1 AS doc_id, string(X'61C30A62') AS text")
        ).drop("text")
    )
    assert malformed_row["restored"] == "a\N{REPLACEMENT CHARACTER}\nb"


def test_supports_custom_sentinels_and_rejects_overlapping_ones(spark):
    docs = make_corpus(spark, {1: "<P>\nb\nc"})
    sentinels = Sentinels("«pre»", "«suf»", "«mid»")
    [row] = collect_with_restored(fill_in_middle(docs, sentinels=sentinels), sentinels)
    assert "«mid»" in row["output"] and row["restored"] == row["text"]
    for invalid_sentinels in (
        Sentinels("|p|", "|s|", "|m|"),
        Sentinels(suffix="<P>"),
        Sentinels(middle=""),
    ):
        with pytest.raises(ValueError, match="overlap"):
            fill_in_middle(docs, sentinels=invalid_sentinels)
