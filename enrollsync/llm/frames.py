"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from enrollsync.files import Location
from enrollsync.llm.arrays import rows_to_batches, batches_to_rows
from enrollsync.session import enable_skew_handling, materialize

# Join key for per-text results. The hash keeps results from matching a different text with the same doc_id.
TEXT_KEY = ["doc_id", "text_hash"]

# A single file in this size range benefits from multiple tasks but has too few row groups to split across them.
_FEW_ROW_GROUPS_SIZE_RANGE = range(1 << 20, 128 << 20)

# By default, Arrow batches of documents reach tens of MB, and the JVM and each Python worker hold several copies.
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def tune_session(spark: SparkSession) -> None:
    """Enable skew join handling and limit the Arrow batch size, unless already configured on the session."""
    enable_skew_handling(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<input_dir>/<name>.parquet``."""
    tune_session(spark)
    path = f"{input_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    if (Location(spark, path).file_size() or 0) in _FEW_ROW_GROUPS_SIZE_RANGE:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its upstream shuffle files.

    This bounds a multi-step operator's disk usage by its largest step, and limits recomputation after an executor
    loss to part of one step.
    """
    spark = df.sparkSession
    tune_session(spark)
    original_conf = {key: spark.conf.get(key) for key in _MATERIALIZE_CONF}
    try:
        for key, value in _MATERIALIZE_CONF.items():
            spark.conf.set(key, value)
        return materialize(df, label)
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def repartition_round_robin(df: DataFrame, group_id_col: str) -> DataFrame:
    """Assign zero-based group ids to shuffle partitions round-robin, avoiding skew from hash collisions."""
    return df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), group_id_col
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, transferring rows in Arrow batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(func(batches_to_rows(batches)), arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select :data:`TEXT_KEY`, ``text`` and ``extra_cols`` from rows with a non-null id and text."""
    valid_df = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    return valid_df.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        "text",
        *extra_cols,
    )


def with_derived(
    docs: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate ``value`` once and add or replace the columns that ``derive`` builds from it, preserving the rest."""
    temp_col = temp_column_name(docs)
    return (
        docs.withColumn(temp_col, value)
        .withColumns(dict(derive(col(temp_col))))
        .drop(temp_col)
    )


def join_text_results(
    docs: DataFrame,
    results: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` and add the columns that ``derive`` builds from the matched row (null if unmatched).

    ``results`` must be unique on :data:`TEXT_KEY`. It is never broadcast: it grows with the corpus, and Spark
    estimates its size from the compressed files, which are many times smaller than the data in memory.
    """
    temp_col = temp_column_name(docs)
    result = col(temp_col)
    join_condition = (col("doc_id") == result.doc_id) & (
        xxhash64("text") == result.text_hash
    )
    joined_df = docs.join(
        results.select(struct("*").alias(temp_col)).hint("merge"),
        join_condition,
        "left",
    )
    return joined_df.withColumns(dict(derive(result))).drop(temp_col)


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    name = "found"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
