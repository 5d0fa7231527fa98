"""Shared helpers for writing micro-batches to tables with exactly-once semantics.

Spark's checkpoint records which files each batch read, and the last batch is replayed after a restart. Every table
write is tagged with the batch ID, so a replay skips writes that were already committed. No job sets an event-time
watermark, because late rows must never be dropped; state that spans batches is stored in tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from enrollsync.operators.keyed import latest_by_key
from enrollsync.sinks.tables import MergeOnReadTable, OutputFolder, Table

BATCH_ID_COLUMN = "batch_id"

# Number of buckets that a batch's key range is split into when looking up previously seen rows.
_MAX_KEY_RANGES = 32


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    result_table: Table,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Run a streaming query that calls ``process_batch`` on each micro-batch to update ``result_table``.

    If ``every`` is set to a trigger interval such as '15 minutes', the query runs until it is stopped. Otherwise it
    processes all available data and exits. In both cases, the next call resumes from the checkpoint.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = triggered_writer.option(
        "checkpointLocation", f"{result_table.path}/_checkpoint"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not result_table.exists():
        process_batch(result_table.spark.createDataFrame([], stream.schema), -1)


def open_upsert_table(
    output: OutputFolder,
    name: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> MergeOnReadTable:
    """Open a merge-on-read table that keeps the row from the latest batch for each key."""
    return output.merged_table(
        name, partial(latest_by_key, keys=keys, order=[BATCH_ID_COLUMN]), partition_by
    )


def upsert_batch(table: MergeOnReadTable, rows: DataFrame, batch_id: int) -> DataFrame:
    """Upsert a batch into a table opened with :func:`open_upsert_table`, and return the written rows."""
    return table.upsert(
        rows.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint")), batch_id
    )


def deduplicate_across_batches(
    seen_table: Table, rows: DataFrame, batch_id: int, near: str
) -> DataFrame:
    """Return the distinct ``rows`` not seen in any earlier batch, and append them to ``seen_table``.

    ``near`` names an integer column that roughly increases with arrival order. Only the ranges of ``seen_table``
    in which the batch has values are scanned, so a late row adds its own range rather than everything in between.
    """
    new_rows = rows.distinct()
    if seen_table.exists():
        min_key, max_key = rows.agg(F.min(near), F.max(near)).first()
        bucket_width = ((max_key or 0) - (min_key or 0)) // _MAX_KEY_RANGES + 1
        key_ranges = (
            rows.groupBy(expr(f"{near} DIV {bucket_width:d}L"))
            .agg(F.min(near), F.max(near))
            .collect()
        )
        range_filter = reduce(
            or_,
            (col(near).between(lower, upper) for _, lower, upper in key_ranges),
            isnull(near),
        )
        new_rows = new_rows.subtract(seen_table.read().filter(range_filter))
    return seen_table.append(new_rows.sortWithinPartitions(near), batch_id)
