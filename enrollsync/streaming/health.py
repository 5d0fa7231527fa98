"""Streaming job that computes LMS traffic and failure metrics per endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window

from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.landing import Landing
from enrollsync.sources.responses import classify
from enrollsync.streaming.batches import (
    BATCH_ID_COLUMN,
    open_upsert_table,
    run_batches,
    upsert_batch,
)


def response_health(responses: DataFrame, window_minutes: int) -> DataFrame:
    """Aggregate response metrics by time window and endpoint, for a streaming or batch DataFrame.

    Responses are classified before deduplication, so their bodies are neither shuffled nor kept in the state store.
    """
    deduplicated = (
        classify(responses).drop("url", "method").dropDuplicates(["request_ord"])
    )
    metrics = deduplicated.groupBy(
        window("requested_at", f"{window_minutes:d} minutes"), "endpoint"
    ).agg(
        count("*").alias("requests"),
        expr("count_if(verdict = 'empty') AS empty"),
        expr("count_if(verdict = 'failed') AS failed"),
        expr("count_if(NOT usable) AS unusable"),
        expr("count_if(status_code = 429) AS throttled"),
        F.sum("body_bytes").alias("body_bytes"),
    )
    return metrics.selectExpr("window.start AS window_start", "* EXCEPT (window)")


def stream_response_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    window_minutes: int = 15,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track LMS traffic and failures by endpoint and time window. Late responses update their event-time window."""
    health_table = open_upsert_table(
        OutputFolder(spark, output_dir), "response_health", ["window_start", "endpoint"]
    )
    metrics = response_health(
        Landing(spark, input_dir).stream("lms_responses", files_per_batch),
        window_minutes,
    )
    run_batches(
        metrics,
        lambda batch_df, batch_id: upsert_batch(health_table, batch_df, batch_id),
        health_table,
        every,
        "update",
    )
    return health_table.read().drop(BATCH_ID_COLUMN)
