"""Streaming job that builds a change log of learner progress from incoming user details."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from enrollsync.model import ENROLLMENT_KEY
from enrollsync.operators.enrollments import flatten
from enrollsync.operators.keyed import latest_by_key, union_all, with_previous_value
from enrollsync.operators.quarantine import filter_valid
from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.landing import Landing
from enrollsync.streaming.batches import run_batches

_OBSERVATION_KEY = [*ENROLLMENT_KEY, "src_ord"]
_PROGRESS_COLUMNS = ["completion_status", "completion_percent"]

_CHANGE_TYPE_EXPR = """
    CASE
        WHEN previous IS NULL THEN 'first_seen'
        WHEN completion_status <=> previous.completion_status
            AND completion_percent <=> previous.completion_percent THEN NULL
        WHEN completion_status = 'Completed' AND NOT previous.completion_status <=> 'Completed' THEN 'completed'
        WHEN completion_percent < previous.completion_percent THEN 'regressed'
        ELSE 'updated'
    END AS change"""


def detect_progress_changes(
    user_details: DataFrame, previous_progress: DataFrame | None
) -> DataFrame:
    """Return the observations where an enrollment is new or has changed, using ``previous_progress`` as the baseline."""
    enrollments = filter_valid(flatten(user_details))
    observations = latest_by_key(enrollments, _OBSERVATION_KEY, ["position"]).select(
        *_OBSERVATION_KEY, "polled_at", *_PROGRESS_COLUMNS
    )
    if previous_progress is not None:
        observations = union_all([observations, previous_progress])
    # Baseline rows have a null polled_at; they only supply the previous values for the first new observation.
    with_previous = with_previous_value(
        observations, ENROLLMENT_KEY, "src_ord", struct(*_PROGRESS_COLUMNS)
    ).filter("polled_at IS NOT NULL")
    return with_previous.selectExpr(
        *_OBSERVATION_KEY,
        "polled_at",
        _CHANGE_TYPE_EXPR,
        *_PROGRESS_COLUMNS,
        "previous.completion_status AS previous_status",
        "previous.completion_percent AS previous_percent",
    ).filter("change IS NOT NULL")


def stream_progress_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Log an event for CRM follow-ups whenever an enrollment first appears or its progress changes.

    Input files must arrive in ``src_ord`` order.
    """
    output = OutputFolder(spark, output_dir)
    change_log = output.table("progress_changes")
    progress_table = output.merged_table(
        "progress", partial(latest_by_key, keys=ENROLLMENT_KEY, order=["src_ord"])
    )

    def process_batch(details: DataFrame, batch_id: int) -> None:
        previous_progress = (
            progress_table.read(matching=details.selectExpr("id AS lms_user_id"))
            if progress_table.exists()
            else None
        )
        changes = change_log.append(
            detect_progress_changes(details, previous_progress), batch_id
        )
        progress_table.upsert(
            latest_by_key(
                changes.select(*_OBSERVATION_KEY, *_PROGRESS_COLUMNS),
                ENROLLMENT_KEY,
                ["src_ord"],
            ),
            batch_id,
        )

    run_batches(
        Landing(spark, input_dir).stream("user_details", files_per_batch),
        process_batch,
        change_log,
        every,
    )
    return change_log.read()
