"""Audits of the changes between full-list snapshots and how the sync handles them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from enrollsync.functions.numbers import epoch_seconds_to_ms
from enrollsync.model import COURSE_ID, ENROLLMENT_KEY, USER_ID
from enrollsync.operators.keyed import lookup_join, union_all
from enrollsync.operators.polls import build_poll_schedule, get_poll_snapshots
from enrollsync.operators.rosters import explode_rosters
from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.landing import Landing
from enrollsync.sources.schemas import CUSTOM_FIELDS, LIST_FIELDS, PROFILE_FIELDS


def _record_history_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("polled_at")


def _with_previous_values(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``now``, a struct of ``fields``, and the record's previous ``before`` values and ``seen_before`` time."""
    window = _record_history_window()
    return df.withColumn("now", struct(*fields)).withColumns(
        {
            "before": lag("now").over(window),
            "seen_before": lag("polled_at").over(window),
        }
    )


def user_version_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``user_versions``, an SCD Type 2 table of user profiles with contiguous validity periods."""
    snapshots = _with_previous_values(
        get_poll_snapshots(Landing(spark, input_dir)["user_list"]), PROFILE_FIELDS
    )
    versions = snapshots.filter("NOT now <=> before").select(
        col("id").alias(USER_ID),
        row_number().over(_record_history_window()).alias("version"),
        "now.*",
        col("polled_at").alias("valid_from"),
        lead("polled_at").over(_record_history_window()).alias("valid_to"),
    )
    return OutputFolder(spark, output_dir).table("user_versions").replace(versions)


def diff_consecutive_polls(list_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the records that were added, changed or removed between consecutive polls."""
    seen_next = lead("polled_at").over(_record_history_window())
    snapshots = _with_previous_values(get_poll_snapshots(list_df), fields).withColumn(
        "seen_next", seen_next
    )
    diff_sql = ", ".join(
        f"if(now.{name} <=> before.{name}, NULL, '{name}')" for name in sorted(fields)
    )
    diffs = snapshots.selectExpr(
        "id",
        "polled_at",
        "seen_before",
        "seen_next",
        f"concat_ws(',', {diff_sql}) AS fields",
    )
    # Each row yields up to two events: added or changed in its own poll, and removed in the next.
    events_sql = """stack(2,
        polled_at,
        CASE WHEN NOT seen_before <=> previous_poll THEN 'added'
             WHEN seen_before = previous_poll AND fields != '' THEN 'changed' END,
        next_poll,
        if(seen_next <=> next_poll, NULL, 'removed')) AS (polled_at, change)"""
    changes = lookup_join(
        diffs, build_poll_schedule(list_df), ["polled_at"]
    ).selectExpr("id", "fields", events_sql)
    return changes.filter("change IS NOT NULL").selectExpr(
        "polled_at",
        "id",
        "change",
        "if(change = 'changed', fields, '') AS changed_fields",
    )


def poll_differences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a change feed of added, changed and removed users and courses by diffing consecutive snapshots."""
    landing = Landing(spark, input_dir)
    return union_all(
        diff_consecutive_polls(landing[source], fields).select(
            lit(source).alias("source"), "*"
        )
        for source, fields in LIST_FIELDS.items()
    )


def missed_user_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find user changes that the high-water mark misses because they arrived late or have an unparseable timestamp.

    ``recovered_at`` is the first later poll, if any, in which the user is synced.
    """
    user_list = Landing(spark, input_dir)["user_list"]
    snapshots = lookup_join(
        get_poll_snapshots(user_list), build_poll_schedule(user_list), ["polled_at"]
    )
    flagged = snapshots.withColumn(
        "stamp_ms", epoch_seconds_to_ms(col("last_updated_timestamp"))
    ).withColumn(
        "passes", expr("coalesce(stamp_ms > unix_millis(previous_poll), false)")
    )
    later_polls = (
        Window.partitionBy("id")
        .orderBy(desc("polled_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_recovery = _with_previous_values(flagged, PROFILE_FIELDS).withColumn(
        "recovered_at", expr("min(if(passes, polled_at, NULL))").over(later_polls)
    )
    return with_recovery.filter(
        "previous_poll IS NOT NULL AND NOT passes AND NOT now <=> before"
    ).selectExpr(
        f"id AS {USER_ID}",
        "polled_at",
        "if(before IS NULL, 'new', 'changed') AS kind",
        "stamp_ms",
        "recovered_at",
    )


def redundant_course_updates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count, per poll, the unchanged courses resent only because they have custom fields, and their enrollments."""
    landing = Landing(spark, input_dir)
    polls = build_poll_schedule(landing["course_list"]).filter(
        "previous_poll IS NOT NULL"
    )
    snapshots = _with_previous_values(
        get_poll_snapshots(landing["course_list"]),
        ["name", "code", "description", *CUSTOM_FIELDS],
    )
    always_synced = snapshots.filter(coalesce(*CUSTOM_FIELDS).isNotNull()).selectExpr(
        "id",
        "polled_at",
        "if(now = before, seen_before, NULL) AS same_since",
        "true AS standing",
    )

    # An enrollment counts from the poll it first appears in. A running sum adds the total to each snapshot row.
    first_seen = (
        explode_rosters(landing["course_details"])
        .groupBy(ENROLLMENT_KEY)
        .agg(F.min("polled_at").alias("polled_at"))
    )
    new_enrollments = first_seen.groupBy(col(COURSE_ID).alias("id"), "polled_at").agg(
        count("*").alias("new_seats")
    )
    with_totals = union_all([always_synced, new_enrollments]).withColumn(
        "seats", F.sum("new_seats").over(_record_history_window())
    )
    grouped = with_totals.filter("standing").groupBy("polled_at", "same_since")
    counts = grouped.agg(count("*").alias("courses"), F.sum("seats").alias("seats"))
    return (
        polls.join(counts, "polled_at", "left")
        .groupBy("polled_at")
        .agg(
            expr("coalesce(sum(courses), 0) AS standing_courses"),
            expr(
                "coalesce(sum(courses) FILTER (WHERE same_since = previous_poll), 0) AS unchanged_courses"
            ),
            expr(
                "coalesce(sum(seats) FILTER (WHERE same_since = previous_poll), 0) AS unchanged_seats"
            ),
        )
    )
