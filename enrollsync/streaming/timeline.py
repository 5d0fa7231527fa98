"""Maintain assignment status and study sessions from streaming timeline events, including late and duplicate ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, timestamp_micros, unix_micros

from enrollsync.functions.numbers import floor_div
from enrollsync.model import COURSE_ID, USER_ID
from enrollsync.operators import rosters
from enrollsync.operators.keyed import latest_by_key, lookup_join
from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.landing import Landing
from enrollsync.streaming.batches import deduplicate_across_batches, run_batches

_EVENT_MICROS_EXPR = "unix_micros(event_time) AS event_us"


def assignment_status(answers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate deduplicated ``answers`` to each course's ``assignments`` into one status row per course and user."""
    unit_stats = answers.groupBy("unit_id", USER_ID).agg(
        count("*").alias("answers"),
        F.min("event_us").alias("first_us"),
        F.max("event_us").alias("last_us"),
    )
    with_counts = lookup_join(
        assignments,
        assignments.groupBy(COURSE_ID).agg(count("*").alias("assignments")),
        [COURSE_ID],
    )
    return (
        lookup_join(unit_stats, with_counts, ["unit_id"])
        .groupBy(COURSE_ID, USER_ID)
        .agg(
            F.sum("answers").alias("answers"),
            count("*").alias("units_answered"),
            expr("count(*) = max(assignments) AS all_answered"),
            timestamp_micros(F.min("first_us")).alias("first_answer_at"),
            timestamp_micros(F.max("last_us")).alias("last_answer_at"),
            F.max("assignments").alias("assignments"),
        )
    )


def stream_assignment_answers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each user's assignment status per course from incoming timeline events.

    Each batch recomputes the status for users with new answers, and for courses whose details have gained an
    assignment since the previous batch.
    """
    output = OutputFolder(spark, output_dir)
    seen_answers = output.table("seen_answers")
    applied_assignments = output.table("assignments")
    # Assignments and answers are append-only, so the row with the highest counts is the latest.
    keep_latest = partial(
        latest_by_key, keys=[COURSE_ID, USER_ID], order=["assignments", "answers"]
    )
    status = output.merged_table("assignment_status", keep_latest)

    def refresh_assignments() -> DataFrame:
        """Update the status from the landed course details and return the current assignments."""
        assignments = rosters.assignments(Landing(spark, input_dir)["course_details"])
        if status.exists():
            changed_courses = assignments.subtract(applied_assignments.read()).select(
                COURSE_ID
            )
            if changed_courses.isEmpty():
                return applied_assignments.read()
            affected_units = lookup_join(
                assignments, changed_courses, [COURSE_ID], "left_semi"
            )
            status.upsert(
                assignment_status(
                    lookup_join(
                        seen_answers.read(), affected_units, ["unit_id"], "left_semi"
                    ),
                    affected_units,
                )
            )
        return applied_assignments.replace(assignments)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        assignments = refresh_assignments()
        answers = deduplicate_across_batches(
            seen_answers, batch_df, batch_id, near="event_us"
        )
        if status.exists():
            answers = lookup_join(
                seen_answers.read(),
                answers.select(USER_ID).distinct(),
                [USER_ID],
                "left_semi",
            )
        status.upsert(assignment_status(answers, assignments), batch_id)

    events = Landing(spark, input_dir).stream("unit_timeline", files_per_batch)
    run_batches(
        rosters.answers(events).selectExpr("unit_id", USER_ID, _EVENT_MICROS_EXPR),
        process_batch,
        status,
        every,
    )
    # Course details may have landed without any new event to trigger a batch.
    refresh_assignments()
    return status.read().drop("assignments")


def merge_sessions(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each user's activity spans into sessions wherever they are at most ``gap_micros`` apart.

    A span is a single event or an existing session. Spans that start in the same gap-sized time slot always
    merge, so they are pre-aggregated before the shuffle. This limits skew to at most one row per user and slot.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.sum("answers").alias("answers"),
    ]
    slot = floor_div(unix_micros("started_at"), max(gap_micros, 1))
    slot_totals = spans.groupBy("user_id", slot.alias("slot")).agg(*agg_exprs)
    user_window = Window.partitionBy("user_id").orderBy("slot")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = slot_totals.withColumn(
        "after_pause",
        unix_micros("started_at") - unix_micros(previous_end) > gap_micros,
    )
    with_session_id = with_gap_flag.withColumn(
        "session", count_if("after_pause").over(user_window)
    )
    return with_session_id.groupBy("user_id", "session").agg(*agg_exprs).drop("session")


def stream_study_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = 30,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each user's incoming timeline events. A late event may extend a session or merge two sessions."""
    output = OutputFolder(spark, output_dir)
    seen_events = output.table("seen_events")
    sessionize = partial(merge_sessions, gap_micros=gap_minutes * 60_000_000)
    sessions = output.merged_table("study_sessions", sessionize)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans = deduplicate_across_batches(
            seen_events, batch_df, batch_id, near="event_us"
        ).selectExpr(
            "user_id",
            "timestamp_micros(event_us) AS started_at",
            "timestamp_micros(event_us) AS ended_at",
            "1L AS events",
            f"bigint(event_type = '{rosters.ANSWER_EVENT}') AS answers",
        )
        sessions.upsert(sessionize(spans), batch_id)

    events = (
        Landing(spark, input_dir)
        .stream("unit_timeline", files_per_batch)
        .filter(rosters.IS_DATED_EVENT)
    )
    run_batches(
        events.selectExpr("unit_id", "event_type", "user_id", _EVENT_MICROS_EXPR),
        process_batch,
        sessions,
        every,
    )
    return sessions.read()
