"""Reports on learners who need follow-up: late, stalled or double-booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_millis

from enrollsync.functions.dates import DAY_MICROS
from enrollsync.functions.numbers import floor_div
from enrollsync.model import (
    CONTACTS,
    COURSE_ID,
    DEFAULT_RUN,
    ENROLLMENT_KEY,
    USER_ID,
    Run,
)
from enrollsync.operators import rosters
from enrollsync.operators.enrollments import IS_LEARNER, learner_enrollments
from enrollsync.operators.keyed import lookup_join, skew_join
from enrollsync.plans.extract import Extract
from enrollsync.session import materialize
from enrollsync.sinks.state import SyncState
from enrollsync.sources.landing import Landing


def assignment_deadline_status(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Report whether each staged learner answered the course's assignment on time, late or not yet."""
    extract = Extract.open(spark, input_dir, state_dir, run)
    deadlines = extract.current_courses.select(
        COURSE_ID, "assignment_due_date"
    ).dropna()
    assignments = materialize(
        lookup_join(extract.assignments, deadlines, [COURSE_ID]), "due-assignments"
    )
    assignment_counts = assignments.groupBy(COURSE_ID, "assignment_due_date").agg(
        count("*").alias("assignments")
    )
    learners = lookup_join(
        extract.enrollments.filter(IS_LEARNER).select(ENROLLMENT_KEY),
        assignment_counts,
        [COURSE_ID],
    )

    grouped_answers = rosters.answers(extract.lms["unit_timeline"]).groupBy(
        "unit_id", USER_ID
    )
    first_answers = grouped_answers.agg(F.min("event_time").alias("event_time"))
    progress = (
        rosters.join_activity_to_courses(
            first_answers, assignments.select(COURSE_ID, "unit_id"), learners
        )
        .groupBy(ENROLLMENT_KEY)
        .agg(
            count("*").alias("answered"),
            unix_millis(F.min("event_time")).alias("first_answer_ms"),
        )
    )
    status_expr = f"""
        CASE
            WHEN first_answer_ms <= assignment_due_date THEN 'on_time'
            WHEN first_answer_ms > assignment_due_date THEN 'late'
            WHEN answered > 0 THEN 'undated'
            WHEN assignment_due_date < {run.start_ms:d} THEN 'overdue'
            ELSE 'open'
        END AS deadline_status"""
    return learners.join(progress, ENROLLMENT_KEY, "left").selectExpr(
        *ENROLLMENT_KEY,
        "assignment_due_date",
        "assignments",
        "coalesce(answered, 0) AS answered",
        "first_answer_ms",
        status_expr,
    )


def find_session_conflicts(bookings: DataFrame, within_ms: int) -> DataFrame:
    """Return each user's pairs of ``bookings`` whose ``live_session_datetime`` values are less than ``within_ms`` apart.

    Sessions are binned into time slots of that length and joined only to those in the same or the next slot,
    so the cost scales with the number of conflicts rather than the number of sessions per user.
    """
    if within_ms < 1:
        raise ValueError("sessions cannot clash within less than a millisecond")
    binned_df = bookings.select(
        USER_ID,
        COURSE_ID,
        "live_session_datetime",
        floor_div(col("live_session_datetime"), within_ms),
    )
    left_df = binned_df.toDF(USER_ID, "first_course_id", "first_session_ms", "slot")
    right_df = binned_df.toDF(USER_ID, "second_course_id", "second_session_ms", "slot")
    return (
        skew_join(
            left_df.withColumn("slot", expr("explode(array(slot, slot + 1))")),
            right_df,
            [USER_ID, "slot"],
        )
        .withColumn("gap_ms", expr("second_session_ms - first_session_ms"))
        .filter(
            f"gap_ms < {within_ms:d} AND (gap_ms > 0 OR gap_ms = 0 AND first_course_id < second_course_id)"
        )
        .select(
            USER_ID, "first_course_id", "second_course_id", "first_session_ms", "gap_ms"
        )
    )


def live_session_clashes(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    within_minutes: int = 60,
) -> DataFrame:
    """Find learners and instructors booked into two live sessions less than ``within_minutes`` apart."""
    enrollments = Extract.open(spark, input_dir, state_dir, run).enrollments
    bookings = materialize(
        enrollments.select(*ENROLLMENT_KEY, "live_session_datetime").dropna(),
        "bookings",
    )
    return find_session_conflicts(bookings, within_minutes * 60_000)


def stalled_learners(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    idle_limit_days: int = 30,
) -> DataFrame:
    """List incomplete enrollments with no recent activity as of the run's start, along with their CRM contact id."""
    landing = Landing(spark, input_dir)
    incomplete = learner_enrollments(landing["user_details"]).filter(
        "completion_status = 'incomplete'"
    )
    past_events = rosters.filter_user_events(landing["unit_timeline"]).filter(
        f"event_time <= timestamp_millis({run.start_ms:d})"
    )
    latest_events = past_events.groupBy("unit_id", USER_ID).agg(
        F.max("event_time").alias("event_time")
    )
    activity = (
        rosters.join_activity_to_courses(
            latest_events,
            rosters.get_course_units(landing["course_details"]),
            incomplete,
        )
        .groupBy(ENROLLMENT_KEY)
        .agg(F.max("event_time").alias("last_active_at"))
    )
    idle_micros = f"({run.start_ms * 1000:d} - unix_micros(last_active_at))"
    stalled = incomplete.join(activity, ENROLLMENT_KEY, "left").filter(
        f"last_active_at IS NULL OR {idle_micros} > {idle_limit_days * DAY_MICROS:d}"
    )
    return lookup_join(
        stalled,
        CONTACTS.history(SyncState(landing, state_dir).histories),
        [USER_ID],
        "left",
    ).selectExpr(
        *ENROLLMENT_KEY,
        "completion_percent",
        "last_active_at",
        f"{idle_micros} DIV {DAY_MICROS} AS idle_days",
        CONTACTS.id_column,
    )
