"""Read-only jobs that run a single staging step, to debug why a record was or was not synced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from enrollsync.functions.dates import (
    epoch_ms,
    is_blank_or_parsed,
    utc_date,
    parse_wall_time,
)
from enrollsync.model import ENROLLMENT_KEY, SESSION_ZONE, USER_ID
from enrollsync.operators import courses, enrollments, rosters
from enrollsync.operators.free_dates import read_free_dates
from enrollsync.operators.keyed import lookup_join
from enrollsync.operators.quarantine import filter_valid
from enrollsync.plans.extract import Extract
from enrollsync.sources.landing import Landing

_UTC_FIELDS = ["last_update_on", *courses.DATE_FIELDS.values()]


def normalize_timestamps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each date field of the course list to epoch milliseconds, and flag unparseable values."""
    raw_dates = Landing(spark, input_dir)["course_list"].unpivot(
        "src_ord", _UTC_FIELDS, "field", "text"
    )
    converted = raw_dates.withColumn("epoch_ms", epoch_ms(col("text")))
    return converted.select(
        "src_ord",
        "field",
        "epoch_ms",
        is_blank_or_parsed("text", "epoch_ms").alias("valid"),
    )


def localize_sessions(
    spark: SparkSession, input_dir: str, zone: str = SESSION_ZONE
) -> DataFrame:
    """Convert each course's live session from local wall-clock time to a UTC instant and a time label."""
    sessions = courses.with_session(Landing(spark, input_dir)["course_list"], zone)
    return sessions.selectExpr(
        "src_ord", "live_session_datetime", "session_time", "session_valid AS valid"
    )


def parse_free_text_dates(
    spark: SparkSession, input_dir: str, zone: str = SESSION_ZONE
) -> DataFrame:
    """Recover course dates typed in a free form, such as '3rd of May 2024', that staging sends to quarantine.

    There is one row per refused date field, with an ``outcome`` that says whether the reading is certain.
    A missing year is the one that puts the date nearest to the poll.
    """
    fields = [*_UTC_FIELDS, courses.SESSION_FIELD]
    raw_dates = Landing(spark, input_dir)["course_list"].unpivot(
        ["src_ord", "id", "polled_at"], fields, "field", "text"
    )
    is_local = col("field") == courses.SESSION_FIELD
    is_rejected = when(
        is_local, parse_wall_time("text", allow_offset=False).isNull()
    ).otherwise((col("text") != "") & epoch_ms(col("text")).isNull())
    rejected = raw_dates.filter(isnotnull("text") & is_rejected)
    anchored = rejected.withColumns(
        {"anchor": utc_date("polled_at"), "local": is_local}
    )
    return read_free_dates(anchored, zone).drop("polled_at", "anchor", "local")


def select_changed_users(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the user-list rows updated after the watermark, before deduplication to the latest row per user."""
    return filter_valid(Extract.open(spark, input_dir, state_dir).changed_users)


def select_due_courses(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report for each course-list row whether the next run must sync it, and why."""
    extract = Extract.open(spark, input_dir, state_dir)
    decisions = courses.with_sync_decision(
        extract.lms["course_list"], extract.state.mark
    )
    return decisions.select("src_ord", "id", "updated_ms", "decision", "due")


def split_course_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each course code into template code and suffix, flag templates and clean their labels."""
    parts = courses.with_code_parts(Landing(spark, input_dir)["course_list"])
    return parts.select("src_ord", "template_code", "suffix", "is_template", "label")


def scan_course_details(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Read the units and rosters of the staged courses only."""
    return Extract.open(spark, input_dir, state_dir).course_details


def assignment_units(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the assignments of the staged courses: the units whose timelines a run needs."""
    return Extract.open(spark, input_dir, state_dir).assignments


def scan_unit_timeline(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    event_type: str = rosters.ANSWER_EVENT,
) -> DataFrame:
    """Read timeline events of one type (answers by default) for the staged courses' assignments only."""
    extract = Extract.open(spark, input_dir, state_dir)
    events = rosters.filter_user_events(extract.lms["unit_timeline"]).filter(
        col("event_type") == event_type
    )
    return lookup_join(
        events,
        extract.assignments.select("unit_id").distinct(),
        ["unit_id"],
        "left_semi",
    )


def roster_user_ids(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the distinct users on the rosters of the staged courses, including inactive users."""
    return (
        rosters.explode_rosters(
            Extract.open(spark, input_dir, state_dir).course_details
        )
        .select(USER_ID)
        .distinct()
    )


def scan_user_details(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Read the profiles and enrollments of the affected users only."""
    return Extract.open(spark, input_dir, state_dir).user_details


def flatten_enrollments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten each fetched enrollment into a typed row with its user's profile and, if invalid, a rejection reason."""
    return enrollments.flatten(Landing(spark, input_dir)["user_details"]).drop(
        "element"
    )


def name_instances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the display name of every enrollment, with HTML entities in the course name decoded."""
    latest = enrollments.get_latest_enrollments(
        enrollments.flatten(Landing(spark, input_dir)["user_details"])
    )
    return enrollments.with_instance_name(latest).select(
        *ENROLLMENT_KEY, "instance_name"
    )


def assignment_submitters(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find, for each staged course, the users who answered any of its assignments."""
    extract = Extract.open(spark, input_dir, state_dir)
    return rosters.get_submitters(extract.assignments, extract.lms["unit_timeline"])


def affected_users(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find the users whose enrollments the next run must refresh: changed users and those on a staged course's roster."""
    return Extract.open(spark, input_dir, state_dir).affected_users
