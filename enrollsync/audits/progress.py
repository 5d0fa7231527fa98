"""Audit of enrollment progress that will not be synced to the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from enrollsync.model import (
    COURSE_ID,
    DEFAULT_RUN,
    ENROLLMENT_KEY,
    INSTANCES,
    USER_ID,
    Run,
)
from enrollsync.operators import enrollments, rosters
from enrollsync.operators.keyed import lookup_join
from enrollsync.plans.extract import Extract
from enrollsync.session import materialize


def missed_progress(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Find enrollments that the next run skips despite a completion or activity after the high-water mark.

    A run selects instances by course and user, never by progress. ``reason`` shows which of the two was not selected.
    """
    extract = Extract.open(spark, input_dir, state_dir, run)
    lms, watermark = extract.lms, extract.mark
    latest_enrollments = enrollments.get_latest_enrollments(
        enrollments.flatten(lms["user_details"], texts=())
    )
    staged_courses = extract.current_courses.selectExpr(COURSE_ID, "true AS staged")
    affected_users = extract.affected_users.selectExpr(USER_ID, "true AS affected")
    flagged = lookup_join(
        lookup_join(latest_enrollments, staged_courses, [COURSE_ID], "left"),
        affected_users,
        [USER_ID],
        "left",
    )
    skipped = flagged.filter("staged IS NULL OR affected IS NULL").selectExpr(
        *ENROLLMENT_KEY,
        "if(staged, 'user_not_affected', 'course_not_staged') AS reason",
        f"coalesce(completed_on > {watermark:d}, false) AS newly_completed",
    )
    skipped = materialize(skipped, "left-out")

    recent_events = rosters.filter_user_events(lms["unit_timeline"]).filter(
        f"event_time > timestamp_millis({watermark:d})"
    )
    unit_counts = recent_events.groupBy("unit_id", USER_ID).agg(
        count_distinct("event_type", "event_time").alias("events")
    )
    activity = rosters.join_activity_to_courses(
        unit_counts, rosters.get_course_units(lms["course_details"]), skipped
    )
    event_counts = activity.groupBy(ENROLLMENT_KEY).agg(
        F.sum("events").alias("new_events")
    )
    missed = skipped.join(event_counts, ENROLLMENT_KEY, "left").fillna(
        {"new_events": 0}
    )
    crm_ids = INSTANCES.history(extract.state.histories)
    return missed.filter("newly_completed OR new_events > 0").join(
        crm_ids, ENROLLMENT_KEY, "left"
    )
