"""Derive rosters, course units and user activity from course details and the unit timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bool_or, col, count, isnull

from enrollsync.model import COURSE_ID, ENROLLMENT_KEY, USER_ID
from enrollsync.operators.keyed import lookup_join, union_all

# The LMS unit type for assignments and event type for assignment submissions.
ASSIGNMENT_TYPE = "Assignment"
ANSWER_EVENT = "unitprogress_assignment_answered"

IS_DATED_EVENT = "user_id IS NOT NULL AND event_time IS NOT NULL"

# Units shared by more than this many courses are joined through course members to limit fan-out.
HIGH_FANOUT_THRESHOLD = 64

_USER_RANGE_EXPR = f"shiftright({USER_ID}, 6) AS user_range"
_USER_BIT_EXPR = f"shiftleft(1L, int({USER_ID} & 63))"


def explode_rosters(course_details: DataFrame) -> DataFrame:
    """Return the course, user and ``polled_at`` of each roster entry, including duplicates."""
    enrollments = course_details.selectExpr(
        f"id AS {COURSE_ID}", f"explode(users.id) AS {USER_ID}", "polled_at"
    )
    return enrollments.filter(f"{USER_ID} IS NOT NULL")


def explode_units(course_details: DataFrame) -> DataFrame:
    """Return the course, ``unit_id``, ``unit_type`` and array index (``place``) of each unit, including duplicates."""
    units = course_details.selectExpr(
        "id", "posexplode(units) AS (place, unit)"
    ).filter("unit.id IS NOT NULL")
    return units.selectExpr(
        f"id AS {COURSE_ID}", "unit.id AS unit_id", "unit.type AS unit_type", "place"
    )


def get_course_units(course_details: DataFrame) -> DataFrame:
    """Return the distinct (course, unit) pairs."""
    return explode_units(course_details).select(COURSE_ID, "unit_id").distinct()


def assignments(course_details: DataFrame) -> DataFrame:
    """Return the distinct (course, unit) pairs for assignment units."""
    units = explode_units(course_details).filter(col("unit_type") == ASSIGNMENT_TYPE)
    return units.select(COURSE_ID, "unit_id").distinct()


def filter_user_events(unit_timeline: DataFrame) -> DataFrame:
    """Return the timeline events that have a user id."""
    return unit_timeline.filter("user_id IS NOT NULL").withColumnRenamed(
        "user_id", USER_ID
    )


def answers(unit_timeline: DataFrame) -> DataFrame:
    """Return the events in which a user submitted an assignment."""
    return filter_user_events(unit_timeline).filter(col("event_type") == ANSWER_EVENT)


def get_submitters(assignment_units: DataFrame, unit_timeline: DataFrame) -> DataFrame:
    """Return the distinct (course, user) pairs where the user, enrolled or not, submitted any course assignment."""
    return (
        lookup_join(_get_answered_units(unit_timeline), assignment_units, ["unit_id"])
        .select(COURSE_ID, USER_ID)
        .distinct()
    )


def _get_answered_units(unit_timeline: DataFrame) -> DataFrame:
    """Deduplicate submissions by (unit, user), so that a hot unit adds one join row per user rather than per event."""
    return answers(unit_timeline).select("unit_id", USER_ID).distinct()


def join_activity_to_courses(
    activity: DataFrame,
    units: DataFrame,
    members: DataFrame,
    widely_shared: int = HIGH_FANOUT_THRESHOLD,
) -> DataFrame:
    """Join each (user, unit) row of ``activity`` to the courses that contain the unit according to ``units``.

    The result covers every (user, course) pair in ``members`` and may include other pairs.

    A unit shared by thousands of courses would fan out its activity thousands of times. For units in more than
    ``widely_shared`` courses, the join starts from the course members instead and matches only their activity.
    """
    course_counts = units.groupBy("unit_id").count()
    high_fanout_units = course_counts.filter(col("count") > widely_shared).select(
        "unit_id"
    )
    if high_fanout_units.isEmpty():
        return lookup_join(activity, units, ["unit_id"])
    member_units = lookup_join(
        members.select(ENROLLMENT_KEY).distinct(),
        lookup_join(units, high_fanout_units, ["unit_id"]),
        [COURSE_ID],
    )
    return lookup_join(
        activity,
        lookup_join(units, high_fanout_units, ["unit_id"], "left_anti"),
        ["unit_id"],
    ).unionByName(lookup_join(member_units, activity, ["unit_id", USER_ID]))


def get_submitters_for_members(
    members: DataFrame, assignment_units: DataFrame, unit_timeline: DataFrame
) -> DataFrame:
    """Return a subset of :func:`get_submitters` that covers ``members``; it is far smaller if many courses share a unit."""
    answered_units = _get_answered_units(unit_timeline)
    return (
        join_activity_to_courses(answered_units, assignment_units, members)
        .select(COURSE_ID, USER_ID)
        .distinct()
    )


def build_answer_bitmaps(unit_timeline: DataFrame) -> DataFrame:
    """Encode submitters as a 64-bit ``users`` bitmap for each ``unit_id`` and ``user_range`` of 64 ids.

    Most units have few users with sparse ids, so Spark's built-in bitmaps would take 4 KB for nearly every user.
    """
    return merge_bitmaps(
        answers(unit_timeline).selectExpr(
            "unit_id", _USER_RANGE_EXPR, f"{_USER_BIT_EXPR} AS users"
        )
    )


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge bitmaps with bitwise OR, which is order-independent and idempotent, so late and duplicate events are safe."""
    return bitmaps.groupBy("unit_id", "user_range").agg(bit_or("users").alias("users"))


def get_submitters_from_bitmaps(
    members: DataFrame, assignment_units: DataFrame, bitmaps: DataFrame
) -> DataFrame:
    """Return the ``members`` who submitted an assignment. Bitmaps may be unmerged; user ranges reduce hot-unit skew."""
    candidates = lookup_join(
        members.select(ENROLLMENT_KEY), assignment_units, [COURSE_ID]
    ).selectExpr("*", _USER_RANGE_EXPR)
    submitted = candidates.join(bitmaps, ["unit_id", "user_range"]).filter(
        f"users & {_USER_BIT_EXPR} != 0"
    )
    return submitted.select(COURSE_ID, USER_ID).distinct()


def get_affected_users(changed_users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return the users in ``changed_users`` or ``enrollments``, with a ``changed`` flag and a ``staged_courses`` count."""
    affected = union_all(
        [changed_users.select(USER_ID), enrollments.select(ENROLLMENT_KEY)]
    ).distinct()
    return affected.groupBy(USER_ID).agg(
        bool_or(isnull(COURSE_ID)).alias("changed"),
        count(COURSE_ID).alias("staged_courses"),
    )
