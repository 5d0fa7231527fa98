"""Transform user details into enrollments, and enrollments into instance records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from enrollsync.functions.json_text import compact_json
from enrollsync.functions.numbers import parse_integer
from enrollsync.functions.text import instance_name
from enrollsync.model import COURSE_ID, ENROLLMENT_KEY, INSTANCES, USER_ID
from enrollsync.operators.keyed import (
    with_pushdown_barrier,
    latest_by_key,
    lookup_join,
    prefilter_by_bitmap,
)
from enrollsync.operators.quarantine import filter_valid, to_quarantine_rows

IS_LEARNER = "role = 'learner'"
IS_COMPLETED = "completion_status <=> 'Completed'"

_NUMERIC_FIELDS = (
    "completed_on_timestamp",
    "completion_percentage",
    "total_time_seconds",
)
_PROGRESS_TEXT_FIELDS = ("role", "completion_status")
_DISPLAY_TEXT_FIELDS = ("total_time", "last_accessed_unit_url")
_COURSE_CONTEXT_COLUMNS = (COURSE_ID, "code", "live_session_datetime", "session_time")


def flatten(
    user_details: DataFrame,
    texts: Sequence[str] = _PROGRESS_TEXT_FIELDS + _DISPLAY_TEXT_FIELDS,
) -> DataFrame:
    """Explode each user's ``courses`` array into typed rows with the user's profile and a rejection ``reason``.

    Nested fields are pruned to those needed for validation plus the string fields listed in ``texts``.
    """
    fields = ", ".join(
        f"courses.{name}" for name in ("id", "name", *_NUMERIC_FIELDS, *texts)
    )
    elements = user_details.selectExpr(
        "src_ord",
        "polled_at",
        f"id AS {USER_ID}",
        "first_name AS firstname",
        "last_name AS lastname",
        "email",
        "status",
        "custom_field_4 AS company_cohort_id",
        f"posexplode(arrays_zip({fields})) AS (position, element)",
    )
    parsed_numbers = struct(
        *(parse_integer(col(f"element.{name}")).alias(name) for name in _NUMERIC_FIELDS)
    )
    has_invalid_number = " OR ".join(
        f"element.{name} IS NOT NULL AND numbers.{name} IS NULL"
        for name in _NUMERIC_FIELDS
    )
    return with_pushdown_barrier(elements, "numbers", parsed_numbers).selectExpr(
        *elements.columns,
        "numbers.completed_on_timestamp * 1000 AS completed_on",
        "numbers.completion_percentage AS completion_percent",
        "numbers.total_time_seconds",
        f"element.id AS {COURSE_ID}",
        "element.name AS course_name",
        *(f"element.{name}" for name in texts),
        f"""CASE
            WHEN element.id IS NULL THEN 'null_id'
            WHEN element.name IS NULL THEN 'null_name'
            WHEN {has_invalid_number} THEN 'bad_number'
        END AS reason""",
    )


def get_latest_enrollments(elements: DataFrame) -> DataFrame:
    """Return the most recently ingested valid element for each user and course.

    An enrollment is retained even if it is missing from a later fetch.
    """
    return latest_by_key(
        filter_valid(elements).drop("element"), ENROLLMENT_KEY, ["src_ord", "position"]
    )


def learner_enrollments(user_details: DataFrame) -> DataFrame:
    """Return the latest enrollments in which the user has the learner role."""
    return get_latest_enrollments(flatten(user_details, _PROGRESS_TEXT_FIELDS)).filter(
        IS_LEARNER
    )


def with_instance_name(enrollments: DataFrame) -> DataFrame:
    return enrollments.withColumn(
        "instance_name", instance_name("lastname", "firstname", "course_name")
    )


def prefilter_elements(elements: DataFrame, courses: DataFrame) -> DataFrame:
    """Keep elements that may match ``courses`` or have a null course id, without a shuffle.

    The raw ``element`` struct is retained only for invalid rows.
    """
    return prefilter_by_bitmap(elements, courses, COURSE_ID).withColumn(
        "element", expr("if(reason IS NULL, NULL, element)")
    )


def get_enrollments_in_courses(
    elements: DataFrame, users: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return the latest enrollments of ``users`` in ``courses``, enriched with the course code and live session.

    Users and courses are joined to the enrollment keys only, so the elements' string columns are shuffled just once.
    """
    enrollment_keys = lookup_join(
        filter_valid(elements).select(ENROLLMENT_KEY), users, [USER_ID]
    ).distinct()
    return get_latest_enrollments(elements).join(
        lookup_join(
            enrollment_keys, courses.select(*_COURSE_CONTEXT_COLUMNS), [COURSE_ID]
        ),
        ENROLLMENT_KEY,
    )


def filter_elements_in_courses(
    elements: DataFrame, users: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return the elements of ``users`` that match ``courses`` or have a null course id, including invalid ones."""
    user_elements = lookup_join(elements, users, [USER_ID], "left_semi")
    flagged_df = lookup_join(
        user_elements,
        courses.select(COURSE_ID, lit(True).alias("wanted")),
        [COURSE_ID],
        "left",
    )
    return flagged_df.filter(f"wanted OR {COURSE_ID} IS NULL").drop("wanted")


def build_instances(enrollments: DataFrame, submitters: DataFrame) -> DataFrame:
    """Build instance records from enrollments enriched with course columns.

    ``submitters`` holds the distinct (user, course) pairs with an assignment submission.
    """
    flagged_df = enrollments.join(
        submitters.withColumn("answered", lit(True)), ENROLLMENT_KEY, "left"
    )
    derived_columns = {
        "assignment_complete": expr("if(answered, 'Yes', 'No')"),
        "linkedin_badge": expr("string(NULL)"),
    }
    return (
        with_instance_name(flagged_df)
        .withColumns(derived_columns)
        .select(*INSTANCES.properties)
    )


def get_rejected_enrollments(elements: DataFrame) -> DataFrame:
    return to_quarantine_rows(
        elements, "user_details", "src_ord", compact_json(USER_ID, "element")
    )
