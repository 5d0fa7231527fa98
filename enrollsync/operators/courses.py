"""Transform the LMS course list into course records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_utc_timestamp,
    isnotnull,
    least,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from enrollsync.functions import codes
from enrollsync.functions.dates import (
    epoch_ms,
    is_blank_or_parsed,
    wall_time_to_instant,
    time_label,
    utc_date,
    parse_wall_time,
)
from enrollsync.functions.json_text import compact_json
from enrollsync.model import COURSE_ID, COURSES
from enrollsync.operators.free_dates import read_free_dates
from enrollsync.operators.keyed import with_pushdown_barrier, latest_by_key
from enrollsync.operators.quarantine import filter_valid, to_quarantine_rows
from enrollsync.sources.schemas import COURSE_FIELDS, CUSTOM_FIELDS

# LMS custom fields that course authors fill in manually.
DATE_FIELDS = {
    "start_date": "custom_field_3",
    "end_date": "custom_field_4",
    "assignment_due_date": "custom_field_6",
}
SESSION_FIELD = "custom_field_5"
COHORT_FIELD = "custom_field_7"


def with_sync_decision(course_list: DataFrame, watermark_ms: int) -> DataFrame:
    """Add ``updated_ms``, ``decision`` and ``due``.

    A course is due for sync if it changed after the watermark. A course with any custom field set, even to an empty
    string, is due in every run, because learner progress changes without updating the course's own timestamp.
    """
    decision = f"""
        CASE
            WHEN updated_ms IS NULL AND last_update_on != '' THEN 'bad_stamp'
            WHEN coalesce({", ".join(CUSTOM_FIELDS)}) IS NOT NULL THEN 'custom_fields'
            WHEN updated_ms IS NULL THEN 'bad_stamp'
            WHEN updated_ms > {watermark_ms:d} THEN 'changed'
            ELSE 'unchanged'
        END"""
    parsed_df = with_pushdown_barrier(
        course_list, "updated_ms", epoch_ms(col("last_update_on"))
    )
    decision_df = parsed_df.withColumn("decision", expr(decision))
    return decision_df.withColumn(
        "due", expr("decision IN ('custom_fields', 'changed')")
    )


def with_code_parts(courses: DataFrame) -> DataFrame:
    """Add ``template_code``, ``suffix``, ``is_template`` and ``label``."""
    return courses.withColumns(
        {
            "template_code": codes.template_code("code"),
            "suffix": codes.code_suffix("code"),
            "is_template": codes.is_template("code"),
            "label": codes.template_label("name"),
        }
    )


def with_session(courses: DataFrame, zone: str) -> DataFrame:
    """Add ``live_session_datetime``, ``session_time`` and ``session_valid``. An empty session string is invalid."""
    parsed_df = with_pushdown_barrier(
        courses, "wall", parse_wall_time(SESSION_FIELD, allow_offset=False)
    )
    session_columns = {
        "live_session_datetime": unix_millis("instant"),
        "session_time": when(isnotnull("wall"), time_label("wall", "instant", zone)),
        "session_valid": expr(f"{SESSION_FIELD} IS NULL OR wall IS NOT NULL"),
    }
    return (
        parsed_df.withColumn("instant", wall_time_to_instant("wall", zone))
        .withColumns(session_columns)
        .drop("wall", "instant")
    )


def due_courses(course_list: DataFrame, watermark_ms: int, zone: str) -> DataFrame:
    """Parse and validate the rows that are due for sync or have an unparseable timestamp.

    Invalid rows have a rejection ``reason``.
    """
    selected_df = with_sync_decision(course_list, watermark_ms).filter(
        "decision != 'unchanged'"
    )
    parsed_df = with_session(with_code_parts(selected_df), zone).withColumns(
        {name: epoch_ms(col(field)) for name, field in DATE_FIELDS.items()}
    )
    dates_valid = least(
        *(is_blank_or_parsed(field, name) for name, field in DATE_FIELDS.items())
    )
    reason = """
        CASE
            WHEN NOT due THEN 'bad_stamp'
            WHEN id IS NULL THEN 'null_id'
            WHEN code IS NULL THEN 'null_code'
            WHEN is_template AND name IS NULL THEN 'null_name'
            WHEN NOT session_valid THEN 'bad_session'
        END"""
    return parsed_df.withColumn(
        "reason", coalesce(expr(reason), when(~dates_valid, "bad_date"))
    )


def recover_dates(due_df: DataFrame, zone: str) -> DataFrame:
    """Reparse the dates of rows rejected only for invalid dates, using the free-form parser.

    A row is accepted and flagged ``recovered`` if all of its invalid dates parse unambiguously.
    """
    fields = {**DATE_FIELDS, "live_session_datetime": SESSION_FIELD}
    stack_args = ", ".join(
        f"'{name}', {field}, {name}" for name, field in fields.items()
    )
    unpivoted_df = due_df.filter("reason IN ('bad_date', 'bad_session')").select(
        "src_ord",
        utc_date("polled_at").alias("anchor"),
        expr(f"stack({len(fields)}, {stack_args}) AS (target, text, known)"),
    )
    unparsed_df = unpivoted_df.withColumn(
        "local", col("target") == "live_session_datetime"
    )
    unparsed_df = unparsed_df.filter(
        "known IS NULL AND (text != '' OR local AND text IS NOT NULL)"
    ).drop("known")
    pivoted_dates = struct(
        *(
            expr(f"max(epoch_ms) FILTER (WHERE target = '{name}') AS {name}")
            for name in fields
        )
    )
    grouped_dates = read_free_dates(unparsed_df, zone).groupBy("src_ord")
    recovered_df = grouped_dates.agg(
        pivoted_dates.alias("reading"), expr("every(outcome = 'recovered') AS sure")
    ).filter("sure")

    merged_df = due_df.join(recovered_df, "src_ord", "left")
    merged_df = merged_df.withColumn(
        "instant", timestamp_millis("reading.live_session_datetime")
    )
    session_label = when(isnotnull("wall"), time_label("wall", "instant", zone))
    merged_df = merged_df.withColumn(
        "wall", from_utc_timestamp("instant", zone)
    ).withColumns(
        {
            **{name: coalesce(name, f"reading.{name}") for name in fields},
            "session_time": coalesce("session_time", session_label),
            "reason": expr("if(sure, NULL, reason)"),
        }
    )
    return merged_df.select(*due_df.columns, isnotnull("sure").alias("recovered"))


def current_courses(due_df: DataFrame) -> DataFrame:
    """Return the most recently ingested valid row for each due course, with CRM column names."""
    latest_df = latest_by_key(filter_valid(due_df), ["id"], ["src_ord"])
    return latest_df.withColumnsRenamed(
        {"id": COURSE_ID, "name": "course_name", COHORT_FIELD: "cohort_id"}
    )


def build_courses(resolved_df: DataFrame, run_start_ms: int) -> DataFrame:
    """Build course records from current courses whose templates have been resolved."""
    return resolved_df.withColumn(
        "trigger_datetime", lit(run_start_ms).cast("bigint")
    ).select(*COURSES.properties)


def rejected_courses(due_df: DataFrame) -> DataFrame:
    return to_quarantine_rows(
        due_df, "course_list", "src_ord", compact_json("id", *COURSE_FIELDS)
    )
