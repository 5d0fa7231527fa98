"""Parse raw LMS responses into typed rows.

Parsers return one row per array element with its ``position``. Rejected elements also have a ``reason`` and
their ``raw`` text. An invalid response body produces a single rejected row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    timestamp_seconds,
    transform,
    when,
)

from enrollsync.functions.json_text import (
    raw_element_text,
    is_object,
    parse_json_strict,
    parse_element,
    null_if_field_missing,
)
from enrollsync.functions.numbers import parse_digits
from enrollsync.model import COURSE_ID, USER_ID
from enrollsync.operators.keyed import with_pushdown_barrier
from enrollsync.operators.quarantine import to_quarantine_rows
from enrollsync.sources.schemas import (
    ENROLLMENT_FIELDS,
    USER_DETAIL_FIELDS,
    string_fields_ddl,
)

# Substrings of an LMS response body that indicate a missing record and a failed request, respectively.
NOT_FOUND_TEXT = "does not exist"
FAILURE_TEXT = "error"


@dataclass(frozen=True)
class Endpoint:
    """An LMS endpoint, defined by its URL suffix pattern and expected response schema."""

    name: str
    url: str
    shape: str = "array<string>"
    required: tuple[str, ...] = ()

    def matches(self) -> Column:
        return col("url").rlike(self.url)

    def url_part(self, group: int) -> Column:
        return regexp_extract("url", self.url, group)

    def document(self) -> Column:
        """Parse the response body, returning null unless it is complete JSON that matches the endpoint's schema."""
        parsed = parse_json_strict("body", self.shape)
        for field in self.required:
            parsed = null_if_field_missing(parsed, field)
        return parsed


USER_LIST = Endpoint("user_list", r"/api/v1/users/\z")
COURSE_LIST = Endpoint("course_list", r"/api/v1/courses/\z")
USER_DETAIL = Endpoint(
    "user_detail",
    r"/api/v1/users/id:([0-9]{1,18})\z",
    f"struct<{string_fields_ddl(USER_DETAIL_FIELDS)}, courses array<string>>",
    required=("courses",),
)
COURSE_DETAIL = Endpoint(
    "course_detail",
    r"/api/v1/courses/id:([0-9]{1,18})\z",
    "struct<units array<string>, users array<string>>",
    required=("units", "users"),
)
TIMELINE = Endpoint(
    "timeline", r"/api/v1/gettimeline/event_type:([^,]*),unit_id:([0-9]{1,18})\z"
)
ENDPOINTS = (USER_LIST, COURSE_LIST, USER_DETAIL, COURSE_DETAIL, TIMELINE)


def classify(responses: DataFrame) -> DataFrame:
    """Replace each response's body with ``endpoint``, ``verdict``, ``usable`` and ``body_bytes`` columns.

    ``verdict`` is based on substring matching, so a course named "Trial and error" marks a whole list as failed.
    ``usable`` is based on schema validation, which is what the parsers rely on.
    """
    body = col("body")
    verdict = (
        when(body.contains(NOT_FOUND_TEXT), "empty")
        .when(body.contains(FAILURE_TEXT), "failed")
        .otherwise("ok")
    )
    endpoint_name = coalesce(
        *(when(endpoint.matches(), endpoint.name) for endpoint in ENDPOINTS),
        lit("other"),
    )
    is_usable = coalesce(
        *(
            when(col("endpoint") == endpoint.name, endpoint.document().isNotNull())
            for endpoint in ENDPOINTS
        ),
        lit(False),
    )
    return (
        responses.withColumn("endpoint", endpoint_name)
        .withColumns(
            {
                "verdict": verdict,
                "usable": is_usable,
                "body_bytes": expr("coalesce(octet_length(body), 0)"),
            }
        )
        .drop("body")
    )


def parse_documents(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Deduplicate the endpoint's responses and parse each body into a ``document`` column."""
    endpoint_responses = (
        responses.filter(endpoint.matches())
        .select("request_ord", "requested_at", "url", "body")
        .distinct()
    )
    return with_pushdown_barrier(endpoint_responses, "document", endpoint.document())


def _elements(parsed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode array documents and parse each element into a ``record`` column."""
    # Keep the body only if it is invalid. A valid body could otherwise be copied to every exploded row.
    documents = parsed.withColumns(
        {
            "usable": isnotnull("document"),
            "body": expr("if(document IS NULL, body, NULL)"),
        }
    )
    exploded = documents.selectExpr(
        "* EXCEPT (document)", "posexplode_outer(document) AS (position, element)"
    )
    elements = exploded.filter("position IS NOT NULL OR NOT usable")
    with_raw = elements.withColumn(
        "raw", coalesce(raw_element_text(col("element")), "body")
    ).drop("body", "usable")
    return with_pushdown_barrier(
        with_raw, "record", parse_element(col("element"), string_fields_ddl(fields))
    )


def _with_rejection_reason(
    elements: DataFrame, null_reasons: dict[str, str]
) -> DataFrame:
    """Add a ``reason`` column. ``null_reasons`` maps each required column to the reason used when it is null."""
    reason = when(isnull("position"), "bad_body").when(
        ~is_object(col("element")), "not_an_object"
    )
    for column, null_reason in null_reasons.items():
        reason = reason.when(isnull(column), null_reason)
    with_reason = elements.withColumn("reason", reason).drop("url", "element", "record")
    return with_reason.withColumn("raw", expr("if(reason IS NULL, NULL, raw)"))


def parse_list_records(
    responses: DataFrame, endpoint: Endpoint, fields: Sequence[str]
) -> DataFrame:
    """Parse user or course list responses into records with an ``id`` and the given string ``fields``."""
    elements = _elements(parse_documents(responses, endpoint), ["id", *fields])
    records = elements.select(
        "*",
        parse_digits(col("record.id")).alias("id"),
        *(f"record.{name}" for name in fields),
    )
    return _with_rejection_reason(records, {"id": "bad_id"})


def timeline_events(responses: DataFrame, needs_time: bool = True) -> DataFrame:
    """Parse timeline responses into events, taking the event type and unit ID from the request URL.

    An event with an unparseable timestamp is rejected if ``needs_time`` is true, and otherwise kept with a
    null ``event_time``.
    """
    events = _elements(
        parse_documents(responses, TIMELINE), ["user_id", "timestamp"]
    ).withColumns(
        {
            "unit_id": TIMELINE.url_part(2).cast("bigint"),
            "event_type": TIMELINE.url_part(1),
            "user_id": parse_digits(col("record.user_id")),
            "event_time": timestamp_seconds(
                parse_digits(col("record.timestamp"), most=10)
            ),
        }
    )
    return _with_rejection_reason(
        events,
        {"user_id": "bad_id"} | ({"event_time": "bad_time"} if needs_time else {}),
    )


def _parse_array_elements(array_name: str, fields: Sequence[str]) -> Column:
    """Parse a document array into structs of ``id`` and string fields. Invalid elements become null in place."""

    def parse_id(record: Column) -> Column:
        element_id = parse_digits(record["id"])
        return when(element_id.isNotNull(), record.withField("id", element_id))

    schema = string_fields_ddl(["id", *fields])
    return transform(
        transform(
            f"document.{array_name}", lambda element: parse_element(element, schema)
        ),
        parse_id,
    )


def _details(
    responses: DataFrame,
    endpoint: Endpoint,
    key_column: str,
    array_fields: dict[str, Sequence[str]],
) -> DataFrame:
    """Parse each detail response into one nested row, with a ``usable`` flag and its rejections in ``refusals``."""
    parsed = parse_documents(responses, endpoint).withColumns(
        {
            name: _parse_array_elements(name, fields)
            for name, fields in array_fields.items()
        }
    )
    invalid_elements_expr = ", ".join(f"""transform(document.{name}, (raw, place) -> if(
            {name}[place] IS NULL,
            named_struct('position', place, 'reason', 'bad_{name}_element', 'raw', raw),
            NULL))""" for name in array_fields)
    rejections_expr = f"""if(
        document IS NULL,
        array(named_struct('position', 0, 'reason', 'bad_body', 'raw', body)),
        array_compact(concat({invalid_elements_expr})))"""
    scalar_columns = [
        f"document.{name}"
        for name in parsed.schema["document"].dataType.names
        if name not in array_fields
    ]
    return parsed.select(
        endpoint.url_part(1).cast("bigint").alias(key_column),
        "request_ord",
        "requested_at",
        *scalar_columns,
        *array_fields,
        isnotnull("document").alias("usable"),
        expr(rejections_expr).alias("refusals"),
    )


def user_details(responses: DataFrame) -> DataFrame:
    """Parse user-detail responses into profile fields and ``courses``. The user ID comes from the request URL."""
    return _details(responses, USER_DETAIL, USER_ID, {"courses": ENROLLMENT_FIELDS})


def course_details(responses: DataFrame) -> DataFrame:
    """Parse course-detail responses into ``units`` and ``users``. The course ID comes from the request URL."""
    return _details(
        responses, COURSE_DETAIL, COURSE_ID, {"units": ["type"], "users": []}
    )


def filter_usable_details(details: DataFrame) -> DataFrame:
    return details.filter("usable").drop("usable", "refusals")


def get_rejected_details(details: DataFrame) -> DataFrame:
    rejections = details.select("request_ord", inline("refusals"))
    return get_rejected_elements(
        rejections.withColumn("raw", raw_element_text(col("raw")))
    )


def get_rejected_elements(elements: DataFrame) -> DataFrame:
    return to_quarantine_rows(elements, "lms_responses", "request_ord", col("raw"))
