"""What the CRM answered to create requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    ltrim,
    max_by,
    regexp_extract,
    when,
)

from enrollsync.functions.json_text import (
    raw_element_text,
    is_object,
    parse_json_strict,
    parse_element,
)
from enrollsync.functions.numbers import parse_digits
from enrollsync.functions.text import WHITESPACE
from enrollsync.model import (
    COURSE_ID,
    OBJECT_TYPES,
    RECORD_KEY_COLUMNS,
    USER_ID,
    record_key,
)
from enrollsync.operators.keyed import with_pushdown_barrier, union_all
from enrollsync.operators.quarantine import filter_valid, to_quarantine_rows

RESULT_COLUMNS = [
    "ack_ord",
    "position",
    "object_type",
    "record_key",
    "crm_id",
    "received_at",
]

_RESULT_SCHEMA = f"id string, properties struct<{USER_ID} string, {COURSE_ID} string>"

# How the CRM says that a record exists already, and which id it has.
CONFLICT_STATUS = 409
EXISTING_ID_PATTERN = r"Existing ID: ([0-9]{1,18})\z"

# A client error other than throttling: sending the same again would not help.
IS_REJECTION = "last_status BETWEEN 400 AND 499 AND last_status != 429"


def parse_results(crm_replies: DataFrame) -> DataFrame:
    """One row per result in a successful reply, batch or single, with its ``raw`` text and a ``reason``."""
    successes = crm_replies.filter(
        expr("status_code BETWEEN 200 AND 299") & col("object_type").isin(*OBJECT_TYPES)
    )
    replies = successes.select(
        "ack_ord", "object_type", "received_at", "body"
    ).distinct()
    parsed = with_pushdown_barrier(
        replies, "reply", parse_json_strict("body", "struct<results array<string>>")
    )
    # An object whose "results" is no array does not fit that shape, and is a single result like any other.
    is_whole_object = (
        isnotnull("reply") | parse_json_strict("body", "struct<id string>").isNotNull()
    )
    single = when(is_whole_object, ltrim("body", lit(WHITESPACE)))
    # The body of a batch is not carried along, or it would be copied beside each of its results.
    listed = parsed.withColumns(
        {
            "elements": coalesce("reply.results", array(single)),
            "body": expr("if(reply.results IS NULL, body, NULL)"),
        }
    )
    elements = listed.selectExpr(
        "* EXCEPT (reply, elements)", "posexplode(elements) AS (position, element)"
    )
    results = with_pushdown_barrier(
        elements, "result", parse_element(col("element"), _RESULT_SCHEMA)
    ).withColumns(
        {
            "crm_id": parse_digits(col("result.id")),
            "record_key": record_key(
                *(
                    parse_digits(col(f"result.properties.{key}"))
                    for key in (USER_ID, COURSE_ID)
                )
            ),
        }
    )
    reason = (
        when(~is_object(col("element")), "not_an_object")
        .when(isnull("crm_id"), "bad_id")
        .when(isnull("record_key"), "bad_key")
    )
    raw = when(reason.isNotNull(), coalesce(raw_element_text(col("element")), "body"))
    return results.select(*RESULT_COLUMNS, reason.alias("reason"), raw.alias("raw"))


def get_assigned_ids(parsed: DataFrame) -> DataFrame:
    """The results that give a record an id."""
    return filter_valid(parsed).select(RESULT_COLUMNS)


def get_malformed_results(parsed: DataFrame) -> DataFrame:
    return to_quarantine_rows(parsed, "crm_replies", "ack_ord", col("raw"))


def get_single_record_replies(crm_replies: DataFrame) -> DataFrame:
    """The replies whose key columns name a record, with its ``record_key``; copies included."""
    keyed = crm_replies.withColumn(
        "record_key", record_key(col(USER_ID), col(COURSE_ID))
    )
    return keyed.filter("record_key IS NOT NULL").drop(USER_ID, COURSE_ID)


def existing_id(status: str, body: str) -> Column:
    """The id that a reply names if it is a conflict, from the two columns of these names."""
    message = parse_json_strict(body, "struct<message string>")["message"]
    return when(
        col(status) == CONFLICT_STATUS,
        regexp_extract(message, EXISTING_ID_PATTERN, 1).try_cast("bigint"),
    )


def aggregate_record_replies(
    crm_replies: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Per record, what its own replies have said, folded into an ``earlier`` result of this function.

    ``answered_us`` is when the last one arrived, and ``existing_id`` is the id named by the last conflict.
    """
    named = existing_id("status_code", "body")
    facts = with_pushdown_barrier(
        get_single_record_replies(crm_replies), "existing_id", named
    ).selectExpr(
        *RECORD_KEY_COLUMNS,
        "unix_micros(received_at) AS answered_us",
        "if(existing_id IS NULL, NULL, ack_ord) AS conflict_ord",
        "existing_id",
    )
    return (
        (facts if earlier is None else union_all([facts, earlier]))
        .groupBy(RECORD_KEY_COLUMNS)
        .agg(
            F.max("answered_us").alias("answered_us"),
            F.max("conflict_ord").alias("conflict_ord"),
            max_by("existing_id", "conflict_ord").alias("existing_id"),
        )
    )


def get_conflicts(crm_replies: DataFrame) -> DataFrame:
    """Per record that the CRM said it has already, the ``existing_id`` that it named last."""
    return existing_ids(
        aggregate_record_replies(
            crm_replies.filter(col("status_code") == CONFLICT_STATUS)
        )
    )


def existing_ids(answers: DataFrame) -> DataFrame:
    """The :func:`conflicts` among :func:`own_answers`."""
    return answers.filter("existing_id IS NOT NULL").select(
        *RECORD_KEY_COLUMNS, "existing_id"
    )


def settle(
    creates: DataFrame, crm_replies: DataFrame, merged_histories: DataFrame
) -> DataFrame:
    """Give each create its ``outcome``, with ``crm_id``, ``own_replies`` and ``last_status``.

    A create is 'created' once the histories hold its id, and a 'conflict' if the CRM had the record already.
    A client error other than throttling means 'refused' for good. Everything else, silence included, is 'resend'.
    All but the created keep their ``payload``, and a refused one gets its ``last_reply``.
    """
    own = (
        get_single_record_replies(crm_replies)
        .select(*RECORD_KEY_COLUMNS, "ack_ord", "status_code", "body")
        .distinct()
    )
    answers = own.groupBy(RECORD_KEY_COLUMNS).agg(
        count("*").alias("own_replies"),
        max_by("status_code", "ack_ord").alias("last_status"),
        max_by("body", "ack_ord").alias("last_reply"),
    )
    outcome = f"""
        CASE
            WHEN crm_id IS NOT NULL THEN 'created'
            WHEN existing_id IS NOT NULL THEN 'conflict'
            WHEN {IS_REJECTION} THEN 'refused'
            ELSE 'resend'
        END AS outcome"""
    return (
        creates.select(*RECORD_KEY_COLUMNS, "payload")
        .join(
            merged_histories.select(*RECORD_KEY_COLUMNS, "crm_id"),
            RECORD_KEY_COLUMNS,
            "left",
        )
        .join(get_conflicts(crm_replies), RECORD_KEY_COLUMNS, "left")
        .join(answers, RECORD_KEY_COLUMNS, "left")
        .selectExpr(
            *RECORD_KEY_COLUMNS,
            outcome,
            "coalesce(crm_id, existing_id) AS crm_id",
            "coalesce(own_replies, 0) AS own_replies",
            "last_status",
            "if(outcome = 'refused', last_reply, NULL) AS last_reply",
            "if(outcome = 'created', NULL, payload) AS payload",
        )
    )
