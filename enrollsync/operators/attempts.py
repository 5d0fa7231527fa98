"""Track attempts to create CRM records and match replies to them.

A reply identifies its record but not its request, and a record may be sent several times. Each reply is therefore
as-of joined to the latest attempt that could have preceded it. An error reply fails only that attempt, so each
failure triggers exactly one resend.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    last,
    max_by,
    row_number,
    when,
)

from enrollsync.model import RECORD_KEY_COLUMNS
from enrollsync.operators.keyed import latest_by_key, lookup_join
from enrollsync.operators.messages import MESSAGE_COLUMNS, add_id_to_payload
from enrollsync.operators.replies import IS_REJECTION, get_single_record_replies

ATTEMPT_KEY = [*RECORD_KEY_COLUMNS, "attempt"]
IS_CREATE = "action IN ('create', 'resend')"

HOUR_US = 3_600_000_000

# How long to wait for a reply before a create request expires.
DEADLINE_HOURS = 48


class PublishTime(NamedTuple):
    """The publish time of a batch of messages, in epoch microseconds, and the lower bounds for matching replies.

    A reply is too early to match if it was already ingested at publish time (``ack_ord`` up to and including
    ``after_ack``) or was received before ``not_before_us``.
    """

    sent_us: int
    after_ack: int | None = None
    not_before_us: int | None = None

    @classmethod
    def after(cls, crm_replies: DataFrame, start_us: int) -> PublishTime:
        """Return a publish time ordered after the run start and all given replies, without using the system clock."""
        max_ack_ord, max_received_us = crm_replies.selectExpr(
            "max(ack_ord)", "max(unix_micros(received_at))"
        ).first()
        return cls(max(start_us, max_received_us or start_us), max_ack_ord)


def outcome(overdue_condition: str) -> str:
    """Build the SQL expression for an attempt's outcome from ``crm_id``, ``existing_id`` and ``last_status``."""
    return f"""
        CASE
            WHEN crm_id IS NOT NULL THEN 'created'
            WHEN existing_id IS NOT NULL THEN 'conflict'
            WHEN {IS_REJECTION} THEN 'refused'
            WHEN last_status IS NOT NULL THEN 'failed'
            WHEN {overdue_condition} THEN 'expired'
            ELSE 'open'
        END"""


def replies_by_attempt(attempts: DataFrame, crm_replies: DataFrame) -> DataFrame:
    """Match replies to attempts and return one row per attempt that has any.

    Each row has the count of ``replies`` and the latest reply's ``ack_ord``, ``last_status`` and ``last_reply``.
    ``attempts`` must be numbered per record and include the :class:`PublishTime` bounds. Duplicate replies count
    once. Both steps of this as-of join are aggregations, so a record with many replies does not cause task skew.
    """
    bounds = attempts.select(*ATTEMPT_KEY, "after_ack", "not_before_us")
    is_too_early = "ack_ord <= after_ack OR unix_micros(received_at) < not_before_us"
    candidates = lookup_join(
        get_single_record_replies(crm_replies), bounds, RECORD_KEY_COLUMNS
    ).filter(f"({is_too_early}) IS NOT TRUE")
    matched_replies = candidates.groupBy(
        *RECORD_KEY_COLUMNS, "ack_ord", "status_code", "body"
    ).agg(F.max("attempt").alias("attempt"))
    return matched_replies.groupBy(ATTEMPT_KEY).agg(
        count("*").alias("replies"),
        F.max("ack_ord").alias("ack_ord"),
        max_by("status_code", "ack_ord").alias("last_status"),
        max_by("body", "ack_ord").alias("last_reply"),
    )


def attempt_numbers(message_log: DataFrame) -> DataFrame:
    """Number attempts like :func:`numbered_attempts`, adding only ``attempt`` so no payload is read or shuffled."""
    record_window = Window.partitionBy(*RECORD_KEY_COLUMNS).orderBy("run_us", "part")
    return (
        message_log.filter(IS_CREATE)
        .drop("payload")
        .withColumn("attempt", row_number().over(record_window))
    )


def numbered_attempts(message_log: DataFrame) -> DataFrame:
    """Return the creates and resends in the message log, with a 1-based ``attempt`` number per record.

    ``is_current`` is true unless a later message was sent for the same record. ``held`` is the latest payload
    deferred after the attempt, if any.
    """
    record_window = Window.partitionBy(*RECORD_KEY_COLUMNS).orderBy(
        "run_us", "part", col("action") == "retry", "payload"
    )
    cumulative_window = record_window.rowsBetween(Window.unboundedPreceding, 0)
    following_window = record_window.rowsBetween(1, Window.unboundedFollowing)
    is_held = col("action") == "held"
    attempt_columns = {
        "attempt": count_if(expr(IS_CREATE)).over(cumulative_window).cast("int"),
        "is_current": count_if(~is_held).over(following_window) == 0,
        "held": last(when(is_held, col("payload"))).over(following_window),
    }
    return message_log.withColumns(attempt_columns).filter(IS_CREATE)


def evaluate_attempts(
    message_log: DataFrame,
    crm_replies: DataFrame,
    created_ids: DataFrame,
    conflicts: DataFrame,
    overdue_condition: str,
) -> DataFrame:
    """Return each record's current attempt with its ``outcome`` and ``next_action`` (null if none is needed).

    ``created_ids`` holds the ids the CRM assigned, and ``conflicts`` the ids of records that already existed. Both
    apply to the record regardless of which attempt produced them.
    """
    current_attempts = numbered_attempts(message_log).filter("is_current")
    # Only a record's latest attempt can be current.
    attempt_replies = replies_by_attempt(
        latest_by_key(attempt_numbers(message_log), RECORD_KEY_COLUMNS, ["attempt"]),
        crm_replies,
    )
    enriched_attempts = (
        current_attempts.join(
            created_ids.select(*RECORD_KEY_COLUMNS, "crm_id"),
            RECORD_KEY_COLUMNS,
            "left",
        )
        .join(conflicts, RECORD_KEY_COLUMNS, "left")
        .join(attempt_replies.drop("attempt"), RECORD_KEY_COLUMNS, "left")
    )
    next_action = """
        CASE
            WHEN outcome = 'conflict' THEN 'retry'
            WHEN outcome IN ('failed', 'expired') THEN 'resend'
            WHEN held != payload THEN CASE outcome WHEN 'created' THEN 'update' WHEN 'refused' THEN 'resend' END
        END AS next_action"""
    return enriched_attempts.selectExpr(
        "*", f"{outcome(overdue_condition)} AS outcome", next_action
    )


def build_follow_up_messages(evaluated_attempts: DataFrame) -> DataFrame:
    """Build a message for each ``next_action`` from :func:`evaluate_attempts`, using the record's latest payload."""
    payload = add_id_to_payload(
        coalesce("held", "payload"), coalesce("crm_id", "existing_id")
    )
    actionable_attempts = evaluated_attempts.filter("next_action IS NOT NULL")
    return actionable_attempts.withColumns(
        {"action": col("next_action"), "payload": payload}
    ).select(MESSAGE_COLUMNS)
