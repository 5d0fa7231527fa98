"""Ledger of create attempts for the continuous sync. Every attempt is closed by a reply or by a timeout.

Each run first evaluates the open attempts. It then opens a new attempt for each record that has no id, no open attempt
and no previous conflict, provided the run staged that record or just marked its attempt 'failed' or 'expired'. Values
staged while an attempt is open are buffered in ``held`` and sent with the next message.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from enrollsync.model import RECORD_KEY_COLUMNS
from enrollsync.operators.attempts import outcome, replies_by_attempt
from enrollsync.operators.keyed import union_all
from enrollsync.operators.replies import existing_id

LEDGER_SCHEMA = (
    "object_type string, record_key string, attempt int, sent_us bigint, properties string, outcome string, "
    "closed_us bigint, ack_ord bigint, crm_id bigint, held string, held_since_us bigint, staged_us bigint"
)


def decide_attempt_actions(
    latest_attempts_df: DataFrame,
    staged_df: DataFrame,
    ids_df: DataFrame,
    crm_replies_df: DataFrame,
    start_us: int,
    timeout_us: int,
) -> DataFrame:
    """Decide the action for each record that was staged in this run or whose latest attempt is open.

    ``action``, ``message``, ``released_from_us`` and ``staged_us`` are as in :func:`open_creates.decide`. ``judged``
    is the record's existing attempt if this run changed it, and ``opened`` is its new attempt, both as ledger row
    structs. The new attempt's ``properties`` are those of the message. After a conflict and its single retry, the
    record is updated using the id reported by the conflict.
    """
    reply_bounds = {
        "after_ack": lit(None).cast("bigint"),
        "not_before_us": col("sent_us"),
    }
    attempt_replies_df = replies_by_attempt(
        latest_attempts_df.filter("outcome = 'open'").withColumns(reply_bounds),
        crm_replies_df,
    )
    attempt_replies_df = attempt_replies_df.drop("attempt").withColumn(
        "existing_id", existing_id("last_status", "last_reply")
    )
    # Null out the payload of closed attempts, since it is never resent.
    last_attempt = _with_fields(
        struct(*latest_attempts_df.columns),
        **{
            name: expr(f"if(outcome = 'open', {name}, NULL)")
            for name in ("properties", "held")
        },
    )
    # A full outer join loses its output partitioning, so do it last to shuffle the rendered records only once.
    record_state_df = (
        union_all(
            [
                ids_df.select(*RECORD_KEY_COLUMNS, "crm_id"),
                latest_attempts_df.select(RECORD_KEY_COLUMNS),
            ]
        )
        .groupBy(RECORD_KEY_COLUMNS)
        .agg(F.max("crm_id").alias("crm_id"))
        .join(attempt_replies_df, RECORD_KEY_COLUMNS, "left")
        .join(
            latest_attempts_df.select(*RECORD_KEY_COLUMNS, last_attempt.alias("last")),
            RECORD_KEY_COLUMNS,
            "left",
        )
    )
    records_df = staged_df.join(record_state_df, RECORD_KEY_COLUMNS, "full").filter(
        "properties IS NOT NULL OR last.outcome = 'open'"
    )
    message_expr = """
        CASE
            WHEN crm_id IS NOT NULL THEN if(staged OR closes AND last.held IS NOT NULL, 'update', NULL)
            WHEN outcome = 'conflict' THEN if(closes, 'retry', 'update')
            WHEN outcome = 'open' THEN NULL
            WHEN staged THEN 'create'
            WHEN outcome IN ('failed', 'expired') THEN 'resend'
        END AS message"""
    decisions_df = records_df.selectExpr(
        "*",
        "properties IS NOT NULL AS staged",
        f"if(last.outcome = 'open', {outcome(f'last.sent_us <= {start_us - timeout_us:d}')}, last.outcome) AS outcome",
        "NOT outcome <=> last.outcome AS closes",
        message_expr,
        "coalesce(properties, last.held, last.properties) AS newest",
        "coalesce(crm_id, existing_id, if(outcome = 'conflict', last.crm_id, NULL)) AS target",
    )

    now = lit(start_us).cast("bigint")
    last_attempt = col("last")
    closed_attempt = _with_fields(
        last_attempt,
        outcome=decisions_df.outcome,
        closed_us=now,
        ack_ord=decisions_df.ack_ord,
        crm_id=decisions_df.target,
    )
    held_attempt = _with_fields(
        last_attempt,
        held=decisions_df.newest,
        held_since_us=coalesce(last_attempt.held_since_us, now),
        staged_us=now,
    )
    new_attempt = struct(
        *RECORD_KEY_COLUMNS,
        expr("coalesce(last.attempt, 0) + 1 AS attempt"),
        now.alias("sent_us"),
        lit("open").alias("outcome"),
    )
    action_expr = "CASE WHEN target IS NOT NULL THEN 'update' WHEN message IS NULL THEN 'held' ELSE 'create' END"
    return decisions_df.select(
        *RECORD_KEY_COLUMNS,
        expr(f"if(staged, {action_expr}, NULL) AS action"),
        "message",
        col("target").alias("crm_id"),
        expr("if(message = 'retry', existing_id, NULL) AS existing_id"),
        expr("if(message IS NULL, NULL, newest) AS properties"),
        when(col("staged"), now).otherwise(last_attempt.staged_us).alias("staged_us"),
        expr(
            "if(closes AND message IS NOT NULL, last.held_since_us, NULL) AS released_from_us"
        ),
        when(col("closes"), closed_attempt)
        .when(expr("staged AND outcome = 'open'"), held_attempt)
        .alias("judged"),
        when(expr("message IN ('create', 'resend')"), new_attempt).alias("opened"),
        "last_status",
        expr("if(outcome = 'refused', last_reply, NULL) AS last_reply"),
    )


def get_changed_attempts(decisions_df: DataFrame) -> DataFrame:
    """Return the ledger rows to upsert, given the output of :func:`decide_attempt_actions`."""
    enriched_df = decisions_df.withColumn(
        "opened", col("opened").withField("properties", col("properties"))
    )
    return union_all(
        enriched_df.filter(isnotnull(name)).select(f"{name}.*")
        for name in ("judged", "opened")
    )


def pending_creates_to_attempts(pending_df: DataFrame) -> DataFrame:
    """Convert the pending creates of a continuous sync that has no ledger into first attempts."""
    return pending_df.selectExpr(
        *RECORD_KEY_COLUMNS,
        "1 AS attempt",
        "sent_us",
        "properties",
        "'open' AS outcome",
        "if(held_since_us IS NULL, NULL, properties) AS held",
        "held_since_us",
        "staged_us",
    )


def _with_fields(struct_col: Column, **fields: Column) -> Column:
    return reduce(lambda acc, field: acc.withField(*field), fields.items(), struct_col)
