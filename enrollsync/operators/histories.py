"""Persistent mappings from LMS key to CRM id.

The three history tables are unioned into one with an ``object_type`` column, so each rule is written and run once.

A *claim* associates a CRM id with a record, either because the history stores that pair or because replies reported
it. An id is owned by the records that have it stored or, if there are none, by the record of its earliest result.
Claims are pure aggregates, so they can be built incrementally from replies in any order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

from enrollsync.functions.json_text import compact_json
from enrollsync.model import (
    ENROLLMENT_KEY,
    RECORD_KEY_COLUMNS,
    Entity,
    with_key_columns,
)
from enrollsync.operators.keyed import lookup_join, union_all
from enrollsync.operators.quarantine import to_quarantine_rows

CRM_RECORD_KEY = ["object_type", "crm_id"]
CLAIM_KEY = [*RECORD_KEY_COLUMNS, "crm_id"]
SAVED_COLUMNS = [*RECORD_KEY_COLUMNS, *ENROLLMENT_KEY, "crm_id", "change"]

# Encodes a result's arrival order as a single number, which, unlike a struct, can be aggregated without sorting.
_RESULT_ORDER_EXPR = f"CAST(ack_ord AS DECIMAL(19)) * {2**31}BD + position"


def union_histories(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union the per-entity history tables into one DataFrame."""
    return union_all(
        table.select(
            *entity.record_columns(),
            *entity.keys,
            col(entity.id_column).alias("crm_id"),
        )
        for entity, table in tables.items()
    )


def get_stored_claims(histories_df: DataFrame) -> DataFrame:
    """Convert history rows to claims. Rows without an id are included so that a merge does not delete them."""
    return histories_df.selectExpr(
        *CLAIM_KEY, "true AS stored", "true AS owner", "0L AS results"
    )


def merge_claims(existing_claims_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Aggregate existing claims with those of new, deduplicated results, and set each claim's ``owner`` flag."""
    new_claims_df = results_df.selectExpr(
        *CLAIM_KEY,
        "false AS stored",
        f"{_RESULT_ORDER_EXPR} AS first_place",
        f"{_RESULT_ORDER_EXPR} AS last_place",
        "ack_ord AS first_ack_ord",
        "ack_ord AS last_ack_ord",
        "received_at AS first_received_at",
        "1L AS results",
    )
    combined_df = union_all([existing_claims_df, new_claims_df])
    claims_df = combined_df.groupBy(CLAIM_KEY).agg(
        bool_or("stored").alias("stored"),
        *(
            F.min(name).alias(name)
            for name in ("first_place", "first_ack_ord", "first_received_at")
        ),
        *(F.max(name).alias(name) for name in ("last_place", "last_ack_ord")),
        expr("coalesce(sum(results), 0) AS results"),
    )
    # Almost all ids appear only once and need no ownership resolution.
    duplicate_ids_df = (
        combined_df.filter("crm_id IS NOT NULL")
        .groupBy(CRM_RECORD_KEY)
        .agg(
            count("*").alias("mentions"),
            expr("if(any(stored), NULL, min(first_place)) AS winning_place"),
        )
        .filter("mentions > 1")
    )
    return lookup_join(claims_df, duplicate_ids_df, CRM_RECORD_KEY, "left").selectExpr(
        *claims_df.columns,
        "stored OR mentions IS NULL OR first_place <=> winning_place AS owner",
    )


def resolve_current_ids(claims_df: DataFrame) -> DataFrame:
    """Return one row per record with the id from its latest accepted result, falling back to its stored id.

    ``change`` is 'inserted', 'replaced' or 'kept', or null for a record that is not in the history because all of
    its claims were rejected. ``assigned_at`` is the first arrival time of the id, if it differs from the stored one.
    """
    records_df = claims_df.groupBy(RECORD_KEY_COLUMNS).agg(
        expr("any(stored) AS stored"),
        expr("max(crm_id) FILTER (WHERE stored) AS stored_id"),
        expr("max_by(crm_id, last_place) FILTER (WHERE owner) AS last_id"),
        expr(
            "max_by(first_received_at, last_place) FILTER (WHERE owner) AS last_id_arrived_at"
        ),
        expr("max(last_ack_ord) FILTER (WHERE owner) AS last_ack_ord"),
        expr("sum(if(owner, results, 0)) AS accepted_results"),
    )
    change_expr = """
        CASE
            WHEN NOT stored THEN if(last_id IS NULL, NULL, 'inserted')
            WHEN last_id IS NULL OR last_id = stored_id THEN 'kept'
            ELSE 'replaced'
        END AS change"""
    return with_key_columns(records_df).selectExpr(
        *RECORD_KEY_COLUMNS,
        *ENROLLMENT_KEY,
        "stored_id",
        "coalesce(last_id, stored_id) AS crm_id",
        change_expr,
        "last_ack_ord",
        "accepted_results",
        "if(change = 'kept', NULL, last_id_arrived_at) AS assigned_at",
    )


def merged_histories(claims_df: DataFrame) -> DataFrame:
    """Return the history rows that result from applying the claims."""
    return resolve_current_ids(claims_df).filter("change IS NOT NULL")


def get_rejected_results(results_df: DataFrame, claims_df: DataFrame) -> DataFrame:
    """Return quarantine rows for results that claim an id owned by another record."""
    rejected_df = lookup_join(
        results_df,
        claims_df.filter("NOT owner").select(CLAIM_KEY),
        CLAIM_KEY,
        "left_semi",
    )
    return to_quarantine_rows(
        rejected_df.withColumn("reason", lit("id_taken")),
        "crm_replies",
        "ack_ord",
        compact_json(*CLAIM_KEY),
    )


def classify_existing_ids(claims_df: DataFrame, histories_df: DataFrame) -> DataFrame:
    """Assign an ``action`` to each record's claim on the ``crm_id`` reported by conflict ``conflict_ord``.

    The action is 'known' if the record already has an id, even a different one; 'taken' if another record owns this
    id, or if another record without an id claimed it earlier; and 'adopted' otherwise.
    """
    stored_ids_df = histories_df.filter("crm_id IS NOT NULL").select(CLAIM_KEY)
    known_records_df = stored_ids_df.join(
        claims_df, RECORD_KEY_COLUMNS, "left_semi"
    ).selectExpr(*RECORD_KEY_COLUMNS, "true AS is_known")
    owned_ids_df = lookup_join(
        stored_ids_df,
        claims_df.select(CRM_RECORD_KEY).distinct(),
        CRM_RECORD_KEY,
        "left_semi",
    )
    flagged_df = claims_df.join(known_records_df, RECORD_KEY_COLUMNS, "left")
    candidates_df = union_all(
        [
            flagged_df.filter("is_known IS NULL"),
            owned_ids_df.withColumn("is_held", lit(True)),
        ]
    )
    winning_claims_df = candidates_df.groupBy(CRM_RECORD_KEY).agg(
        expr("if(any(is_held), NULL, min(conflict_ord)) AS winning_ord")
    )
    action_expr = "CASE WHEN is_known THEN 'known' WHEN conflict_ord = winning_ord THEN 'adopted' ELSE 'taken' END AS action"
    return lookup_join(
        flagged_df, winning_claims_df, CRM_RECORD_KEY, "left"
    ).selectExpr(*claims_df.columns, action_expr)


def get_adopted_ids(classified_df: DataFrame) -> DataFrame:
    """Return the history rows to upsert for the ids that :func:`classify_existing_ids` marked as adopted."""
    adopted_df = classified_df.filter("action = 'adopted'").withColumnRenamed(
        "action", "change"
    )
    return with_key_columns(adopted_df).select(SAVED_COLUMNS)
