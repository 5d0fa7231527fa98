"""Track pending creates: records whose create request has been sent but has no reply yet.

A pending record that is staged again is 'held' to avoid creating a duplicate. Its latest values are retained and
sent by the first run that has an id or a reply for it, whether or not that run stages it. They are sent as an
'update', as a 'retry' after a conflict, or otherwise as a 'resend' of the create, which is then pending in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from enrollsync.model import RECORD_KEY_COLUMNS
from enrollsync.operators.keyed import prefilter_by_bitmap, union_all

PENDING_CREATES_SCHEMA = (
    "object_type string, record_key string, properties string, "
    "sent_us bigint, resent boolean, held_since_us bigint, staged_us bigint"
)

_CRM_STATUS_COLUMNS = ("crm_id", "existing_id", "answered_us")
_PENDING_COLUMNS = ("sent_us", "resent", "held_since_us", "staged_us")


def decide(
    staged: DataFrame, pending: DataFrame, crm_status: DataFrame, start_us: int
) -> DataFrame:
    """Determine this run's action for each ``staged`` or ``pending`` record.

    ``crm_status`` contains a record's ``crm_id``, the ``existing_id`` from a conflict and the time of its last reply,
    ``answered_us``. Timestamps are epoch microseconds. The result includes:

    - ``action``: 'create', 'update' or 'held' for a staged record, considering only creates and not resends;
    - ``message``: the type of message to send, null while a create or resend is awaiting a reply;
    - ``released_from_us``: when the hold began, if this run releases it;
    - ``staged_us``: when ``properties`` were staged;
    - ``sent_us``, ``resent`` and ``held_since_us``: the state of the pending request and of any hold waiting on it.
    """
    # Aggregate the narrow state columns first, so that the serialized records are shuffled only once.
    record_state = (
        union_all([crm_status, pending.select(*RECORD_KEY_COLUMNS, *_PENDING_COLUMNS)])
        .groupBy(RECORD_KEY_COLUMNS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in _CRM_STATUS_COLUMNS + _PENDING_COLUMNS
            )
        )
        .join(_get_retained_values(pending, staged), RECORD_KEY_COLUMNS, "left")
    )
    records = staged.join(record_state, RECORD_KEY_COLUMNS, "full").filter(
        "properties IS NOT NULL OR sent_us IS NOT NULL"
    )
    start_literal = f"{start_us:d}L"
    action_expr = """
        CASE
            WHEN NOT staged THEN NULL
            WHEN crm_id IS NOT NULL THEN 'update'
            ELSE if(open AND NOT resent, 'held', 'create')
        END AS action"""
    message_expr = """
        CASE
            WHEN crm_id IS NOT NULL THEN if(staged OR held_since_us IS NOT NULL, 'update', NULL)
            WHEN open THEN NULL
            WHEN staged THEN 'create'
            WHEN existing_id IS NOT NULL THEN 'retry'
            WHEN held_since_us IS NOT NULL THEN 'resend'
        END AS message"""
    return records.selectExpr(
        "*",
        "properties IS NOT NULL AS staged",
        "sent_us IS NOT NULL AND coalesce(answered_us < sent_us, true) AS open",
        message_expr,
    ).selectExpr(
        *RECORD_KEY_COLUMNS,
        action_expr,
        "message",
        "crm_id",
        "existing_id",
        "if(message IS NULL AND crm_id IS NOT NULL, NULL, coalesce(properties, kept)) AS properties",
        f"if(staged, {start_literal}, staged_us) AS staged_us",
        "if(message IS NULL, NULL, held_since_us) AS released_from_us",
        f"CASE WHEN message IN ('create', 'resend') THEN {start_literal} WHEN open THEN sent_us END AS sent_us",
        "if(open, resent AND NOT (staged AND crm_id IS NULL), message <=> 'resend') AS resent",
        f"if(message IS NULL, coalesce(held_since_us, if(staged, {start_literal}, NULL)), NULL) AS held_since_us",
    )


def _get_retained_values(pending: DataFrame, staged: DataFrame) -> DataFrame:
    """Return pending records' properties as ``kept``, filtering out most of those superseded by newly staged values."""
    retained = pending.select(
        *RECORD_KEY_COLUMNS,
        col("properties").alias("kept"),
        xxhash64(*RECORD_KEY_COLUMNS).alias("record_hash"),
    )
    return prefilter_by_bitmap(
        retained,
        retained.drop("kept").join(staged, RECORD_KEY_COLUMNS, "left_anti"),
        "record_hash",
    ).drop("record_hash")


def get_pending_creates(decisions: DataFrame) -> DataFrame:
    """Return the decisions with a pending create, which carry over to the next run."""
    return decisions.filter("sent_us IS NOT NULL")
