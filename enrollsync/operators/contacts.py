"""Transform the LMS user list into contact records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from enrollsync.functions.json_text import compact_json
from enrollsync.functions.numbers import epoch_seconds_to_ms
from enrollsync.model import CONTACTS, USER_ID
from enrollsync.operators.keyed import latest_by_key
from enrollsync.operators.quarantine import filter_valid, to_quarantine_rows
from enrollsync.sources.schemas import USER_FIELDS

# Maps LMS field names to CRM property names where the two differ.
CONTACT_PROPERTY_NAMES = {
    "id": USER_ID,
    "first_name": "firstname",
    "last_name": "lastname",
    "status": "crm_content_membership_status",
}


def changed_users(user_list: DataFrame, watermark_ms: int) -> DataFrame:
    """Return rows updated strictly after the watermark or with an unparseable timestamp.

    Invalid rows have a rejection ``reason``.
    """
    parsed_df = user_list.withColumn(
        "updated_ms", epoch_seconds_to_ms(col("last_updated_timestamp"))
    )
    reason = expr(
        "CASE WHEN updated_ms IS NULL THEN 'bad_stamp' WHEN id IS NULL THEN 'null_id' END"
    )
    return parsed_df.filter(
        f"coalesce(updated_ms > {watermark_ms:d}, true)"
    ).withColumn("reason", reason)


def build_contacts(changed_df: DataFrame) -> DataFrame:
    """Build one contact per changed user from the most recently ingested valid row."""
    latest_df = latest_by_key(
        filter_valid(changed_df), ["id"], ["src_ord"]
    ).withColumnsRenamed(CONTACT_PROPERTY_NAMES)
    return latest_df.withColumn(
        "most_recent_linkedin_badge", lit(None).cast("string")
    ).select(*CONTACTS.properties)


def rejected_users(users: DataFrame) -> DataFrame:
    return to_quarantine_rows(
        users, "user_list", "src_ord", compact_json("id", *USER_FIELDS)
    )
