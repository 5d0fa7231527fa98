"""Streaming job that upserts incoming user lists into the contacts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from enrollsync.model import USER_ID
from enrollsync.operators.contacts import CONTACT_PROPERTY_NAMES, rejected_users
from enrollsync.session import run_concurrently
from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.landing import Landing
from enrollsync.streaming.batches import run_batches

_PROFILE_COLUMNS = [
    "firstname",
    "lastname",
    "login",
    "email",
    "crm_content_membership_status",
    "src_ord",
]


def to_contact_observations(user_list: DataFrame) -> DataFrame:
    """Convert each user list row with a non-null ID into a single contact observation."""
    users = user_list.filter("id IS NOT NULL").withColumnsRenamed(
        CONTACT_PROPERTY_NAMES
    )
    return users.selectExpr(
        USER_ID,
        *_PROFILE_COLUMNS,
        "polled_at AS first_seen",
        "polled_at AS last_seen",
        "1L AS rows_seen",
    )


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """Merge observations into one contact per user, keeping the profile with the highest ``src_ord``.

    The merge is associative and commutative, so the result does not depend on row order or batching.
    """
    merged = sightings.groupBy(USER_ID).agg(
        max_by(struct(*_PROFILE_COLUMNS), "src_ord").alias("profile"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("rows_seen").alias("rows_seen"),
    )
    return merged.select(USER_ID, "profile.*", "first_seen", "last_seen", "rows_seen")


def stream_contact_upserts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming user lists into the contacts table.

    No high-water mark is applied, so late-arriving changes are included regardless of their timestamps.
    """
    output = OutputFolder(spark, output_dir)
    contacts = output.merged_table("contacts", merge_sightings)

    def process_batch(users: DataFrame, batch_id: int) -> None:
        null_id_users = users.filter("id IS NULL").withColumn("reason", lit("null_id"))
        run_concurrently(
            spark,
            lambda: contacts.upsert(
                merge_sightings(to_contact_observations(users)), batch_id
            ),
            lambda: output.quarantine("contacts").append(
                rejected_users(null_id_users), batch_id
            ),
        )

    run_batches(
        Landing(spark, input_dir).stream("user_list", files_per_batch),
        process_batch,
        contacts,
        every,
    )
    return contacts.read()
