"""Audits that detect invalid or duplicate contacts before they reach the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, count, lit, trim, when

from enrollsync.functions.text import WHITESPACE, ascii_lower, email_validation_error
from enrollsync.model import CONTACTS, USER_ID
from enrollsync.operators.graphs import (
    connected_components,
    build_edges_by_shared_value,
)
from enrollsync.operators.keyed import lookup_join
from enrollsync.operators.polls import get_latest_rows
from enrollsync.plans.extract import Extract
from enrollsync.sources.landing import Landing


def invalid_contact_emails(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return staged contacts with a malformed email, including the repaired address if trimming makes it valid."""
    contacts = (
        Extract.open(spark, input_dir, state_dir)
        .records(CONTACTS)
        .filter("email != ''")
    )
    flagged = contacts.select(
        USER_ID, "email", email_validation_error(col("email")).alias("problem")
    )
    trimmed = btrim("email", lit(WHITESPACE))
    return flagged.filter("problem IS NOT NULL").withColumn(
        "repaired", when(email_validation_error(trimmed).isNull(), trimmed)
    )


def duplicate_contact_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group LMS accounts that share an email or login, directly or transitively, after trimming and lowercasing."""
    users = get_latest_rows(Landing(spark, input_dir)["user_list"])
    unpivoted = users.unpivot("id", ["email", "login"], "kind", "handle")
    identifiers = unpivoted.withColumn("handle", ascii_lower(trim("handle"))).filter(
        "handle != ''"
    )
    members = connected_components(
        build_edges_by_shared_value(identifiers, "id", ["kind", "handle"])
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).select(
        col("node").alias(USER_ID), "group_id", "group_size"
    )
