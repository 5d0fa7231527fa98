"""Audits of the CRM's state, based on the id histories and the replies not yet merged into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    forall,
    lit,
    regexp_extract,
    when,
)

from enrollsync.functions.json_text import (
    is_object,
    parse_json_strict,
    parse_element,
    scalar_text,
)
from enrollsync.model import (
    CONTACTS,
    COURSE_ID,
    COURSES,
    ENROLLMENT_KEY,
    INSTANCES,
    RECORD_KEY_COLUMNS,
    USER_ID,
)
from enrollsync.operators.histories import CRM_RECORD_KEY
from enrollsync.operators.keyed import with_pushdown_barrier, lookup_join, union_all
from enrollsync.operators.links import LINK_KINDS
from enrollsync.operators.polls import get_latest_rows
from enrollsync.plans.replies import IdMerge
from enrollsync.session import materialize
from enrollsync.sources.landing import Landing


def association_changes(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return only the links to add or remove because of new CRM ids, to avoid resending every link."""
    merged = IdMerge.open(spark, input_dir, state_dir).preview()
    ids = materialize(
        merged.select("object_type", *ENROLLMENT_KEY, "stored_id", "crm_id"),
        "merged-ids",
    )

    def get_endpoint_ids(object_type: str, side: str) -> DataFrame:
        entity_ids = ids.filter(col("object_type") == object_type).drop("object_type")
        return entity_ids.withColumnsRenamed(
            {"stored_id": f"old_{side}", "crm_id": f"new_{side}"}
        )

    links = union_all(
        lookup_join(
            get_endpoint_ids(INSTANCES.object_type, "to"),
            get_endpoint_ids(kind.origin.object_type, "from").select(
                *kind.origin.keys, "old_from", "new_from"
            ),
            kind.origin.keys,
        ).withColumn("edge_type", lit(kind.edge_type))
        for kind in LINK_KINDS
    )
    changed = links.filter("NOT (old_from <=> new_from AND old_to <=> new_to)")
    return changed.selectExpr(
        "edge_type",
        *ENROLLMENT_KEY,
        "stack(2, 'remove', old_from, old_to, 'add', new_from, new_to) AS (change, from_id, to_id)",
    ).filter("from_id IS NOT NULL AND to_id IS NOT NULL")


def unlinked_instances(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find CRM instances that cannot be linked because their contact or course has no CRM id."""
    merged = IdMerge.open(spark, input_dir, state_dir).preview()
    ids = materialize(
        merged.filter("crm_id IS NOT NULL").select(
            "object_type", *ENROLLMENT_KEY, "crm_id"
        ),
        "merged-ids",
    )
    instances = INSTANCES.history(ids)
    for entity in (CONTACTS, COURSES):
        instances = lookup_join(instances, entity.history(ids), entity.keys, "left")
    return instances.filter(
        "crm_contact_id IS NULL OR crm_course_id IS NULL"
    ).selectExpr(
        *ENROLLMENT_KEY,
        "crm_instance_id",
        "crm_contact_id",
        "crm_course_id",
        """CASE WHEN crm_course_id IS NOT NULL THEN 'contact'
                WHEN crm_contact_id IS NOT NULL THEN 'course'
                ELSE 'both' END AS missing""",
    )


def crm_id_clashes(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report CRM ids assigned to more than one record, and which record owns each id."""
    claims = materialize(
        IdMerge.open(spark, input_dir, state_dir).claims.filter("crm_id IS NOT NULL"),
        "claims",
    )
    duplicate_ids = (
        claims.groupBy(CRM_RECORD_KEY)
        .agg(count("*").alias("claimants"))
        .filter("claimants > 1")
    )
    return lookup_join(claims, duplicate_ids, CRM_RECORD_KEY).select(
        *CRM_RECORD_KEY, "record_key", "stored", "first_ack_ord", "owner", "claimants"
    )


def _latest_poll_ids(list_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null ids in a list's latest poll."""
    latest = list_df.filter(
        col("polled_at") == list_df.select(F.max("polled_at")).scalar()
    )
    return latest.filter("id IS NOT NULL").select(col("id").alias(key)).distinct()


def reconcile_with_crm(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Reconcile the full LMS with the CRM, reporting records missing from the CRM and orphaned CRM records.

    Instances of listed users whose enrollments were never fetched cannot be verified and are excluded.
    """
    landing = Landing(spark, input_dir)
    users = _latest_poll_ids(landing["user_list"], USER_ID)
    details = get_latest_rows(
        landing["user_details"].selectExpr("id", "src_ord", "courses.id AS course_ids")
    )
    user_courses = users.join(details.withColumnRenamed("id", USER_ID), USER_ID, "left")
    lms_records = [
        users.select(CONTACTS.record_columns()),
        _latest_poll_ids(landing["course_list"], COURSE_ID).select(
            COURSES.record_columns()
        ),
        user_courses.select(USER_ID, explode("course_ids").alias(COURSE_ID))
        .dropna()
        .select(INSTANCES.record_columns()),
    ]
    unfetched_users = user_courses.filter("course_ids IS NULL").select(
        lit(INSTANCES.object_type).alias("object_type"), USER_ID
    )
    crm_ids = (
        IdMerge.open(spark, input_dir, state_dir).preview().filter("crm_id IS NOT NULL")
    )
    crm_records = lookup_join(
        crm_ids, unfetched_users, unfetched_users.columns, "left_anti"
    ).select(*RECORD_KEY_COLUMNS, "crm_id")
    grouped = union_all([*lms_records, crm_records]).groupBy(RECORD_KEY_COLUMNS)
    compared = grouped.agg(
        F.max("crm_id").alias("crm_id"), expr("any(crm_id IS NULL) AS in_lms")
    )
    return compared.filter("NOT in_lms OR crm_id IS NULL").selectExpr(
        *RECORD_KEY_COLUMNS,
        "if(in_lms, 'missing_in_crm', 'gone_from_lms') AS finding",
        "crm_id",
    )


def crm_refusal_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize rejected CRM requests by object type, status code, category, error code and property."""
    error_replies = Landing(spark, input_dir)["crm_replies"].filter(
        "status_code >= 400"
    )
    parsed = with_pushdown_barrier(
        error_replies,
        "reply",
        parse_json_strict("body", "struct<category variant, message string>"),
    )
    # A validation message ends in a JSON array with one object per error.
    error_array = parse_json_strict(
        regexp_extract("reply.message", r"(?s)\[.*", 0), "array<string>"
    )
    with_errors = with_pushdown_barrier(parsed, "listing", error_array)
    exploded = with_errors.withColumn(
        "element", explode_outer(when(forall("listing", is_object), col("listing")))
    )
    field_paths = {
        "category": "reply.category",
        "error_code": "problem.error",
        "property": "problem.name",
    }
    errors = with_pushdown_barrier(
        exploded,
        "problem",
        parse_element(col("element"), "error variant, name variant"),
    )
    errors = errors.withColumns(
        {name: scalar_text(col(field)) for name, field in field_paths.items()}
    )
    errors = errors.fillna("none", list(field_paths))
    return errors.groupBy(
        "object_type", "status_code", "category", "error_code", "property"
    ).agg(
        count_distinct("ack_ord").alias("replies"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
