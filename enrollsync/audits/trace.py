"""Trace the outcome of each LMS record in a sync run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from enrollsync.model import (
    CONTACTS,
    COURSE_ID,
    COURSES,
    DEFAULT_RUN,
    INSTANCES,
    RECORD_KEY_COLUMNS,
    USER_ID,
    Entity,
    Run,
)
from enrollsync.operators import replies
from enrollsync.operators.histories import SAVED_COLUMNS
from enrollsync.operators.keyed import lookup_join, union_all
from enrollsync.operators.links import LINK_KINDS, build_link_edges
from enrollsync.plans.extract import Extract
from enrollsync.plans.replies import IdMerge
from enrollsync.session import run_concurrently, materialize


def trace_records(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Report the outcome of a run from the given state for every user, course and enrollment.

    For a staged record, ``fate`` is 'update' or the outcome of its create request. Other records are 'quarantined' if
    any of their rows is, and 'not_due' otherwise; enrollments instead report whether their course or user excluded
    them. ``links`` counts the run's links that have the record as an endpoint. No output or state is written.
    """
    extract = Extract.open(spark, input_dir, state_dir, run)
    crm_replies = extract.lms["crm_replies"]
    source_facts, merged_ids = run_concurrently(
        spark,
        lambda: _source_facts(extract),
        lambda: materialize(
            IdMerge(crm_replies, extract.state)
            .preview()
            .select(*SAVED_COLUMNS, "stored_id"),
            "ids",
        ),
    )
    facts = union_all(
        [
            source_facts,
            _link_endpoints(merged_ids),
            merged_ids.select(*RECORD_KEY_COLUMNS, "crm_id", "stored_id"),
        ]
    )
    records = facts.groupBy(RECORD_KEY_COLUMNS).agg(
        expr("any(listed) AS listed"),
        expr("any(converted) IS TRUE AS staged"),
        expr("count_if(NOT converted) AS quarantined"),
        expr("count(linked) AS links"),
        *(F.max(name).alias(name) for name in ("crm_id", "stored_id")),
    )
    records = materialize(records.filter("listed"), "traced-records")

    creates = records.filter("staged AND stored_id IS NULL").withColumn(
        "payload", lit(None)
    )
    outcomes = replies.settle(creates, crm_replies, creates).select(
        *RECORD_KEY_COLUMNS, "outcome"
    )
    skip_reasons = records.filter("object_type = 'courses'").selectExpr(
        "record_key AS course",
        "CASE WHEN staged THEN 'user_not_affected' WHEN quarantined > 0 THEN 'course_quarantined' "
        "ELSE 'course_not_due' END AS cause",
    )
    status_sql = """
        CASE
            WHEN staged THEN coalesce(outcome, 'update')
            WHEN quarantined > 0 THEN 'quarantined'
            WHEN object_type != 'instances' THEN 'not_due'
            ELSE coalesce(cause, 'course_unlisted')
        END AS fate"""
    with_outcomes = records.join(outcomes, RECORD_KEY_COLUMNS, "left").withColumn(
        "course", substring_index("record_key", ":", -1)
    )
    return lookup_join(with_outcomes, skip_reasons, ["course"], "left").selectExpr(
        *RECORD_KEY_COLUMNS, status_sql, "quarantined", "crm_id", "links"
    )


def _select_fact(df: DataFrame, entity: Entity, fact_sql: str) -> DataFrame:
    """Select ``fact_sql`` with each row's record key, built from the entity's key columns or, if absent, ``id``."""
    keyed = (
        df
        if entity.keys[0] in df.columns
        else df.withColumnRenamed("id", entity.keys[0])
    )
    return keyed.dropna(subset=entity.keys).select(
        *entity.record_columns(), expr(fact_sql)
    )


def _source_facts(extract: Extract) -> DataFrame:
    """Return a ``listed`` row per source occurrence of a record, and a ``converted`` row per conversion attempt."""
    source_by_entity = {
        CONTACTS: extract.lms["user_list"],
        COURSES: extract.lms["course_list"],
        INSTANCES: extract.lms["user_details"].selectExpr(
            f"id AS {USER_ID}", f"explode(courses.id) AS {COURSE_ID}"
        ),
    }
    return union_all(
        _select_fact(df, entity, fact_sql)
        for entity, source_df in source_by_entity.items()
        for df, fact_sql in (
            (source_df, "true AS listed"),
            (extract.candidates(entity), "reason IS NULL AS converted"),
        )
    )


def _link_endpoints(histories: DataFrame) -> DataFrame:
    origins = (
        when(col("action") == kind.action, struct(*kind.origin.record_columns()))
        for kind in LINK_KINDS
    )
    endpoints = array(coalesce(*origins), struct(*INSTANCES.record_columns()))
    return build_link_edges(histories).select(
        inline(endpoints), lit(True).alias("linked")
    )
