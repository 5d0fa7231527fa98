"""Audits that detect template drift and duplicate templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    regexp_extract_all,
)

from enrollsync.functions.text import ascii_lower
from enrollsync.operators.courses import with_code_parts
from enrollsync.operators.graphs import (
    connected_components,
    build_edges_by_shared_value,
)
from enrollsync.operators.keyed import lookup_join, union_all
from enrollsync.operators.polls import get_latest_rows
from enrollsync.operators.similarity import find_similar_sets
from enrollsync.operators.templates import build_option_lists, build_initial_catalog
from enrollsync.plans.templates import discover_templates
from enrollsync.session import materialize
from enrollsync.sinks.state import SyncState
from enrollsync.sources.landing import Landing


def template_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the CRM's template lists for courses and instances with each other, and with the codes in use."""
    landing = Landing(spark, input_dir)
    courses = with_code_parts(
        get_latest_rows(landing["course_list"]).filter("code IS NOT NULL")
    )
    options = build_option_lists(landing["template_property"]).selectExpr(
        "value AS template_code", "object_type", "label"
    )
    by_code = union_all(
        [courses.select("template_code", "is_template"), options]
    ).groupBy("template_code")
    state_sql = """
        CASE
            WHEN course_label = instance_label THEN 'in_step'
            WHEN course_label != instance_label THEN 'label_differs'
            WHEN course_label IS NOT NULL THEN 'courses_only'
            WHEN instance_label IS NOT NULL THEN 'instances_only'
            ELSE 'unlisted'
        END"""
    return by_code.agg(
        expr("max(label) FILTER (WHERE object_type = 'courses') AS course_label"),
        expr("max(label) FILTER (WHERE object_type = 'instances') AS instance_label"),
        expr("count_if(is_template) AS template_courses"),
        expr("count_if(NOT is_template) AS other_courses"),
    ).withColumn("state", expr(state_sql))


def template_families(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster template codes connected by shared labels, so that mistyped and copied codes can be merged."""
    landing = Landing(spark, input_dir)
    crm_templates = build_initial_catalog(landing["template_property"]).selectExpr(
        "value AS node", "label", "true AS listed"
    )
    lms_templates = with_code_parts(landing["course_list"]).filter(
        "is_template AND label IS NOT NULL"
    )
    all_templates = crm_templates.unionByName(
        lms_templates.selectExpr("template_code AS node", "label", "false AS listed")
    )
    code_labels = materialize(
        all_templates.groupBy("node", "label").agg(bool_or("listed").alias("listed")),
        "code-labels",
    )

    components = connected_components(
        build_edges_by_shared_value(code_labels, "node", ["label"])
    )
    clustered = lookup_join(code_labels, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )
    families = clustered.groupBy("component").agg(
        F.min("node").alias("family"),
        count_distinct("node").alias("family_codes"),
        count_distinct("label").alias("family_labels"),
    )
    codes = clustered.groupBy("node", "component").agg(
        bool_or("listed").alias("listed")
    )
    return lookup_join(codes, families, ["component"]).selectExpr(
        "node AS template_code", "family", "family_codes", "family_labels", "listed"
    )


def similar_template_labels(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Find templates with near-duplicate labels, which exact matching treats as separate options.

    Similarity is the fraction of character trigrams that two labels share.
    """
    catalog = SyncState(Landing(spark, input_dir), state_dir).catalog
    options = union_all([catalog, discover_templates(spark, input_dir, state_dir)])
    trigrams = regexp_extract_all(ascii_lower("label"), lit("(?s)(?=(...))."), 1)
    pairs = find_similar_sets(
        options.select(col("value").alias("item"), trigrams.alias("pieces")), threshold
    )
    return pairs.toDF("value_a", "value_b", "similarity")
