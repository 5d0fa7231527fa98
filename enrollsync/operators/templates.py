"""Operators for the course template catalog, which maps template codes (``value``) to CRM option labels (``label``).

Options are ordered by ``added_ms``, the start time of the run that added them (0 for options that already
existed in the CRM), and then by ``opt_ord``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from enrollsync.model import COURSES
from enrollsync.operators.graphs import match_pairs_greedily
from enrollsync.operators.keyed import latest_by_key, lookup_join, union_all


def build_option_lists(template_property: DataFrame) -> DataFrame:
    """Return each object type's options, deduplicated by code, keeping the first position and the last label."""
    options = template_property.selectExpr(
        "object_type", "posexplode(options) AS (place, option)"
    )
    return (
        options.filter("option.value IS NOT NULL AND option.label IS NOT NULL")
        .groupBy("object_type", col("option.value").alias("value"))
        .agg(
            max_by("option.label", "place").alias("label"),
            F.min("place").alias("opt_ord"),
        )
    )


def build_initial_catalog(template_property: DataFrame) -> DataFrame:
    """Build the initial catalog from the options of the CRM's course object."""
    # The filter matches a single row, so coalesce to one partition to avoid shuffles when grouping its options.
    options = build_option_lists(
        template_property.filter(col("object_type") == COURSES.object_type).coalesce(1)
    )
    return options.selectExpr(
        "value", "label", "0L AS added_ms", "bigint(opt_ord) AS opt_ord"
    )


def discover_new_templates(courses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return templates to add to the catalog as ``value``, ``label`` and ``added_ord`` (the source row's ordinal).

    Template courses that are due for sync are processed in landing order. A template is added if neither its code
    nor its label is in the catalog at that point, regardless of whether the course itself can be staged.
    """
    candidates = courses.filter("due AND is_template AND label IS NOT NULL").selectExpr(
        "template_code AS value", "label", "src_ord AS added_ord"
    )
    for column in ("value", "label"):
        candidates = lookup_join(
            candidates, catalog.select(column), [column], "left_anti"
        )
    return match_pairs_greedily(candidates, "value", "label", "added_ord")


def append_to_catalog(
    catalog: DataFrame, new_templates: DataFrame, run_start_ms: int
) -> DataFrame:
    """Append new templates to the catalog in discovery order."""
    return catalog.unionByName(
        new_templates.selectExpr(
            "value", "label", f"{run_start_ms:d}L AS added_ms", "added_ord AS opt_ord"
        )
    )


def resolve_templates(
    courses: DataFrame, catalog: DataFrame, new_templates: DataFrame
) -> DataFrame:
    """Add the ``outcome``, ``course_template_code`` and ``course_template_name`` columns.

    Each course is matched against the catalog and the templates added by earlier rows. A template with an unknown
    code but a known label is treated as a typo and gets the code of the last option with that label. The CRM stores
    options by code, so ``course_template_name`` also holds a code, or null if no option matches.
    """
    code_lookup = union_all([catalog.select("value"), new_templates]).selectExpr(
        "value AS template_code", "true AS code_listed", "added_ord AS code_ord"
    )
    label_lookup = union_all(
        [latest_by_key(catalog, ["label"], ["added_ms", "opt_ord"]), new_templates]
    ).selectExpr("label", "value AS label_code", "added_ord AS label_ord")
    joined = lookup_join(
        lookup_join(courses, code_lookup, ["template_code"], "left"),
        label_lookup,
        ["label"],
        "left",
    )
    outcome_expr = """
        CASE
            WHEN code_listed AND coalesce(code_ord < src_ord, true) THEN 'known_code'
            WHEN NOT is_template THEN 'unknown_code'
            WHEN label_code IS NOT NULL AND coalesce(label_ord < src_ord, true) THEN 'known_label'
            ELSE 'added'
        END AS outcome"""
    return joined.selectExpr(
        *courses.columns,
        outcome_expr,
        "if(outcome = 'known_label', label_code, template_code) AS course_template_code",
        "if(outcome = 'unknown_code', NULL, course_template_code) AS course_template_name",
    )
