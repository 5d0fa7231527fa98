"""Predict a course's template from its name and description. The course code is never used as a feature."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from enrollsync.functions.codes import template_code
from enrollsync.learning.folds import NUM_FOLDS, assign_fold
from enrollsync.model import COURSE_ID
from enrollsync.operators.keyed import (
    BLOCK_ROWS,
    repartition_without_coalescing,
    lookup_join,
    top_n_per_key,
)
from enrollsync.operators.polls import get_latest_rows
from enrollsync.operators.templates import build_initial_catalog
from enrollsync.session import materialize
from enrollsync.sources.landing import Landing

# Descriptions are down-weighted because they are long and mostly cover the subject, which many templates share.
DESCRIPTION_WEIGHT = 0.2


def _extract_terms(courses: DataFrame) -> DataFrame:
    """Extract each course's distinct terms: unigrams and bigrams from its name, and unigrams from its description."""
    text_cols = ["name", "description"]
    tokenized = courses.fillna("", text_cols).withColumns(
        {
            col_name: regexp_extract_all(lower(col_name), lit(r"[\p{L}\p{N}]+"), 0)
            for col_name in text_cols
        }
    )
    bigrams = (
        "transform(name, (word, place) -> concat_ws(' ', word, get(name, place + 1)))"
    )
    terms_by_field = tokenized.selectExpr(
        COURSE_ID,
        "fold",
        "known_code",
        f"stack(2, true, array_union(name, {bigrams}), false, array_distinct(description)) AS (in_name, terms)",
    )
    return terms_by_field.withColumn("term", explode("terms")).drop("terms")


def _count_out_of_fold(df: DataFrame, keys: list[str]) -> DataFrame:
    """For each ``fold``, count the labeled rows in the other folds, grouped by ``keys`` and ``suggested_code``."""
    counts = (
        df.filter("known_code IS NOT NULL").groupBy("fold", *keys, "known_code").count()
    )
    out_of_fold = counts.withColumn(
        "fold", expr(f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), fold))")
    )
    return out_of_fold.groupBy(
        "fold", *keys, col("known_code").alias("suggested_code")
    ).agg(F.sum("count").alias("count"))


def _top_template_scores(
    terms: DataFrame, votes: DataFrame, block_rows: int
) -> DataFrame:
    """Return the template with the highest ``score`` and the ``total`` of all scores, per course and template block.

    Scores are the product of a sparse course-by-term matrix and a sparse term-by-template matrix. The product is
    computed blockwise in NumPy, so a term shared by all templates adds arithmetic rather than a join row explosion.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def multiply_blocks(queries: pa.Table, model: pa.Table) -> pa.Table:
        model = model.sort_by("term")
        queries = queries.sort_by([("course", "ascending"), ("term", "ascending")])
        codes, code_indices = np.unique(
            model["suggested_code"].to_numpy(), return_inverse=True
        )
        weights = model["vote"].to_numpy()
        model_terms = model["term"].to_numpy()
        query_terms = queries["term"].to_numpy()
        match_starts = np.searchsorted(model_terms, query_terms)
        match_ends = np.searchsorted(model_terms, query_terms, "right")
        courses, offsets = np.unique(queries["course"].to_numpy(), return_index=True)
        results = []
        for course, starts, ends in zip(
            courses,
            np.split(match_starts, offsets[1:]),
            np.split(match_ends, offsets[1:]),
        ):
            match_counts = ends - starts
            if num_matches := match_counts.sum():
                match_indices = np.repeat(
                    ends - match_counts.cumsum(), match_counts
                ) + np.arange(num_matches)
                scores = np.bincount(
                    code_indices[match_indices], weights[match_indices]
                ).round(9)
                results.append(
                    (course, codes[scores.argmax()], scores.max(), scores.sum())
                )
        output_fields = {
            "course": pa.int64(),
            "code": pa.string(),
            "score": pa.float64(),
            "total": pa.float64(),
        }
        return pa.Table.from_struct_array(pa.array(results, pa.struct(output_fields)))

    num_course_blocks, num_code_blocks = (
        max(1, math.ceil(df.count() / NUM_FOLDS / block_rows)) for df in (terms, votes)
    )
    hash_to_block = "pmod(xxhash64({}), {})".format
    explode_blocks = "explode(sequence(0L, {} - 1))".format
    queries = terms.selectExpr(
        "fold",
        f"{hash_to_block(COURSE_ID, num_course_blocks)} a",
        f"{explode_blocks(num_code_blocks)} b",
        f"{COURSE_ID} course",
        "term",
    )
    model = votes.selectExpr(
        "*",
        f"{explode_blocks(num_course_blocks)} a",
        f"{hash_to_block('suggested_code', num_code_blocks)} b",
    )
    queries, model = (
        repartition_without_coalescing(df, ["fold", "a", "b"]).groupBy("fold", "a", "b")
        for df in (queries, model)
    )
    return queries.cogroup(model).applyInArrow(
        multiply_blocks, "course long, code string, score double, total double"
    )


def suggest_templates(courses: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Suggest a template, with a confidence score, for each course.

    ``courses`` must have ``fold``, ``known_code``, ``name`` and ``description`` columns.
    Each term votes for every template that uses it, weighted by how specific the term is to that template.
    The model is a DataFrame, so neither the vocabulary nor the set of templates has to fit on one machine.
    A course with no known terms falls back to the most common template, with confidence 0.
    """
    terms = materialize(
        _extract_terms(courses).withColumn("term", xxhash64("in_name", "term")),
        "course-terms",
    )
    term_counts = _count_out_of_fold(terms, ["in_name", "term"])
    term_totals = term_counts.groupBy("fold", "term").agg(F.sum("count").alias("total"))
    vote_expr = f"pow(count / (total + 0.5D), 2) * if(in_name, 1, {DESCRIPTION_WEIGHT}D) AS vote"
    votes = lookup_join(term_counts, term_totals, ["fold", "term"]).selectExpr(
        "fold", "term", "suggested_code", vote_expr
    )
    votes = materialize(votes, "template-votes")
    predictions = (
        _top_template_scores(terms, votes, block_rows)
        .groupBy(col("course").alias(COURSE_ID))
        .agg(
            expr("min_by(code, struct(-score, code)) AS voted_code"),
            expr("round(max(score) / (sum(total) + 0.5D), 9) AS confidence"),
        )
    )
    most_common = top_n_per_key(
        _count_out_of_fold(courses, []), ["fold"], [desc("count"), "suggested_code"], 1
    )
    # Safe to broadcast: one fallback template per fold is at most five rows.
    return (
        courses.join(predictions, COURSE_ID, "left")
        .join(broadcast(most_common), "fold", "left")
        .selectExpr(
            COURSE_ID,
            "fold",
            "known_code",
            "coalesce(voted_code, suggested_code) AS suggested_code",
            "coalesce(confidence, if(count IS NULL, NULL, 0)) AS confidence",
        )
    )


def suggest_course_templates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest templates from course names and descriptions, for use when a course's code is unknown to the CRM.

    Courses are split into five folds, and each fold is scored by a model trained on the other four.
    """
    landing = Landing(spark, input_dir)
    latest_courses = get_latest_rows(landing["course_list"]).select(
        col("id").alias(COURSE_ID),
        assign_fold("id"),
        "name",
        "description",
        template_code("code").alias("value"),
    )
    known_codes = build_initial_catalog(landing["template_property"]).selectExpr(
        "value", "value AS known_code"
    )
    return suggest_templates(
        materialize(
            lookup_join(latest_courses, known_codes, ["value"], "left").drop("value"),
            "labelled-courses",
        )
    )
