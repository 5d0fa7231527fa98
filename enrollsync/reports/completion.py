"""Reports on enrollments, course completions and study time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr, percentile_approx

from enrollsync.functions.codes import template_code
from enrollsync.model import COURSE_ID, COURSES, ENROLLMENT_KEY, INSTANCES, USER_ID
from enrollsync.operators.enrollments import (
    IS_COMPLETED,
    IS_LEARNER,
    learner_enrollments,
)
from enrollsync.operators.keyed import exact_median, lookup_join, union_all
from enrollsync.operators.polls import get_latest_rows
from enrollsync.operators.similarity import top_cooccurring_items
from enrollsync.plans.extract import Extract
from enrollsync.session import run_concurrently, materialize
from enrollsync.sources.landing import Landing


def course_completion_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each course's learners, completions, mean progress and median study time."""
    enrollments = learner_enrollments(
        Landing(spark, input_dir)["user_details"]
    ).selectExpr(
        COURSE_ID,
        f"{IS_COMPLETED} AS done",
        "completion_percent",
        "total_time_seconds",
        "completed_on",
    )
    enrollments = materialize(enrollments, "learners")
    course_totals = enrollments.groupBy(COURSE_ID).agg(
        count("*").alias("learners"),
        count_if("done").alias("completed"),
        avg("completion_percent").alias("mean_percent"),
        expr("max(completed_on) FILTER (WHERE done) AS last_completed_on"),
    )
    return course_totals.join(
        exact_median(enrollments, [COURSE_ID], "total_time_seconds"), COURSE_ID, "left"
    ).selectExpr(
        COURSE_ID,
        "learners",
        "completed",
        "completed / learners AS completion_rate",
        "mean_percent",
        "median AS median_seconds",
        "last_completed_on",
    )


def build_transcripts(enrollments: DataFrame) -> DataFrame:
    """Aggregate learner enrollments to one row per learner."""
    completion_expr = f"if({IS_COMPLETED}, struct(completed_on, {COURSE_ID}), NULL)"
    return enrollments.groupBy(USER_ID).agg(
        count("*").alias("enrollments"),
        expr(f"count_if({IS_COMPLETED}) AS completed"),
        expr("coalesce(sum(total_time_seconds), 0) AS total_seconds"),
        expr(
            f"array_join(sort_array(collect_list({completion_expr})).{COURSE_ID}, ',') AS completed_course_ids"
        ),
        expr(f"max_by(course_name, {completion_expr}) AS latest_course_name"),
        expr(f"max(completed_on) FILTER (WHERE {IS_COMPLETED}) AS latest_completed_on"),
    )


def learner_transcripts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each learner's enrollments into one CRM contact record, with completions in chronological order."""
    return build_transcripts(
        learner_enrollments(Landing(spark, input_dir)["user_details"])
    )


def template_cohort_rollup(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Summarize a run's learner instances by course template and company cohort, with subtotals and a grand total."""
    extract = Extract.open(spark, input_dir, state_dir)
    instances, courses = run_concurrently(
        spark, lambda: extract.records(INSTANCES), lambda: extract.records(COURSES)
    )
    group_cols = ["course_template_code", "company_cohort_id"]
    learner_instances = lookup_join(
        instances.filter(IS_LEARNER),
        courses.select(COURSE_ID, group_cols[0]),
        [COURSE_ID],
    ).fillna("", group_cols)
    measures = {
        "instances": "count(*)",
        "learners": f"count(DISTINCT {USER_ID})",
        "courses": f"count(DISTINCT {COURSE_ID})",
        "completed": f"count_if({IS_COMPLETED})",
        "submitted": "count_if(assignment_complete = 'Yes')",
        "total_seconds": "sum(total_time_seconds)",
    }
    rollup_df = learner_instances.rollup(group_cols).agg(
        expr("decode(grouping_id(), 0, 'cohort', 1, 'template', 'all') AS level"),
        *(expr(measure).alias(name) for name, measure in measures.items()),
    )
    # A rollup of empty input has no grand total row, so union in a placeholder.
    with_total = union_all([rollup_df, spark.sql("SELECT 'all' AS level")]).fillna(
        "", group_cols
    )
    sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]
    return with_total.groupBy("level", *group_cols).agg(*sum_exprs)


def approx_study_time_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate study time percentiles for completed enrollments per course template, with at most 0.1% rank error."""
    landing = Landing(spark, input_dir)
    completed_enrollments = learner_enrollments(landing["user_details"]).filter(
        f"{IS_COMPLETED} AND total_time_seconds IS NOT NULL"
    )
    courses_with_code = get_latest_rows(landing["course_list"]).filter(
        "code IS NOT NULL"
    )
    course_templates = courses_with_code.select(
        col("id").alias(COURSE_ID), template_code("code").alias("template_code")
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "total_time_seconds", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        lookup_join(completed_enrollments, course_templates, [COURSE_ID])
        .groupBy("template_code")
        .agg(count("*").alias("completions"), quantiles.alias("quantiles"))
        .selectExpr(
            "template_code",
            "completions",
            *(
                f"quantiles[{index}] AS p{percentile}_seconds"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def co_enrolled_courses(spark: SparkSession, input_dir: str, top: int = 5) -> DataFrame:
    """For each course, return the ``top`` courses with the most shared learners, along with their Jaccard similarity."""
    enrollments = learner_enrollments(Landing(spark, input_dir)["user_details"])
    memberships = materialize(
        enrollments.select(ENROLLMENT_KEY).toDF("member", "item"), "learner-courses"
    )
    course_sizes = memberships.groupBy("item").count()
    course_pairs = top_cooccurring_items(memberships, top)
    for join_key in ("item", "other"):
        course_pairs = lookup_join(
            course_pairs, course_sizes.toDF(join_key, f"{join_key}_size"), [join_key]
        )
    return course_pairs.selectExpr(
        f"item AS {COURSE_ID}",
        "rank",
        "other AS other_course_id",
        "shared",
        "shared / (item_size + other_size - shared) AS overlap",
    )
