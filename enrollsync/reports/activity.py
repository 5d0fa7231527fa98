"""Learner activity reports: course funnels, cohort retention and active user counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    expr,
    hll_sketch_agg,
    row_number,
)

from enrollsync.functions.dates import utc_date
from enrollsync.functions.numbers import SKETCH_BITS
from enrollsync.model import COURSE_ID, ENROLLMENT_KEY, USER_ID
from enrollsync.operators import rosters
from enrollsync.operators.keyed import lookup_join, with_rank
from enrollsync.session import materialize
from enrollsync.sources.landing import Landing


def course_unit_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a funnel of each course's roster through its units, showing where users drop off."""
    landing = Landing(spark, input_dir)
    exploded_units = rosters.explode_units(landing["course_details"])
    units = exploded_units.groupBy(COURSE_ID, "unit_id").agg(
        F.min("place").alias("place")
    )
    ranked_units = with_rank(units, [COURSE_ID], ["place", "unit_id"])
    steps = materialize(
        ranked_units.selectExpr(COURSE_ID, "rank AS step", "unit_id"), "course-steps"
    )
    roster = (
        rosters.explode_rosters(landing["course_details"])
        .select(ENROLLMENT_KEY)
        .distinct()
    )

    visits = (
        rosters.filter_user_events(landing["unit_timeline"])
        .select("unit_id", USER_ID)
        .distinct()
    )
    visited_steps = lookup_join(
        rosters.join_activity_to_courses(visits, steps, roster),
        roster,
        ENROLLMENT_KEY,
        "left_semi",
    )
    # A user has visited all earlier steps if and only if the step's row number among their visits equals the step.
    is_contiguous = row_number().over(
        Window.partitionBy(ENROLLMENT_KEY).orderBy("step")
    ) == col("step")
    step_counts = (
        visited_steps.withColumn("unbroken", is_contiguous)
        .groupBy(COURSE_ID, "step")
        .agg(
            count("*").alias("visited"),
            count_if("unbroken").alias("visited_all_so_far"),
        )
    )
    roster_sizes = roster.groupBy(COURSE_ID).agg(count("*").alias("roster_size"))
    funnel = lookup_join(steps, roster_sizes, [COURSE_ID], "left").join(
        step_counts, [COURSE_ID, "step"], "left"
    )
    return funnel.fillna(0, ["roster_size", "visited", "visited_all_so_far"])


def weekly_learner_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute weekly retention for learner cohorts, grouped by their first active week."""
    events = Landing(spark, input_dir)["unit_timeline"].filter(rosters.IS_DATED_EVENT)
    user_days = events.select("user_id", utc_date("event_time").alias("day"))
    user_weeks = user_days.selectExpr(
        "user_id", "date_sub(day, weekday(day)) AS week"
    ).distinct()
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    week_no = expr("int(datediff(week, cohort_week) DIV 7)").alias("week_no")
    active_counts = cohorts.groupBy("cohort_week", week_no).agg(
        count("*").alias("active_users")
    )
    # Every member of a cohort is active in its first week, so the maximum weekly count is the cohort size.
    with_cohort_size = active_counts.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.withColumn("retention", expr("active_users / cohort_size"))


def approx_active_learners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the rolling 1-, 7- and 28-day active users, with a standard error below 1%.

    The timeline is scanned once to build a HyperLogLog sketch per day. Longer windows union the daily sketches.
    """
    window_days = (1, 7, 28)
    events = Landing(spark, input_dir)["unit_timeline"].filter(rosters.IS_DATED_EVENT)
    daily_sketches = events.groupBy(utc_date("event_time").alias("event_day")).agg(
        count("*").alias("events"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )
    exploded_sketches = daily_sketches.withColumn(
        "age", expr(f"explode(sequence(0, {max(window_days) - 1}))")
    )
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(users) FILTER (WHERE age < {days})) AS users_{days}d"
        )
        for days in window_days
    ]
    by_day = exploded_sketches.groupBy(date_add("event_day", "age").alias("day"))
    return by_day.agg(
        expr("sum(events) FILTER (WHERE age = 0) AS events"), *estimates
    ).filter("events IS NOT NULL")
