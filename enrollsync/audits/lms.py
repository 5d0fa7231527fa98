"""Data quality audits of the LMS source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
)

from enrollsync.functions.numbers import SKETCH_BITS
from enrollsync.model import COURSE_ID, ENROLLMENT_KEY, USER_ID
from enrollsync.operators.keyed import lookup_join, union_all
from enrollsync.operators.polls import get_latest_rows
from enrollsync.operators.rosters import explode_rosters
from enrollsync.sources.landing import Landing
from enrollsync.sources.schemas import LIST_FIELDS


def approx_source_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the string columns of each list per poll, to detect a broken or drifting source before it is synced.

    ``distinct_values`` is a HyperLogLog estimate with a standard error below 1%. The other metrics are exact.
    """
    landing = Landing(spark, input_dir)
    unpivoted = union_all(
        landing[source]
        .unpivot("polled_at", list(fields), "column_name", "value")
        .withColumn("source", lit(source))
        for source, fields in LIST_FIELDS.items()
    )
    # Hash the values first: the sketch ignores empty strings, which should count as a distinct value here.
    sketch = hll_sketch_agg(
        expr("if(value IS NULL, NULL, xxhash64(value))"), SKETCH_BITS
    )
    return unpivoted.groupBy("source", "polled_at", "column_name").agg(
        count("*").alias("row_count"),
        expr("count_if(value IS NULL) AS null_count"),
        expr("count_if(value = '') AS empty_count"),
        F.max(length("value")).alias("max_length"),
        hll_sketch_estimate(sketch).alias("distinct_values"),
    )


def roster_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find mismatches between a course's latest roster and a user's latest enrollment list.

    A pair is only compared if both the course's and the user's details have been fetched.
    """
    landing = Landing(spark, input_dir)
    course_details = landing["course_details"]
    users = get_latest_rows(landing["user_details"])
    latest_polls = course_details.groupBy("id").agg(
        F.max("polled_at").alias("polled_at")
    )
    roster_entries = explode_rosters(
        lookup_join(course_details, latest_polls, ["id", "polled_at"], "left_semi")
    )
    enrollments = users.selectExpr(
        f"id AS {USER_ID}", f"explode(courses.id) AS {COURSE_ID}", "false AS on_roster"
    )
    mismatches = (
        enrollments.unionByName(
            roster_entries.selectExpr(*ENROLLMENT_KEY, "true AS on_roster")
        )
        .groupBy(COURSE_ID, USER_ID)
        .agg(expr("any(on_roster) AS seated"), expr("any(NOT on_roster) AS enrolled"))
        .filter("seated != enrolled")
        .withColumn("found_in", expr("if(seated, 'roster', 'enrollments')"))
    )
    with_roster = lookup_join(
        mismatches, latest_polls.toDF(COURSE_ID, "roster_polled_at"), [COURSE_ID]
    )
    with_user = lookup_join(
        with_roster,
        users.select("id", "polled_at").toDF(USER_ID, "user_polled_at"),
        [USER_ID],
    )
    return with_user.select(
        COURSE_ID, USER_ID, "found_in", "roster_polled_at", "user_polled_at"
    )
