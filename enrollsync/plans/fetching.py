"""Jobs that plan the API requests for the LMS fetcher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat, count, expr, lit, max_by, min_by

from enrollsync.model import COURSE_ID, RUN_INTERVAL_MS, USER_ID
from enrollsync.operators.keyed import lookup_join, union_all
from enrollsync.operators.rosters import ANSWER_EVENT
from enrollsync.plans.extract import Extract
from enrollsync.session import materialize
from enrollsync.sources.landing import Landing
from enrollsync.sources.responses import classify
from enrollsync.sources.schemas import LIST_FIELDS

# Delay after each detail request, to stay within the LMS rate limit.
REQUEST_PAUSE_MS = 360


def _build_requests(
    endpoint: str, path_prefix: str, required_ids: DataFrame, poll_times: DataFrame
) -> DataFrame:
    """Build one request per distinct required id, with its latest timestamp in ``poll_times`` (id, poll time)."""
    latest_polls = (
        poll_times.toDF("id", "polled_at")
        .groupBy("id")
        .agg(F.max("polled_at").alias("last_polled_at"))
    )
    return (
        required_ids.toDF("id")
        .distinct()
        .join(latest_polls, "id", "left")
        .select(
            lit(endpoint).alias("endpoint"),
            concat(lit(path_prefix), "id").alias("path"),
            "last_polled_at",
        )
    )


def detail_requests(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the detail requests that the next run needs for staged courses, their assignments and affected users.

    ``last_polled_at`` is null if no data has landed for a request, in which case the run would be missing that
    roster, those answers or those enrollments. Timeline and user requests are derived from course details, so the
    fetcher should call this again after the course details have landed.
    """
    extract = Extract.open(spark, input_dir, state_dir)
    course_polls, user_polls = (
        extract.lms[name].select("id", "polled_at")
        for name in ("course_details", "user_details")
    )
    answer_polls = (
        extract.lms["unit_timeline"]
        .filter(col("event_type") == ANSWER_EVENT)
        .select("unit_id", "polled_at")
    )
    timeline_path = f"/api/v1/gettimeline/event_type:{ANSWER_EVENT},unit_id:"
    return union_all(
        [
            _build_requests(
                "course_detail",
                "/api/v1/courses/id:",
                extract.current_courses.select(COURSE_ID),
                course_polls,
            ),
            _build_requests(
                "timeline",
                timeline_path,
                extract.assignments.select("unit_id"),
                answer_polls,
            ),
            _build_requests(
                "user_detail",
                "/api/v1/users/id:",
                extract.affected_users.select(USER_ID),
                user_polls,
            ),
        ]
    )


def run_request_budget(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    pause_ms: int = REQUEST_PAUSE_MS,
    interval_ms: int = RUN_INTERVAL_MS,
) -> DataFrame:
    """Count the LMS requests for the next run and check whether their total rate-limit delay fits the run interval."""
    extract = Extract.open(spark, input_dir, state_dir)
    dfs_by_kind = {
        "course": extract.current_courses,
        "timeline": extract.assignments,
        "user": extract.affected_users,
    }
    requests = union_all(
        df.select(lit(kind).alias("kind")) for kind, df in dfs_by_kind.items()
    )
    return requests.selectExpr(
        *(f"count_if(kind = '{kind}') AS {kind}_requests" for kind in dfs_by_kind),
        f"count(*) + {len(LIST_FIELDS)} AS total_requests",
        f"count(*) * {pause_ms:d} AS pause_ms",
        f"count(*) * {pause_ms:d} <= {interval_ms:d} AS fits_interval",
    )


def refetch_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the LMS requests that still fail after retries. Records that no longer exist need no refetch."""
    classified = classify(Landing(spark, input_dir)["lms_responses"]).filter(
        "endpoint != 'other'"
    )
    attempts = materialize(classified.distinct(), "attempts")
    is_resolved = "(usable OR verdict = 'empty')"
    url_stats = attempts.groupBy("url").agg(
        expr(f"max(request_ord) FILTER (WHERE {is_resolved}) AS last_settled"),
        expr("any(usable) AS ever_usable"),
    )
    return (
        lookup_join(attempts.filter(f"NOT {is_resolved}"), url_stats, ["url"])
        .filter("last_settled IS NULL OR request_ord > last_settled")
        .groupBy("url", "endpoint")
        .agg(
            count("*").alias("failures"),
            min_by("requested_at", "request_ord").alias("failing_since"),
            max_by("status_code", "request_ord").alias("last_status"),
            bool_or("ever_usable").alias("ever_usable"),
        )
    )
