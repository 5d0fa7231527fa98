"""Predict course completion from a learner's first week of activity."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from enrollsync.functions.dates import DAY_MICROS
from enrollsync.learning.folds import NUM_FOLDS, assign_fold
from enrollsync.model import COURSE_ID, ENROLLMENT_KEY, USER_ID
from enrollsync.operators import rosters
from enrollsync.operators.enrollments import IS_COMPLETED, learner_enrollments
from enrollsync.operators.keyed import repartition_by_row_count, lookup_join, union_all
from enrollsync.session import run_concurrently, materialize
from enrollsync.sources.landing import Landing

FEATURE_WINDOW_DAYS = 7

# Timeline event types, without their "unitprogress_" prefix.
EVENT_KINDS = (
    "assignment_answered",
    "assignment_graded",
    "test_completed",
    "test_failed",
    "completed",
    "viewed",
)


def first_week_features(
    enrollments: DataFrame, course_details: DataFrame, unit_timeline: DataFrame
) -> DataFrame:
    """Add ``features`` describing each learner's unit activity within a week of their first event in the course.

    Later events and the enrollment outcome reported by the LMS are excluded to prevent target leakage.
    """
    units = materialize(rosters.get_course_units(course_details), "course-units")
    timestamped = rosters.filter_user_events(unit_timeline).filter(
        "event_time IS NOT NULL"
    )
    events = timestamped.selectExpr(
        "unit_id", USER_ID, "lower(event_type) AS kind", "unix_micros(event_time) AS at"
    )
    course_events = rosters.join_activity_to_courses(events, units, enrollments)
    start_times = course_events.groupBy(ENROLLMENT_KEY).agg(
        F.min("at").alias("start"), count("*").alias("rows")
    )
    start_times = materialize(start_times, "first-events")
    window_events = lookup_join(
        course_events, start_times.drop("rows"), ENROLLMENT_KEY
    ).filter(f"at - start <= {FEATURE_WINDOW_DAYS * DAY_MICROS}")
    # Partitioning by visit key colocates duplicate events. Each task holds all distinct events of its partition.
    visit_key = [*ENROLLMENT_KEY, "unit_id"]
    deduplicated = repartition_by_row_count(
        window_events, visit_key, start_times.agg(F.sum("rows")).first()[0] or 0
    ).distinct()
    visits = deduplicated.groupBy(visit_key).agg(
        F.expr("count(*) AS events"),
        F.expr(f"bit_or(shiftleft(1, int((at - start) DIV {DAY_MICROS}))) AS days"),
        *(
            F.expr(f"count_if(kind = 'unitprogress_{kind}') AS {kind}_events")
            for kind in EVENT_KINDS
        ),
    )
    agg_exprs = {
        "events": "sum(events)",
        "units_visited": "count(*)",
        "active_days": "bit_count(bit_or(days))",
        **{f"{kind}_events": f"sum({kind}_events)" for kind in EVENT_KINDS},
    }
    activity = visits.groupBy(ENROLLMENT_KEY).agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    unit_counts = units.groupBy(COURSE_ID).agg(count("*").alias("course_units"))
    enriched = lookup_join(
        enrollments.join(activity, ENROLLMENT_KEY, "left"),
        unit_counts,
        [COURSE_ID],
        "left",
    )
    feature_exprs = [
        *(f"log1p(coalesce({name}, 0))" for name in (*agg_exprs, "course_units")),
        "coalesce(units_visited / course_units, 0)",
        "double(events IS NULL)",
        "double(course_units IS NULL)",
    ]
    return enriched.selectExpr(
        *enrollments.columns, f"array({', '.join(feature_exprs)}) AS features"
    )


def _score_fold(examples: DataFrame, distinct: DataFrame, fold: int) -> DataFrame:
    """Return the fold's examples with a ``probability`` from a logistic regression trained on the other folds."""
    holdout_df = examples.filter(col("fold") == fold)
    train_df = distinct.filter(col("fold") != fold)
    if train_df.isEmpty():
        return holdout_df.withColumn("probability", lit(0.5))
    vectorized = train_df.withColumns(
        {"features": array_to_vector("features"), "label": F.expr("double(completed)")}
    )
    model = LogisticRegression(
        weightCol="count", family="binomial", regParam=1e-3, maxIter=15
    ).fit(vectorized)
    scored = model.transform(
        holdout_df.withColumn("features", array_to_vector("features"))
    )
    return scored.withColumn("probability", vector_to_array("probability")[1])


def predict_completion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that a learner completes a course from their first week of activity.

    Users are split into five folds, and each fold is scored by a model trained on the other four.
    """
    landing = Landing(spark, input_dir)
    labeled = learner_enrollments(landing["user_details"]).select(
        *ENROLLMENT_KEY, assign_fold(USER_ID), F.expr(IS_COMPLETED).alias("completed")
    )
    features_df = first_week_features(
        labeled, landing["course_details"], landing["unit_timeline"]
    )
    examples = materialize(features_df, "examples")
    # The features are small counts, so most examples are duplicates and can be collapsed into weighted rows.
    weighted = materialize(
        examples.groupBy("fold", "completed", "features").count(), "distinct-examples"
    )
    scored_folds = run_concurrently(
        spark,
        *(partial(_score_fold, examples, weighted, fold) for fold in range(NUM_FOLDS)),
    )
    return union_all(df.select(*labeled.columns, "probability") for df in scored_folds)
