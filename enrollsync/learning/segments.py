"""Segment learners by behavior for CRM campaign lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, stddev_pop

from enrollsync.model import USER_ID
from enrollsync.reports.completion import learner_transcripts
from enrollsync.session import materialize

# A standard deviation below this threshold is floating-point noise in a constant feature.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def with_segment(
    df: DataFrame, feature_cols: Sequence[str], num_segments: int
) -> DataFrame:
    """Add a ``segment`` column by running k-means on the features, each scaled by its standard deviation.

    Segments are numbered in the sort order of their cluster centers, so that IDs are stable across runs.
    """
    stddevs = df.agg(*(stddev_pop(name) for name in feature_cols)).first()
    scaled_cols = [
        col(name) / stddev
        for name, stddev in zip(feature_cols, stddevs)
        if stddev and stddev > _ZERO_VARIANCE_TOLERANCE
    ]
    if num_segments == 1 or not scaled_cols:
        return df.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array(*scaled_cols))
    weighted = df.groupBy(*feature_cols).count().withColumn("features", feature_vector)
    model = KMeans(k=num_segments, weightCol="count", maxIter=50, tol=5e-3, seed=1).fit(
        weighted
    )
    centers = [tuple(center) for center in model.clusterCenters()]
    segment_ids = lit([sorted(centers).index(center) for center in centers])
    predictions = model.transform(df.withColumn("features", feature_vector))
    return predictions.select(
        *df.columns, segment_ids[col("prediction")].alias("segment")
    )


def learner_segments(
    spark: SparkSession, input_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster learners by enrollment count, completion rate and study time."""
    features_df = learner_transcripts(spark, input_dir).selectExpr(
        USER_ID,
        "log1p(enrollments) AS log_enrollments",
        "completed / enrollments AS completed_share",
        "log1p(greatest(total_seconds, 0) / 3600) AS log_hours",
    )
    return with_segment(
        materialize(features_df, "learner-features"), features_df.columns[1:], segments
    )
