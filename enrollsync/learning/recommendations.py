"""Recommend additional courses to each learner.

Learners are grouped into communities by label propagation over all enrollments (Raghavan, Albert and Kumara,
Physical Review E 2007) and are recommended the most popular courses in their community. No step generates course
or learner pairs, so the cost scales with the number of enrollments, even with very active learners or popular courses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from enrollsync.model import COURSE_ID, ENROLLMENT_KEY, USER_ID
from enrollsync.operators.enrollments import learner_enrollments
from enrollsync.operators.keyed import (
    lookup_join,
    top_n_per_key,
    union_all,
    with_global_row_number,
    with_rank,
)
from enrollsync.session import run_concurrently, materialize
from enrollsync.sources.landing import Landing

# Pseudocount of average learners added to every count, so that small samples do not give overconfident scores.
SHRINKAGE = 5


def detect_communities(
    enrollments: DataFrame, course_sizes: DataFrame, num_iterations: int
) -> DataFrame:
    """Assign each user a ``community`` by label propagation, given the ``learners`` per course in ``course_sizes``.

    A user's initial label is one of their courses, chosen by hash-based weighted sampling that favors small courses.
    In each iteration, a course votes for the most common community among its learners, weighted by their agreement,
    and a user joins the community with the most votes from their courses. A course that everyone takes therefore
    has almost no influence.
    """
    sampling_key = f"-ln((shiftrightunsigned(xxhash64({COURSE_ID}), 11) + 1) / pow(2, 53)) * learners"
    labels = (
        lookup_join(enrollments, course_sizes, [COURSE_ID])
        .groupBy(USER_ID)
        .agg(expr(f"min_by({COURSE_ID}, {sampling_key}) AS community"))
    )
    top_community = expr(
        "max_by(community, struct(votes, xxhash64(community))) AS community"
    )
    for _ in range(num_iterations):
        course_labels = (
            _count_community_votes(enrollments, labels)
            .groupBy(COURSE_ID)
            .agg(
                top_community,
                expr(
                    f"1000000 * max(votes) DIV (sum(votes) + {SHRINKAGE}) AS agreement"
                ),
            )
        )
        user_votes = (
            lookup_join(enrollments, course_labels, [COURSE_ID])
            .groupBy(USER_ID, "community")
            .agg(F.sum("agreement").alias("votes"))
        )
        labels = materialize(
            user_votes.groupBy(USER_ID).agg(top_community), "communities"
        )
    return labels


def _count_community_votes(enrollments: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        lookup_join(enrollments, labels, [USER_ID])
        .groupBy(COURSE_ID, "community")
        .agg(count("*").alias("votes"))
    )


def recommend(enrollments: DataFrame, top: int, num_iterations: int = 5) -> DataFrame:
    """Return each user's exact ``top`` courses by ``score``, among those in ``enrollments`` they do not take yet.

    The score is the course's enrollment rate in the user's community, smoothed towards its rate among all users.
    """
    course_sizes = enrollments.groupBy(COURSE_ID).agg(count("*").alias("learners"))
    user_counts = enrollments.groupBy(USER_ID).count()
    popularity, labels, num_users = run_concurrently(
        enrollments.sparkSession,
        lambda: with_global_row_number(
            course_sizes, [desc("learners"), COURSE_ID], "place"
        ),
        lambda: detect_communities(enrollments, course_sizes, num_iterations),
        user_counts.count,
    )
    priors = popularity.selectExpr(
        COURSE_ID, "place", f"{SHRINKAGE} * learners / {max(num_users, 1)} AS takers"
    )
    smoothed_counts = lookup_join(
        _count_community_votes(enrollments, labels), priors.drop("place"), [COURSE_ID]
    )
    smoothed_counts = smoothed_counts.withColumn(
        "takers", expr("takers + votes")
    ).withColumn("behind", -col("takers"))
    community_ranking = with_rank(
        materialize(smoothed_counts, "community-courses"),
        ["community"],
        ["behind", COURSE_ID],
    )

    # Read enough of both rankings that ``top`` candidates remain even if the user already takes the highest-ranked ones.
    members = lookup_join(
        labels,
        labels.groupBy("community").agg(count("*").alias("members")),
        ["community"],
    )
    positions = members.join(user_counts, USER_ID).withColumn(
        "place", expr(f"explode(sequence(0L, count + {top - 1:d}))")
    )
    candidates = [
        lookup_join(
            positions,
            community_ranking.withColumn("place", col("rank") - 1),
            ["community", "place"],
        ),
        lookup_join(positions, priors, ["place"]),
    ]
    scored = (
        union_all(candidates)
        .groupBy(ENROLLMENT_KEY)
        .agg(expr(f"max(takers / (members + {SHRINKAGE})) AS score"))
    )
    return top_n_per_key(
        scored.join(enrollments, ENROLLMENT_KEY, "left_anti"),
        [USER_ID],
        [desc("score"), COURSE_ID],
        top,
    )


def with_holdout_flag(enrollments: DataFrame) -> DataFrame:
    """Flag one holdout course as ``hidden`` for each user with at least three courses, chosen by user ID."""
    holdout_expr = (
        f"group_size >= 3 AND rank - 1 = pmod({USER_ID}, group_size) AS hidden"
    )
    return with_rank(enrollments, [USER_ID], [COURSE_ID]).selectExpr(
        *ENROLLMENT_KEY, holdout_expr
    )


def recommend_courses(spark: SparkSession, input_dir: str, top: int = 10) -> DataFrame:
    """Recommend additional courses to offer each learner through the CRM, based on enrollments.

    One course is held out for each learner with at least three, and ``hit`` marks the recommendations that match it.
    """
    enrollments = learner_enrollments(Landing(spark, input_dir)["user_details"]).select(
        ENROLLMENT_KEY
    )
    flagged = materialize(
        with_holdout_flag(materialize(enrollments, "learner-courses")), "held-out"
    )
    recommendations = recommend(flagged.filter("NOT hidden").drop("hidden"), top)
    return recommendations.join(
        flagged.filter("hidden"), ENROLLMENT_KEY, "left"
    ).selectExpr(USER_ID, "rank", COURSE_ID, "score", "hidden IS NOT NULL AS hit")
