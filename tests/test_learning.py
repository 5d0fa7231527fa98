"""Tests for the machine learning jobs. Models are evaluated on held-out rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from enrollsync import learning
from enrollsync.learning.completion import first_week_features
from enrollsync.learning.recommendations import recommend
from enrollsync.learning.templates import suggest_templates
from enrollsync.operators import keyed
from enrollsync.plans import current_enrollments
from enrollsync.sources.landing import Landing
from tests.support import (
    HOUR,
    POLL_TIMES,
    to_multiset,
    make_course,
    make_course_detail,
    enrollment,
    make_event,
    frame,
    options,
    records,
    rows,
    make_user_detail,
)


@pytest.fixture(scope="module")
def larger(data_dir):
    return str(data_dir / "sf0.01")


def test_completion_model_meets_auc_and_calibration_thresholds(spark, larger):
    predictions = learning.predict_completion(spark, larger).toPandas()
    num_positive = predictions.completed.sum()
    num_negative = (~predictions.completed).sum()
    rank_sum = predictions.probability.rank()[predictions.completed].sum()
    auc = (
        (rank_sum - num_positive * (num_positive + 1) / 2) / num_positive / num_negative
    )
    assert auc > 0.78
    assert predictions.probability.between(0, 1).all()
    assert predictions.probability.mean() == pytest.approx(
        predictions.completed.mean(), abs=0.02
    )


def test_prediction_does_not_leak_label_or_events_after_first_week(spark, landing):
    outcomes = {
        user_id: "Completed" if user_id % 2 else "incomplete" for user_id in range(40)
    }
    landing.add(
        user_details=[
            make_user_detail(id, id, [enrollment(1, status=status)])
            for id, status in outcomes.items()
        ],
        course_details=[make_course_detail(1, assignments=[7, 8])],
        unit_timeline=[
            *(make_event(7, user_id, POLL_TIMES[0]) for user_id in range(30)),
            *(
                make_event(8, user_id, POLL_TIMES[0] + 169 * HOUR)
                for user_id in range(1, 30, 2)
            ),
        ],
    )
    probabilities_by_group = defaultdict(set)
    for row in records(learning.predict_completion(spark, landing.path)):
        probabilities_by_group[row["fold"], row["lms_user_id"] < 30].add(
            row["probability"]
        )
    assert len(probabilities_by_group) == 10 and all(
        len(values) == 1 for values in probabilities_by_group.values()
    )


@pytest.mark.parametrize("learners", [4, 40])
def test_feature_partition_count_scales_with_event_count(
    spark, landing, monkeypatch, capsys, learners
):
    monkeypatch.setattr(keyed, "BLOCK_ROWS", 10)
    visits = [(7, 0), (7, 0), (7, 30), (8, 31), (9, 169)]
    landing.add(
        course_details=[make_course_detail(1, assignments=[7, 8, 9])],
        unit_timeline=[
            make_event(unit, id, POLL_TIMES[0] + hours * HOUR)
            for id in range(learners)
            for unit, hours in visits
        ],
    )
    tables = Landing(spark, landing.path)
    enrollments_df = frame(
        spark, "lms_user_id lms_course_id", [(id, 1) for id in range(learners)]
    )
    features_df = first_week_features(
        enrollments_df, tables["course_details"], tables["unit_timeline"]
    )
    features_df.explain()
    assert re.findall(
        r"unit_id#\w+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    ) == [str(learners // 2)]
    expected = [*np.log1p([3, 2, 2, 3, 0, 0, 0, 0, 0, 3]), 2 / 3, 0, 0]
    assert [row["features"] for row in records(features_df)] == [
        pytest.approx(expected)
    ] * learners


def test_single_learner_gets_default_probability(spark, landing):
    landing.add(user_details=[make_user_detail(0, -3, [enrollment(1, status=None)])])
    assert rows(learning.predict_completion(spark, landing.path)) == to_multiset(
        (-3, 1, 2, False, 0.5)
    )


def test_template_suggestions_meet_accuracy_threshold(spark, larger):
    suggestions = records(learning.suggest_course_templates(spark, larger))
    folds_by_code = defaultdict(set)
    for row in suggestions:
        folds_by_code[row["known_code"]].add(row["fold"])
    learnable = [
        row
        for row in suggestions
        if row["known_code"] and folds_by_code[row["known_code"]] - {row["fold"]}
    ]
    assert (
        np.mean([row["suggested_code"] == row["known_code"] for row in learnable])
        > 0.85
    )
    assert all(
        folds_by_code[row["suggested_code"]] - {row["fold"]}
        and 0 <= row["confidence"] <= 1
        for row in suggestions
    )


def test_suggestions_come_only_from_other_folds(spark, landing):
    landing.add(
        template_property=[options("courses", ("A", "a"))],
        course_list=[
            make_course(0, 5, "A-C1", "Alpha"),
            make_course(1, 10, "A-C2", "Alpha"),
            make_course(2, 1, None, None),
        ],
    )
    assert rows(learning.suggest_course_templates(spark, landing.path)) == to_multiset(
        (5, 0, "A", None, None), (10, 0, "A", None, None), (1, 1, None, "A", 0.0)
    )


def test_token_shared_by_many_templates_contributes_to_score(spark):
    examples = (
        [(f"T{number}", "shared") for number in range(20)]
        + [("T7", "shared")]
        + [("COMMON", "other")] * 5
    )
    courses = [
        (5 * id, 0, code, name, "") for id, (code, name) in enumerate(examples)
    ] + [(1, 1, None, "shared", "")]
    courses_df = frame(spark, "lms_course_id fold known_code name description", courses)
    single_block, multi_block = (
        rows(suggest_templates(courses_df, size).where("fold = 1"))
        for size in (1000, 4)
    )
    assert single_block == multi_block and [row[3] for row in single_block] == ["T7"]


def test_all_co_enrolled_courses_can_be_recommended(spark):
    enrollments = [(user, course) for user in range(4) for course in range(60)] + [
        (9, course) for course in range(55)
    ]
    enrollments += [
        (user, 100 + course) for user in range(10, 40) for course in range(12)
    ]
    recommendations_df = recommend(
        frame(spark, "lms_user_id lms_course_id", enrollments), top=6
    ).where("lms_user_id = 9")
    assert rows(recommendations_df, "rank", "lms_course_id") == to_multiset(
        *enumerate([55, 56, 57, 58, 59, 100], 1)
    )


def test_recommendations_outperform_popularity_baseline(spark, larger):
    courses_by_user, holdout = defaultdict(list), {}
    enrollments_df = current_enrollments(spark, larger).where("role = 'learner'")
    for user_id, course_id in sorted(
        rows(enrollments_df, "lms_user_id", "lms_course_id")
    ):
        courses_by_user[user_id].append(course_id)
    for user_id, courses in courses_by_user.items():
        if len(courses) >= 3:
            holdout[user_id] = courses.pop(user_id % len(courses))
    enrollment_counts = Counter(
        course_id for courses in courses_by_user.values() for course_id in courses
    )
    popular = sorted(
        enrollment_counts,
        key=lambda course_id: (-enrollment_counts[course_id], course_id),
    )
    baseline_hits = sum(
        holdout[id]
        in [course for course in popular if course not in courses_by_user[id]][:10]
        for id in holdout
    )

    recs_by_user = defaultdict(list)
    for row in sorted(
        records(learning.recommend_courses(spark, larger)), key=lambda row: row["rank"]
    ):
        recs_by_user[row["lms_user_id"]].append(row)
        assert (
            row["lms_course_id"] in enrollment_counts
            and row["lms_course_id"] not in courses_by_user[row["lms_user_id"]]
        )
        assert row["hit"] == (row["lms_course_id"] == holdout.get(row["lms_user_id"]))
    assert recs_by_user.keys() == courses_by_user.keys()
    for user_recs in recs_by_user.values():
        assert [row["rank"] for row in user_recs] == list(range(1, 11))
        assert [row["score"] for row in user_recs] == sorted(
            (row["score"] for row in user_recs), reverse=True
        )
    assert (
        sum(row["hit"] for user_recs in recs_by_user.values() for row in user_recs)
        > 2 * baseline_hits
    )


def test_small_catalog_recommends_all_eligible_courses(spark, landing):
    courses_by_user = {1: [10, 11], 2: [12], 3: [10, 11, 12, 13]}
    landing.add(
        user_details=[
            make_user_detail(id, id, [enrollment(course) for course in ids])
            for id, ids in courses_by_user.items()
        ]
    )
    actual_df = learning.recommend_courses(spark, landing.path)
    assert rows(actual_df, "lms_user_id", "lms_course_id") == to_multiset(
        (1, 12), (2, 10), (2, 11)
    )


def test_segments_have_low_within_cluster_variance(spark, larger):
    learners = learning.learner_segments(spark, larger).toPandas()
    features = learners[["log_enrollments", "completed_share", "log_hours"]]
    points = (features / features.std()).to_numpy()
    centroids = np.array(
        [points[learners.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == learners.segment).mean() > 0.97
    assert (
        distances[np.arange(len(points)), learners.segment].sum()
        < 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_identical_learners_share_one_segment(spark, landing):
    landing.add(
        user_details=[
            make_user_detail(id, id, [enrollment(1, total_time_seconds="-5")])
            for id in range(3)
        ]
    )
    assert rows(
        learning.learner_segments(spark, landing.path), "log_hours", "segment"
    ) == {(0.0, 0): 3}
