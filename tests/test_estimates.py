"""Check that the approximate jobs stay within their documented error bounds."""

from collections import defaultdict
from datetime import timedelta

import pytest

from enrollsync.audits import approx_source_profile
from enrollsync.reports import approx_active_learners, approx_study_time_quantiles
from tests.support import POLL_TIMES, make_event, records


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_active_learners(spark, sample, landing):
    extra_events = [
        make_event(1, user_id, POLL_TIMES[user_id % 2]) for user_id in range(60_000)
    ]
    landing.add(unit_timeline=records(sample.read("unit_timeline")) + extra_events)
    users_by_day = defaultdict(list)
    for row in records(landing.read("unit_timeline")):
        if row["user_id"] is not None and row["event_time"] is not None:
            users_by_day[row["event_time"].date()].append(row["user_id"])

    actual = records(approx_active_learners(spark, landing.path))
    assert {row["day"]: row["events"] for row in actual} == {
        day: len(active_users) for day, active_users in users_by_day.items()
    }
    for row in actual:
        for window_days in (1, 7, 28):
            active_users = set().union(
                *(
                    users_by_day.get(row["day"] - timedelta(days=offset), ())
                    for offset in range(window_days)
                )
            )
            assert row[f"users_{window_days}d"] == approx_estimate(len(active_users))


def test_source_profile(spark, sample):
    values_by_column = defaultdict(list)
    for cell in records(sample.defined("list_cells")):
        values_by_column[cell["source"], cell["polled_at"], cell["column_name"]].append(
            cell["value"]
        )
    expected = {}
    for column_key, values in values_by_column.items():
        distinct_values = set(values) - {None}
        max_length = max(map(len, distinct_values), default=None)
        expected[column_key] = (
            len(values),
            values.count(None),
            values.count(""),
            max_length,
            approx_estimate(len(distinct_values)),
        )
    actual = [
        tuple(row.values())
        for row in records(approx_source_profile(spark, sample.path))
    ]
    assert {row[:3]: row[3:] for row in actual} == expected


def test_study_time_quantiles(spark, sample):
    template_by_course = {
        row["lms_course_id"]: row["template_code"]
        for row in records(sample.defined("latest_course_codes"))
    }
    times_by_template = defaultdict(list)
    for row in records(sample.defined("current_enrollments")):
        is_completed = (row["role"], row["completion_status"]) == (
            "learner",
            "Completed",
        )
        if (
            is_completed
            and row["total_time_seconds"] is not None
            and row["lms_course_id"] in template_by_course
        ):
            times_by_template[template_by_course[row["lms_course_id"]]].append(
                row["total_time_seconds"]
            )

    actual = records(approx_study_time_quantiles(spark, sample.path))
    completions = {row["template_code"]: row["completions"] for row in actual}
    assert completions == {
        code: len(times) for code, times in times_by_template.items()
    }
    for row in actual:
        values = times_by_template[row["template_code"]]
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_seconds"]
            assert estimate in values
            assert 100 * sum(value <= estimate for value in values) >= (
                percentile - 1
            ) * len(values)
            assert 100 * sum(value < estimate for value in values) <= (
                percentile + 1
            ) * len(values)
