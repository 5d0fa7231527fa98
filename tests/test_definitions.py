"""Check that every job with an SQL definition returns exactly the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from enrollsync import streaming
from enrollsync.definitions import has_definition
from enrollsync.jobs import JOBS
from tests.crowded_rows import generate_dense_tables
from tests.support import rows

# Streaming jobs are compared in their own tests, across multiple batches and restarts.
BATCH_JOBS = [
    name for name in JOBS if has_definition(name) and name not in streaming.__all__
]


@pytest.fixture(scope="module")
def results(spark, sample, request):
    """Yield a future for each selected job. Jobs run concurrently because they mostly wait on tiny stages."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, sample.path).toArrow(), JOBS[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql_definition(results, sample, name):
    actual = results[name].result()
    expected = sample.defined(name)
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert rows(actual) == rows(expected)


@pytest.mark.parametrize(
    "name",
    [
        "resolve_course_templates",
        "template_families",
        "merge_id_history",
        "crm_id_clashes",
        "poll_differences",
        "missed_user_changes",
        "redundant_course_updates",
        "course_unit_funnel",
    ],
)
def test_order_dependent_job_matches_sql_definition_with_key_collisions(
    spark, landing, name
):
    landing.add(**generate_dense_tables(seed=1))
    assert rows(JOBS[name](spark, landing.path)) == rows(landing.defined(name))
