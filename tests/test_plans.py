"""Regression tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from enrollsync import audits, plans, reports
from enrollsync.model import COURSES, INSTANCES
from enrollsync.plans.extract import Extract
from enrollsync.sources.landing import Landing


@pytest.fixture
def verbose(spark):
    """Return a session that prints query plans without truncating metadata."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_table_scan(table, plan):
    return re.search(rf"/{table}\.parquet\]\n(.+?)\n\n", plan, re.DOTALL)[1]


def test_instances_plan_uses_only_equi_joins_and_one_arrow_udf(
    verbose, sample, plan_of
):
    plan = plan_of(Extract.open(verbose, sample.path).records(INSTANCES))
    tree = plan.split("\n\n")[0]
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython|SinglePartition", plan)
    assert tree.count("ArrowEvalPython") == 1
    assert "EqualTo(event_type,unitprogress_assignment_answered)" in extract_table_scan(
        "unit_timeline", plan
    )
    assert "event_time" not in extract_table_scan("unit_timeline", plan)
    assert "users" not in extract_table_scan(
        "course_details", plan_of(plans.assignment_units(verbose, sample.path))
    )


def test_reports_prune_unused_columns_and_udfs(verbose, sample, plan_of):
    transcripts_plan = plan_of(reports.learner_transcripts(verbose, sample.path))
    assert not re.search(
        "email|last_accessed", extract_table_scan("user_details", transcripts_plan)
    )
    assert "EvalPython" not in plan_of(
        reports.template_cohort_rollup(verbose, sample.path)
    )


@pytest.mark.parametrize(
    "job",
    [plans.normalize_timestamps, plans.localize_sessions, plans.parse_free_text_dates],
)
def test_date_parsing_avoids_python_udfs_and_shuffles(verbose, sample, plan_of, job):
    assert not re.search("Python|Exchange", plan_of(job(verbose, sample.path)))


@pytest.mark.parametrize("job", [plans.classify_responses, audits.crm_refusal_summary])
def test_aggregations_do_not_shuffle_response_bodies(verbose, sample, plan_of, job):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", plan_of(job(verbose, sample.path))
    )
    assert exchange_inputs and not any("body" in columns for columns in exchange_inputs)


def test_expensive_steps_are_not_recomputed(verbose, sample, plan_of):
    extract = Extract.open(verbose, sample.path)
    assert "MapInArrow" not in plan_of(extract.records(COURSES))
    for df in (
        extract.records(INSTANCES, with_refusals=True),
        extract.refusals(INSTANCES),
    ):
        assert "user_details.parquet" not in plan_of(df)
    assert "Exchange" not in plan_of(plans.batch_outbox(verbose, sample.path))


def test_medium_sized_file_is_split_into_multiple_partitions(spark, data_dir):
    responses_df = Landing(spark, str(data_dir / "sf0.1"))["poll_responses"]
    assert responses_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert (
        responses_df.count()
        == spark.read.parquet(
            str(data_dir / "sf0.1" / "poll_responses.parquet")
        ).count()
    )
