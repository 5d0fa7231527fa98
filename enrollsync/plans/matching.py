"""Jobs that join the staging tables and id histories, and return typed rows instead of payloads.

History rows with a null CRM id are not filtered out: such a record appears in both the create and update results,
and its links have a null id on one side. The outbox jobs send only its create.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrollsync.model import CONTACTS, COURSES, DEFAULT_RUN, INSTANCES, Run
from enrollsync.operators.links import join_link_histories
from enrollsync.operators.messages import to_create, to_update
from enrollsync.plans.extract import Extract
from enrollsync.sinks.state import SyncState
from enrollsync.sources.landing import Landing


def contacts_to_create(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the staged contacts that have no CRM id."""
    extract = Extract.open(spark, input_dir, state_dir)
    return to_create(extract.records(CONTACTS), extract.state.histories, CONTACTS)


def contacts_to_update(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the staged contacts that exist in the id history, with their CRM id."""
    extract = Extract.open(spark, input_dir, state_dir)
    return to_update(extract.records(CONTACTS), extract.state.histories, CONTACTS)


def courses_to_create(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """List the staged courses that have no CRM id."""
    extract = Extract.open(spark, input_dir, state_dir, run)
    return to_create(extract.records(COURSES), extract.state.histories, COURSES)


def courses_to_update(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """List the staged courses that exist in the id history, with their CRM id."""
    extract = Extract.open(spark, input_dir, state_dir, run)
    return to_update(extract.records(COURSES), extract.state.histories, COURSES)


def instances_to_create(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """List the staged instances that have no CRM id."""
    extract = Extract.open(spark, input_dir, state_dir, run)
    return to_create(extract.records(INSTANCES), extract.state.histories, INSTANCES)


def instances_to_update(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """List the staged instances that exist in the id history, with their CRM id."""
    extract = Extract.open(spark, input_dir, state_dir, run)
    return to_update(extract.records(INSTANCES), extract.state.histories, INSTANCES)


def contact_instance_edges(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Pair the CRM id of every instance in the history with that of its contact."""
    pairs = join_link_histories(
        SyncState(Landing(spark, input_dir), state_dir).histories, CONTACTS
    )
    return pairs.select(CONTACTS.id_column, INSTANCES.id_column)


def course_instance_edges(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Pair the CRM id of every instance in the history with that of its course."""
    pairs = join_link_histories(
        SyncState(Landing(spark, input_dir), state_dir).histories, COURSES
    )
    return pairs.select(COURSES.id_column, INSTANCES.id_column)
