"""Jobs that overwrite the staging tables with records due for sync and quarantine those that fail conversion."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from enrollsync.model import (
    CONTACTS,
    COURSES,
    DEFAULT_RUN,
    ENROLLMENT_KEY,
    ENTITIES,
    INSTANCES,
    Entity,
    Run,
)
from enrollsync.operators import enrollments
from enrollsync.operators.keyed import union_all
from enrollsync.plans.extract import Extract
from enrollsync.session import run_concurrently
from enrollsync.sinks.tables import OutputFolder, Table, Tag
from enrollsync.sources.landing import Landing


class Staging:
    """Manage the staging and quarantine tables of a state folder, which hold only the latest run.

    A table already written with the same ``tag`` is reused, so an interrupted run can resume.
    """

    def __init__(self, extract: Extract, tag: Tag = None) -> None:
        self._extract = extract
        self._output = extract.state.output
        self._tag = tag

    def stage(self, entity: Entity) -> DataFrame:
        """Overwrite the entity's staging and quarantine tables, and return the staged rows."""
        table_name = entity.object_type
        return run_concurrently(
            self._output.spark,
            lambda: self._replace(
                self._table(table_name),
                partial(self._extract.records, entity, with_refusals=True),
            ),
            lambda: self._replace(
                self._output.quarantine(table_name),
                partial(self._extract.refusals, entity),
            ),
        )[0]

    def current(self, entity: Entity) -> DataFrame:
        """Read the entity's staging table, or compute its records from the extract if the table does not exist."""
        table = self._table(entity.object_type)
        return table.read() if table.exists() else self._extract.records(entity)

    def stage_all(self) -> dict[Entity, DataFrame]:
        return dict(
            zip(
                ENTITIES,
                run_concurrently(
                    self._output.spark,
                    *(partial(self.stage, entity) for entity in ENTITIES),
                ),
            )
        )

    def stage_new_templates(self) -> DataFrame:
        return self._replace(
            self._table("new_templates"), lambda: self._extract.new_templates
        )

    def record_counts(self, staged_dfs: dict[Entity, DataFrame]) -> DataFrame:
        """Overwrite the table of fetched and staged row counts."""
        dfs_by_measure = {
            "courses_fetched": self._extract.lms["course_list"],
            "users_fetched": self._extract.lms["user_list"],
            **{f"{entity.object_type}_staged": df for entity, df in staged_dfs.items()},
        }
        return self._replace(
            self._table("run_counts"), lambda: count_rows(dfs_by_measure)
        )

    def _replace(self, table: Table, build_df: Callable[[], DataFrame]) -> DataFrame:
        if self._tag is not None and table.tag() == self._tag:
            return table.read()
        return table.replace(build_df(), self._tag)

    def _table(self, name: str) -> Table:
        return self._output.table(f"staging/{name}")


def count_rows(dfs_by_measure: dict[str, DataFrame]) -> DataFrame:
    """Return ``measure`` and ``row_count`` for each DataFrame, including empty ones, using a single aggregation."""
    tagged_df = union_all(
        df.select(lit(index).alias("frame"))
        for index, df in enumerate(dfs_by_measure.values())
    )
    counts_df = tagged_df.selectExpr(
        *(
            f"count_if(frame = {index}) AS {name}"
            for index, name in enumerate(dfs_by_measure)
        )
    )
    return counts_df.unpivot([], list(dfs_by_measure), "measure", "row_count")


def stage_contacts(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stage the users who changed since the last run as contact records."""
    return Staging(Extract.open(spark, input_dir, state_dir)).stage(CONTACTS)


def stage_courses(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Stage the courses due for sync with their dates, live session and template."""
    return Staging(Extract.open(spark, input_dir, state_dir, run)).stage(COURSES)


def stage_instances(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Stage each enrollment of an affected user in a staged course, with course context and assignment status."""
    return Staging(Extract.open(spark, input_dir, state_dir, run).indexed()).stage(
        INSTANCES
    )


def refresh_staging(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Overwrite all three staging tables, and return the fetched and staged row counts."""
    staging = Staging(Extract.open(spark, input_dir, state_dir, run).indexed())
    return staging.record_counts(staging.stage_all())


def quarantine_records(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """List every source record that staging rejects, so that it can be fixed in the LMS.

    The ``refused_records`` table also stores each record's raw values.
    """
    extract = Extract.open(spark, input_dir, state_dir)
    rejected_df = union_all(extract.refusals(entity) for entity in ENTITIES)
    return (
        OutputFolder(spark, output_dir)
        .table("refused_records")
        .replace(rejected_df)
        .drop("raw")
    )


def current_enrollments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten all user details into typed enrollments, keeping the latest record per user and course."""
    flattened_df = enrollments.flatten(Landing(spark, input_dir)["user_details"])
    OutputFolder(spark, output_dir).quarantine("enrollments").replace(
        enrollments.get_rejected_enrollments(flattened_df)
    )
    return enrollments.get_latest_enrollments(flattened_df).select(
        *ENROLLMENT_KEY,
        "src_ord",
        "company_cohort_id",
        "course_name",
        "role",
        "completion_status",
        "completed_on",
        "completion_percent",
        "total_time_seconds",
    )
