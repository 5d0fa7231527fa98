"""Incremental extraction of LMS data for a single run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from enrollsync.model import (
    CONTACTS,
    COURSE_ID,
    COURSES,
    DEFAULT_RUN,
    ENTITIES,
    INSTANCES,
    USER_ID,
    Entity,
    Run,
)
from enrollsync.operators import contacts, courses, enrollments, rosters, templates
from enrollsync.operators.keyed import union_all
from enrollsync.operators.quarantine import filter_valid
from enrollsync.session import built_once, run_concurrently, materialize
from enrollsync.sinks.state import SyncState
from enrollsync.sources.index import (
    ANSWER_BITMAPS,
    LandingIndex,
    prefilter_details_by_ids,
    filter_details_by_ids,
)
from enrollsync.sources.landing import Landing


class Extract:
    """The DataFrames for one run, derived from the ``lms`` tables and the watermark and catalog in ``state``.

    Each DataFrame is built lazily, so a job computes only what it needs. If the previous run has not finished yet,
    pass its start time as the watermark (``mark``); :meth:`prepare` can then precompute everything that does not
    depend on the catalog.
    """

    def __init__(
        self,
        lms: Mapping[str, DataFrame],
        state: SyncState,
        run: Run,
        mark: int | None = None,
    ) -> None:
        self.lms = lms
        self.state = state
        self.run = run
        self._given_mark = mark

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        input_dir: str,
        state_dir: str | None = None,
        run: Run = DEFAULT_RUN,
    ) -> Extract:
        """Create an extract over all landed data in ``input_dir``."""
        landing = Landing(spark, input_dir)
        return cls(landing, SyncState(landing, state_dir), run)

    def indexed(self) -> Extract:
        """Return an equivalent extract that reads through the state directory's index, if there is one.

        Only the writer of that directory may call this.
        """
        return Extract(
            LandingIndex(self.state.landing, self.state.output).tables(),
            self.state,
            self.run,
        )

    @property
    def mark(self) -> int:
        return self.state.mark if self._given_mark is None else self._given_mark

    @built_once
    def changed_users(self) -> DataFrame:
        return contacts.changed_users(self.lms["user_list"], self.mark)

    @built_once
    def due_courses(self) -> DataFrame:
        """Courses due for sync, materialized because most other DataFrames depend on them and date parsing is expensive."""
        due_df = materialize(
            courses.due_courses(self.lms["course_list"], self.mark, self.run.zone),
            "due-courses",
        )
        return (
            materialize(courses.recover_dates(due_df, self.run.zone), "due-courses")
            if self.run.recover_dates
            else due_df
        )

    @built_once
    def current_courses(self) -> DataFrame:
        """The staged courses, before template resolution."""
        return courses.current_courses(self.due_courses)

    @built_once
    def new_templates(self) -> DataFrame:
        return templates.discover_new_templates(self.due_courses, self.state.catalog)

    @built_once
    def course_details(self) -> DataFrame:
        """The detail rows of the staged courses."""
        return filter_details_by_ids(self.lms["course_details"], self._staged_ids)

    @built_once
    def assignments(self) -> DataFrame:
        return rosters.assignments(self.course_details)

    @built_once
    def affected_users(self) -> DataFrame:
        """The users whose enrollments must be refreshed, with the reason for each."""
        return rosters.get_affected_users(
            self._changed_ids, rosters.explode_rosters(self.course_details)
        )

    @built_once
    def user_details(self) -> DataFrame:
        """The detail rows of the affected users."""
        return filter_details_by_ids(
            self.lms["user_details"], self._affected_ids.toDF("id")
        )

    @built_once
    def enrollments(self) -> DataFrame:
        """The staged instances, before instance names and assignment status are added."""
        return self._enrollments_among(self._elements)

    def records(self, entity: Entity, with_refusals: bool = False) -> DataFrame:
        """Return the entity's staging rows. Set ``with_refusals`` to share intermediate results with :meth:`refusals`."""
        if entity == CONTACTS:
            return contacts.build_contacts(self.changed_users)
        if entity == COURSES:
            resolved_courses = templates.resolve_templates(
                self.current_courses, self.state.catalog, self.new_templates
            )
            return courses.build_courses(resolved_courses, self.run.start_ms)
        return (
            self._staged_instances
            if with_refusals
            else self._instances(lambda: self.enrollments)
        )

    def prepare(self) -> None:
        """Precompute the expensive initial staging steps."""
        self.records(INSTANCES, with_refusals=True)

    def all_records(self) -> dict[Entity, DataFrame]:
        """Return the rows of all three staging tables, computing their dependencies concurrently."""
        staging_dfs = run_concurrently(
            self.state.output.spark,
            *(partial(self.records, entity) for entity in ENTITIES),
        )
        return dict(zip(ENTITIES, staging_dfs))

    def candidates(self, entity: Entity) -> DataFrame:
        """Return the source records for the entity's staging table, with ``reason`` set on invalid records."""
        if entity == CONTACTS:
            return self.changed_users
        return self.due_courses if entity == COURSES else self._staged_elements

    def refusals(self, entity: Entity) -> DataFrame:
        """Return the source records rejected from the entity's staging table because they cannot be converted."""
        if entity == CONTACTS:
            return contacts.rejected_users(self.changed_users)
        if entity == COURSES:
            return courses.rejected_courses(self.due_courses)
        return enrollments.get_rejected_enrollments(self._staged_elements)

    @built_once
    def _staged_ids(self) -> DataFrame:
        return filter_valid(self.due_courses).select("id").distinct()

    @built_once
    def _changed_ids(self) -> DataFrame:
        return filter_valid(self.changed_users).select(col("id").alias(USER_ID))

    @built_once
    def _affected_ids(self) -> DataFrame:
        user_ids = union_all(
            [
                self._changed_ids,
                rosters.explode_rosters(self.course_details).select(USER_ID),
            ]
        )
        return materialize(user_ids.distinct(), "affected-users")

    @built_once
    def _elements(self) -> DataFrame:
        """Flattened enrollments, prefiltered to affected users in staged courses. May include false positives."""
        details = prefilter_details_by_ids(
            self.lms["user_details"], self._affected_ids.toDF("id")
        )
        return enrollments.prefilter_elements(
            enrollments.flatten(details), self._staged_ids.toDF(COURSE_ID)
        )

    @built_once
    def _kept_elements(self) -> DataFrame:
        return materialize(self._elements, "enrollments")

    @built_once
    def _staged_elements(self) -> DataFrame:
        return enrollments.filter_elements_in_courses(
            self._kept_elements, self._affected_ids, self._staged_ids.toDF(COURSE_ID)
        )

    @built_once
    def _staged_instances(self) -> DataFrame:
        return self._instances(lambda: self._enrollments_among(self._kept_elements))

    def _enrollments_among(self, elements: DataFrame) -> DataFrame:
        return enrollments.get_enrollments_in_courses(
            elements, self._affected_ids, self.current_courses
        )

    def _instances(self, get_enrollments: Callable[[], DataFrame]) -> DataFrame:
        enrollments_df, assignments = run_concurrently(
            self.state.output.spark,
            get_enrollments,
            lambda: materialize(self.assignments, "assignments"),
        )
        if ANSWER_BITMAPS in self.lms:
            submitters = rosters.get_submitters_from_bitmaps(
                enrollments_df, assignments, self.lms[ANSWER_BITMAPS]
            )
        else:
            submitters = rosters.get_submitters_for_members(
                enrollments_df, assignments, self.lms["unit_timeline"]
            )
        return enrollments.build_instances(enrollments_df, submitters)
