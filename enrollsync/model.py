"""Definitions of the three synced entity types and the run configuration."""

from __future__ import annotations

import time
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, when

USER_ID = "lms_user_id"
COURSE_ID = "lms_course_id"
ENROLLMENT_KEY = [USER_ID, COURSE_ID]

# Composite key that identifies a record in tables shared by contacts, courses and instances.
RECORD_KEY_COLUMNS = ["object_type", "record_key"]

# Timeline events have no id, so these columns serve as their natural key.
EVENT_KEY = ["unit_id", "event_type", "user_id", "event_time"]

SESSION_ZONE = "US/Eastern"


@dataclass(frozen=True)
class CrmNames:
    """CRM-specific names for the three object types, plus the name used for contacts in associations."""

    contacts: str = "contacts"
    courses: str = "courses"
    instances: str = "instances"
    linked_contact: str = "contact"

    def of(self, object_type: str) -> str:
        return getattr(self, object_type)

    def link_end(self, object_type: str) -> str:
        return (
            self.linked_contact if object_type == "contacts" else self.of(object_type)
        )

    def object_type(self, name: str) -> str:
        """Map a CRM object name to its object type. Unknown names are returned unchanged."""
        return next(
            (
                obj_type
                for obj_type in OBJECT_TYPES
                if name in (self.of(obj_type), self.link_end(obj_type))
            ),
            name,
        )


@dataclass(frozen=True)
class Run:
    """A run's start time (epoch milliseconds plus a microsecond remainder) and settings.

    ``zone`` is the time zone of live session times. With ``recover_dates``, a course with free-form dates is staged
    if they can be parsed unambiguously.
    """

    start_ms: int
    zone: str = SESSION_ZONE
    recover_dates: bool = False
    crm: CrmNames = CrmNames()
    extra_us: int = 0

    @classmethod
    def now(cls, zone: str = SESSION_ZONE) -> Run:
        """Create a run that starts now, truncated to seconds to match the precision of LMS timestamps."""
        return cls(int(time.time()) * 1000, zone)

    @classmethod
    def named(cls, name: str) -> Run:
        """Create a run from the :attr:`name` used for its directories."""
        start_ms, _, extra_us = name.partition(".")
        return cls(int(start_ms), extra_us=int(extra_us or 0))

    def at(self, start_us: int) -> Run:
        """Return a copy of this run with the given start time, in epoch microseconds."""
        return replace(self, start_ms=start_us // 1000, extra_us=start_us % 1000)

    @property
    def start_us(self) -> int:
        return self.start_ms * 1000 + self.extra_us

    @property
    def name(self) -> str:
        """The start time, formatted for use in directory names."""
        return (
            f"{self.start_ms}.{self.extra_us:03d}"
            if self.extra_us
            else str(self.start_ms)
        )


# Jobs default to this fixed run (8 November 2024, 06:00 UTC) so that their results never depend
# on the system clock. The CLI starts its runs at the current time.
DEFAULT_RUN = Run(start_ms=1_731_045_600_000)

# Interval between scheduled runs.
RUN_INTERVAL_MS = 15 * 60 * 1000


@dataclass(frozen=True)
class Entity:
    """A CRM record type: its LMS key columns, id history table and properties in payload order."""

    object_type: str
    keys: tuple[str, ...]
    history_table: str
    id_column: str
    properties: tuple[str, ...]

    def record_columns(self) -> list[Column]:
        """Return the ``object_type`` and ``record_key`` expressions for rows with this entity's key columns."""
        return [
            lit(self.object_type).alias("object_type"),
            concat_ws(":", *self.keys).alias("record_key"),
        ]

    def history(self, histories: DataFrame) -> DataFrame:
        """Select this entity's mapping from LMS key to CRM id from the combined histories."""
        entity_history = histories.filter(col("object_type") == self.object_type)
        return entity_history.select(*self.keys, col("crm_id").alias(self.id_column))


CONTACTS = Entity(
    object_type="contacts",
    keys=(USER_ID,),
    history_table="contact_history",
    id_column="crm_contact_id",
    properties=(
        "lms_user_id",
        "firstname",
        "lastname",
        "login",
        "email",
        "crm_content_membership_status",
        "most_recent_linkedin_badge",
    ),
)

COURSES = Entity(
    object_type="courses",
    keys=(COURSE_ID,),
    history_table="course_history",
    id_column="crm_course_id",
    properties=(
        "lms_course_id",
        "course_name",
        "code",
        "start_date",
        "description",
        "end_date",
        "live_session_datetime",
        "session_time",
        "assignment_due_date",
        "cohort_id",
        "course_template_code",
        "course_template_name",
        "trigger_datetime",
    ),
)

# An instance is one user's enrollment in one course.
INSTANCES = Entity(
    object_type="instances",
    keys=(USER_ID, COURSE_ID),
    history_table="instance_history",
    id_column="crm_instance_id",
    properties=(
        "instance_name",
        "lms_user_id",
        "lms_course_id",
        "firstname",
        "lastname",
        "course_name",
        "code",
        "company_cohort_id",
        "completed_on",
        "completion_status",
        "completion_percent",
        "email",
        "live_session_datetime",
        "role",
        "session_time",
        "status",
        "total_time",
        "total_time_seconds",
        "last_accessed_unit_url",
        "linkedin_badge",
        "assignment_complete",
    ),
)

ENTITIES = (CONTACTS, COURSES, INSTANCES)
OBJECT_TYPES = tuple(entity.object_type for entity in ENTITIES)


def get_entity(object_type: str) -> Entity:
    if object_type not in OBJECT_TYPES:
        raise ValueError(
            f"unknown object type {object_type!r}; expected one of {OBJECT_TYPES}"
        )
    return ENTITIES[OBJECT_TYPES.index(object_type)]


def record_key(user_id: Column, course_id: Column) -> Column:
    """Build the record key from a row's ``object_type`` and ids. The key is null if a required id is missing."""
    object_type = col("object_type")
    user_key = user_id.cast("string")
    course_key = course_id.cast("string")
    return (
        when(object_type == CONTACTS.object_type, user_key)
        .when(object_type == COURSES.object_type, course_key)
        .when(
            object_type == INSTANCES.object_type, concat(user_key, lit(":"), course_key)
        )
    )


def with_key_columns(records: DataFrame) -> DataFrame:
    """Add the user id and course id columns, parsed from ``record_key`` according to ``object_type``."""
    return records.withColumns(
        {
            USER_ID: expr(
                "if(object_type = 'courses', NULL, bigint(substring_index(record_key, ':', 1)))"
            ),
            COURSE_ID: expr(
                "if(object_type = 'contacts', NULL, bigint(substring_index(record_key, ':', -1)))"
            ),
        }
    )
