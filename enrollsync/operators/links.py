"""CRM associations that link each instance to its contact and its course."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from enrollsync.model import (
    CONTACTS,
    COURSES,
    ENROLLMENT_KEY,
    INSTANCES,
    OBJECT_TYPES,
    CrmNames,
    Entity,
)
from enrollsync.operators.keyed import lookup_join, union_all


@dataclass(frozen=True)
class LinkKind:
    """A type of link from ``origin`` records to instances, with its outbox action and CRM association type."""

    origin: Entity
    action: str
    edge_type: str

    def ends(self, crm_names: CrmNames) -> dict[str, str]:
        """Return the source and target CRM objects for this link type."""
        return {
            "from_object": crm_names.link_end(self.origin.object_type),
            "to_object": crm_names.link_end(INSTANCES.object_type),
        }


# Association types defined by the CRM.
LINK_KINDS = (
    LinkKind(CONTACTS, "link_contact", "student_class_instance_to_contact"),
    LinkKind(COURSES, "link_course", "course_to_student_class_instance"),
)


def get_crm_object_mapping(crm_names: CrmNames) -> dict[str, Any]:
    """Map each object type to its CRM object, and each link action to its source and target CRM objects."""
    return {object_type: crm_names.of(object_type) for object_type in OBJECT_TYPES} | {
        kind.action: kind.ends(crm_names) for kind in LINK_KINDS
    }


def join_link_histories(histories_df: DataFrame, origin: Entity) -> DataFrame:
    """Join each instance's history row to the history row of its contact or course."""
    return lookup_join(
        INSTANCES.history(histories_df), origin.history(histories_df), origin.keys
    )


def build_link_edges(histories_df: DataFrame) -> DataFrame:
    """Build an edge for every link whose source and target both have a CRM id."""
    return union_all(
        join_link_histories(
            histories_df.filter("crm_id IS NOT NULL"), kind.origin
        ).select(
            lit(kind.edge_type).alias("edge_type"),
            *ENROLLMENT_KEY,
            col(kind.origin.id_column).alias("from_id"),
            col(INSTANCES.id_column).alias("to_id"),
            lit(kind.action).alias("action"),
        )
        for kind in LINK_KINDS
    )
