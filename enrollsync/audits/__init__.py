"""Data quality audits for missed, duplicated and rejected records, and for source drift."""

from enrollsync.audits.changes import (
    missed_user_changes,
    poll_differences,
    redundant_course_updates,
    user_version_history,
)
from enrollsync.audits.contacts import duplicate_contact_groups, invalid_contact_emails
from enrollsync.audits.crm import (
    association_changes,
    crm_id_clashes,
    crm_refusal_summary,
    reconcile_with_crm,
    unlinked_instances,
)
from enrollsync.audits.identities import match_same_person
from enrollsync.audits.lms import approx_source_profile, roster_mismatches
from enrollsync.audits.progress import missed_progress
from enrollsync.audits.templates import (
    similar_template_labels,
    template_drift,
    template_families,
)
from enrollsync.audits.trace import trace_records

__all__ = [
    "approx_source_profile",
    "association_changes",
    "crm_id_clashes",
    "crm_refusal_summary",
    "duplicate_contact_groups",
    "invalid_contact_emails",
    "match_same_person",
    "missed_progress",
    "missed_user_changes",
    "poll_differences",
    "reconcile_with_crm",
    "redundant_course_updates",
    "roster_mismatches",
    "similar_template_labels",
    "template_drift",
    "template_families",
    "trace_records",
    "unlinked_instances",
    "user_version_history",
]
