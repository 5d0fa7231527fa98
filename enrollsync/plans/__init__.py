"""Batch sync jobs that read landing tables, apply the operators and write the results."""

from enrollsync.plans.delivery import queue_requests
from enrollsync.plans.fetching import detail_requests, refetch_list, run_request_budget
from enrollsync.plans.follow_ups import adopt_existing_ids, follow_up, list_attempts
from enrollsync.plans.ingest import (
    classify_responses,
    compact_timeline,
    index_landing,
    ingest_course_details,
    ingest_course_list,
    ingest_unit_timeline,
    ingest_user_details,
    ingest_user_list,
    load_json_arrays,
    load_json_lines,
)
from enrollsync.plans.inspection import (
    affected_users,
    assignment_submitters,
    assignment_units,
    flatten_enrollments,
    localize_sessions,
    name_instances,
    normalize_timestamps,
    parse_free_text_dates,
    roster_user_ids,
    scan_course_details,
    scan_unit_timeline,
    scan_user_details,
    select_changed_users,
    select_due_courses,
    split_course_codes,
)
from enrollsync.plans.matching import (
    contact_instance_edges,
    contacts_to_create,
    contacts_to_update,
    course_instance_edges,
    courses_to_create,
    courses_to_update,
    instances_to_create,
    instances_to_update,
)
from enrollsync.plans.messages import (
    batch_outbox,
    changed_course_properties,
    links_from_sql_file,
    payloads_from_sql_file,
    sync_associations,
    sync_contacts,
    sync_courses,
    sync_instances,
    sync_recovered_courses,
)
from enrollsync.plans.replies import (
    harvest_crm_ids,
    merge_id_history,
    retry_conflicts,
    settle_creates,
)
from enrollsync.plans.staging import (
    current_enrollments,
    quarantine_records,
    refresh_staging,
    stage_contacts,
    stage_courses,
    stage_instances,
)
from enrollsync.plans.sync import (
    sync_from_responses,
    sync_initial_load,
    sync_next_run,
    sync_resume,
    sync_run,
)
from enrollsync.plans.templates import (
    discover_templates,
    publish_template_options,
    resolve_course_templates,
    template_catalog,
)

__all__ = [
    "adopt_existing_ids",
    "affected_users",
    "assignment_submitters",
    "assignment_units",
    "batch_outbox",
    "changed_course_properties",
    "classify_responses",
    "compact_timeline",
    "contact_instance_edges",
    "contacts_to_create",
    "contacts_to_update",
    "course_instance_edges",
    "courses_to_create",
    "courses_to_update",
    "current_enrollments",
    "detail_requests",
    "discover_templates",
    "flatten_enrollments",
    "follow_up",
    "harvest_crm_ids",
    "index_landing",
    "ingest_course_details",
    "ingest_course_list",
    "ingest_unit_timeline",
    "ingest_user_details",
    "ingest_user_list",
    "instances_to_create",
    "instances_to_update",
    "links_from_sql_file",
    "list_attempts",
    "load_json_arrays",
    "load_json_lines",
    "localize_sessions",
    "merge_id_history",
    "name_instances",
    "normalize_timestamps",
    "parse_free_text_dates",
    "payloads_from_sql_file",
    "publish_template_options",
    "quarantine_records",
    "queue_requests",
    "refetch_list",
    "refresh_staging",
    "resolve_course_templates",
    "retry_conflicts",
    "roster_user_ids",
    "run_request_budget",
    "scan_course_details",
    "scan_unit_timeline",
    "scan_user_details",
    "select_changed_users",
    "select_due_courses",
    "settle_creates",
    "split_course_codes",
    "stage_contacts",
    "stage_courses",
    "stage_instances",
    "sync_associations",
    "sync_contacts",
    "sync_courses",
    "sync_from_responses",
    "sync_initial_load",
    "sync_instances",
    "sync_next_run",
    "sync_recovered_courses",
    "sync_resume",
    "sync_run",
    "template_catalog",
]
