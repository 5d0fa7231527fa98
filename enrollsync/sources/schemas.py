"""Schemas of the landing tables. Except for IDs, LMS values are kept as the strings that the LMS sent."""

from __future__ import annotations

from collections.abc import Iterable

# The fields that the sync reads from each kind of LMS document.
PROFILE_FIELDS = ("first_name", "last_name", "login", "email", "status")
USER_FIELDS = (*PROFILE_FIELDS, "last_updated_timestamp")
CUSTOM_FIELDS = (
    "custom_field_3",
    "custom_field_4",
    "custom_field_5",
    "custom_field_6",
    "custom_field_7",
)
COURSE_FIELDS = ("name", "code", "description", "last_update_on", *CUSTOM_FIELDS)
LIST_FIELDS = {"user_list": USER_FIELDS, "course_list": COURSE_FIELDS}
USER_DETAIL_FIELDS = ("first_name", "last_name", "email", "status", "custom_field_4")
ENROLLMENT_FIELDS = (
    "name",
    "role",
    "completed_on_timestamp",
    "completion_status",
    "completion_percentage",
    "total_time",
    "total_time_seconds",
    "last_accessed_unit_url",
)


def string_fields_ddl(names: Iterable[str]) -> str:
    """Return a DDL fragment that declares the given fields as strings."""
    return ", ".join(f"{name} string" for name in names)


_POLLED_COLUMNS_DDL = "src_ord bigint, polled_at timestamp, id bigint"
_RESPONSE_SCHEMA = "request_ord bigint, requested_at timestamp, method string, url string, status_code int, body string"

# Raw LMS responses from individual requests and from full polls. Both tables share one ``request_ord`` sequence.
RAW_RESPONSE_TABLES = ("lms_responses", "poll_responses")

LANDING_SCHEMAS = {
    "user_list": f"{_POLLED_COLUMNS_DDL}, {string_fields_ddl(USER_FIELDS)}",
    "course_list": f"{_POLLED_COLUMNS_DDL}, {string_fields_ddl(COURSE_FIELDS)}",
    "user_details": (
        f"{_POLLED_COLUMNS_DDL}, {string_fields_ddl(USER_DETAIL_FIELDS)}, "
        f"courses array<struct<id bigint, {string_fields_ddl(ENROLLMENT_FIELDS)}>>"
    ),
    "course_details": (
        "id bigint, polled_at timestamp, units array<struct<id bigint, type string>>, users array<struct<id bigint>>"
    ),
    "unit_timeline": "unit_id bigint, event_type string, user_id bigint, event_time timestamp, polled_at timestamp",
    **dict.fromkeys(RAW_RESPONSE_TABLES, _RESPONSE_SCHEMA),
    "crm_replies": (
        "ack_ord bigint, received_at timestamp, object_type string, lms_user_id bigint, lms_course_id bigint, "
        "status_code int, body string"
    ),
    "contact_history": "lms_user_id bigint, crm_contact_id bigint",
    "course_history": "lms_course_id bigint, crm_course_id bigint",
    "instance_history": "lms_user_id bigint, lms_course_id bigint, crm_instance_id bigint",
    "template_property": "object_type string, options array<struct<value string, label string>>",
    "time_tracking": "last_modified_time bigint",
}

# Columns that the jobs require to be non-null. All other columns are nullable.
REQUIRED_COLUMNS = {
    "user_list": ("src_ord", "polled_at"),
    "course_list": ("src_ord", "polled_at"),
    "user_details": ("src_ord", "polled_at", "id"),
    "course_details": ("id", "polled_at"),
    "unit_timeline": ("unit_id", "event_type", "polled_at"),
    **dict.fromkeys(
        RAW_RESPONSE_TABLES,
        ("request_ord", "requested_at", "method", "url", "status_code"),
    ),
    "crm_replies": ("ack_ord", "received_at", "object_type", "status_code"),
    "contact_history": ("lms_user_id",),
    "course_history": ("lms_course_id",),
    "instance_history": ("lms_user_id", "lms_course_id"),
    "template_property": ("object_type",),
    "time_tracking": ("last_modified_time",),
}
