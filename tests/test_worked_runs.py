"""Test the sync jobs on a small LMS dataset against hand-calculated expected results."""

import pytest

from enrollsync import audits, plans
from enrollsync.model import DEFAULT_RUN
from tests.support import (
    BEFORE_WATERMARK,
    HOUR,
    WATERMARK_MS,
    POLL_TIMES,
    LandingFolder,
    to_multiset,
    make_conflict_body,
    make_course,
    make_course_detail,
    enrollment,
    options,
    make_reply,
    make_response,
    result,
    rows,
    make_user,
    make_user_detail,
)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Build a landing folder for a small LMS site.

    Users 1 and 2 have changed since the watermark. Course 5 is always due for sync, course 6 has changed,
    course 7 is unchanged, and course 8 has a null code.
    """
    invalid_users = [make_user(4, 4, "soon"), make_user(5, None), make_user(6, 1, None)]
    due_courses = [make_course(1, 5, custom_field_7="c"), make_course(2, 6)]
    return LandingFolder(tmp_path_factory.mktemp("site")).add(
        time_tracking=[{"last_modified_time": WATERMARK_MS}],
        user_list=[
            make_user(1, 1),
            make_user(2, 2),
            make_user(3, 3, BEFORE_WATERMARK),
            *invalid_users,
        ],
        course_list=[
            *due_courses,
            make_course(3, 7, stamp=BEFORE_WATERMARK),
            make_course(4, 8, None),
        ],
        course_details=[
            make_course_detail(5, users=[1, 9], assignments=[70, 70, 71]),
            make_course_detail(7, users=[3]),
        ],
        user_details=[
            make_user_detail(
                1,
                1,
                [
                    enrollment(5),
                    enrollment(6, "80%"),
                    None,
                    *(enrollment(course_id) for course_id in (7, 8, 99)),
                ],
            ),
            make_user_detail(2, 3, [enrollment(5, "80%")]),
        ],
        course_history=[{"lms_course_id": 5, "crm_course_id": 85}],
        crm_replies=[
            make_reply(1, "contacts", result(71, 1)),
            make_reply(2, "contacts", make_conflict_body(72), 409, user_id=2),
            make_reply(3, "instances", result(91, 1, 5)),
        ],
    )


def test_resumed_run_and_next_run_actions(spark, site, tmp_path):
    output_dirs = str(tmp_path / "state"), str(tmp_path / "outbox")
    expected_counts = {
        "contacts": {"create": 2, "retry": 1},
        "courses": {"create": 1, "update": 1},
    }
    expected_counts["instances"] = {"create": 1, "link_contact": 1, "link_course": 1}
    assert rows(plans.sync_resume(spark, site.path, *output_dirs)) == to_multiset(
        *(
            (kind, action, n, n, WATERMARK_MS, DEFAULT_RUN.start_ms)
            for kind in expected_counts
            for action, n in expected_counts[kind].items()
        )
    )
    assert rows(plans.sync_next_run(spark, site.path, *output_dirs)) == to_multiset(
        ("courses", "5", "update", 85), ("instances", "1:5", "update", 91)
    )


def test_course_payloads(spark, site):
    def build_properties_json(course_id, cohort_json):
        return (
            f'"properties":{{"lms_course_id":{course_id},"course_name":"Leading","code":"24LEAD-C1","start_date":null,'
            '"description":null,"end_date":null,"live_session_datetime":null,"session_time":null,'
            f'"assignment_due_date":null,"cohort_id":{cohort_json},"course_template_code":"LEAD",'
            '"course_template_name":null,"trigger_datetime":1731045600000}}'
        )

    assert rows(plans.sync_courses(spark, site.path)) == to_multiset(
        (5, "update", 85, '{"id":85,' + build_properties_json(5, '"c"')),
        (6, "create", None, "{" + build_properties_json(6, "null")),
    )


def test_quarantined_records_and_request_budget(spark, site):
    assert rows(plans.quarantine_records(spark, site.path)) == to_multiset(
        ("user_list", 4, 0, "bad_stamp"),
        ("user_list", 5, 0, "null_id"),
        ("user_list", 6, 0, "bad_stamp"),
        ("course_list", 4, 0, "null_code"),
        ("user_details", 1, 1, "bad_number"),
        ("user_details", 1, 2, "null_id"),
    )
    assert rows(
        plans.run_request_budget(spark, site.path, interval_ms=2520)
    ) == to_multiset((2, 2, 3, 9, 2520, True))


def test_trace_reports_outcome_for_every_record(spark, site):
    assert rows(audits.trace_records(spark, site.path)) == to_multiset(
        ("contacts", "1", "created", 1, 71, 1),
        ("contacts", "2", "conflict", 0, None, 0),
        ("contacts", "3", "not_due", 0, None, 0),
        ("contacts", "4", "quarantined", 1, None, 0),
        ("courses", "5", "update", 0, 85, 1),
        ("courses", "6", "resend", 0, None, 0),
        ("courses", "7", "not_due", 0, None, 0),
        ("courses", "8", "quarantined", 1, None, 0),
        ("instances", "1:5", "created", 0, 91, 2),
        ("instances", "1:6", "quarantined", 1, None, 0),
        ("instances", "1:7", "course_not_due", 0, None, 0),
        ("instances", "1:8", "course_quarantined", 0, None, 0),
        ("instances", "1:99", "course_unlisted", 0, None, 0),
        ("instances", "3:5", "user_not_affected", 0, None, 0),
    )


def test_template_catalog_keeps_first_position_and_last_label_per_code(spark, landing):
    course_options = options(
        "courses", ("A", "old"), (None, "x"), ("a", "new"), ("A", "new"), ("A", None)
    )
    landing.add(template_property=[course_options, options("instances")])
    assert rows(plans.template_catalog(spark, landing.path)) == to_multiset(
        ("courses", "A", "new", 0), ("courses", "a", "new", 2)
    )


def test_course_list_ingestion_and_refetch_list(spark, landing):
    responses = [
        make_response(4, "courses/", [{"id": "07"}, 3, {"id": 5}]),
        make_response(2, "courses/", [{"id": 9}]),
        make_response(5, "courses/", "[{", at=POLL_TIMES[0] + HOUR),
        make_response(6, "courses/", None, 503, at=POLL_TIMES[1]),
        make_response(7, "users/id:1", None, 500),
        make_response(8, "users/id:1", {"error": "The user does not exist"}, 404),
    ]
    landing.add(lms_responses=responses * 2)
    courses_df = plans.ingest_course_list(spark, landing.path)
    assert rows(courses_df, "request_ord", "position", "list_ord", "id") == to_multiset(
        (2, 0, 0, 9), (4, 0, 1, 7), (4, 2, 2, 5)
    )
    refetch_df = plans.refetch_list(spark, landing.path).drop("url")
    assert rows(refetch_df) == to_multiset(
        ("course_list", 2, POLL_TIMES[0] + HOUR, 503, True)
    )
