"""Tests for very large rows, long strings and hot keys, sized so that quadratic algorithms would not finish."""

from enrollsync import audits, plans
from tests.support import (
    make_course,
    make_course_detail,
    enrollment,
    make_event,
    make_reply,
    make_response,
    result,
    rows,
    make_user,
    make_user_detail,
)

LARGE_COUNT = 60_000


def test_parses_large_list_in_single_response_body(spark, landing):
    users = [{"id": id, "login": f"made-up-{id}"} for id in range(LARGE_COUNT)]
    landing.add(
        lms_responses=[
            make_response(1, "users/", users),
            make_response(2, "courses/id:1", {"units": [], "users": users}),
        ],
        crm_replies=[
            make_reply(
                1,
                "contacts",
                {"results": [result(id, id) for id in range(LARGE_COUNT)]},
            ),
            make_reply(
                2,
                "contacts",
                {
                    "message": "["
                    + '{"error":"E","name":"email"},' * LARGE_COUNT
                    + "{}]"
                },
                400,
            ),
        ],
    )
    assert plans.ingest_user_list(spark, landing.path).count() == LARGE_COUNT
    assert plans.ingest_course_details(spark, landing.path).count() == LARGE_COUNT
    assert plans.harvest_crm_ids(spark, landing.path).count() == LARGE_COUNT
    assert rows(audits.crm_refusal_summary(spark, landing.path), "property") == {
        ("email",): 1,
        ("none",): 1,
    }


def test_stages_long_arrays_and_strings_without_truncation(spark, landing):
    long_text = "very long " * LARGE_COUNT
    landing.add(
        user_list=[make_user(0, 1)],
        course_list=[
            make_course(
                0,
                1,
                f"{long_text}-T",
                long_text,
                custom_field_3=f"{long_text}2024-05-03 {long_text}",
            )
        ],
        course_details=[
            make_course_detail(
                1, users=range(LARGE_COUNT), assignments=range(LARGE_COUNT)
            )
        ],
        user_details=[
            make_user_detail(
                0,
                1,
                [
                    *map(enrollment, range(LARGE_COUNT)),
                    enrollment(1, name=f"{long_text}&amp;"),
                ],
            )
        ],
    )
    assert rows(
        plans.stage_courses(spark, landing.path), "start_date", "course_template_name"
    ) == {(1714694400000, long_text): 1}
    assert rows(plans.stage_instances(spark, landing.path), "instance_name") == {
        (f"Lee Ann: {long_text}&",): 1
    }


def test_handles_assignment_shared_by_all_courses(spark, landing):
    ids = range(LARGE_COUNT // 2)
    landing.add(
        course_list=[make_course(id, id) for id in ids],
        course_details=[
            make_course_detail(id, users=[id], assignments=[7]) for id in ids
        ],
        user_details=[make_user_detail(id, id, [enrollment(id)]) for id in ids],
        unit_timeline=[make_event(7, id) for id in ids[1:]],
    )
    staged_df = plans.stage_instances(spark, landing.path)
    assert rows(staged_df, "assignment_complete") == {
        ("Yes",): len(ids) - 1,
        ("No",): 1,
    }
