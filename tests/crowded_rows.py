"""Random synthetic tables with low-cardinality ids, codes and timestamps, so that every kind of collision occurs."""

from __future__ import annotations

import random

from tests.support import (
    ANSWERED_EVENT,
    HOUR,
    WATERMARK_MS,
    POLL_TIMES,
    make_conflict_body,
    make_course,
    make_course_detail,
    enrollment,
    make_event,
    options,
    make_reply,
    result,
    make_user,
    make_user_detail,
)

USERS = range(1, 25)
COURSES = range(1, 13)
UNITS = range(1, 9)
CRM_IDS = range(100, 140)


def generate_dense_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def choice_or_none(values):
        return None if rng.random() < 0.1 else choice(values)

    def random_list(values):
        return [choice_or_none(values) for _ in range(rng.randrange(6))]

    def random_epoch_string():
        poll_boundaries = [
            str(int(poll.timestamp()) + offset)
            for poll in POLL_TIMES
            for offset in (0, 1)
        ]
        return choice_or_none([str(WATERMARK_MS // 1000), "?", *poll_boundaries])

    def random_timestamp():
        return choice(POLL_TIMES) + rng.randrange(-2, 3) * HOUR / 2

    def random_user(ordinal):
        identifiers = {
            "login": choice_or_none([f"l{i}" for i in range(40)]),
            "email": choice_or_none(["", *"aAbcdefghijklmnopqr"]),
        }
        return make_user(
            ordinal,
            choice_or_none(USERS),
            random_epoch_string(),
            rng.randrange(4),
            **(identifiers if ordinal % 2 else {}),
        )

    def random_course(ordinal):
        custom_fields = {
            "custom_field_5": choice(["1/2/2024 9:00", "1/2/2024 9:30"]),
            "custom_field_6": random_epoch_string(),
        }
        code = f"{choice('ABCDEFGH')}-{choice('TC')}"
        name = choice_or_none([f"Long label number {letter}" for letter in "stuvwxyz"])
        return make_course(
            ordinal,
            choice_or_none(COURSES),
            code,
            name,
            random_epoch_string(),
            rng.randrange(4),
            **(custom_fields if ordinal % 3 else {}),
        )

    def random_user_detail(ordinal):
        progress = {
            "total_time_seconds": choice_or_none(["5", "9000"]),
            "completed_on_timestamp": choice_or_none("12"),
        }
        enrollments = [
            enrollment(
                id,
                choice_or_none("0159x"),
                choice_or_none(["Completed", "incomplete"]),
                **progress,
            )
            for id in random_list(COURSES)
        ]
        return make_user_detail(
            ordinal,
            choice(USERS),
            choice_or_none([enrollments]),
            rng.randrange(4),
            custom_field_4=choice_or_none(["", "north"]),
        )

    def random_result():
        return result(
            choice_or_none(CRM_IDS), choice_or_none(USERS), choice_or_none(COURSES)
        )

    def random_reply(ordinal):
        batch_body = {"results": [random_result(), random_result()]}
        status, body = choice(
            [
                (201, random_result()),
                (207, batch_body),
                (409, make_conflict_body(choice(CRM_IDS))),
                (400, {}),
                (429, None),
            ]
        )
        object_type = choice(["contacts", "courses", *["instances"] * 6])
        return make_reply(
            ordinal,
            object_type,
            body,
            status,
            choice_or_none(USERS),
            choice_or_none(COURSES),
            random_timestamp(),
        )

    def random_ordinals(size):
        return rng.sample(range(10**6), size)

    crm_replies = [random_reply(ordinal) for ordinal in random_ordinals(200)]
    enrollment_keys = rng.sample(
        [(user_id, course_id) for user_id in USERS for course_id in COURSES], 15
    )
    return {
        "user_list": [random_user(ordinal) for ordinal in random_ordinals(90)],
        "course_list": [random_course(ordinal) for ordinal in random_ordinals(70)],
        "user_details": [
            random_user_detail(ordinal) for ordinal in random_ordinals(80)
        ],
        "course_details": [
            make_course_detail(
                choice(COURSES), random_list(USERS), random_list(UNITS), i % 4
            )
            for i in range(25)
        ],
        "unit_timeline": [
            make_event(
                choice(UNITS),
                choice_or_none(USERS),
                choice_or_none([random_timestamp()]),
                choice([ANSWERED_EVENT, "other"]),
                i % 4,
            )
            for i in range(400)
        ],
        "crm_replies": crm_replies + crm_replies[::5],
        "contact_history": [
            {"lms_user_id": id, "crm_contact_id": choice_or_none(CRM_IDS)}
            for id in USERS[::3]
        ],
        "course_history": [
            {"lms_course_id": id, "crm_course_id": choice_or_none(CRM_IDS)}
            for id in COURSES[::3]
        ],
        "instance_history": [
            {
                "lms_user_id": user_id,
                "lms_course_id": course_id,
                "crm_instance_id": choice_or_none(CRM_IDS),
            }
            for user_id, course_id in enrollment_keys
        ],
        "template_property": [
            options(
                "courses", ("A", "Long label number s"), ("B", "Long label number s")
            )
        ],
        "time_tracking": [{"last_modified_time": WATERMARK_MS}],
    }
