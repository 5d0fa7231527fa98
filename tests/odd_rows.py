"""Edge-case rows for every rule, to be added to the landing folder alongside the sample tables.

All data is synthetic, including the deliberately malformed JSON.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from itertools import count

from tests.support import (
    BEFORE_WATERMARK,
    HOUR,
    WATERMARK_MS,
    POLL_TIMES,
    make_conflict_body,
    make_course,
    make_course_detail,
    enrollment,
    make_event,
    make_reply,
    make_response,
    result,
    make_user,
    make_user_detail,
)

# IDs and sequence numbers start above the ranges used by the sample tables.
A, B, C, D = range(900_001, 900_005)
_next_order = count(10**15, 40_000).__next__
_next_id = count(910_000).__next__

_TIMESTAMPS = [
    str(WATERMARK_MS // 1000),
    " +1731000000 ",
    "-5",
    "1731000000.0",
    "1731000000\n",
    "9" * 15,
    "9" * 16,
    "١٢٣",
    "",
]
_EMAILS = [
    "a@b",
    "@b.c",
    "a@@b.c",
    "a@b..c",
    "a@.b",
    "a@b.",
    "\ta@b.c\r\n",
    " ",
    "a b@c.d",
    "É@B.C",
    "a.@b.c",
    "a@",
]
_DATES = [
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    "13/12/2024",
    "13/13/2024",
    "00/05/2024",
    "Sept 5, 2024",
    "may 5, 2024, 12:00 am",
    "5/5/2024 13:00 PM",
    "5/5/2024 0:30 AM",
    "5/5/2024 6:00 amazing",
    "2024-05-05T23:59:60",
    "2024-05-05 24:00",
    "2024-05-05t01:02:03.999z",
    "room 5 2024-05-05",
    "due:2024-05-05",
    "2024-03-10 02:30",
    "2024-11-03 01:30",
    "1969-12-31 23:59:59",
    "2024-05-05\n",
    " 1700000000",
]
_CODES = [
    "7T",
    "-T",
    "T",
    "",
    "123",
    "ODD-t",
    "ODD-",
    "1-2-T",
    "ODD\nLINE-T",
    "😀-T",
    "￿-T",
]
_NUMBERS = ["50.0", " +7.000 ", "-3", "5.", ".0", "1e2", "9" * 16, "", " ", "7\n"]
_NAMES = [
    "R&amp;D &amp;amp; &copy &notit; &#150; &#x1F393; &#0; &#xD800; &zzq; & &",
    'a"b\\c\x01\x1f\x7f/ ',
]

_ARRAY_BODIES = [
    '[{"id":"007","first_name":12,"name":"Trial and error"},5,null,"x",[1],{"id":1.0},{"id":-1},{"id":8,"extra":{}}]',
    '["{\\"id\\":5}", {"id":"9999999999999999999"}, {"id":" 1"}, {"id":3,"email":"a\\u00e9\\n\\"{"}]',
    ' [ {"id" : 4} ] ',
    '[{"id":1}] trailing',
    '[{"id":1}][2]',
    "[{'id':1}]",
    '[{"id":1}',
    '{"id":1}',
    "null",
]
_DETAIL_BODIES = [
    '{"courses":[null,{"id":"5","completion_percentage":50},7],"units":[{"id":1},"x"],"users":[{"id":2,"type":"T"}]}',
    '{"courses":[],"units":[],"users":[]}',
    '{"courses":"[]","units":"[]","users":[]}',
    '{"courses":null,"units":[{"id":1}]}',
    '{"courses":{"id":1},"units":{},"users":{}}',
    '[{"courses":[],"units":[],"users":[]}]',
    '{"courses":[],"units":[],"users":[]',
]
_REPLY_BODIES = [
    {"results": [None, 5, result("007", "0910500"), result(1.0, 1)]},
    {
        "results": [
            result("1" * 19, 1),
            {"id": "8", "properties": "x"},
            result(6, 910_499),
        ]
    },
    {"results": 5, **result(9, 910_501)},
    {"results": [], **result(10, 910_502)},
    [result(11, 910_503)],
    '{"id":"12","properties":{"lms_user_id":"910504"}} trailing',
    '{"id":"13","properties":{"lms_user_id":"910505"}',
]
_REJECTION_BODIES = [
    {
        "category": "VALIDATION",
        "message": 'No: [{"error":"E","name":"a"},{"error":"E","name":"a"},{"name":null}]',
    },
    {"message": 'No: [{"error":"E"},5]'},
    {"category": None, "message": "No: []"},
    {"category": "VALIDATION", "message": '[x] No: [{"error":"E"}]'},
    {"category": "VALIDATION", "message": 'No: [{"error":"E"}] thanks'},
    [{"category": "VALIDATION"}],
]

_SESSIONS = {
    A: "10/7/2024 9:00",
    B: "10/7/2024 9:00",
    C: "10/7/2024 9:59",
    D: "10/7/2024 10:00",
}
_NOON = datetime(2024, 10, 6, 12, tzinfo=UTC)
_ONE_MICROSECOND = timedelta(microseconds=1)
_IDLE_CUTOFF = POLL_TIMES[3] - timedelta(days=30)
_DUPLICATE_ID_REPLY = make_reply(
    _next_order(),
    "instances",
    {"results": [result(71, A, A), result(72, B, A), result(71, C, A)]},
)

EDGE_CASE_ROWS = {
    "user_list": [
        *(make_user(_next_order(), _next_id(), timestamp) for timestamp in _TIMESTAMPS),
        *(
            make_user(_next_order(), _next_id(), email=email, login=None)
            for email in _EMAILS
        ),
        make_user(_next_order(), A, first_name=_NAMES[1], login=" CHAIN"),
        make_user(_next_order(), A, poll=2, first_name=None),
        make_user(
            _next_order(), A, BEFORE_WATERMARK, poll=3, first_name="", login="chain "
        ),
        make_user(_next_order(), B, poll=3, login="chain", email="Link@mail.example"),
        make_user(
            _next_order(),
            C,
            poll=1,
            login=f"u{A}@mail.example",
            email="link@mail.example",
        ),
        make_user(_next_order(), -7, poll=3),
        make_user(_next_order(), None),
    ],
    "course_list": [
        *(
            make_course(_next_order(), _next_id(), custom_field_3=date_str)
            for date_str in _DATES
        ),
        *(
            make_course(_next_order(), _next_id(), custom_field_5=date_str)
            for date_str in _DATES
        ),
        *(
            make_course(
                _next_order(), _next_id(), code, "Odd (template) one (TEMPLATE)"
            )
            for code in _CODES
        ),
        *(
            make_course(
                _next_order(), None, f"LINK{(n + 1) // 2}-T", f"Chained label {n // 2}"
            )
            for n in range(9)
        ),
        make_course(_next_order(), _next_id(), "NAMELESS-T", None),
        make_course(_next_order(), _next_id(), stamp=None),
        make_course(_next_order(), _next_id(), stamp="", custom_field_7=""),
        make_course(_next_order(), _next_id(), stamp="soon", custom_field_7="x"),
        *(
            make_course(
                _next_order(),
                course_id,
                name=_NAMES[1],
                poll=poll,
                custom_field_5=session,
                custom_field_6="2024-10-06 12:00",
            )
            for course_id, session in _SESSIONS.items()
            for poll in (0, 1, 3)
        ),
        make_course(
            _next_order(),
            D,
            poll=3,
            custom_field_5="October 7, 2024 10:00 AM",
            description="New",
        ),
    ],
    "user_details": [
        make_user_detail(
            _next_order(),
            A,
            [
                enrollment(course_id, name=_NAMES[course_id % 2])
                for course_id in (A, B, C, D)
            ],
            first_name=None,
        ),
        *(
            make_user_detail(
                _next_order(), B, [enrollment(A, percent), None, enrollment(None)]
            )
            for percent in _NUMBERS
        ),
        make_user_detail(
            _next_order(),
            C,
            [
                *(enrollment(A, percent) for percent in ("10", "20", "x")),
                enrollment(B, name=None),
            ],
        ),
        make_user_detail(
            _next_order(),
            C,
            [enrollment(A, None, None), enrollment(C, "100", "Completed")],
            poll=1,
        ),
        make_user_detail(
            _next_order(),
            C,
            [enrollment(A, "5", "Completed", completed_on_timestamp="-1")],
            poll=2,
        ),
        make_user_detail(_next_order(), C, None, poll=3),
        make_user_detail(
            _next_order(),
            -7,
            [enrollment(A, total_time_seconds="-9")],
            custom_field_4="",
        ),
    ],
    "course_details": [
        make_course_detail(A, [A, B, None, B], [A, B, A]),
        make_course_detail(A, [C, D], [B, None], poll=1),
        make_course_detail(B, [A], [A]),
        make_course_detail(C, units=[None, {"id": C, "type": "assignment"}]),
        {**make_course_detail(D), "units": None, "users": None},
    ],
    "unit_timeline": [
        make_event(A, A, _NOON),
        make_event(A, A, _NOON, poll=2),
        make_event(B, A, _NOON + HOUR / 2),
        make_event(B, A, _NOON + HOUR + _ONE_MICROSECOND),
        make_event(A, B, None),
        make_event(B, B, _IDLE_CUTOFF, "unitprogress_viewed"),
        make_event(C, A, _IDLE_CUTOFF - _ONE_MICROSECOND),
        make_event(A, C, POLL_TIMES[3] + HOUR + _ONE_MICROSECOND),
        make_event(A, -7, datetime(1969, 12, 28, 23, 59, 59, 500, tzinfo=UTC)),
        make_event(A, None),
    ],
    "lms_responses": [
        *(
            make_response(_next_order(), path, body)
            for path in ("users/", "courses/")
            for body in _ARRAY_BODIES
        ),
        *(
            make_response(_next_order(), f"{path}/id:{_next_id()}", body)
            for path in ("users", "courses")
            for body in _DETAIL_BODIES
        ),
        make_response(_next_order(), f"users/id:00{A}", _DETAIL_BODIES[0]),
        make_response(
            _next_order(), f"users/id:{A}", '{"error":"it does not exist"}', 404
        ),
        make_response(_next_order(), f"users/id:{A}", None, 429),
        make_response(_next_order(), "users/id:" + "1" * 19, _DETAIL_BODIES[0]),
        make_response(_next_order(), "users/\n", "[]"),
        make_response(
            _next_order(),
            f"gettimeline/event_type:,unit_id:{A}",
            [
                {"user_id": 1, "timestamp": 0},
                {"user_id": "01", "timestamp": "0"},
                {"user_id": 1, "timestamp": 10**10},
            ],
        ),
    ],
    "crm_replies": [
        *(make_reply(_next_order(), "contacts", body) for body in _REPLY_BODIES),
        *(
            make_reply(_next_order(), "courses", body, 400, course_id=C)
            for body in _REJECTION_BODIES
        ),
        _DUPLICATE_ID_REPLY,
        _DUPLICATE_ID_REPLY,
        make_reply(
            _next_order(),
            "contacts",
            {"results": [result(51, C), result(52, A), result(51, A), result(51, D)]},
        ),
        make_reply(
            _next_order(),
            "courses",
            result(62, course_id=A),
            course_id=A,
            at=POLL_TIMES[1],
        ),
        make_reply(_next_order(), "Contacts", result(53, B)),
        make_reply(_next_order(), "contacts", result(54, B), 300),
        make_reply(
            _next_order(),
            "contacts",
            make_conflict_body("055"),
            409,
            user_id=B,
            course_id=A,
        ),
        make_reply(
            _next_order(), "contacts", make_conflict_body("56."), 409, user_id=B
        ),
        make_reply(_next_order(), "instances", make_conflict_body(73), 409, user_id=A),
        make_reply(
            _next_order(),
            "instances",
            make_conflict_body(74),
            409,
            user_id=A,
            course_id=B,
            at=POLL_TIMES[0],
        ),
    ],
    "contact_history": [
        {"lms_user_id": A, "crm_contact_id": 51},
        {"lms_user_id": B, "crm_contact_id": None},
        {"lms_user_id": D, "crm_contact_id": 51},
    ],
    "course_history": [
        {"lms_course_id": A, "crm_course_id": 61},
        {"lms_course_id": D, "crm_course_id": 51},
    ],
    "instance_history": [
        {"lms_user_id": A, "lms_course_id": D, "crm_instance_id": 75},
        {"lms_user_id": C, "lms_course_id": A, "crm_instance_id": 76},
        {"lms_user_id": C, "lms_course_id": C, "crm_instance_id": None},
        {"lms_user_id": -7, "lms_course_id": A, "crm_instance_id": 77},
    ],
}
