"""Check that each failure triggers exactly one resend, however follow-ups and carry_creates runs are interleaved."""

import random
from datetime import UTC, datetime

import pytest

from enrollsync import plans
from enrollsync.model import CONTACTS, DEFAULT_RUN, Run
from enrollsync.operators.attempts import replies_by_attempt
from enrollsync.sinks.outbox import Outbox
from enrollsync.sinks.send_log import SendLog
from enrollsync.sinks.state import SyncState
from enrollsync.sources.landing import Landing
from tests.support import (
    Stopped,
    to_multiset,
    make_conflict_body,
    make_course,
    records,
    make_reply,
    result,
    rows,
    stopping_at,
    make_user,
)


def second(minute):
    return DEFAULT_RUN.start_ms // 1000 + 60 * minute


def make_contact_reply(minute, user_id, status, body=None):
    received_at = datetime.fromtimestamp(second(minute), UTC)
    return make_reply(
        1000 + 10 * minute + user_id,
        "contacts",
        body,
        status,
        user_id=user_id,
        at=received_at,
    )


def collect_actions(messages):
    return sorted(rows(messages, "record_key", "action").elements())


class SyncEnvironment:
    """Test harness that runs sync jobs against one set of landing, state and outbox directories."""

    def __init__(self, spark, landing, folder):
        self.spark, self.land = spark, landing.add
        self.folders = landing.path, str(folder / "state"), str(folder / "outbox")

    def run(self, minute, carry=True):
        return records(
            plans.sync_run(
                self.spark,
                *self.folders,
                Run(second(minute) * 1000),
                carry_creates=carry,
            )
        )

    def follow_up(self, **options):
        return records(plans.follow_up(self.spark, *self.folders, **options))

    def state(self):
        return SyncState(Landing(self.spark, self.folders[0]), self.folders[1])

    def published(self, kind):
        outbox = Outbox(self.spark, self.folders[2], DEFAULT_RUN)
        return [
            collect_actions(outbox.messages([part]))
            for part in outbox.published()
            if part.kind == kind
        ]


@pytest.fixture
def site(spark, landing, tmp_path):
    return SyncEnvironment(spark, landing, tmp_path)


def test_reply_is_matched_to_latest_preceding_attempt(spark, landing):
    rng = random.Random(1)
    replies = [
        make_contact_reply(rng.randrange(40), rng.randrange(9), rng.choice([400, 502]))
        | {"ack_ord": ack_ord}
        for ack_ord in range(120)
    ]
    attempts = [
        (
            "contacts",
            str(user_id),
            attempt_no,
            after_ack or None,
            rng.choice([None, second(rng.randrange(40)) * 10**6]),
        )
        for user_id in range(8)
        for attempt_no, after_ack in enumerate(
            sorted(rng.sample(range(0, 130, 10), 4)), 1
        )
    ]
    expected = {}
    for row in replies:
        preceding = [
            (key, attempt_no)
            for _, key, attempt_no, after_ack, not_before_us in attempts
            if key == str(row["lms_user_id"])
            and (after_ack is None or row["ack_ord"] > after_ack)
            and row["received_at"].timestamp() * 10**6 >= (not_before_us or 0)
        ]
        if preceding:
            expected[preceding[-1]] = (
                expected.get(preceding[-1], [0])[0] + 1,
                row["ack_ord"],
                row["status_code"],
            )

    schema = "object_type string, record_key string, attempt int, after_ack bigint, not_before_us bigint"
    replies_df = Landing(spark, landing.add(crm_replies=replies * 2).path)[
        "crm_replies"
    ]
    actual_df = replies_by_attempt(
        spark.createDataFrame(attempts, schema), replies_df
    ).drop("object_type", "last_reply")
    assert rows(actual_df) == to_multiset(
        *((*attempt, *reply_stats) for attempt, reply_stats in expected.items())
    )


def test_failure_is_resent_once_across_interleaved_follow_ups_and_runs(site):
    site.land(
        user_list=[make_user(user_id, user_id) for user_id in (1, 2, 3)],
        instance_history=[
            {
                "lms_user_id": user_id,
                "lms_course_id": 5,
                "crm_instance_id": 90 + user_id,
            }
            for user_id in (1, 3)
        ],
    )
    site.run(0, carry=False)
    site.land(
        crm_replies=[
            make_contact_reply(1, 1, 502),
            make_contact_reply(1, 2, 409, make_conflict_body(72)),
            make_contact_reply(1, 3, 201, result(73, 3)),
        ]
    )
    assert collect_actions(site.follow_up()) == [
        ("1", "resend"),
        ("2", "retry"),
        ("3:5", "link_contact"),
    ]
    site.land(crm_replies=[make_contact_reply(2, 9, 201, result(79, 9))])
    assert site.follow_up() == []
    assert collect_actions(site.run(15)) == [("3:5", "link_contact")]

    site.land(crm_replies=[make_contact_reply(16, 1, 429)])
    assert ("1", "resend") in collect_actions(site.run(30))
    assert site.follow_up(start_ms=DEFAULT_RUN.start_ms) == []
    # Late-arriving failure: received before the last resend was published, but landed after it.
    site.land(crm_replies=[make_contact_reply(29, 1, 502)])
    assert site.follow_up() == []

    attempts_df = plans.list_attempts(site.spark, *site.folders).filter(
        "record_key = '1'"
    )
    assert rows(
        attempts_df, "attempt", "action", "replies", "last_status"
    ) == to_multiset(
        (1, "create", 1, 502), (2, "resend", 2, 502), (3, "resend", 0, None)
    )
    pending_df = SendLog(site.state(), site.folders[2]).unsettled(second(30) * 10**6)
    assert collect_actions(pending_df) == [("1", "resend")]


def test_updates_are_deferred_until_resend_gets_reply_or_times_out(site):
    site.land(user_list=[make_user(user_id, user_id) for user_id in (1, 2, 3, 4)])
    site.run(0)
    site.land(
        user_list=[
            make_user(10 + user_id, user_id, str(second(5)), first_name="Bea")
            for user_id in (1, 2, 3, 4)
        ]
    )
    with pytest.raises(Stopped), stopping_at("_manifest.json"):
        site.run(15)
    assert collect_actions(site.follow_up()) == [(key, "resend") for key in "1234"]
    assert site.run(15) == []

    site.land(
        crm_replies=[
            make_contact_reply(16, 1, 201, result(71, 1)),
            make_contact_reply(16, 2, 409, make_conflict_body(72)),
            make_contact_reply(16, 3, 400),
        ]
    )
    released = site.follow_up()
    assert collect_actions(released) == [
        ("1", "update"),
        ("2", "retry"),
        ("3", "resend"),
    ]
    timed_out = site.run(48 * 60)
    assert collect_actions(timed_out) == [("4", "resend")]
    assert all("Bea" in message["payload"] for message in released + timed_out)
    assert sorted(message["payload"][:8] for message in released) == [
        '{"id":71',
        '{"id":72',
        '{"proper',
    ]


def test_interrupted_follow_up_publishes_exactly_once(site):
    site.land(
        user_list=[make_user(1, 1), make_user(2, 2)],
        course_list=[make_course(0, 7, custom_field_3="3rd of May 2024")],
    )
    site.run(0)
    for _ in range(2):
        plans.sync_recovered_courses(site.spark, *site.folders)
    assert site.published("recovered") == [[("7", "create")], []]

    site.land(
        crm_replies=[
            make_contact_reply(1, 1, 502),
            make_contact_reply(1, 2, 400),
            make_reply(1, "courses", None, 503, course_id=7),
        ]
    )
    for folder in ("_entered", "_manifests"):
        with pytest.raises(Stopped), stopping_at(f"/{folder}/"):
            site.follow_up()
    assert collect_actions(site.follow_up()) == [
        ("1", "resend"),
        ("2", "refused"),
        ("7", "resend"),
    ]
    assert site.published("follow_up") == [[("1", "resend"), ("7", "resend")]]


def test_adopted_ids_are_linked_and_used_for_later_updates(site):
    existing_ids = {1: 71, 2: 71, 3: 79, 4: 74, 5: 74}
    conflicts = [
        make_contact_reply(1, user_id, 409, make_conflict_body(crm_id))
        for user_id, crm_id in existing_ids.items()
    ]
    site.land(
        user_list=[make_user(user_id, user_id) for user_id in existing_ids],
        contact_history=[
            {"lms_user_id": 1, "crm_contact_id": None},
            {"lms_user_id": 9, "crm_contact_id": 79},
        ],
        instance_history=[
            {"lms_user_id": 1, "lms_course_id": 5, "crm_instance_id": 91}
        ],
        crm_replies=[*conflicts, make_contact_reply(2, 4, 201, result(84, 4))],
    )
    with pytest.raises(Stopped), stopping_at("/_manifests/"):
        plans.adopt_existing_ids(site.spark, *site.folders)
    for _ in range(2):
        assert rows(
            plans.adopt_existing_ids(site.spark, *site.folders),
            "record_key",
            "action",
            "crm_id",
        ) == to_multiset(
            *(
                ("1", "adopted", 71),
                ("2", "taken", 71),
                ("3", "taken", 79),
                ("4", "known", 74),
                ("5", "adopted", 74),
            ),
            ("1:5", "link_contact", 91),
        )
    state = site.state()
    assert rows(CONTACTS.history(state.histories)) == to_multiset(
        (1, 71), (4, 84), (5, 74), (9, 79)
    )
    assert rows(
        state.output.quarantine("existing_ids").read(), "src_ord"
    ) == to_multiset((1012,), (1013,))
    assert state.mark == DEFAULT_RUN.start_ms and site.published("adopted") == [
        [("1:5", "link_contact")]
    ]

    site.land(user_list=[make_user(11, 1, str(second(5)))])
    assert collect_actions(site.run(15)) == [("1", "update"), ("1:5", "link_contact")]


def test_conflict_is_retried_regardless_of_id_adoption_order(site):
    site.land(user_list=[make_user(1, 1), make_user(2, 2)])
    site.run(0)
    site.land(crm_replies=[make_contact_reply(1, 1, 409, make_conflict_body(71))])
    assert collect_actions(plans.adopt_existing_ids(site.spark, *site.folders)) == [
        ("1", "adopted")
    ]
    site.land(crm_replies=[make_contact_reply(2, 2, 409, make_conflict_body(72))])
    assert collect_actions(site.follow_up(adopt_ids=True)) == [
        ("1", "retry"),
        ("2", "retry"),
    ]
    assert rows(CONTACTS.history(site.state().histories)) == to_multiset(
        (1, 71), (2, 72)
    )
