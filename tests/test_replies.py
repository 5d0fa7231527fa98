import pytest

from enrollsync import plans
from enrollsync.model import CONTACTS, DEFAULT_RUN, Run
from enrollsync.sinks.outbox import Outbox
from enrollsync.sinks.state import SyncState
from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.landing import Landing
from tests.support import (
    Stopped,
    to_multiset,
    make_conflict_body,
    records,
    make_reply,
    result,
    rows,
    fail_before_publish,
    make_user,
)


@pytest.fixture
def clashing(landing):
    stored_ids = {1: 71, 2: None, 3: 73}
    batch = [result(71, 4), result(80, 5), result(80, 6), result(72, 2), result("x", 7)]
    return landing.add(
        contact_history=[
            {"lms_user_id": id, "crm_contact_id": crm_id}
            for id, crm_id in stored_ids.items()
        ],
        crm_replies=[
            make_reply(1, "contacts", {"results": batch}),
            make_reply(2, "contacts", result(81, 1)),
            make_reply(3, "courses", result(71, course_id=1)),
        ],
    )


def collect_contact_ids(spark, landing, state_dir):
    return rows(
        CONTACTS.history(SyncState(Landing(spark, landing.path), state_dir).histories)
    )


def test_id_collision_quarantines_only_the_affected_result(spark, clashing, tmp_path):
    merged_df = plans.merge_id_history(spark, clashing.path, str(tmp_path / "state"))
    assert rows(merged_df) == to_multiset(
        ("contacts", "1", 81, "replaced"),
        ("contacts", "2", 72, "replaced"),
        ("contacts", "3", 73, "kept"),
        ("contacts", "5", 80, "inserted"),
        ("courses", "1", 71, "inserted"),
    )
    quarantined_df = (
        OutputFolder(spark, tmp_path / "state").quarantine("replies").read()
    )
    assert rows(quarantined_df, "position", "reason") == to_multiset(
        (0, "id_taken"), (2, "id_taken"), (4, "bad_id")
    )


def test_history_merge_is_atomic_and_idempotent(spark, clashing, tmp_path):
    state_dir = str(tmp_path / "state")
    with pytest.raises(Stopped), fail_before_publish("merged_replies"):
        plans.merge_id_history(spark, clashing.path, state_dir)
    assert collect_contact_ids(spark, clashing, state_dir) == to_multiset(
        (1, 71), (2, None), (3, 73)
    )

    # The first merge frees ID 71. The second must not assign it to user 4, whose result was quarantined.
    for _ in range(2):
        plans.merge_id_history(spark, clashing.path, state_dir)
        assert collect_contact_ids(spark, clashing, state_dir) == to_multiset(
            (1, 81), (2, 72), (3, 73), (5, 80)
        )
        assert OutputFolder(spark, state_dir).quarantine("replies").read().count() == 3


def test_settle_creates_writes_errors_and_resends(spark, landing, tmp_path):
    landing.add(
        user_list=[make_user(id, id) for id in range(1, 6)],
        crm_replies=[
            make_reply(1, "contacts", {"results": [result(71, 1)]}),
            make_reply(2, "contacts", make_conflict_body(72), 409, user_id=2),
            make_reply(3, "contacts", None, 502, user_id=3),
            make_reply(4, "contacts", {"message": "bad email"}, 400, user_id=3),
            make_reply(5, "contacts", {"message": "slow down"}, 429, user_id=4),
        ],
    )
    outcomes_df = plans.settle_creates(
        spark, landing.path, str(tmp_path / "state"), str(tmp_path / "outbox")
    )
    assert rows(outcomes_df.drop("object_type")) == to_multiset(
        ("1", "created", 71, 0, None),
        ("2", "conflict", 72, 1, 409),
        ("3", "refused", None, 2, 400),
        ("4", "resend", None, 1, 429),
        ("5", "resend", None, 0, None),
    )
    [error] = records(
        OutputFolder(spark, tmp_path / "state").table("errors/refused_creates").read()
    )
    assert '"lms_user_id":3' in error["payload"] and "bad email" in error["last_reply"]
    resends_df = (
        Outbox(spark, str(tmp_path / "outbox"), DEFAULT_RUN).section("resends").read()
    )
    assert rows(resends_df, "record_key", "action") == to_multiset(
        ("4", "create"), ("5", "create")
    )


def test_follow_up_processes_late_arriving_replies(spark, landing, tmp_path):
    dirs = str(tmp_path / "state"), str(tmp_path / "outbox")
    landing.add(
        user_list=[make_user(id, id) for id in range(1, 5)],
        contact_history=[{"lms_user_id": 9, "crm_contact_id": 79}],
        instance_history=[
            {"lms_user_id": id, "lms_course_id": 5, "crm_instance_id": 90 + id}
            for id in (4, 9)
        ],
    )
    with pytest.raises(ValueError, match="no such finished run"):
        plans.follow_up(spark, landing.path, *dirs)
    sent_payloads = {
        row["record_key"]: row["payload"]
        for row in records(plans.sync_run(spark, landing.path, *dirs))
    }
    replies = [
        make_reply(1, "contacts", make_conflict_body(71), 409, user_id=1),
        make_reply(2, "contacts", None, 502, user_id=2),
        make_reply(3, "contacts", {"message": "bad email"}, 400, user_id=3),
        make_reply(4, "contacts", result(74, 4)),
    ]
    landing.add(crm_replies=replies * 2)

    next_run = Run(DEFAULT_RUN.start_ms + 1)
    assert rows(
        plans.settle_creates(spark, landing.path, *dirs, next_run),
        "record_key",
        "outcome",
    ) == to_multiset(
        ("1", "conflict"), ("2", "resend"), ("3", "refused"), ("4", "created")
    )
    assert rows(
        plans.retry_conflicts(spark, landing.path, *dirs), "record_key", "crm_id"
    ) == to_multiset(("1", 71))

    link_payload = '{"from":{"id":"74"},"to":{"id":"94"},"type":"student_class_instance_to_contact"}'
    expected = to_multiset(
        ("contacts", "retry", "1", '{"id":71,' + sent_payloads["1"][1:]),
        ("contacts", "resend", "2", sent_payloads["2"]),
        ("contacts", "refused", "3", sent_payloads["3"]),
        ("instances", "link_contact", "4:5", link_payload),
    )
    assert rows(plans.follow_up(spark, landing.path, *dirs)) == expected
    paths_before_rerun = sorted(tmp_path.rglob("*"))
    assert rows(plans.follow_up(spark, landing.path, *dirs)) == expected
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun
    assert collect_contact_ids(spark, landing, dirs[0]) == to_multiset((4, 74), (9, 79))
    assert SyncState(Landing(spark, landing.path), dirs[0]).mark == DEFAULT_RUN.start_ms
    assert ("refused",) not in rows(
        Outbox(spark, dirs[1], DEFAULT_RUN).section("follow_up").read(), "action"
    )


def test_history_merge_is_incremental(spark, clashing, tmp_path):
    dirs = str(tmp_path / "state"), str(tmp_path / "outbox")
    for minute in range(2):
        plans.sync_run(
            spark, clashing.path, *dirs, Run(DEFAULT_RUN.start_ms + 60_000 * minute)
        )
    assert len(list(tmp_path.glob("state/versions/*/histories"))) == 1

    clashing.add(
        crm_replies=[
            make_reply(
                0,
                "contacts",
                {"results": [result(80, 8), result(83, 3), result(89, 9)]},
            )
        ]
    )
    merged_df = plans.merge_id_history(spark, clashing.path, dirs[0]).filter(
        "object_type = 'contacts'"
    )
    assert rows(merged_df.drop("object_type")) == to_multiset(
        ("1", 81, "kept"),
        ("2", 72, "kept"),
        ("3", 83, "replaced"),
        ("5", 80, "kept"),
        ("9", 89, "inserted"),
    )
