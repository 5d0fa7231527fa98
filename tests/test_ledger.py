from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from enrollsync.model import Run
from enrollsync.sinks.outbox import Outbox
from enrollsync.sinks.state import SyncState
from enrollsync.sources.landing import Landing
from enrollsync.streaming import stream_create_ledger, sync_stream
from tests import brute_force
from tests.crowded_rows import generate_dense_tables
from tests.support import (
    HOUR,
    POLL_TIMES,
    Stopped,
    to_multiset,
    make_conflict_body,
    records,
    make_reply,
    result,
    rows,
    stopping_at,
    make_user,
)

ONE_SECOND = timedelta(seconds=1)


def collect_messages_by_run(spark, outbox_dir):
    """Return the record key, action and login of each run's contact messages, in run order."""
    runs = [
        Run.named(path.name.removeprefix("run="))
        for path in sorted(outbox_dir.iterdir())
    ]
    message_dfs = [
        Outbox(spark, str(outbox_dir), run).section("contacts").read() for run in runs
    ]
    login_expr = "get_json_object(payload, '$.properties.login')"
    return [
        sorted(rows(df.selectExpr("record_key", "action", login_expr)).elements())
        for df in message_dfs
    ]


def make_updated_user(user_id, poll):
    return make_user(
        10 * poll + user_id,
        user_id,
        str(int(POLL_TIMES[poll].timestamp())),
        poll,
        login=f"v{poll}",
    )


@pytest.mark.parametrize("tables", ["sample", "crowded"])
def test_ledger_matches_reference_implementation(spark, sample, landing, tables):
    dataset = (
        sample if tables == "sample" else landing.add(**generate_dense_tables(seed=2))
    )
    actual = rows(stream_create_ledger(spark, dataset.path).drop("payload"))
    assert (
        actual
        == to_multiset(*brute_force.create_attempts(dataset))
        == rows(dataset.defined("create_attempts"))
    )


def test_creates_are_resolved_exactly_once_across_restarts(spark, landing, tmp_path):
    dirs = (str(tmp_path / "state"), str(tmp_path / "outbox"))
    after_poll_1 = POLL_TIMES[1] + HOUR
    after_poll_2 = POLL_TIMES[2] + HOUR
    landing.add(
        user_list=[
            *(make_updated_user(id, 0) for id in range(1, 6)),
            *(make_updated_user(id, 1) for id in (2, 3, 5)),
            make_updated_user(3, 2),
        ],
        crm_replies=[
            make_reply(1, "contacts", None, 502, user_id=1),
            make_reply(2, "contacts", make_conflict_body(73), 409, user_id=3),
            make_reply(3, "contacts", {"message": "bad email"}, 400, user_id=4),
            make_reply(4, "contacts", {"results": [result(75, 5)]}, at=after_poll_1),
            make_reply(5, "contacts", None, 429, user_id=2, at=after_poll_2),
        ],
    )
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping_at(
        "state/_journal/0000000003"
    ):
        stream_create_ledger(spark, landing.path, *dirs)
    with pytest.raises(Stopped), stopping_at("state/_journal/0000000004"):
        stream_create_ledger(spark, landing.path, *dirs)
    for _ in range(2):
        ledger_df = stream_create_ledger(spark, landing.path, *dirs).drop(
            "object_type", "payload"
        )
        assert rows(ledger_df) == to_multiset(
            ("1", 1, POLL_TIMES[0], "failed", POLL_TIMES[1], 1, None),
            ("1", 2, POLL_TIMES[1], "open", None, None, None),
            ("2", 1, POLL_TIMES[0], "expired", POLL_TIMES[2], None, None),
            ("2", 2, POLL_TIMES[2], "failed", after_poll_2 + ONE_SECOND, 5, None),
            ("2", 3, after_poll_2 + ONE_SECOND, "open", None, None, None),
            ("3", 1, POLL_TIMES[0], "conflict", POLL_TIMES[1], 2, 73),
            ("4", 1, POLL_TIMES[0], "refused", POLL_TIMES[1], 3, None),
            ("5", 1, POLL_TIMES[0], "created", POLL_TIMES[2], None, 75),
        )
    assert collect_messages_by_run(spark, tmp_path / "outbox") == [
        [(key, "create", "v0") for key in "12345"],
        [("1", "resend", "v0"), ("3", "retry", "v1")],
        [("2", "resend", "v1"), ("3", "update", "v2"), ("5", "update", "v1")],
        [("2", "resend", "v1")],
    ]
    state = SyncState(Landing(spark, landing.path), dirs[0])
    [error] = records(state.output.table("errors/refused_creates").read())
    assert '"lms_user_id":4' in error["payload"] and "bad email" in error["last_reply"]
    assert state.mark == POLL_TIMES[2].timestamp() * 1000


def test_ledger_migrates_pending_creates_from_sync_stream(spark, landing, tmp_path):
    dirs = str(tmp_path / "state"), str(tmp_path / "outbox")
    assert stream_create_ledger(spark, landing.path).isEmpty()
    sync_stream(spark, landing.add(user_list=[make_updated_user(1, 0)]).path, *dirs)
    landing.add(user_list=[make_updated_user(2, 1)])
    ledger_df = stream_create_ledger(spark, landing.path, *dirs, resend_after_hours=24)
    assert rows(ledger_df, "record_key", "attempt", "outcome") == to_multiset(
        ("1", 1, "expired"), ("1", 2, "open"), ("2", 1, "open")
    )
    with pytest.raises(StreamingQueryException, match="has a ledger"):
        sync_stream(spark, landing.add(user_list=[make_updated_user(1, 2)]).path, *dirs)
