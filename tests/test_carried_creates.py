from datetime import UTC, datetime

import pytest

from enrollsync import plans
from enrollsync.model import DEFAULT_RUN, Run
from enrollsync.sinks.tables import OutputFolder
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


@pytest.fixture
def run_at(spark, landing, tmp_path):
    def run_sync(minute, outbox="outbox"):
        output_dirs = str(tmp_path / "state"), str(tmp_path / outbox)
        return records(
            plans.sync_run(
                spark,
                landing.path,
                *output_dirs,
                Run(second(minute) * 1000),
                carry_creates=True
            )
        )

    return run_sync


def test_pending_create_is_carried_forward_until_resolved(
    spark, landing, tmp_path, run_at
):
    landing.add(
        user_list=[make_user(user_id, user_id) for user_id in range(1, 8)],
        crm_replies=[make_contact_reply(-5, 5, 400)],
    )
    initial_payloads = {row["record_key"]: row["payload"] for row in run_at(0)}
    landing.add(
        user_list=[
            make_user(10 + user_id, user_id, str(second(5)), first_name="Bea")
            for user_id in (6, 7)
        ],
        crm_replies=[
            make_contact_reply(1, 1, 409, make_conflict_body(71)),
            make_contact_reply(1, 2, 502),
            make_contact_reply(1, 3, 400, {"message": "bad email"}),
            make_contact_reply(1, 4, 201, result(74, 4)),
            make_contact_reply(1, 6, 502),
            make_contact_reply(1, 7, 201, result(77, 7)),
        ],
    )
    with pytest.raises(Stopped), fail_before_publish("2_contacts"):
        run_at(15)
    rerun_rows = run_at(15)
    assert rows(rerun_rows, "record_key", "action") == to_multiset(
        ("1", "retry"),
        ("2", "resend"),
        ("5", "resend"),
        ("6", "create"),
        ("7", "update"),
    )
    payloads = {row["record_key"]: row["payload"] for row in rerun_rows}
    assert (payloads["1"], payloads["2"]) == (
        '{"id":71,' + initial_payloads["1"][1:],
        initial_payloads["2"],
    ) and "Bea" in payloads["6"]

    landing.add(
        crm_replies=[
            make_contact_reply(16, 2, 429),
            make_contact_reply(16, 5, 400),
            make_contact_reply(16, 6, 201, result(76, 6)),
        ]
    )
    assert rows(run_at(30), "record_key", "action", "payload") == to_multiset(
        ("2", "resend", initial_payloads["2"])
    )
    errors_df = (
        OutputFolder(spark, tmp_path / "state").table("errors/refused_creates").read()
    )
    assert rows(errors_df, "record_key", "payload") == to_multiset(
        ("3", initial_payloads["3"]), ("5", initial_payloads["5"])
    )


def test_retry_is_sent_once_and_missing_outbox_raises(spark, landing, tmp_path, run_at):
    landing.add(
        user_list=[make_user(1, 1), make_user(2, 2)],
        crm_replies=[make_contact_reply(-5, 1, 409, make_conflict_body(71))],
    )
    assert rows(run_at(0), "record_key", "action") == to_multiset(
        ("1", "create"), ("1", "retry"), ("2", "create")
    )
    landing.add(crm_replies=[make_contact_reply(1, 2, 409, make_conflict_body(72))])
    plans.follow_up(
        spark, landing.path, str(tmp_path / "state"), str(tmp_path / "outbox")
    )
    with pytest.raises(ValueError, match="its outbox is gone"):
        run_at(15, outbox="elsewhere")
    assert run_at(15) == []
