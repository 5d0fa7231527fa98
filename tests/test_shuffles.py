"""Tests that names and payloads, which dominate a sync's data volume, are not shuffled more than necessary."""

import pytest

from enrollsync import plans
from enrollsync.model import DEFAULT_RUN, INSTANCES
from enrollsync.operators import ledger
from enrollsync.operators.attempts import evaluate_attempts
from enrollsync.operators.keyed import BITMAP_FILTER_BITS
from enrollsync.operators.open_creates import PENDING_CREATES_SCHEMA, decide
from enrollsync.plans.extract import Extract
from enrollsync.plans.sync import SyncRun
from enrollsync.sources.landing import Landing
from tests.support import (
    to_multiset,
    make_conflict_body,
    make_course,
    make_course_detail,
    enrollment,
    make_reply,
    rows,
    make_user,
    make_user_detail,
)


@pytest.fixture
def large(spark):
    """Return a session with broadcast joins and AQE disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def count_shuffled_values(column, df):
    """Execute the DataFrame and count the shuffle records written that include the given column."""

    def count_in_subtree(node):
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        children = node.children()
        return records_written + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def make_staged_contacts(session, ids):
    staged_rows = [("contacts", str(id), "new") for id in ids]
    return session.createDataFrame(
        staged_rows, "object_type string, record_key string, properties string"
    )


def test_ledger_shuffles_and_stores_staged_properties_once(large, landing):
    tables = Landing(
        large,
        landing.add(crm_replies=[make_reply(1, "contacts", None, 500, user_id=4)]).path,
    )
    prior_attempts = [
        ("contacts", key, 1, 0, "old", outcome, *[None] * 6)
        for key, outcome in (("3", "refused"), ("4", "open"))
    ]
    latest_df = large.createDataFrame(prior_attempts, ledger.LEDGER_SCHEMA)
    ids_df = large.createDataFrame(
        [("contacts", "1", 11), ("courses", "2", 12)],
        ["object_type", "record_key", "crm_id"],
    )
    decisions_df = ledger.decide_attempt_actions(
        latest_df,
        make_staged_contacts(large, [1, 2, 3]),
        ids_df,
        tables["crm_replies"],
        5,
        100,
    )
    assert count_shuffled_values("properties", decisions_df) == 3
    assert "properties" not in decisions_df.select("opened.*").columns
    expected_messages = to_multiset(
        ("1", "update"), ("2", "create"), ("3", "create"), ("4", "resend")
    )
    assert rows(decisions_df.select("record_key", "message")) == expected_messages
    assert rows(
        ledger.get_changed_attempts(decisions_df),
        "record_key",
        "attempt",
        "outcome",
        "properties",
    ) == to_multiset(
        ("2", 1, "open", "new"),
        ("3", 2, "open", "new"),
        ("4", 1, "failed", "old"),
        ("4", 2, "open", "old"),
    )


def test_staging_shuffles_strings_once_and_only_for_matching_enrollments(
    large, landing
):
    landing.add(
        course_list=[make_course(0, 5)],
        course_details=[make_course_detail(5, users=[1, 2])],
        user_details=[
            make_user_detail(id, id, [enrollment(5), enrollment(6)]) for id in range(20)
        ],
    )
    staged_df = Extract.open(large, landing.path).records(INSTANCES)
    assert count_shuffled_values("email", staged_df) == 2
    assert rows(staged_df, "lms_user_id", "lms_course_id") == to_multiset(
        (1, 5), (2, 5)
    )


def test_bitmap_false_positives_are_neither_staged_nor_rejected(large, landing):
    enrollments = [
        enrollment(id, percent)
        for id in (5, 5 + BITMAP_FILTER_BITS, None)
        for percent in ("7", "many")
    ]
    landing.add(
        course_list=[make_course(0, 5)],
        course_details=[make_course_detail(5, users=[1])],
        user_details=[
            make_user_detail(0, 1, enrollments),
            make_user_detail(1, 1 + BITMAP_FILTER_BITS, enrollments),
        ],
    )
    extract = Extract.open(large, landing.path)
    staged_df = extract.records(INSTANCES, with_refusals=True)
    assert rows(
        staged_df, "lms_user_id", "lms_course_id", "completion_percent"
    ) == to_multiset((1, 5, 7))
    rejected_rows = rows(extract.refusals(INSTANCES), "src_ord", "position", "reason")
    assert rejected_rows == to_multiset(
        (0, 1, "bad_number"), (0, 4, "null_id"), (0, 5, "null_id")
    )


def test_pending_properties_are_shuffled_only_if_not_superseded(large):
    pending_df = large.createDataFrame(
        [("contacts", str(id), "old", 1, False, 2, 2) for id in range(20)],
        PENDING_CREATES_SCHEMA,
    )
    status_schema = "object_type string, record_key string, crm_id bigint, existing_id bigint, answered_us bigint"
    status_df = large.createDataFrame(
        [("contacts", key, None, None, 3) for key in ("0", "19")], status_schema
    )
    decisions_df = decide(
        make_staged_contacts(large, range(2, 20)), pending_df, status_df, 5
    )
    assert count_shuffled_values("kept", decisions_df) == 2
    assert rows(decisions_df, "message", "properties") == to_multiset(
        ("resend", "old"), (None, "old"), ("create", "new"), *[(None, "new")] * 17
    )


def test_records_join_ids_and_conflicts_in_one_shuffle(large, landing):
    landing.add(
        course_list=[make_course(0, 5)],
        course_details=[make_course_detail(5, users=[1, 2])],
        user_details=[make_user_detail(id, id, [enrollment(5)]) for id in (1, 2)],
        instance_history=[
            {"lms_user_id": 1, "lms_course_id": 5, "crm_instance_id": 15}
        ],
        crm_replies=[
            make_reply(
                1, "instances", make_conflict_body(25), 409, user_id=2, course_id=5
            )
        ],
    )
    messages_df = SyncRun.over(
        Landing(large, landing.path), None, None, DEFAULT_RUN
    ).record_messages(INSTANCES)
    assert count_shuffled_values("properties", messages_df) == 2
    assert rows(messages_df, "record_key", "action", "crm_id") == to_multiset(
        ("1:5", "update", 15), ("2:5", "create", None), ("2:5", "retry", 25)
    )


def test_list_attempts_does_not_shuffle_payloads(spark, large, landing, tmp_path):
    dirs = (
        landing.add(user_list=[make_user(1, 1), make_user(2, 2)]).path,
        str(tmp_path / "state"),
        str(tmp_path / "outbox"),
    )
    plans.sync_run(spark, *dirs)
    landing.add(crm_replies=[make_reply(1, "contacts", None, 500, user_id=2)])
    attempts_df = plans.list_attempts(large, *dirs)
    assert count_shuffled_values("payload", attempts_df) == 0
    assert rows(
        attempts_df, "record_key", "attempt", "replies", "last_status"
    ) == to_multiset(("1", 1, 0, None), ("2", 1, 1, 500))


def test_evaluate_attempts_shuffles_payloads_once(large, landing):
    failures = [
        make_reply(ack_ord, "contacts", None, 500, user_id=ack_ord)
        for ack_ord in (1, 2, 3)
    ]
    sent_messages = [
        ("1", "create", 1, None),
        ("2", "create", 1, None),
        ("2", "resend", 2, 3),
    ]
    sent_messages += [("3", "create", 1, None), ("3", "update", 2, 3)]
    log_df = large.createDataFrame(
        [("contacts", *message, 0, 0, None, "{}") for message in sent_messages],
        "object_type string, record_key string, action string, part int, after_ack bigint, "
        "run_us bigint, sent_us bigint, not_before_us bigint, payload string",
    )
    created_df, conflicts_df = (
        large.createDataFrame(
            [], f"object_type string, record_key string, {name} bigint"
        )
        for name in ("crm_id", "existing_id")
    )
    replies_df = Landing(large, landing.add(crm_replies=failures).path)["crm_replies"]
    outcomes_df = evaluate_attempts(
        log_df, replies_df, created_df, conflicts_df, "false"
    )
    assert count_shuffled_values("payload", outcomes_df) == len(sent_messages)
    assert rows(outcomes_df, "record_key", "attempt", "outcome") == to_multiset(
        ("1", 1, "failed"), ("2", 2, "open")
    )
