import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from enrollsync.model import Run
from enrollsync.sinks.outbox import Outbox
from enrollsync.sinks.tables import OutputFolder
from enrollsync.streaming import released_records, sync_stream
from tests import brute_force
from tests.crowded_rows import generate_dense_tables
from tests.support import (
    HOUR,
    POLL_TIMES,
    to_multiset,
    make_conflict_body,
    make_course,
    records,
    make_reply,
    result,
    rows,
    fail_before_publish,
    make_user,
)

SENT_COLUMNS = ("action", "crm_id", "payload")


def make_run_for_poll(poll_index: int) -> Run:
    return Run(int(POLL_TIMES[poll_index].timestamp()) * 1000)


def test_processes_each_poll_exactly_once_across_restart(spark, sample, tmp_path):
    output_dirs = str(tmp_path / "state"), str(tmp_path / "outbox")
    second_run_courses_path = f"run={make_run_for_poll(1).start_ms}/3_courses"
    with pytest.raises(StreamingQueryException, match="Stopped"), fail_before_publish(
        second_run_courses_path
    ):
        sync_stream(spark, sample.path, *output_dirs)
    assert rows(sync_stream(spark, sample.path, *output_dirs)) == rows(
        sample.defined("sync_stream")
    )
    released = rows(released_records(spark, sample.path, *output_dirs).drop("payload"))
    assert released and released == to_multiset(*brute_force.expected_releases(sample))


def test_sync_matches_reference_with_conflicting_replies(spark, landing, tmp_path):
    output_dirs = str(tmp_path / "state"), str(tmp_path / "outbox")
    landing.add(**generate_dense_tables(seed=2))
    assert rows(sync_stream(spark, landing.path, *output_dirs)) == rows(
        landing.defined("sync_stream")
    )
    assert rows(
        released_records(spark, landing.path, *output_dirs).drop("payload")
    ) == to_multiset(*brute_force.expected_releases(landing))


def test_releases_held_records_after_create_reply(spark, landing, tmp_path):
    output_dirs = str(tmp_path / "state"), str(tmp_path / "outbox")
    user_overrides = {
        "stamp": str(int(POLL_TIMES[1].timestamp())),
        "poll": 1,
        "login": "renamed",
    }
    landing.add(
        user_list=[
            *(make_user(id, id) for id in range(1, 6)),
            *(make_user(10 + id, id, **user_overrides) for id in range(1, 5)),
        ],
        course_list=[make_course(0, 1, "NEW-T", "New")],
    )
    sync_stream(spark, landing.path, *output_dirs)

    reply_time = POLL_TIMES[1] + HOUR
    landing.add(
        user_list=[make_user(19, 9, poll=1)],
        course_list=[make_course(20, 2, "NEW-C1", custom_field_7="x", poll=2)],
        crm_replies=[
            make_reply(
                1,
                "contacts",
                {"results": [result(71, 1), result(75, 5)]},
                at=reply_time,
            ),
            make_reply(
                2, "contacts", make_conflict_body(72), 409, user_id=2, at=reply_time
            ),
            make_reply(3, "contacts", None, 502, user_id=3, at=reply_time),
        ],
    )
    log_df = sync_stream(spark, landing.path, *output_dirs)
    assert rows(log_df, "run_start", "action") == {
        (POLL_TIMES[0], "create"): 6,
        (POLL_TIMES[1], "held"): 4,
        (POLL_TIMES[2], "create"): 1,
    }

    second_outbox, third_outbox = (
        Outbox(spark, output_dirs[1], make_run_for_poll(poll)) for poll in (1, 2)
    )
    assert second_outbox.read().isEmpty()
    released = records(third_outbox.section("contacts").read())
    assert rows(released, "record_key", "action", "crm_id") == to_multiset(
        ("1", "update", 71), ("2", "retry", 72), ("3", "resend", None)
    )
    assert all('"login":"renamed"' in message["payload"] for message in released)

    assert rows(released_records(spark, landing.path, *output_dirs)) == to_multiset(
        *(
            (
                POLL_TIMES[2],
                "contacts",
                row["record_key"],
                POLL_TIMES[1],
                POLL_TIMES[1],
                *itemgetter(*SENT_COLUMNS)(row),
            )
            for row in released
        )
    )

    [new_course] = records(third_outbox.section("courses").read())
    assert '"course_template_name":"NEW"' in new_course["payload"]
    late_df = OutputFolder(spark, output_dirs[0]).quarantine("late_rows").read()
    assert rows(late_df, "src_ord", "reason") == to_multiset(
        (19, "poll_already_synced")
    )


def test_long_running_stream_defers_latest_poll_until_complete(
    spark, landing, tmp_path
):
    output_dirs = str(tmp_path / "state"), str(tmp_path / "outbox")
    updated_at = str(int(POLL_TIMES[1].timestamp()))
    landing.add(
        user_list=[make_user(0, 1), make_user(1, 2, updated_at, poll=1)],
        course_list=[make_course(0, 1, poll=1)],
    )
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            sync_stream, spark, landing.path, *output_dirs, every="1 second"
        )
        while not (spark.streams.active or stream_future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            landing.add(user_list=[make_user(2, 3, updated_at, poll=1)])
            query.processAllAvailable()
            query.stop()
    assert rows(stream_future.result(), "run_start", "record_key") == to_multiset(
        (POLL_TIMES[0], "1")
    )

    catch_up_df = sync_stream(spark, landing.path, *output_dirs)
    assert rows(catch_up_df, "run_start", "record_key") == to_multiset(
        (POLL_TIMES[0], "1"), (POLL_TIMES[1], "2"), (POLL_TIMES[1], "3")
    )


def test_no_duplicate_create_while_resend_is_pending(spark, landing, tmp_path):
    """Polls are 200 microseconds apart, and each is processed as a separate run."""
    output_dirs = str(tmp_path / "state"), str(tmp_path / "outbox")
    poll_times = [
        POLL_TIMES[0] + timedelta(microseconds=100 + 200 * index) for index in range(6)
    ]
    future_timestamp = str(int(POLL_TIMES[3].timestamp()))
    landing.add(
        user_list=[
            make_user(
                index,
                1,
                future_timestamp if index in (0, 1, 3, 4) else "0",
                login=f"v{index}",
                polled_at=poll_time,
            )
            for index, poll_time in enumerate(poll_times)
        ],
        crm_replies=[
            make_reply(1, "contacts", None, 502, user_id=1, at=poll_times[1]),
            make_reply(2, "contacts", result(71, 1), user_id=1, at=poll_times[4]),
        ],
    )
    assert rows(
        sync_stream(spark, landing.path, *output_dirs), "run_start", "action"
    ) == to_multiset(
        (poll_times[0], "create"),
        (poll_times[1], "held"),
        (poll_times[3], "create"),
        (poll_times[4], "held"),
    )
    runs = [
        make_run_for_poll(0).at(make_run_for_poll(0).start_us + poll_time.microsecond)
        for poll_time in poll_times
    ]
    sections = [Outbox(spark, output_dirs[1], run).section("contacts") for run in runs]
    actions_by_run = [
        [row["action"] for row in records(section.read())] for section in sections
    ]
    assert actions_by_run == [["create"], [], ["resend"], [], [], ["update"]]

    released = sorted(
        records(released_records(spark, landing.path, *output_dirs)),
        key=itemgetter("run_start"),
    )
    assert [
        itemgetter("run_start", "held_since", "staged_at", "action", "crm_id")(row)
        for row in released
    ] == [
        (poll_times[2], poll_times[1], poll_times[1], "resend", None),
        (poll_times[5], poll_times[3], poll_times[4], "update", 71),
    ]
    assert (
        '"login":"v1"' in released[0]["payload"]
        and '"login":"v4"' in released[1]["payload"]
    )
