"""What the ingest jobs write. The broken bodies and lines are made up for the tests."""

import json

from enrollsync import plans
from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.landing import Landing
from tests.support import (
    ANSWERED_EVENT,
    HOUR,
    POLL_TIMES,
    LandingFolder,
    to_multiset,
    make_event,
    records,
    make_response,
    rows,
)


def test_malformed_bodies_and_elements_are_quarantined(spark, landing, tmp_path):
    page = make_response(1, "users/", '[{"id":"1","login":"error"},"x",{"id":"n/a"}]')
    landing.add(
        lms_responses=[
            page,
            page,
            make_response(2, "users/", '[{"id":"2"'),
            make_response(3, "users/", []),
        ]
    )
    assert rows(
        plans.ingest_user_list(spark, landing.path, str(tmp_path / "out")),
        "id",
        "login",
    ) == to_multiset((1, "error"))
    assert rows(
        OutputFolder(spark, tmp_path / "out").quarantine("users").read().drop("source")
    ) == to_multiset(
        (1, 1, "not_an_object", "x"),
        (1, 2, "bad_id", '{"id":"n/a"}'),
        (2, 0, "bad_body", '[{"id":"2"'),
    )


def test_details_are_upserted_by_id(spark, landing, tmp_path_factory):
    output = OutputFolder(spark, tmp_path_factory.mktemp("out"))
    landing.add(
        lms_responses=[
            make_response(5, "users/id:1", {"courses": [{"id": 10}]}),
            make_response(6, "users/id:2", {"courses": [{"id": 20}]}),
            make_response(7, "users/id:3", {"courses": [{"id": 30}]}),
        ]
    )
    plans.ingest_user_details(spark, landing.path, output.folder)
    next_landing = LandingFolder(tmp_path_factory.mktemp("later")).add(
        lms_responses=[
            make_response(1, "users/id:1", {"courses": [{"id": 11}]}),
            make_response(8, "users/id:2", {"first_name": "Left", "courses": []}),
            make_response(9, "users/id:3", "<html>"),
            make_response(
                10, "users/id:4", {"id": 99, "courses": [{"id": "?"}, {"id": "40"}]}
            ),
        ]
    )
    enrollments_df = plans.ingest_user_details(spark, next_landing.path, output.folder)
    assert rows(
        enrollments_df, "lms_user_id", "position", "lms_course_id"
    ) == to_multiset((1, 0, 10), (3, 0, 30), (4, 1, 40))
    assert (2, "Left") in rows(
        output.table("latest_user_details").read(), "lms_user_id", "first_name"
    )
    quarantined_df = output.quarantine("latest_user_details").read()
    assert rows(quarantined_df, "src_ord", "raw") == to_multiset(
        (9, "<html>"), (10, '{"id":"?"}')
    )


def test_backfill_adds_only_missing_events_and_is_idempotent(spark, landing, tmp_path):
    fetched_events = [
        {"user_id": user_id, "timestamp": int(POLL_TIMES[0].timestamp())}
        for user_id in (1, 2, 2)
    ]
    landing.add(
        unit_timeline=[make_event(7, 1, POLL_TIMES[0])],
        lms_responses=[
            make_response(
                1, f"gettimeline/event_type:{ANSWERED_EVENT},unit_id:7", fetched_events
            )
        ],
    )
    for _ in range(2):
        events_df = plans.ingest_unit_timeline(
            spark, landing.path, str(tmp_path / "out")
        )
        assert rows(events_df, "user_id", "is_new") == to_multiset(
            (1, False), (2, True)
        )
        assert rows(
            OutputFolder(spark, tmp_path / "out").table("timeline_backfill").read(),
            "user_id",
        ) == to_multiset((2,))


def test_compaction_accounts_for_every_row(spark, landing, tmp_path):
    timeline = [
        make_event(1, 1),
        make_event(1, 1, poll=2),
        make_event(1, 1, POLL_TIMES[0] - 7 * HOUR),
        make_event(1, None),
        make_event(1, 1, None),
    ]
    landing.add(unit_timeline=timeline)
    output = OutputFolder(spark, tmp_path / "out")
    for _ in range(2):
        plans.compact_timeline(spark, landing.path, output.folder)
    assert rows(
        output.table("events").read(), "copies", "delay_seconds"
    ) == to_multiset((2, 3600), (1, 7 * 3600))
    assert output.table("incomplete_events").read().count() == 2
    assert (
        spark.read.parquet(
            f"{output.table('events').folders()[0]}/event_date=2024-11-03"
        ).count()
        == 1
    )


def test_json_lines_round_trip(spark, sample, tmp_path):
    details = records(sample.read("user_details"))
    lines = [
        json.dumps(
            {**row, "id": str(row["id"]), "polled_at": row["polled_at"].isoformat()}
        )
        for row in details
    ]
    malformed_lines = {
        lines[0][:-1]: "broken_line",
        lines[0] + lines[1]: "broken_line",
        '{"src_ord":1,"polled_at":"2024-11-04T06:00:00Z","id":"x"}': "bad_id",
    }
    for day, partition_lines in enumerate(
        [lines[:50], ["", *malformed_lines], lines[50:]]
    ):
        (tmp_path / "in" / f"day={day}").mkdir(parents=True)
        (tmp_path / "in" / f"day={day}" / "part.jsonl").write_text(
            "\n".join(partition_lines)
        )
    assert rows(
        plans.load_json_lines(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    ) == rows(details)
    assert rows(Landing(spark, str(tmp_path / "out"))["user_details"]) == rows(details)
    quarantined_df = (
        OutputFolder(spark, tmp_path / "out").quarantine("user_details").read()
    )
    assert rows(quarantined_df, "raw", "reason") == to_multiset(
        *malformed_lines.items()
    )
