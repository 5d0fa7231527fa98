import json
from pathlib import Path

import pytest

from enrollsync import plans
from enrollsync.model import DEFAULT_RUN, CrmNames, Run
from enrollsync.operators.messages import MESSAGE_COLUMNS
from enrollsync.sinks.outbox import Outbox
from enrollsync.sinks.state import SyncState
from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.landing import Landing
from enrollsync.sources.schemas import LANDING_SCHEMAS
from tests import brute_force
from tests.support import (
    ANSWERED_EVENT,
    WATERMARK_MS,
    Stopped,
    to_multiset,
    make_course,
    make_course_detail,
    enrollment,
    records,
    make_response,
    rows,
    fail_before_publish,
    make_user_detail,
)

STATE_TABLES = (
    "time_tracking",
    "contact_history",
    "course_history",
    "instance_history",
)
ID_COLUMNS = ("object_type", "record_key", "crm_id")


def get_file_mtimes(directory: Path) -> dict[Path, float]:
    return {file: file.stat().st_mtime for file in directory.rglob("*")}


def test_sync_sends_each_message_exactly_once_despite_repeated_failures(
    spark, sample, tmp_path
):
    output_dirs = str(tmp_path / "state"), str(tmp_path / "outbox")

    def load_state():
        return SyncState(Landing(spark, sample.path), output_dirs[0])

    for table in ("staging/courses", "3_courses", "state"):
        with pytest.raises(Stopped), fail_before_publish(table):
            plans.sync_run(spark, sample.path, *output_dirs)
        assert load_state().mark == WATERMARK_MS
        assert rows(load_state().histories, *ID_COLUMNS) == rows(
            sample.defined("stored_ids")
        )

    assert rows(plans.sync_run(spark, sample.path, *output_dirs)) == to_multiset(
        *brute_force.expected_outbox(sample)
    )
    assert load_state().mark == DEFAULT_RUN.start_ms
    assert rows(load_state().histories, *ID_COLUMNS) == rows(
        sample.defined("merge_id_history"), *ID_COLUMNS
    )
    assert rows(
        load_state().catalog.filter("added_ms > 0"), "value", "label", "opt_ord"
    ) == rows(sample.defined("discover_templates"))

    manifest = json.loads(
        (
            tmp_path / "outbox" / f"run={DEFAULT_RUN.start_ms}" / "_manifest.json"
        ).read_text()
    )
    assert [entry["section"] for entry in manifest] == [
        "options",
        "contacts",
        "courses",
        "instances",
        "links",
    ]

    batched_df = plans.batch_outbox(spark, sample.path, *output_dirs).select(
        MESSAGE_COLUMNS
    )
    assert rows(batched_df) == to_multiset(
        *(
            message
            for message in brute_force.expected_outbox(sample)
            if message[1] != "add_option"
        )
    )

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    plans.sync_run(spark, sample.path, *output_dirs)
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun
    with pytest.raises(ValueError, match="the mark is at"):
        plans.sync_run(spark, sample.path, *output_dirs, Run(DEFAULT_RUN.start_ms - 1))
    with pytest.raises(ValueError, match="sealed from another state"):
        plans.sync_run(spark, sample.path, str(tmp_path / "other"), output_dirs[1])


def test_initial_load_ignores_stored_state(spark, sample, landing):
    landing.add(
        **{
            name: records(sample.read(name))
            for name in LANDING_SCHEMAS
            if name not in STATE_TABLES
        }
    )
    messages = rows(plans.sync_initial_load(spark, sample.path))
    assert messages == to_multiset(*brute_force.expected_outbox(landing))
    assert "update" not in {action for _, action, _, _ in messages}


def test_sends_associations_when_nothing_is_staged(spark, sample, landing):
    landing.add(**{name: records(sample.read(name)) for name in STATE_TABLES})
    assert rows(plans.sync_run(spark, landing.path)) == to_multiset(
        *brute_force.expected_link_messages(landing, "sync_associations")
    )


def test_raw_responses_produce_same_outbox_as_parsed_tables(spark, sample, landing):
    tables = {name: records(sample.read(name)) for name in LANDING_SCHEMAS}
    for name in ("user_list", "course_list", "user_details"):
        tables[name] = sorted(
            (row for row in tables[name] if (row["id"] or -1) > 0),
            key=lambda row: row["src_ord"],
        )
    tables["unit_timeline"] = [
        row for row in tables["unit_timeline"] if (row["user_id"] or -1) > 0
    ]

    def paginate(name):
        return [
            tables[name][start : start + 25]
            for start in range(0, len(tables[name]), 25)
        ]

    endpoint_bodies = [
        *(("users/", page) for page in paginate("user_list")),
        *(("courses/", page) for page in paginate("course_list")),
        *((f"users/id:{row['id']}", row) for row in tables["user_details"]),
        *(
            (
                f"courses/id:{row['id']}",
                {"units": row["units"] or [], "users": row["users"] or []},
            )
            for row in tables["course_details"]
        ),
        *(
            (
                f"gettimeline/event_type:{row['event_type']},unit_id:{row['unit_id']}",
                [row],
            )
            for row in tables["unit_timeline"]
        ),
        ("users/", {"error": "made up for the test"}),
    ]
    responses = [
        make_response(index, path, json.dumps(body, default=str))
        for index, (path, body) in enumerate(endpoint_bodies)
    ]
    tables |= {"lms_responses": responses[:10], "poll_responses": responses[10:]}
    assert rows(
        plans.sync_from_responses(spark, landing.add(**tables).path)
    ) == to_multiset(*brute_force.expected_outbox(landing))


def test_answers_without_timestamps_count_and_responses_are_parsed_once(
    spark, landing, tmp_path
):
    output_dirs = str(tmp_path / "state"), str(tmp_path / "outbox")
    landing.add(
        lms_responses=[
            make_response(
                1, "courses/", [{"id": 5, "code": "A-C1", "custom_field_7": "x"}]
            ),
            make_response(
                2,
                "courses/id:5",
                {
                    "units": [{"id": 7, "type": "Assignment"}],
                    "users": [{"id": 1}, {"id": 2}],
                },
            ),
            *(
                make_response(2 + id, f"users/id:{id}", {"courses": [enrollment(5)]})
                for id in (1, 2)
            ),
            make_response(
                8,
                f"gettimeline/event_type:{ANSWERED_EVENT},unit_id:7",
                [{"user_id": 1, "timestamp": None}],
            ),
        ]
    )

    def sync_and_get_completed_keys(run):
        messages = records(
            plans.sync_from_responses(spark, landing.path, *output_dirs, run)
        )
        return {
            message["record_key"]
            for message in messages
            if '"assignment_complete":"Yes"' in message["payload"]
        }

    assert sync_and_get_completed_keys(DEFAULT_RUN) == {"1:5"}
    landing.add(
        poll_responses=[
            make_response(
                6,
                f"gettimeline/event_type:{ANSWERED_EVENT},unit_id:7",
                [{"user_id": 2}],
            )
        ]
    )
    assert sync_and_get_completed_keys(Run(DEFAULT_RUN.start_ms + 1)) == {"1:5", "2:5"}
    parsed_table = OutputFolder(spark, output_dirs[0]).table("parsed/unit_timeline")
    assert [
        rows(spark.read.parquet(folder), "request_ord")
        for folder in parsed_table.folders()
    ] == [to_multiset((8,)), to_multiset((6,))]


def test_backfilled_answers_reach_staging(spark, landing):
    landing.add(
        course_list=[make_course(0, 5)],
        course_details=[make_course_detail(5, users=[1], assignments=[7])],
        user_details=[make_user_detail(0, 1, [enrollment(5)])],
        lms_responses=[
            make_response(
                1,
                f"gettimeline/event_type:{ANSWERED_EVENT},unit_id:7",
                [{"user_id": 1, "timestamp": 9}],
            )
        ],
    )
    plans.ingest_unit_timeline(spark, landing.path, output_dir=landing.path)
    assert rows(
        plans.stage_instances(spark, landing.path), "assignment_complete"
    ) == to_multiset(("Yes",))


def test_recovers_courses_with_free_form_dates_when_enabled(spark, landing):
    landing.add(
        course_list=[
            make_course(
                0,
                1,
                custom_field_3="3rd of May 2024",
                custom_field_4="6/1/2024",
                custom_field_5="3 May 2024 6pm",
            ),
            make_course(
                1, 2, custom_field_3="3rd of May 2024", custom_field_4="sometime in May"
            ),
            make_course(2, 3, custom_field_3="3rd of May 2024", custom_field_5=""),
            make_course(3, 4, custom_field_3="3rd of May 2024"),
            make_course(4, 4, custom_field_3="2024-05-04"),
            make_course(5, 6, None, custom_field_3="3rd of May 2024"),
            make_course(6, 7),
            make_course(7, 7, custom_field_3="3rd of May 2024"),
        ],
        course_details=[make_course_detail(id, users=[9]) for id in (1, 2, 4)],
        user_details=[make_user_detail(0, 9, [enrollment(id) for id in (1, 2, 4)])],
        course_history=[{"lms_course_id": 1, "crm_course_id": 71}],
    )
    messages = records(plans.sync_recovered_courses(spark, landing.path))
    assert rows(messages, "object_type", "action", "record_key") == to_multiset(
        ("courses", "update", "1"), ("instances", "create", "9:1")
    )
    assert all(
        '"live_session_datetime":1714773600000' in row["payload"] for row in messages
    )
    assert all('"session_time":"18:00:00 EDT"' in row["payload"] for row in messages)

    def collect_staged_dates(run):
        return rows(
            plans.stage_courses(spark, landing.path, run=run),
            "lms_course_id",
            "start_date",
            "end_date",
        )

    assert collect_staged_dates(DEFAULT_RUN) == to_multiset(
        (4, 1714780800000, None), (7, None, None)
    )
    assert collect_staged_dates(Run(0, recover_dates=True)) == to_multiset(
        (4, 1714780800000, None),
        (7, 1714694400000, None),
        (1, 1714694400000, 1717200000000),
    )


def test_outbox_uses_configured_crm_object_names(spark, landing, tmp_path):
    landing.add(
        course_list=[make_course(0, 5)],
        contact_history=[{"lms_user_id": 1, "crm_contact_id": 71}],
        instance_history=[
            {"lms_user_id": 1, "lms_course_id": 5, "crm_instance_id": 91}
        ],
    )
    sync_args = (
        str(tmp_path / "state"),
        str(tmp_path / "outbox"),
        Run(5000, crm=CrmNames(courses="2-17", instances="2-18")),
    )
    plans.sync_run(spark, landing.path, *sync_args)
    manifest = json.loads(
        (tmp_path / "outbox" / "run=5000" / "_manifest.json").read_text()
    )
    assert manifest[0]["crm_objects"] == {"courses": "2-17", "instances": "2-18"}
    assert manifest[4]["crm_objects"]["link_course"] == {
        "from_object": "2-17",
        "to_object": "2-18",
    }

    plans.batch_outbox(spark, landing.path, *sync_args)
    requests_df = Outbox(spark, *sync_args[1:]).section("requests").read()
    assert rows(requests_df, "action", "from_object", "to_object") == to_multiset(
        ("create", None, "2-17"), ("link_contact", "contact", "2-18")
    )
