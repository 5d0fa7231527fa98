"""Test that each stream matches its SQL definition over the full input, regardless of batching or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from enrollsync import streaming
from enrollsync.jobs import JOBS
from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.schemas import LANDING_SCHEMAS
from tests.support import (
    HOUR,
    POLL_TIMES,
    to_multiset,
    make_course_detail,
    make_event,
    records,
    make_reply,
    result,
    rows,
    fail_before_publish,
    make_user,
)

# Job name -> (source table, last table written in each micro-batch).
STREAMS = {
    "stream_contact_upserts": ("user_list", "quarantine/contacts"),
    "stream_progress_changes": ("user_details", "progress"),
    "stream_assignment_answers": ("unit_timeline", "assignment_status"),
    "stream_study_sessions": ("unit_timeline", "study_sessions"),
    "stream_response_health": ("lms_responses", "response_health"),
    "stream_id_history": ("crm_replies", "histories"),
    "stream_associations": ("crm_replies", "links"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_independent_of_batching_and_restarts(
    spark, sample, landing, tmp_path, name
):
    source, last_table = STREAMS[name]
    source_rows = records(sample.read(source))
    if name == "stream_progress_changes":
        source_rows.sort(key=lambda row: row["src_ord"])
    else:
        random.Random(4).shuffle(source_rows)
    landing.add(
        **{
            table: records(sample.read(table))
            for table in LANDING_SCHEMAS
            if table != source
        }
    )

    def run_stream():
        return JOBS[name](
            spark, landing.path, output_dir=str(tmp_path / "out"), files_per_batch=1
        )

    midpoint = len(source_rows) // 2
    landing.add(**{source: source_rows[:midpoint]})
    run_stream()
    landing.add(**{source: source_rows[midpoint:-4]}).add(**{source: source_rows[-4:]})
    with pytest.raises(StreamingQueryException, match="Stopped"), fail_before_publish(
        last_table
    ):
        run_stream()
    assert rows(run_stream()) == rows(sample.defined(name))


def test_stream_without_input_files_returns_empty_result(spark, landing):
    assert streaming.stream_study_sessions(spark, landing.path).isEmpty()


def test_users_without_an_id_are_quarantined(spark, landing, tmp_path):
    landing.add(user_list=[make_user(2, 1, login="new"), make_user(3, None)]).add(
        user_list=[make_user(1, 1, login="old")]
    )
    contacts_df = streaming.stream_contact_upserts(
        spark, landing.path, str(tmp_path / "out"), files_per_batch=1
    )
    assert rows(contacts_df, "login", "rows_seen") == to_multiset(("new", 2))
    quarantined_df = OutputFolder(spark, tmp_path / "out").quarantine("contacts").read()
    assert rows(quarantined_df, "src_ord", "reason") == to_multiset((3, "null_id"))


def test_late_event_merges_two_sessions(spark, landing, tmp_path):
    landing.add(
        unit_timeline=[
            make_event(1, 1, POLL_TIMES[0]),
            make_event(1, 1, POLL_TIMES[0] + HOUR),
        ]
    )
    assert (
        streaming.stream_study_sessions(
            spark, landing.path, str(tmp_path / "out")
        ).count()
        == 2
    )
    landing.add(
        unit_timeline=[
            make_event(1, 1, POLL_TIMES[0] + HOUR / 2, "unitprogress_viewed"),
            make_event(1, 1, POLL_TIMES[0], poll=3),
        ]
    )
    sessions_df = streaming.stream_study_sessions(
        spark, landing.path, str(tmp_path / "out")
    )
    assert rows(sessions_df) == to_multiset(
        (1, POLL_TIMES[0], POLL_TIMES[0] + HOUR, 3, 2)
    )


def test_late_reply_reassigns_crm_id_and_association(spark, landing, tmp_path):
    def collect_associations():
        associations_df = streaming.stream_associations(
            spark, landing.path, str(tmp_path / "out")
        )
        return rows(associations_df, "lms_user_id", "from_id", "to_id")

    instances_reply = make_reply(
        5, "instances", {"results": [result(91, 1, 10), result(92, 2, 10)]}
    )
    landing.add(crm_replies=[instances_reply, make_reply(6, "contacts", result(71, 1))])
    with pytest.raises(StreamingQueryException, match="Stopped"), fail_before_publish(
        "links"
    ):
        collect_associations()
    assert collect_associations() == to_multiset((1, 71, 91))
    landing.add(crm_replies=[instances_reply, make_reply(2, "contacts", result(71, 2))])
    assert collect_associations() == to_multiset((2, 71, 92))
    quarantined_df = (
        OutputFolder(spark, tmp_path / "out" / "link_ends").quarantine("replies").read()
    )
    assert rows(quarantined_df, "src_ord", "reason") == to_multiset((6, "id_taken"))


def test_new_assignment_updates_status_without_new_events(spark, landing, tmp_path):
    def collect_status():
        status_df = streaming.stream_assignment_answers(
            spark, landing.path, str(tmp_path / "out")
        )
        return rows(status_df, "lms_user_id", "units_answered", "all_answered")

    landing.add(
        course_details=[make_course_detail(5, assignments=[7])],
        unit_timeline=[make_event(7, 1), make_event(8, 2)],
    )
    assert collect_status() == to_multiset((1, 1, True))
    landing.add(course_details=[make_course_detail(5, assignments=[7, 8], poll=1)])
    assert collect_status() == to_multiset((1, 1, False), (2, 1, False))
    landing.add(unit_timeline=[make_event(8, 1)])
    assert collect_status() == to_multiset((1, 2, True), (2, 1, False))
