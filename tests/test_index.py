"""Check that indexing the landing tables lets a run produce the same messages while scanning far less data."""

import random
from pathlib import Path

from enrollsync import plans
from enrollsync.model import DEFAULT_RUN, Run
from enrollsync.operators import rosters
from enrollsync.plans.extract import Extract
from tests import brute_force
from tests.support import (
    ANSWERED_EVENT,
    to_multiset,
    make_course,
    make_course_detail,
    enrollment,
    make_event,
    frame,
    records,
    rows,
    make_user_detail,
)


def corrupt_files(files):
    """Corrupt files on purpose, so that the test fails if they are read."""
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


def test_indexed_run_sends_same_messages(spark, sample, tmp_path):
    plans.index_landing(spark, sample.path, str(tmp_path), shards=4)
    assert rows(plans.sync_run(spark, sample.path, str(tmp_path))) == to_multiset(
        *brute_force.expected_outbox(sample)
    )


def test_small_run_reads_only_new_files_and_matching_partitions(
    spark, landing, tmp_path, capsys
):
    state_dir = tmp_path / "state"
    assert rows(
        plans.index_landing(spark, landing.path, str(state_dir), shards=16), "entries"
    ) == {(0,): 3}
    landing.add(
        course_list=[make_course(0, 5, custom_field_7="always due")],
        course_details=[
            make_course_detail(
                course_id, users=[course_id, course_id + 1], assignments=[7]
            )
            for course_id in range(100)
        ],
        user_details=[
            make_user_detail(user_id, user_id, [enrollment(5)])
            for user_id in range(100)
        ],
        unit_timeline=[make_event(7, 5)],
    )
    plans.index_landing(spark, landing.path, str(state_dir))
    corrupt_files(
        file
        for name in ("*_details", "unit_timeline")
        for file in Path(landing.path).glob(f"{name}.parquet/*")
    )
    required_partitions = {
        f"shard={shard}"
        for (shard,) in rows(spark.range(5, 7).selectExpr("pmod(xxhash64(id), 16)"))
    }
    pruned_files = [
        file
        for file in state_dir.glob("index/*_details/*/*.parquet")
        if file.parent.name not in required_partitions
    ]
    assert len(pruned_files) > 24
    corrupt_files(pruned_files)

    def sync_and_get_completion(run):
        messages = records(
            plans.sync_run(spark, landing.path, str(state_dir), run=run).filter(
                "object_type = 'instances'"
            )
        )
        return {
            message["record_key"]: '"assignment_complete":"Yes"' in message["payload"]
            for message in messages
        }

    assert sync_and_get_completion(DEFAULT_RUN) == {"5:5": True, "6:5": False}
    landing.add(unit_timeline=[make_event(7, 6)])
    assert sync_and_get_completion(Run(DEFAULT_RUN.start_ms + 1)) == {
        "5:5": True,
        "6:5": True,
    }

    extract = Extract.open(spark, landing.path, str(state_dir)).indexed()
    for details_df in (extract.user_details, extract.course_details):
        details_df.explain("formatted")
        assert "dynamicpruningexpression(shard" in capsys.readouterr().out


def test_bitmaps_return_exact_submitters_across_overlapping_batches(spark):
    rng = random.Random(1)
    user_ids = [*range(-70, 70), 2**63 - 1, -(2**63)]
    events = [
        (rng.randrange(6), rng.choice([ANSWERED_EVENT, "viewed"]), rng.choice(user_ids))
        for _ in range(600)
    ]
    events += [
        (0, ANSWERED_EVENT, None),
        (0, ANSWERED_EVENT, 2**63 - 1),
        (0, ANSWERED_EVENT, -(2**63)),
    ]
    course_units = [(1, 0), (1, 1), (2, 1), (3, 9)]
    first_batch_df, second_batch_df = (
        frame(spark, "unit_id event_type user_id", batch)
        for batch in (events[:400], events[300:])
    )
    actual_df = rosters.get_submitters_from_bitmaps(
        frame(
            spark,
            "lms_course_id lms_user_id",
            [(course_id, user_id) for course_id in range(5) for user_id in user_ids],
        ),
        frame(spark, "lms_course_id unit_id", course_units),
        rosters.build_answer_bitmaps(first_batch_df).union(
            rosters.build_answer_bitmaps(second_batch_df)
        ),
    )
    assert rows(actual_df) == to_multiset(
        *{
            (course_id, user_id)
            for course_id, unit_id in course_units
            for user_id in user_ids
            if (unit_id, ANSWERED_EVENT, user_id) in events
        }
    )
