"""Test that state table writes scale with the size of the change and that joins do not shuffle the state tables."""

import random
import re

import pytest

from enrollsync import plans
from enrollsync.model import CONTACTS, ENTITIES
from enrollsync.operators import messages
from enrollsync.operators.histories import SAVED_COLUMNS
from enrollsync.plans.replies import IdMerge
from enrollsync.sinks import buckets
from enrollsync.sinks.state import SyncState
from enrollsync.sources.landing import Landing
from tests.support import LandingFolder, to_multiset, frame, make_reply, result, rows


def get_parquet_size_bytes(directory):
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def measure_incremental_merge(spark, base_dir, num_contacts):
    """Return the sync state and the bytes written by merging one additional reply.

    The initial state holds ``num_contacts`` contacts and a tenth as many rejected replies.
    """
    landing = LandingFolder(base_dir / "landing").add(
        contact_history=[
            {"lms_user_id": user_id, "crm_contact_id": 7 * user_id}
            for user_id in range(num_contacts)
        ],
        crm_replies=[
            make_reply(
                user_id, "contacts", result(7 * user_id + 7, user_id), user_id=user_id
            )
            for user_id in range(num_contacts // 10)
        ],
    )
    plans.merge_id_history(spark, landing.path, str(base_dir / "state"))
    bytes_before = get_parquet_size_bytes(base_dir / "state")
    landing.add(
        crm_replies=[make_reply(num_contacts, "contacts", result(1, 5), user_id=5)]
    )
    changed_df = plans.merge_id_history(
        spark, landing.path, str(base_dir / "state")
    ).filter("change != 'kept'")
    assert rows(changed_df) == to_multiset(("contacts", "5", 1, "replaced"))
    return (
        SyncState(Landing(spark, landing.path), str(base_dir / "state")),
        get_parquet_size_bytes(base_dir / "state") - bytes_before,
    )


def test_write_size_is_independent_of_history_size_and_joins_do_not_shuffle_history(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    _, small_delta_bytes = measure_incremental_merge(session, tmp_path / "small", 5_000)
    state, large_delta_bytes = measure_incremental_merge(
        session, tmp_path / "large", 100_000
    )
    assert (
        large_delta_bytes == pytest.approx(small_delta_bytes, rel=0.05)
        and large_delta_bytes
        < get_parquet_size_bytes(tmp_path / "large" / "state") / 100
    )

    staged_df = frame(session, "lms_user_id lms_course_id", [(5, 5), (-1, -1)])
    for entity in ENTITIES:
        for join_fn in (messages.to_create, messages.to_update, messages.with_crm_id):
            join_fn(staged_df, state.histories, entity).explain()
            staged_plan, history_plan = re.split(
                r"\n +\+- Sort \[", capsys.readouterr().out, maxsplit=1
            )
            assert (
                "Exchange" in staged_plan
                and "Bucketed: true" in history_plan
                and "Exchange" not in history_plan
            )
    assert rows(
        messages.with_crm_id(staged_df, state.histories, CONTACTS), "crm_id"
    ) == to_multiset((1,), (None,))
    buckets.filter_by_record_keys(
        state.histories, frame(session, "record_key", [("5",)]), may_be_few=True
    ).explain()
    assert "SelectedBucketsCount: 1 out of" in capsys.readouterr().out
    assert session.catalog.listTables() == []


def test_compacts_layers_and_keeps_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_LAYERS", 4)
    monkeypatch.setattr(buckets, "_BUCKET_BYTES", 20_000)
    rng, expected, table, base_layers = random.Random(1), {}, None, []
    for version, num_changes in enumerate([20_000, 3, 0, 3, 3, 30_000, 3, 3]):
        changes = {
            key: rng.random()
            for key in rng.sample(range(max(num_changes, 6)), num_changes)
        }
        previous_table = table
        table = buckets.BucketedTable(
            spark, str(tmp_path / "it's a root"), f"versions/{version}"
        )
        table.write(
            spark.createDataFrame(changes.items(), "key bigint, value double"),
            ["key"],
            version,
            previous_table,
        )
        expected |= changes
        assert rows(table.read(), "key", "value") == rows(
            [dict(enumerate(item)) for item in expected.items()]
        )
        assert table.changes().count() == num_changes and len(table.layers()) <= 4
        base_layers.append(table.layers()[0])
    assert len(set(base_layers[:6])) == 1 and base_layers[-1] != base_layers[0]


def test_migrates_histories_saved_as_plain_parquet(spark, landing, tmp_path):
    landing.add(crm_replies=[make_reply(1, "contacts", result(71, 1))])
    merge = IdMerge.open(spark, landing.path, str(tmp_path / "state"))
    draft = merge.state.draft("plain")
    draft.table("histories", ["object_type"]).replace(
        merge.preview().select(SAVED_COLUMNS)
    )
    draft.table("merged_replies").replace(frame(spark, "ack_ord", [(1,)]))
    merge.state.commit(draft, IdMerge.TABLES)

    landing.add(crm_replies=[make_reply(2, "contacts", result(72, 2))])
    merged_df = plans.merge_id_history(spark, landing.path, str(tmp_path / "state"))
    assert rows(merged_df, "crm_id", "change") == to_multiset(
        (71, "kept"), (72, "inserted")
    )
    assert merge.state.reopened().folders() == {f"{tmp_path}/state/versions/2-ids"}
