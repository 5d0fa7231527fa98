from functools import partial

import pytest
from pyspark.errors import PySparkException

from enrollsync.files import Journal, Location
from enrollsync.operators.keyed import latest_by_key
from enrollsync.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from enrollsync.sinks.state import SyncState
from enrollsync.sinks.tables import MergeOnReadTable, Table
from enrollsync.sources.landing import Landing
from tests.support import to_multiset, frame, rows


def test_table_can_be_overwritten_by_query_over_itself(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    assert (
        rows(table.read())
        == rows(spark.read.parquet(*table.folders()))
        == to_multiset((1,), (2,))
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('lost')) AS id")
        )
    assert rows(table.read()) == to_multiset((0,), (1,))


def test_write_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for row_count in (1, 2):
        Table(spark, str(tmp_path)).replace(spark.range(row_count))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = frame(spark, "kind value", [("a", 1)]).limit(0)
    Table(spark, str(tmp_path), ["kind"]).replace(empty_df)
    stored_df = Table(spark, str(tmp_path)).read()
    assert (stored_df.dtypes, stored_df.count()) == (empty_df.dtypes, 0)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        Table(spark, str(tmp_path)).read()


def test_upserts_survive_replays_and_compaction(spark, tmp_path):
    deduplicate = partial(latest_by_key, keys=["key"], order=["batch"])
    table = MergeOnReadTable(
        spark, str(tmp_path), deduplicate, partition_by=["key"], fan_in=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        changes_df = frame(
            spark, "key batch", [("all", batch_id), (f"only{batch_id}", batch_id)]
        )
        assert rows(table.upsert(changes_df, tag=batch_id)) == rows(changes_df)
    assert rows(table.read()) == to_multiset(
        ("all", 4), *((f"only{batch_id}", batch_id) for batch_id in range(5))
    )
    assert rows(table.read(matching=frame(spark, "key", [("all",)]))) == to_multiset(
        ("all", 4)
    )
    assert len(table.folders()) == 2


def test_repeated_appends_are_compacted(spark, tmp_path):
    table = Table(spark, str(tmp_path), fan_in=3)
    for index in range(13):
        table.append(spark.range(index, index + 1, numPartitions=1))
    assert rows(table.read()) == rows(spark.range(13))
    assert len(table.folders()) == 3


def test_journal_returns_latest_entry_and_rejects_conflicting_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.newest() == (0, {})
    for version in range(1, 12):
        journal.add(version - 1, {"number": version})
        assert journal.newest() == (version, {"number": version})
    with pytest.raises(FileExistsError):
        journal.add(10, {})


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:").strip("/") in file for file in files
    )


def test_cluster_never_falls_back_to_local_scratch_dir(spark, landing, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, name, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert new_scratch_path(spark, "rows").startswith(
        Location.temporary_root(spark).uri()
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        new_scratch_path(spark, "rows")
    assert SyncState(Landing(spark, landing.path)).last_run_ms is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_scratch_scope_deletes_only_files_created_within_scope(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope():
        [files] = run_concurrently(
            spark, lambda: materialize(spark.range(3), "dropped").inputFiles()
        )
    assert files and not any(Location(spark, file).exists() for file in files)
    assert outer_df.count() == 3
