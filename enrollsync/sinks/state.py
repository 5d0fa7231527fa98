"""Sync state persisted between runs: the high-water mark, the id histories and the template catalog."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from enrollsync.files import Journal
from enrollsync.model import ENTITIES, Run
from enrollsync.operators.histories import union_histories
from enrollsync.operators.templates import build_initial_catalog
from enrollsync.session import built_once
from enrollsync.sinks.buckets import BucketedTable
from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.landing import Landing, empty_frame
from enrollsync.sources.schemas import LANDING_SCHEMAS

# Key columns of the tables that grow with the history. Each table is bucketed by its first key column.
_TABLE_KEYS = {
    "histories": ("record_key", "object_type"),
    "answers": ("record_key", "object_type"),
    "claims": ("record_key", "crm_id", "object_type"),
    "adoptions": ("record_key", "object_type", "run"),
    "attempts": ("record_key", "attempt", "object_type"),
    "merged_replies": ("ack_ord",),
}


class SyncState:
    """A snapshot of the state last committed to ``folder``.

    State that has never been committed is bootstrapped from the landed ``time_tracking``, history and
    ``template_property`` tables, which is how an existing installation is migrated. Without those tables,
    or with ``adopt_landed=False``, the high-water mark is 0 and the histories are empty.

    A job stages new table versions with :meth:`draft`. They all take effect atomically on
    :meth:`commit`, so an interrupted job leaves the state unchanged.
    """

    def __init__(
        self, landing: Landing, folder: str | None = None, adopt_landed: bool = True
    ) -> None:
        self.output = OutputFolder(landing.spark, folder)
        self.landing = landing
        self._adopt_landed = adopt_landed
        self.version, self._entry = self._journal().newest() if folder else (0, {})

    @property
    def last_run_ms(self) -> int | None:
        """Start time of the last completed run in this state directory, in epoch milliseconds."""
        return self._entry.get("mark")

    @property
    def last_run_us(self) -> int | None:
        """Start time of the last completed run, in epoch microseconds."""
        return _get_start_us(self._entry)

    @built_once
    def mark(self) -> int:
        """The high-water mark in epoch milliseconds. Changes with a later timestamp have not been synced yet."""
        if self.last_run_ms is not None:
            return self.last_run_ms
        latest_row = (
            self._landed("time_tracking").orderBy(desc("last_modified_time")).first()
        )
        return latest_row[0] if latest_row else 0

    @built_once
    def histories(self) -> DataFrame:
        """The union of the three id histories. Use ``Entity.history`` to select one of them."""
        saved_df = self.saved("histories")
        if saved_df is not None:
            return saved_df
        return union_histories(
            {entity: self._landed(entity.history_table) for entity in ENTITIES}
        )

    @built_once
    def catalog(self) -> DataFrame:
        saved_df = self.saved("catalog")
        return (
            build_initial_catalog(self.landing.or_empty("template_property"))
            if saved_df is None
            else saved_df
        )

    def reopened(self) -> SyncState:
        """Return a new snapshot of the latest committed state."""
        return SyncState(self.landing, self.output.folder, self._adopt_landed)

    def runs_since(self, start_us: int) -> list[int]:
        """Return the sorted start times, in microseconds, of completed runs that started at or after ``start_us``."""
        start_times = map(_get_start_us, self._journal().backwards())
        return sorted(
            set(
                takewhile(
                    lambda start: start is not None and start >= start_us, start_times
                )
            )
        )

    def path_of(self, name: str) -> str | None:
        """Return the relative path that holds the metadata of a state table's committed version. It is unique per version."""
        return self._entry.get("tables", {}).get(name)

    def folders(self) -> set[str]:
        """Return the directories under ``versions`` that this state references. A retention policy may delete the rest."""
        table_paths = self._entry.get("tables", {}).values()
        referenced_paths = [
            *table_paths,
            *(layer for path in table_paths for layer in self._bucketed(path).layers()),
        ]
        return {
            f"{self.output.folder}/versions/{path.split('/')[1]}"
            for path in referenced_paths
        }

    def saved(self, name: str, draft: OutputFolder | None = None) -> DataFrame | None:
        """Read a state table from ``draft``, falling back to the committed version. Return None if neither exists."""
        path = (
            self._drafted_path(draft, name)
            if draft and draft.table(name).exists()
            else self.path_of(name)
        )
        if path is None:
            return None
        table = self._bucketed(path)
        df = table.read() if table.layers() else self.output.table(path).read()
        # A null change is a tombstone for a record whose only id was reassigned to another record by a late reply.
        return df.filter("change IS NOT NULL") if name == "histories" else df

    def with_superseded(self, name: str) -> DataFrame:
        """Read a committed table without deduplicating it. This avoids a sort but may include superseded rows."""
        table = self._bucketed(self.path_of(name))
        return table.all_rows() if table.layers() else self.saved(name)

    def upsert(
        self, draft: OutputFolder, name: str, changes: DataFrame
    ) -> BucketedTable:
        """Stage the next version of a keyed state table in ``draft``, writing only the ``changes``."""
        path = self.path_of(name)
        key_columns = _TABLE_KEYS[name]
        base = path and self._bucketed(path)
        table = self._bucketed(self._drafted_path(draft, name))
        if base and not base.layers():
            # Earlier releases stored plain Parquet; migrate it to become the first layer.
            table.write(self.saved(name), key_columns, self.version)
            base = table
        table.write(changes, key_columns, self.version + 1, base)
        return table

    def draft(self, label: str) -> OutputFolder:
        """Return the staging directory for the next state table versions. A restarted job gets the same directory."""
        return OutputFolder(
            self.output.spark,
            f"{self.output.folder}/versions/{self.version + 1}-{label}",
        )

    def commit(
        self,
        draft: OutputFolder,
        tables: Iterable[str],
        run: Run | None = None,
        drop: Iterable[str] = (),
    ) -> None:
        """Commit the named tables that exist in ``draft`` and advance the high-water mark to the start of ``run``.

        Tables in ``drop`` are removed from the state, but their files are not deleted.
        """
        retained_paths = {
            name: path
            for name, path in self._entry.get("tables", {}).items()
            if name not in drop
        }
        staged_paths = {
            name: self._drafted_path(draft, name)
            for name in tables
            if draft.table(name).exists()
        }
        mark_fields = (
            {} if run is None else {"mark": run.start_ms, "extra_us": run.extra_us}
        )
        self._journal().add(
            self.version,
            self._entry | mark_fields | {"tables": retained_paths | staged_paths},
        )

    def _drafted_path(self, draft: OutputFolder, name: str) -> str:
        return f"{draft.folder}/{name}".removeprefix(f"{self.output.folder}/")

    def _bucketed(self, path: str) -> BucketedTable:
        return BucketedTable(self.output.spark, self.output.folder, path)

    def _journal(self) -> Journal:
        return Journal(self.output.spark, f"{self.output.folder}/_journal")

    def _landed(self, name: str) -> DataFrame:
        return (
            self.landing.or_empty(name)
            if self._adopt_landed
            else empty_frame(self.output.spark, LANDING_SCHEMAS[name])
        )


def _get_start_us(entry: dict[str, Any]) -> int | None:
    return entry["mark"] * 1000 + entry.get("extra_us", 0) if "mark" in entry else None
