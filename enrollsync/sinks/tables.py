"""Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones are durable. Instead, each write goes to
its own directory and is committed by a journal entry that lists the directories making up the table::

    <table>/write=3-9f2c.../part-....parquet
    <table>/_journal/0000000003.json

Readers see either the old rows or the new ones, a failed write has no effect, and a job may read a table while
overwriting it. Directories that the latest entry no longer references are left to the deployment's retention policy.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from enrollsync.files import Journal
from enrollsync.operators.keyed import lookup_join
from enrollsync.session import WRITE_OPTIONS, built_once, new_scratch_path

log = logging.getLogger(__name__)

COMPACTION_FAN_IN = 16

Tag = int | str | None


class TablePart(TypedDict):
    """One data directory of a table and the number of appends it contains."""

    folder: str
    appends: int


class Table:
    """A journaled Parquet table that supports one writer at a time.

    A write may carry a ``tag``, such as a batch id, which lets a restarted job detect that it was already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        fan_in: int = COMPACTION_FAN_IN,
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._fan_in = fan_in
        self._journal = Journal(spark, f"{path}/_journal")

    def exists(self) -> bool:
        return self._journal.newest()[0] > 0

    def tag(self) -> Tag:
        """Return the tag of the latest write."""
        return self._journal.newest()[1].get("tag")

    def folders(self) -> list[str]:
        """Return the Parquet directories of the current version, for readers that do not use this class."""
        return [f"{self.path}/{part['folder']}" for part in self._current()["parts"]]

    def read(self) -> DataFrame:
        return self._load(self._current())

    def replace(self, df: DataFrame, tag: Tag = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as read back from storage."""
        return self._write(df, tag, keep=[])

    def append(self, df: DataFrame, tag: Tag = None) -> DataFrame:
        """Append ``df`` to the table and return only the appended rows, as read back from storage.

        The write is skipped if the latest write has the same tag, so replaying a batch is idempotent.
        """
        if tag is not None and self.tag() == tag:
            return self._load(self._current(), last=1)
        return self._write(df, tag, keep=self._compact())

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _compact(self) -> list[TablePart]:
        """Compact the last ``fan_in`` parts into one while they have equal append counts, and return all parts.

        This keeps both the number of parts and the write amplification logarithmic in the number of appends.
        """
        while True:
            entry = self._journal.newest()[1]
            parts = entry.get("parts", [])
            append_counts = [part["appends"] for part in parts[-self._fan_in :]]
            if len(append_counts) < self._fan_in or len(set(append_counts)) > 1:
                return parts
            self._write(
                self._merge(self._load(entry, last=self._fan_in)),
                None,
                parts[: -self._fan_in],
                sum(append_counts),
            )

    def _write(
        self, df: DataFrame, tag: Tag, keep: list[TablePart], num_appends: int = 1
    ) -> DataFrame:
        version = self._journal.newest()[0]
        folder = f"write={version + 1}-{uuid.uuid4().hex}"
        df.write.options(**WRITE_OPTIONS).partitionBy(*self._partition_by).parquet(
            f"{self.path}/{folder}"
        )
        entry = {
            "parts": [*keep, TablePart(folder=folder, appends=num_appends)],
            "tag": tag,
            "schema": df.schema.jsonValue(),
        }
        self._journal.add(version, entry)
        log.info("wrote %s", self.path)
        return self._load(entry, last=1)

    def _current(self) -> dict[str, Any]:
        version, entry = self._journal.newest()
        if not version:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return entry

    def _load(self, entry: dict[str, Any], last: int | None = None) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        parts = entry["parts"] if last is None else entry["parts"][-last:]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{part['folder']}" for part in parts)
        ).selectExpr(*schema.names)


class MergeOnReadTable(Table):
    """A merge-on-read table whose upsert cost scales with the size of the change rather than the size of the table.

    Changes are appended, and ``merge_fn`` combines rows with the same key on read or during compaction. It must
    give the same result regardless of how the rows are batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        fan_in: int = COMPACTION_FAN_IN,
    ) -> None:
        super().__init__(spark, path, partition_by, fan_in)
        self._combine = merge_fn

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the merged rows, optionally filtered by a semi join on the key columns in ``matching``."""
        entry = self._current()
        df = self._load(entry)
        if matching is not None:
            for column in set(self._partition_by) & set(matching.columns):
                partition_values = [
                    value for (value,) in matching.select(column).distinct().collect()
                ]
                df = df.filter(df[column].isin(partition_values))
            df = lookup_join(df, matching.distinct(), matching.columns, "left_semi")
        return self._merge(df) if len(entry["parts"]) > 1 else df

    def changes(self) -> DataFrame:
        """Return the unmerged rows, including superseded ones. This does not require a shuffle."""
        return super().read()

    def upsert(self, changes: DataFrame, tag: Tag = None) -> DataFrame:
        """Upsert ``changes``, which must already be merged by key, and return them as read back from storage."""
        return self.append(changes, tag)

    def _merge(self, df: DataFrame) -> DataFrame:
        return self._combine(df)


class OutputFolder:
    """The output directory for a job's tables. Defaults to a new directory under the shared scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self._named_folder = folder

    @built_once
    def folder(self) -> str:
        return (
            str(self._named_folder).rstrip("/")
            if self._named_folder
            else new_scratch_path(self.spark, "output")
        )

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", partition_by)

    def merged_table(
        self,
        name: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark, f"{self.folder}/{name}", merge_fn, partition_by
        )

    def quarantine(self, source: str) -> Table:
        """Return the quarantine table for records rejected from ``source``."""
        return self.table(f"quarantine/{source}")
