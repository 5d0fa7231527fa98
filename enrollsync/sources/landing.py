"""Access to the landing zone, where LMS documents and CRM replies arrive as Parquet."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from enrollsync.files import Location
from enrollsync.session import enable_skew_handling
from enrollsync.sinks.tables import Table
from enrollsync.sources.schemas import LANDING_SCHEMAS, RAW_RESPONSE_TABLES

# A single medium-sized file has too few row groups to use all cores, so it is repartitioned first if converting
# a row costs far more than shuffling it. Directories and large files are never repartitioned for this purpose.
_COSTLY_TO_CONVERT = ("course_list", "user_details", *RAW_RESPONSE_TABLES)
_FEW_ROW_GROUPS_SIZE_RANGE = range(2**21, 2**28)
_BYTES_PER_TASK = 2**18

# Table of events that were fetched but were missing from the landed timeline.
TIMELINE_BACKFILL = "timeline_backfill"


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


class Landing(Mapping[str, DataFrame]):
    """A mapping from landing table names to DataFrames.

    Each table is read from a file or directory named ``<name>.parquet``, falling back to a :class:`Table`
    named ``<name>``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        enable_skew_handling(spark)
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table, pinning its file listing on first access so that all job steps see the same snapshot."""
        if name not in self._opened:
            df = self._open(name)
            self._opened.setdefault(
                name, self.with_backfill(df) if name == "unit_timeline" else df
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in LANDING_SCHEMAS and (
            self._parquet(name).exists() or self._table(name).exists()
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in LANDING_SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it does not exist."""
        return (
            self[name]
            if name in self
            else empty_frame(self.spark, LANDING_SCHEMAS[name])
        )

    def with_backfill(self, timeline: DataFrame) -> DataFrame:
        """Union the timeline with the backfilled events, if the backfill table exists."""
        backfill = self._table(TIMELINE_BACKFILL)
        return (
            timeline.unionByName(backfill.read().select(timeline.columns))
            if backfill.exists()
            else timeline
        )

    def can_stream(self, name: str) -> bool:
        """Return whether the table exists as landed Parquet files. Tables written by a job cannot be streamed."""
        return self._parquet(name).exists()

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream."""
        reader = self.spark.readStream.schema(LANDING_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        parquet_path = self._parquet(name)
        if parquet_path.file_size() is None:
            return reader.parquet(parquet_path.path)
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        return reader.parquet(f"{self._folder}/{{{name}}}.parquet")

    def _open(self, name: str) -> DataFrame:
        parquet_path = self._parquet(name)
        if not parquet_path.exists() and self._table(name).exists():
            return self._table(name).read()
        size = parquet_path.file_size()
        df = self.spark.read.schema(LANDING_SCHEMAS[name]).parquet(parquet_path.path)
        if (
            name in _COSTLY_TO_CONVERT
            and size is not None
            and size in _FEW_ROW_GROUPS_SIZE_RANGE
        ):
            return df.repartition(
                min(self.spark.sparkContext.defaultParallelism, size // _BYTES_PER_TASK)
            )
        return df

    def _parquet(self, name: str) -> Location:
        return Location(self.spark, f"{self._folder}/{name}.parquet")

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self._folder}/{name}")
