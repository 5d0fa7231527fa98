"""An index over the landed tables that lets a run read only the data it needs instead of scanning the full history.

Detail tables are copied into shards partitioned by a hash of their id, so a run reads only the shards of its users and
courses. The timeline is aggregated into bitmaps of the users who answered each unit. Both are updated incrementally by
streaming queries over the landed files, which process each file once and do not detect modified or deleted files.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from enrollsync.files import Location
from enrollsync.operators import rosters
from enrollsync.operators.keyed import lookup_join, prefilter_by_bitmap
from enrollsync.session import run_concurrently
from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.landing import Landing, empty_frame
from enrollsync.sources.schemas import LANDING_SCHEMAS

DETAIL_TABLES = ("user_details", "course_details")
ANSWER_BITMAPS = "answer_bitmaps"

MAX_SHARDS = 1 << 16
_SHARD_COLUMN = "shard"


class LandingIndex:
    """An optional index stored in the state directory. Call :meth:`create` to enable it."""

    def __init__(self, landing: Landing, output: OutputFolder) -> None:
        self._landing = landing
        self._output = OutputFolder(landing.spark, f"{output.folder}/index")
        self._settings = Location(
            landing.spark, f"{self._output.folder}/_settings.json"
        )

    def create(self, num_shards: int) -> None:
        """Create the index if it does not exist. An existing index keeps its shard count."""
        if not 0 < num_shards <= MAX_SHARDS:
            raise ValueError(f"need 1 to {MAX_SHARDS} shards")
        if not self._settings.exists():
            self._settings.publish_json({"shards": num_shards})

    def tables(
        self, names: Sequence[str] = (*DETAIL_TABLES, ANSWER_BITMAPS)
    ) -> Mapping[str, DataFrame]:
        """Return the landed tables. If the index exists, the named tables are refreshed and read from it."""
        if not self._settings.exists():
            return self._landing
        names = [
            name
            for name in names
            if self._landing.can_stream(
                name if name in DETAIL_TABLES else "unit_timeline"
            )
        ]
        refresh_actions = (
            self._bitmaps if name == ANSWER_BITMAPS else partial(self._details, name)
            for name in names
        )
        return ChainMap(
            dict(zip(names, run_concurrently(self._landing.spark, *refresh_actions))),
            self._landing,
        )

    def _details(self, name: str) -> DataFrame:
        settings = self._settings.read_json()
        path = f"{self._output.folder}/{name}"
        sharded_df = self._landing.stream(name).withColumn(
            _SHARD_COLUMN, _compute_shard(settings["shards"])
        )
        writer = (
            sharded_df.repartition(_SHARD_COLUMN)
            .writeStream.format("parquet")
            .partitionBy(_SHARD_COLUMN)
            .option("path", path)
        )
        self._catch_up(name, writer)
        return (
            self._landing.spark.read.schema(sharded_df.schema)
            .parquet(path)
            .withMetadata(_SHARD_COLUMN, settings)
        )

    def _bitmaps(self) -> DataFrame:
        table = self._output.merged_table(ANSWER_BITMAPS, rosters.merge_bitmaps)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(rosters.build_answer_bitmaps(batch_df), batch_id)

        answers = self._landing.stream("unit_timeline").filter(
            col("event_type") == rosters.ANSWER_EVENT
        )
        self._catch_up(
            ANSWER_BITMAPS,
            answers.select("unit_id", "event_type", "user_id").writeStream.foreachBatch(
                upsert_batch
            ),
        )
        empty_timeline = empty_frame(
            self._landing.spark, LANDING_SCHEMAS["unit_timeline"]
        )
        backfill_bitmaps = rosters.build_answer_bitmaps(
            self._landing.with_backfill(empty_timeline)
        )
        return (
            table.changes().unionByName(backfill_bitmaps)
            if table.exists()
            else backfill_bitmaps
        )

    def _catch_up(self, name: str, writer: DataStreamWriter) -> None:
        checkpoint_dir = f"{self._output.folder}/_checkpoints/{name}"
        writer.trigger(availableNow=True).option(
            "checkpointLocation", checkpoint_dir
        ).start().awaitTermination()


def filter_details_by_ids(details: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the detail rows whose ``id`` is in ``ids``. For an indexed table, only the matching shards are read."""
    return lookup_join(_prune_shards(details, ids), ids, ["id"], "left_semi")


def prefilter_details_by_ids(details: DataFrame, ids: DataFrame) -> DataFrame:
    """Like :func:`filter_details_by_ids`, but avoids a shuffle and may return false positives."""
    return prefilter_by_bitmap(_prune_shards(details, ids), ids, "id")


def _prune_shards(details: DataFrame, ids: DataFrame) -> DataFrame:
    if _SHARD_COLUMN not in details.columns:
        return details
    shards_df = ids.select(
        _compute_shard(details.schema[_SHARD_COLUMN].metadata["shards"]).alias(
            _SHARD_COLUMN
        )
    ).distinct()
    # Dynamic partition pruning requires a filter on the other side of the join. That side has at most MAX_SHARDS rows.
    return details.join(
        broadcast(shards_df.filter(col(_SHARD_COLUMN) >= 0)), _SHARD_COLUMN, "left_semi"
    ).drop(_SHARD_COLUMN)


def _compute_shard(num_shards: int) -> Column:
    return pmod(xxhash64("id"), lit(num_shards)).cast("int")
