"""Keyed state stored in Spark bucketed tables, so upserts write only changed rows and joins do not shuffle the state.

A table version is a list of *layers*: directories written by ``bucketBy`` with the same bucket spec. They are read as one
bucketed table, which co-locates all rows of a key so the latest can be selected without a shuffle. A directory is
registered in the catalog only while being written or opened, and only as an external table, so dropping it deletes no files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from enrollsync.files import Journal, Location
from enrollsync.operators.keyed import latest_by_key
from enrollsync.session import WRITE_OPTIONS

LAYER_COLUMN = "layer"

MAX_LAYERS = 12
_BUCKET_BYTES = 128 << 20

# Maximum number of keys to inline in the query plan, where Spark can use them to prune buckets and Parquet pages.
SMALL_KEY_SET_LIMIT = 200


class BucketedTable:
    """A table version stored at ``path`` under ``root``. Older layers remain in the versions it was derived from."""

    def __init__(self, spark: SparkSession, root: str, path: str) -> None:
        self._spark = spark
        self._root = Location(spark, root).uri()
        self._path = path
        self._journal = Journal(spark, f"{root}/{path}/_journal")
        self._number, self._layout = self._journal.newest()

    def layers(self) -> list[str]:
        """Return the layer paths relative to the root, oldest first, or an empty list if this is not a bucketed table."""
        return self._layout.get("layers", [])

    def read(self) -> DataFrame:
        """Return the latest row per key, with the number of the version that wrote it in ``layer``."""
        df = self.all_rows()
        return (
            latest_by_key(df, self._layout["key"], [LAYER_COLUMN])
            if len(self.layers()) > 1
            else df
        )

    def all_rows(self) -> DataFrame:
        """Return the rows of all layers, including superseded ones."""
        return self._open(self._layout, self.layers())

    def changes(self) -> DataFrame:
        """Return the rows upserted by this version."""
        return self._open(self._layout, self.layers()[-1:]).filter(
            col(LAYER_COLUMN) == self._layout["number"]
        )

    def write(
        self,
        changes: DataFrame,
        key: Sequence[str],
        number: int,
        base: BucketedTable | None = None,
    ) -> None:
        """Write this version as ``base`` plus ``changes``, with one row per ``key``, bucketed by the first key column.

        Once there are too many layers, the small, most recent ones are compacted into the new layer. A full
        compaction, which also happens when the buckets have grown too large, recomputes the bucket count.
        """
        df, layer_sizes = changes.withColumn(LAYER_COLUMN, lit(number)), (
            base._layout["sizes"] if base else []
        )
        num_retained = base._layers_to_keep() if base else 0
        num_buckets = max(
            self._spark.sparkContext.defaultParallelism,
            sum(layer_sizes) // _BUCKET_BYTES,
        )
        num_buckets = base._layout["buckets"] if num_retained else num_buckets
        if num_retained < len(layer_sizes):
            df = df.unionByName(self._open(base._layout, base.layers()[num_retained:]))
            df = latest_by_key(df.repartition(num_buckets, key[0]), key, [LAYER_COLUMN])
        elif num_retained:
            # Each bucket is still written by one task, but Spark may coalesce a small change into fewer tasks than buckets.
            df = df.repartition(pmod(F.hash(key[0]), lit(num_buckets)))
        else:
            df = df.repartition(num_buckets, key[0])

        layer_path = f"{self._path}/{uuid.uuid4().hex}"
        writer = (
            df.write.format("parquet")
            .options(**WRITE_OPTIONS)
            .bucketBy(num_buckets, key[0])
            .sortBy(*key[::-1])
        )
        with self._table_name() as table_name:
            writer.saveAsTable(table_name, path=f"{self._root}/{layer_path}")
        self._layout = {
            "layers": [*(base.layers()[:num_retained] if base else []), layer_path],
            "sizes": [
                *layer_sizes[:num_retained],
                Location(self._spark, f"{self._root}/{layer_path}").total_size(),
            ],
            "number": number,
            "key": key,
            "buckets": num_buckets,
            "columns": ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes),
        }
        self._journal.add(self._number, self._layout)
        self._number += 1

    def _layers_to_keep(self) -> int:
        """Return how many of the oldest layers to exclude from compaction.

        To limit write amplification, an older layer is compacted only if the newer ones total at least half its size.
        """
        layer_sizes = self._layout["sizes"]
        if sum(layer_sizes) > 4 * _BUCKET_BYTES * self._layout["buckets"]:
            return 0
        if len(layer_sizes) < MAX_LAYERS:
            return len(layer_sizes)
        num_retained = MAX_LAYERS - 2
        while num_retained and layer_sizes[num_retained - 1] <= 2 * sum(
            layer_sizes[num_retained:]
        ):
            num_retained -= 1
        return num_retained

    def _open(self, layout: dict[str, Any], layers: Sequence[str]) -> DataFrame:
        with self._table_name() as table_name:
            bucket_clause = (
                f"CLUSTERED BY ({layout['key'][0]}) INTO {layout['buckets']:d} BUCKETS"
            )
            ddl = f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet {bucket_clause} LOCATION {{folders}}"
            self._spark.sql(ddl, folders=f"{self._root}/{{{','.join(layers)}}}")
            return self._spark.table(table_name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        table_name = f"enrollsync_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def filter_by_record_keys(
    state_df: DataFrame, records: DataFrame, may_be_few: bool = False
) -> DataFrame:
    """Return the state table rows whose ``record_key`` appears in ``records``, regardless of object type.

    The state table is not shuffled. If ``may_be_few`` is set and the key set is small, only matching buckets are read.
    """
    keys_df = records.select("record_key")
    if (
        may_be_few
        and len(key_rows := keys_df.take(SMALL_KEY_SET_LIMIT + 1))
        <= SMALL_KEY_SET_LIMIT
    ):
        return state_df.filter(col("record_key").isin([key for (key,) in key_rows]))
    return state_df.join(keys_df, "record_key", "left_semi")
