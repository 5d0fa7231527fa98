"""Approximate Euclidean nearest-neighbor search with an LSH Forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree hashes a vector to 64 hyperplane sign bits and is stored as a sorted array of these hashes, so a prefix maps
to a contiguous range. A query descends to its longest matching prefix and then ascends all trees in lockstep, scoring
the candidates that each shorter prefix adds. It stops once any vector closer than its k-th best would have been found
with the target probability (Aumueller et al., ESA 2019), so the recall guarantee holds for any distribution: queries
stop deep in the trees on clustered data and ascend further on uniform data.

Vectors are hash-partitioned by id into shards, each with its own forest, and blocks of queries are replicated to every
shard. A task holds one shard and one block, regardless of how many vectors are identical.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from enrollsync.llm.arrays import concat_ranges
from enrollsync.operators.keyed import top_n_per_key

HASH_BITS = 64

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    trees: int = 128,
    shard_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbors of each query.

    Returns ``query_id``, ``rank`` (starting at 1), ``vec_id`` and ``score`` (the exact distance).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each true neighbor is found with
    probability at least ``recall``. A query never matches its own id, and ties are broken by the smaller id. Rows with
    a null id are skipped, as are vectors that are null, all zero, or contain a null or non-finite component. Only
    vectors of the same dimension are compared. Rows that share an id are deduplicated, keeping the smallest distance.
    If either input is empty, so is the result.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("need k of 1 or more, and a recall above 0 and at most 1")
    num_shards, num_blocks = (
        max(1, math.ceil(df.count() / shard_rows)) for df in (vectors, queries)
    )

    def search_tile(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        if not len(index_table) or not len(query_table):
            return _RESULT_SCHEMA.empty_table()
        query_ids = query_table["vec_id"].to_numpy()
        forest = PrefixForest(
            index_table["vec_id"].to_numpy(),
            _embedding_matrix(index_table),
            trees,
            seed,
        )
        ids, distances = zip(
            *forest.search(query_ids, _embedding_matrix(query_table), k, recall)
        )
        result_query_ids = np.repeat(
            query_ids, [len(neighbor_ids) for neighbor_ids in ids]
        )
        return pa.table(
            [result_query_ids, np.concatenate(ids), np.concatenate(distances)],
            schema=_RESULT_SCHEMA,
        )

    tile_key = ["width", "shard", "block"]
    index_side = _filter_valid_vectors(vectors).select(
        "*",
        _hash_partition_id(num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    query_side = _filter_valid_vectors(queries).select(
        "*",
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
    )
    # Tiles are small but compute-heavy, so give each its own task rather than letting AQE coalesce them by size.
    num_partitions = min(
        4 * num_shards * num_blocks,
        64 * vectors.sparkSession.sparkContext.defaultParallelism,
    )
    index_side, query_side = (
        df.repartition(num_partitions, *tile_key).groupBy(tile_key)
        for df in (index_side, query_side)
    )
    neighbors = index_side.cogroup(query_side).applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    deduplicated = neighbors.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return top_n_per_key(deduplicated, ["query_id"], ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


class PrefixForest:
    """An LSH Forest index over one shard of vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int
    ) -> None:
        id_order = np.argsort(ids, kind="stable")
        self._ids = ids[id_order]
        self._vectors = vectors[id_order]
        self._center = self._vectors.mean(axis=0)
        radii = np.linalg.norm(self._vectors - self._center, axis=1)
        self._radii = radii.min(), radii.max()
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1], HASH_BITS), np.float32
        )
        hashes = self._hash(self._vectors)
        self._rows = hashes.argsort(axis=1).astype(np.int32)
        self._strings = np.take_along_axis(hashes, self._rows, axis=1)
        self.measured = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        recall: float,
        batch_size: int = 512,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the neighbor ids and distances for each query. ``measured`` counts the distance computations."""
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        )
        return [
            top_k
            for batch in batches
            for top_k in self._ascend(query_ids[batch], queries[batch], k, recall)
        ]

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit hashes, indexed by tree and vector."""
        centered = vectors - self._center
        directions = (
            centered / np.maximum(np.abs(centered).max(axis=1, keepdims=True), 1e-300)
        ).astype(np.float32)
        sign_bits = [
            np.packbits(directions @ planes > 0, axis=1).view(">u8")[:, 0]
            for planes in self._planes
        ]
        return np.array(sign_bits, np.uint64)

    def _positions(self, hashes: np.ndarray, side: str) -> np.ndarray:
        return np.array(
            [
                tree.searchsorted(targets, side)
                for tree, targets in zip(self._strings, hashes)
            ]
        )

    def _descend(self, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the length of each query's longest matching prefix in any tree.

        The longest match is always adjacent to the query's insertion position.
        """
        last_index = self._strings.shape[1] - 1
        adjacent = (
            np.take_along_axis(
                self._strings, np.clip(positions - offset, 0, last_index), axis=1
            )
            for offset in (0, 1)
        )
        differences = np.minimum(*(hashes ^ neighbor for neighbor in adjacent)).min(
            axis=0
        )
        return np.array(
            [HASH_BITS - difference.bit_length() for difference in differences.tolist()]
        )

    def _ascend(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> list[tuple]:
        num_trees, num_vectors = self._strings.shape
        hashes = self._hash(queries)
        lows = highs = self._positions(hashes, "left")
        max_depths = self._descend(hashes, lows)
        tree_starts = np.tile(np.arange(num_trees) * num_vectors, 2)
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        seen = query_ids[:, None] == self._ids
        searching = np.ones(len(queries), bool)
        for depth in range(max_depths.max(), -1, -1):
            if not (active := np.flatnonzero(searching & (max_depths >= depth))).size:
                continue
            suffix_mask = np.uint64((1 << HASH_BITS - depth) - 1)
            prev_lows, prev_highs = lows, highs
            lows = self._positions(hashes & ~suffix_mask, "left")
            highs = self._positions(hashes | suffix_mask, "right")
            starts = np.vstack([lows, prev_highs])
            lengths = np.vstack([prev_lows - lows, highs - prev_highs])
            for query in active:
                rows = self._rows.take(
                    concat_ranges(tree_starts + starts[:, query], lengths[:, query])
                )
                rows = np.flatnonzero(np.bincount(rows[~seen[query, rows]]))
                seen[query, rows] = True
                _, distances = top_k[query] = self._improved(
                    top_k[query], queries[query], rows, k
                )
                if len(distances) == k and recall < 1:
                    collision_prob = (
                        self._least_agreement(queries[query], distances[-1]) ** depth
                    )
                    searching[query] = (1 - collision_prob) ** num_trees > 1 - recall
        return top_k

    def _improved(
        self, top_k: tuple, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the candidate ``rows`` into ``top_k`` and return the ``k`` nearest distinct ids and their distances."""
        self.measured += len(rows)
        ids = np.concatenate([top_k[0], self._ids[rows]])
        distances = np.concatenate(
            [top_k[1], np.sqrt(np.square(self._vectors[rows] - query).sum(axis=1))]
        )
        if len(top_k[0]) == k:
            ids = ids[distances <= top_k[1][-1]]
            distances = distances[distances <= top_k[1][-1]]
        order = np.lexsort((ids, distances))
        nearest = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
        return ids[nearest], distances[nearest]

    def _least_agreement(self, query: np.ndarray, distance: float) -> float:
        """Return a lower bound on the per-bit collision probability of the query and any vector within ``distance``.

        The probability is one minus their angle over pi. The law of cosines bounds the angle over the shard's radii.
        """
        if distance == 0:
            return 1.0
        query_radius = float(np.linalg.norm(query - self._center))
        worst_radius = float(
            np.clip(math.sqrt(max(query_radius**2 - distance**2, 0)), *self._radii)
        )
        if query_radius * worst_radius == 0:
            return 0.0
        return (
            1
            - math.acos(
                np.clip(
                    (query_radius**2 + worst_radius**2 - distance**2)
                    / (2 * query_radius * worst_radius),
                    -1,
                    1,
                )
            )
            / math.pi
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_df.select(
        col("vec_id").cast("long"),
        col("embedding").alias("embedding"),
        size("embedding").alias("width"),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
