"""Greedy matching and connected components, where a row's result can depend on an arbitrarily long chain of rows.

Both algorithms are iterative. Each iteration is materialized to the shared scratch directory, so losing an executor
only requires recomputing part of one iteration. No task holds more than about ``block_rows`` rows.

Functions that run on executors are nested so that they are pickled by value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    struct,
    xxhash64,
)

from enrollsync.operators.keyed import BLOCK_ROWS, lookup_join, top_n_per_key, union_all
from enrollsync.session import materialize

# Up to this many blocks, processing them sequentially takes fewer iterations than pointer jumping.
_SMALL_BLOCK_COUNT = 8


def match_pairs_greedily(
    pairs_df: DataFrame,
    left_col: str,
    right_col: str,
    order: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the greedy one-to-one matching: in ``order``, accept each pair whose values are both still unmatched.

    A rejected pair does not reserve its values: given (A, x), (B, x), (B, y), the first and third are accepted.

    If the pairs do not fit in one block, they are split into connected components, and all components that fit in a
    block are resolved in parallel. The rest are resolved iteratively. Each iteration range-partitions the unresolved
    pairs into blocks, and each block resolves the pairs that no earlier block can affect. This always covers the
    entire first block and every pair that ranks first for both of its values, which converges quickly on randomly
    ordered input (Blelloch, Fineman and Shun, SPAA 2012). If most pairs remain unresolved, they form long dependency
    chains, which pointer jumping resolves in a logarithmic number of iterations.
    """
    # Deduplicate pairs, since only the first occurrence can be accepted.
    remaining_df = materialize(
        pairs_df.groupBy(left_col, right_col).agg(F.min(order).alias(order)),
        "open-pairs",
    )
    accepted_dfs = [remaining_df.limit(0)]
    remaining_count = remaining_df.count()
    if remaining_count > block_rows:
        small_groups_df, remaining_df = _split_by_group_size(
            remaining_df, left_col, right_col, block_rows
        )
        sorted_df = (
            small_groups_df.withColumn("first_claim", col(order))
            .repartition("group")
            .sortWithinPartitions(order)
        )
        accepted_dfs.append(
            _resolve_within_partitions(sorted_df, left_col, right_col, order)
        )
        remaining_count = remaining_df.count()
    jump_threshold = remaining_count
    is_converging_slowly = False
    while num_blocks := math.ceil(remaining_count / block_rows):
        if (
            is_converging_slowly
            and _SMALL_BLOCK_COUNT * block_rows < remaining_count <= jump_threshold
        ):
            accepted_dfs.append(
                _resolve_chains(remaining_df, left_col, right_col, order)
            )
            # Pointer jumping gains little on intersecting chains, so retry only after half of the pairs are resolved.
            jump_threshold = remaining_count // 2
        else:
            accepted_dfs.append(
                _resolve_within_partitions(
                    _partition_into_blocks(
                        remaining_df, left_col, right_col, order, num_blocks
                    ),
                    left_col,
                    right_col,
                    order,
                )
            )
        if num_blocks == 1:
            break
        for side_col in (left_col, right_col):
            remaining_df = lookup_join(
                remaining_df, accepted_dfs[-1].select(side_col), [side_col], "left_anti"
            )
        remaining_df = materialize(remaining_df, "open-pairs")
        previous_count = remaining_count
        remaining_count = remaining_df.count()
        is_converging_slowly = 2 * remaining_count > previous_count
    return union_all(accepted_dfs)


def _resolve_chains(
    pairs_df: DataFrame, left_col: str, right_col: str, order: str
) -> DataFrame:
    """Resolve linear dependency chains by pointer jumping and return the accepted pairs.

    A pair with no earlier conflicting pair is accepted, and a pair with exactly one has the opposite outcome of that
    pair. ``hangs_on`` points to the pair it depends on, and ``agrees`` records whether their outcomes are the same.
    Each iteration doubles the distance that the pointer spans.
    """
    candidates_df = pairs_df
    for side_col, side_name in ((left_col, "left"), (right_col, "right")):
        first_two_df = (
            top_n_per_key(pairs_df, [side_col], [order], 2)
            .groupBy(side_col)
            .agg(F.min(order), F.max(order))
        )
        candidates_df = lookup_join(
            candidates_df,
            first_two_df.toDF(side_col, f"first_{side_name}", "second"),
            [side_col],
        )
        candidates_df = candidates_df.filter(col(order) <= col("second")).drop("second")
    pointers_df = candidates_df.filter(
        col(order) == greatest("first_left", "first_right")
    ).select(
        order, nullif(least("first_left", "first_right"), col(order)).alias("hangs_on")
    )
    pointers_df = materialize(
        pointers_df.withColumn("agrees", isnull("hangs_on")), "chain-links"
    )
    while not pointers_df.filter("hangs_on IS NOT NULL").isEmpty():
        # A pair that depends on one with several conflicts drops out of this join and is left to later iterations.
        jumped_df = lookup_join(
            pointers_df,
            pointers_df.toDF("hangs_on", "next", "next_agrees"),
            ["hangs_on"],
        )
        jumped_df = jumped_df.select(order, "next", col("agrees") == col("next_agrees"))
        pointers_df = materialize(
            pointers_df.filter("hangs_on IS NULL").union(jumped_df), "chain-links"
        )
    return pairs_df.join(pointers_df.filter("agrees"), order, "left_semi").select(
        pairs_df.columns
    )


def _split_by_group_size(
    pairs_df: DataFrame, left_col: str, right_col: str, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split pairs into those whose connected ``group`` fits in a block and the rest. Hash collisions only merge groups."""
    edges_df = pairs_df.select(
        "*",
        xxhash64(left_col).alias("node"),
        xxhash64(lit(1), right_col).alias("other_node"),
    )
    components_df = connected_components(
        edges_df.select("node", "other_node"), block_rows
    ).toDF("node", "group")
    grouped_df = lookup_join(edges_df, components_df, ["node"], "left").select(
        *pairs_df.columns, coalesce("group", "node").alias("group")
    )
    large_groups_df = materialize(
        grouped_df.groupBy("group").count().filter(col("count") > block_rows),
        "large-groups",
    )
    remaining_df = materialize(
        lookup_join(grouped_df, large_groups_df, ["group"], "left_semi").drop("group"),
        "open-pairs",
    )
    return (
        lookup_join(grouped_df, large_groups_df, ["group"], "left_anti"),
        remaining_df,
    )


def _partition_into_blocks(
    pairs_df: DataFrame, left_col: str, right_col: str, order: str, blocks: int
) -> DataFrame:
    """Range-partition and sort pairs by ``order``, adding ``first_claim``, the earliest claim on either value."""
    claims = pairs_df.withColumn("first_claim", col(order))
    if blocks > 1:
        for side_col in (left_col, right_col):
            claims = lookup_join(
                claims,
                pairs_df.groupBy(side_col).agg(F.min(order).alias("first")),
                [side_col],
            )
            claims = claims.withColumn(
                "first_claim", least("first_claim", "first")
            ).drop("first")
    return claims.repartitionByRange(blocks, order).sortWithinPartitions(order)


def _resolve_within_partitions(
    claims: DataFrame, left_col: str, right_col: str, order: str
) -> DataFrame:
    """Return the pairs that are guaranteed to be accepted, based on their own partition and ``first_claim``."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matched_nodes = set()
        undecided_nodes = set()
        block_start = None
        for batch in batches:
            accepted_mask = []
            for left_value, right_value, position, first_claim in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                block_start = position if block_start is None else block_start
                endpoints = {("left", left_value), ("right", right_value)}
                is_available = matched_nodes.isdisjoint(endpoints)
                is_accepted = (
                    is_available
                    and first_claim >= block_start
                    and undecided_nodes.isdisjoint(endpoints)
                )
                if is_available:
                    (matched_nodes if is_accepted else undecided_nodes).update(
                        endpoints
                    )
                accepted_mask.append(is_accepted)
            yield batch.select([0, 1, 2]).filter(pa.array(accepted_mask, pa.bool_()))

    schema = claims.select(left_col, right_col, order).schema
    return materialize(
        claims.select(left_col, right_col, order, "first_claim").mapInArrow(
            match_partition, schema
        ),
        "accepted-pairs",
    )


def build_edges_by_shared_value(
    rows: DataFrame, node_col: str, value: list[str]
) -> DataFrame:
    """Connect each node to the smallest node with the same ``value``, so that n nodes need only n edges."""
    hubs_df = (
        rows.groupBy(value)
        .agg(F.min(node_col).alias("hub"), count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    return lookup_join(rows, hubs_df, value).select(node_col, "hub")


def connected_components(
    edges_df: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another in ``edges_df`` (two columns of one type).

    Each component is labeled with one of its nodes. While the graph has more than ``block_rows`` edges, every node
    is contracted into the neighbor with the lowest hash, which shrinks both chains and stars by a constant factor
    per iteration (Bögeholz, Brand and Todor, ICDE 2020). The remaining graph is resolved with union-find.
    """

    def normalize_edges(df: DataFrame) -> DataFrame:
        canonical_df = df.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        return materialize(canonical_df.distinct(), "edges")

    graph_df = normalize_edges(edges_df.toDF("a", "b"))
    contractions: list[DataFrame] = []
    while graph_df.count() > block_rows:
        neighbors_df = graph_df.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, choice)"
        )
        hash_priority = struct(xxhash64(lit(len(contractions)), "choice"), "choice")
        contractions.append(
            materialize(
                neighbors_df.groupBy("node").agg(
                    min_by("choice", hash_priority).alias("into")
                ),
                "merges",
            )
        )
        for endpoint in ("a", "b"):
            graph_df = (
                lookup_join(
                    graph_df, contractions[-1].toDF(endpoint, "into"), [endpoint]
                )
                .drop(endpoint)
                .withColumnRenamed("into", endpoint)
            )
        graph_df = normalize_edges(graph_df)

    labels_df = materialize(_union_find(graph_df), "components")
    for contraction_df in reversed(contractions):
        expanded_df = lookup_join(
            contraction_df, labels_df.toDF("into", "component"), ["into"], "left"
        )
        labels_df = materialize(
            expanded_df.select(
                "node", coalesce("component", "into").alias("component")
            ),
            "components",
        )
    return labels_df


def _union_find(graph_df: DataFrame) -> DataFrame:
    """Compute connected components in a single task. The caller must check that the graph fits in one block."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent, node_type = {}, None

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            node_type = batch.column(0).type
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parent[max_root] = min_root
        if parent:
            columns = [
                pa.array(list(parent), node_type),
                pa.array([find_root(node) for node in parent], node_type),
            ]
            yield pa.record_batch(columns, names=["node", "component"])

    node_type = graph_df.schema["a"].dataType.simpleString()
    return graph_df.coalesce(1).mapInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )
