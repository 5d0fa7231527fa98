"""Set similarity joins and top-N co-occurrence without an all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    lit,
    log,
    pmod,
    size,
    xxhash64,
)

from enrollsync.operators.keyed import (
    with_pushdown_barrier,
    repartition_without_coalescing,
    lookup_join,
    skew_join,
    top_n_per_key,
    union_all,
)
from enrollsync.session import materialize

# Keeps floating-point error in a bound such as 0.8 * 15 from excluding a true pair.
_EPSILON = 1e-9

# A member of more than this many items is a hot key and is never expanded into item pairs.
HOT_MEMBER_THRESHOLD = 64

# Hot members are processed in tiers, each with this many times more items per member than the previous tier.
TIER_FACTOR = 16

# Side length of a tile: the number of item equivalence classes on each side of one task's comparison.
TILE_SIZE = 1024


def find_similar_sets(items: DataFrame, threshold: float) -> DataFrame:
    """Find all ``item`` pairs whose sets of tokens (``pieces``) have a Jaccard ``similarity`` of at least ``threshold``.

    The result is exact. Identical sets are deduplicated before comparison. Candidates come from prefix filtering:
    with tokens sorted rarest first, two similar sets must share a token in their prefixes, so the join avoids the
    most frequent tokens (Xiao, Wang, Lin and Yu, WWW 2008). Candidates are then verified against the full sets.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    item_sets = items.filter("size(pieces) > 0").selectExpr(
        "item", "sort_array(array_distinct(pieces)) AS pieces"
    )
    item_sets = materialize(item_sets, "piece-sets")
    distinct_sets = item_sets.groupBy("pieces").agg(F.min("item").alias("set_id"))
    set_tokens = distinct_sets.selectExpr("set_id", "explode(pieces) AS piece")
    sorted_sets = lookup_join(
        set_tokens, set_tokens.groupBy("piece").count(), ["piece"]
    ).groupBy("set_id")
    sorted_sets = materialize(
        sorted_sets.agg(
            expr("sort_array(collect_list(struct(count, piece))).piece AS pieces")
        ),
        "sets",
    )

    def explode_prefix(side: str, min_overlap_ratio: float) -> DataFrame:
        prefix_expr = f"slice(pieces, 1, size(pieces) - int(ceil({min_overlap_ratio - _EPSILON}D * size(pieces))) + 1)"
        return sorted_sets.selectExpr(
            f"set_id AS {side}",
            f"size(pieces) AS size_{side}",
            f"posexplode({prefix_expr}) AS (place_{side}, piece)",
        )

    # Set a is the larger. Positional filter: from the match onward, the overlap must reach overlap_ratio * (size_a + size_b).
    overlap_ratio = threshold / (1 + threshold)
    candidates = (
        skew_join(
            explode_prefix("a", threshold),
            explode_prefix("b", 2 * overlap_ratio),
            ["piece"],
        )
        .filter("size_a > size_b OR size_a = size_b AND a >= b")
        .filter(
            f"least(size_a - place_a, size_b - place_b) >= {overlap_ratio - _EPSILON}D * (size_a + size_b)"
        )
        .select("a", "b")
        .distinct()
    )
    for side in ("a", "b"):
        candidates = lookup_join(
            candidates, sorted_sets.toDF(side, f"pieces_{side}"), [side]
        )
    with_overlap = with_pushdown_barrier(
        candidates, "shared", size(array_intersect("pieces_a", "pieces_b"))
    )
    scored = with_overlap.selectExpr(
        "a", "b", "shared / (size(pieces_a) + size(pieces_b) - shared) AS similarity"
    )
    pairs = materialize(scored.filter(col("similarity") >= threshold), "similar-sets")

    set_items = materialize(
        lookup_join(item_sets, distinct_sets, ["pieces"]).select("set_id", "item"),
        "set-members",
    )
    pairs = skew_join(
        lookup_join(set_items.toDF("a", "item_a"), pairs, ["a"]),
        set_items.toDF("b", "item_b"),
        ["b"],
    )
    return pairs.filter("a != b OR item_a < item_b").selectExpr(
        "least(item_a, item_b) AS item_a",
        "greatest(item_a, item_b) AS item_b",
        "similarity",
    )


def top_cooccurring_items(
    memberships: DataFrame,
    top_n: int,
    busy_member: int = HOT_MEMBER_THRESHOLD,
    tile_kinds: int = TILE_SIZE,
) -> DataFrame:
    """For each ``item``, return the ``top_n`` ``other`` items with the most members in common (``shared``).

    ``memberships`` contains distinct pairs of integer ``member`` and ``item``. Ties are broken by lowest item id.
    The result is exact; no members are dropped.

    A regular member generates at most ``busy_member`` pairs per membership, which are partially aggregated before
    the shuffle. Hot members are counted by :class:`_MemberTier`, which emits only the top pairs of their items.
    """
    hot_member_counts = (
        memberships.groupBy("member").count().filter(col("count") > busy_member)
    )
    level = floor(log(float(TIER_FACTOR), col("count") / max(busy_member, 1)))
    hot_members = materialize(
        hot_member_counts.select("member", level.alias("level")), "busy-members"
    )
    tiers = [
        _MemberTier(
            lookup_join(
                memberships, hot_members.filter(col("level") >= tier_level), ["member"]
            ),
            tier_level,
        )
        for (tier_level,) in sorted(hot_members.select("level").distinct().collect())
    ]

    regular_memberships = (
        lookup_join(memberships, hot_members, ["member"], "left_anti")
        if tiers
        else memberships
    )
    baskets = regular_memberships.groupBy("member").agg(
        collect_list("item").alias("items")
    )
    item_pairs = baskets.selectExpr("items", "explode(items) AS item").selectExpr(
        "item", "explode(items) AS other"
    )
    pair_counts = (
        item_pairs.filter("item != other")
        .groupBy("item", "other")
        .agg(count("*").alias("shared"))
    )
    if tiers:
        # Take the max: the lowest tier in which a pair shares a member counts it exactly, and other tiers undercount it.
        candidates = union_all(
            [
                tiers[0].added_to(pair_counts),
                *(tier.best_pairs(top_n, tile_kinds) for tier in tiers),
            ]
        )
        pair_counts = candidates.groupBy("item", "other").agg(
            F.max("shared").alias("shared")
        )
    return top_n_per_key(pair_counts, ["item"], [desc("shared"), "other"], top_n)


class _MemberTier:
    """The hot members of one order of magnitude (flagged ``own``), together with those of all higher tiers.

    Items with the same set of these members form an equivalence class (``kind``), represented by its lowest item id.
    Only classes are compared, so a single member with a million items produces just one class.
    """

    def __init__(self, memberships: DataFrame, level: int) -> None:
        # Two independent 64-bit digests identify a set of members without collecting it.
        digests = {
            f"digest_{seed}": bit_xor(xxhash64(lit(seed), "member")) for seed in (1, 2)
        }
        signatures = memberships.groupBy("item").agg(
            count("*").alias("size"),
            *(digest.alias(name) for name, digest in digests.items()),
        )
        representatives = signatures.groupBy(*digests).agg(F.min("item").alias("kind"))
        self._kinds = materialize(
            lookup_join(signatures, representatives, list(digests)).select(
                "item", "kind", "size"
            ),
            "item-kinds",
        )
        class_memberships = lookup_join(
            memberships, self._kinds.filter("item = kind"), ["item"]
        )
        self._members = materialize(
            class_memberships.selectExpr("member", "kind", f"level = {level:d} AS own"),
            "kind-members",
        )

    def added_to(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's common hot members to its ``shared`` count, probing from the side with fewer members."""
        for side in ("item", "other"):
            item_classes = self._kinds.selectExpr(
                f"item AS {side}", f"(size, kind) AS {side}_kind"
            )
            pairs = lookup_join(pairs, item_classes, [side], "left")
        class_exprs = (
            "least(item_kind, other_kind).kind AS kind",
            "greatest(item_kind, other_kind).kind AS larger",
        )
        classified_pairs = materialize(
            pairs.selectExpr(
                "*", *class_exprs, "isnotnull(item_kind = other_kind) AS busy"
            ),
            "item-pairs",
        )
        members = self._members.drop("own")
        candidate_members = lookup_join(
            classified_pairs.filter("busy").select("busy", "kind", "larger").distinct(),
            members,
            ["kind"],
        )
        common_members = candidate_members.join(
            members.toDF("member", "larger"), ["member", "larger"], "left_semi"
        )
        with_counts = lookup_join(
            classified_pairs,
            common_members.groupBy("busy", "kind", "larger").count(),
            ["busy", "kind", "larger"],
            "left",
        )
        return with_counts.selectExpr(
            "item", "other", "shared + coalesce(count, 0) AS shared"
        )

    def best_pairs(self, top_n: int, tile_kinds: int) -> DataFrame:
        """Return each item's top matches among items sharing an ``own`` member. Only a class's lowest ids can qualify."""
        # Fetch one extra match, because an item may match itself.
        limit = top_n + 1
        item_classes = self._kinds.drop("size")
        overlaps = _top_matches_per_tile(self._tiles(tile_kinds), limit)
        overlaps = top_n_per_key(
            overlaps, ["kind"], [desc("shared"), "other_kind"], limit
        ).drop("rank")
        lowest_items = top_n_per_key(
            item_classes.toDF("other", "other_kind"), ["other_kind"], ["other"], limit
        )
        candidates = lookup_join(overlaps, lowest_items.drop("rank"), ["other_kind"])
        top_matches = top_n_per_key(
            candidates, ["kind"], [desc("shared"), "other"], limit
        )
        return (
            lookup_join(item_classes, top_matches, ["kind"])
            .filter("item != other")
            .select("item", "other", "shared")
        )

    def _tiles(self, tile_kinds: int) -> DataFrame:
        """Hash classes into blocks and list each member's classes for every block pair that shares an ``own`` member."""
        num_blocks = math.ceil(self._kinds.filter("item = kind").count() / tile_kinds)
        by_block = self._members.groupBy(
            "member", "own", pmod(xxhash64("kind"), lit(num_blocks)).alias("block")
        )
        row_blocks = materialize(
            by_block.agg(collect_list("kind").alias("kinds")), "member-blocks"
        )
        column_blocks = row_blocks.toDF("member", "own", "other_block", "other_kinds")
        tier_tiles = row_blocks.filter("own").join(
            column_blocks.filter("own"), ["member", "own"]
        )
        higher_tier_rows = lookup_join(
            tier_tiles.select("block", "other_block").distinct(),
            row_blocks.filter("NOT own"),
            ["block"],
        )
        return tier_tiles.unionByName(
            higher_tier_rows.join(column_blocks, ["member", "own", "other_block"])
        )


def _top_matches_per_tile(
    tiles: DataFrame, top_n: int, member_batch_size: int = 256
) -> DataFrame:
    """For each tile and ``kind``, find the ``top_n`` classes with the most ``shared`` members by matrix multiplication."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def compute_top_matches(tile: pa.Table) -> pa.Table:
        class_lists = [tile[side].combine_chunks() for side in ("kinds", "other_kinds")]
        row_ids, column_ids = (
            np.unique(side.filter(tile["own"].combine_chunks()).flatten())
            for side in class_lists
        )

        def build_incidence_matrix(
            member_classes: pa.Array, class_ids: np.ndarray
        ) -> np.ndarray:
            values = member_classes.flatten().to_numpy()
            matrix = np.zeros((len(member_classes), len(class_ids)), np.float32)
            indices = np.searchsorted(class_ids, values).clip(max=len(class_ids) - 1)
            is_match = class_ids[indices] == values
            matrix[
                np.repeat(
                    np.arange(len(member_classes)), member_classes.value_lengths()
                )[is_match],
                indices[is_match],
            ] = 1
            return matrix

        shared_counts = np.zeros((len(row_ids), len(column_ids)), np.int64)
        for offset in range(0, len(tile), member_batch_size):
            left, right = (
                side.slice(offset, member_batch_size) for side in class_lists
            )
            shared_counts += (
                build_incidence_matrix(left, row_ids).T
                @ build_incidence_matrix(right, column_ids)
            ).astype(np.int64)
        limit = min(top_n, len(column_ids))
        top_indices = np.argpartition(
            np.arange(len(column_ids)) - shared_counts * len(column_ids),
            limit - 1,
            axis=1,
        )[:, :limit]
        result_columns = [
            np.repeat(row_ids, limit),
            column_ids[top_indices].ravel(),
            np.take_along_axis(shared_counts, top_indices, 1).ravel(),
        ]
        return pa.table(
            [column.astype(np.int64) for column in result_columns],
            names=["kind", "other_kind", "shared"],
        )

    by_tile = repartition_without_coalescing(tiles, ["block", "other_block"]).groupBy(
        "block", "other_block"
    )
    return by_tile.applyInArrow(
        compute_top_matches, "kind long, other_kind long, shared long"
    ).filter("shared > 0")
