"""Tests that the similarity searches match a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from enrollsync.operators.similarity import find_similar_sets, top_cooccurring_items
from tests.support import to_multiset, frame, rows


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    sets = {
        item: set(rng.sample("abcdefghijkl", rng.randrange(11))) for item in range(250)
    }
    scores = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if sets[a]
    ]
    actual_df = find_similar_sets(
        frame(
            spark,
            "item pieces",
            [(item, list(tokens)) for item, tokens in sets.items()],
        ),
        threshold,
    )
    assert rows(actual_df) == to_multiset(
        *((a, b, round(score, 9)) for a, b, score in scores if score >= threshold)
    )


@pytest.mark.parametrize("busy_member", [0, 6, 1000])
def test_top_cooccurring_items_do_not_depend_on_high_degree_threshold(
    spark, busy_member
):
    rng = random.Random(6)
    sizes = [90, 60, 40, 12, 9] + [rng.randrange(1, 6) for _ in range(40)]
    baskets = [rng.sample(range(100), size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in range(100):
        ranked = sorted(
            (-count, other)
            for (first, other), count in pair_counts.items()
            if first == item
        )
        expected += [
            (item, other, -count, rank)
            for rank, (count, other) in enumerate(ranked[:3], start=1)
        ]
    memberships = [
        (member, item) for member, basket in enumerate(baskets) for item in basket
    ]
    assert rows(
        top_cooccurring_items(
            frame(spark, "member item", memberships), 3, busy_member, 16
        )
    ) == to_multiset(*expected)


def test_member_with_all_items_is_not_exploded_into_pairs(spark):
    memberships_df = spark.range(100_000).selectExpr("0L AS member", "id AS item")
    actual_df = top_cooccurring_items(memberships_df, 2).groupBy("other").count()
    assert rows(actual_df) == to_multiset((0, 99_999), (1, 99_999), (2, 2))


def test_many_high_degree_members_do_not_fragment_the_largest_basket(spark):
    all_items_df = spark.range(60_000).selectExpr("-1L AS member", "id AS item")
    overlapping_df = spark.range(60_000).selectExpr(
        "explode(array(id DIV 4, 100000 + id % 15000)) AS member", "id AS item"
    )
    actual_df = top_cooccurring_items(
        all_items_df.union(overlapping_df), 8, busy_member=2
    ).filter("item = 15001")
    assert rows(actual_df, "other", "shared") == to_multiset(
        *((other, 2) for other in (1, 15000, 15002, 15003, 30001, 45001)),
        (0, 1),
        (2, 1),
    )


def test_top_cooccurring_items_with_dense_membership_matrix(spark):
    membership_matrix = np.random.default_rng(7).random((20, 600)) < 0.5
    pair_counts = membership_matrix.T.astype(int) @ membership_matrix - 99 * np.eye(
        600, dtype=int
    )
    top_items = np.argsort(-pair_counts, axis=1, kind="stable")[:, :5]
    actual_df = top_cooccurring_items(
        frame(spark, "member item", np.argwhere(membership_matrix).tolist()),
        5,
        tile_kinds=128,
    )
    assert rows(actual_df) == to_multiset(
        *(
            (item, other, pair_counts[item, other], rank)
            for item in range(600)
            for rank, other in enumerate(top_items[item], 1)
        )
    )
