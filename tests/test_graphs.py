"""Compare greedy matching and connected components with sequential versions; small blocks force multiple passes."""

import random
from collections import defaultdict
from unittest.mock import patch

import pytest

from enrollsync.operators import graphs
from enrollsync.operators.graphs import connected_components, match_pairs_greedily
from tests.support import to_multiset, frame, rows

rng = random.Random(7)

PAIR_CASES = {
    "chain": [((i + 1) // 2, i // 2) for i in range(300)],
    "backward chain": [((i + 1) // 2, i // 2) for i in reversed(range(300))],
    "random": [(rng.randrange(120), rng.randrange(120)) for _ in range(300)],
    "interleaved chains": [
        (f"{i % 5}:{(i // 5 + 1) // 2}", f"{i % 5}:{i // 10}") for i in range(300)
    ],
    "hot value": [
        (rng.randrange(200), rng.choice([0, rng.randrange(200)])) for _ in range(300)
    ],
}


def match_pairs_sequentially(pairs):
    matches = []
    for code, label, position in pairs:
        if all(code != match[0] and label != match[1] for match in matches):
            matches.append((code, label, position))
    return to_multiset(*matches)


@pytest.mark.parametrize("shape", PAIR_CASES)
def test_greedy_matching_equals_sequential_reference(spark, shape):
    pairs = [
        (str(code), str(label), position)
        for position, (code, label) in enumerate(PAIR_CASES[shape])
    ]
    actual_df = match_pairs_greedily(
        frame(spark, "code label place", pairs),
        "code",
        "label",
        "place",
        block_rows=110,
    )
    assert rows(actual_df) == match_pairs_sequentially(pairs)


def test_long_chain_converges_in_logarithmic_passes(spark):
    pairs = [(str((i + 1) // 2), str(i // 2), i) for i in range(2000)]
    with patch.object(
        graphs, "materialize", wraps=graphs.materialize
    ) as materialize_spy:
        actual_df = match_pairs_greedily(
            frame(spark, "code label place", pairs),
            "code",
            "label",
            "place",
            block_rows=20,
        )
    assert rows(actual_df) == match_pairs_sequentially(pairs)
    assert (
        sum(
            call.args[1] in ("chain-links", "accepted-pairs")
            for call in materialize_spy.call_args_list
        )
        <= 14
    )


@pytest.mark.parametrize("shape", ["random", "hot value"])
def test_pointer_jumping_returns_subset_of_sequential_matches(spark, shape):
    pairs = [
        (str(code), str(label), position)
        for position, (code, label) in enumerate(dict.fromkeys(PAIR_CASES[shape]))
    ]
    actual = rows(
        graphs._resolve_chains(
            frame(spark, "code label place", pairs), "code", "label", "place"
        )
    )
    assert len(actual) > 40 and not actual - match_pairs_sequentially(pairs)


EDGE_CASES_BY_SHAPE = {
    "long chain": [(node, node + 1) for node in range(600)],
    "star and scraps": [(0, node) for node in range(200)]
    + [(node, node ^ 1) for node in range(300, 400)],
    "random text": [
        (f"n{rng.randrange(500)}", f"n{rng.randrange(500)}") for _ in range(300)
    ],
}


@pytest.mark.parametrize("shape", EDGE_CASES_BY_SHAPE)
def test_connected_components(spark, shape):
    expected = []
    for endpoints in map(set, EDGE_CASES_BY_SHAPE[shape]):
        overlapping = [group for group in expected if group & endpoints]
        expected = [group for group in expected if not group & endpoints] + [
            endpoints.union(*overlapping)
        ]
    actual = defaultdict(set)
    for node, component in rows(
        connected_components(
            frame(spark, "a b", EDGE_CASES_BY_SHAPE[shape]), block_rows=150
        )
    ):
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(group) for group in expected if len(group) > 1
    )
    assert all(component in members for component, members in actual.items())
