import math
from collections import defaultdict

import numpy as np
import pytest

from enrollsync.llm import jobs
from enrollsync.llm.prefix_forest import PrefixForest, nearest_neighbors
from tests.llm.brute_force import nearest
from tests.llm.support import make_typed_df, with_colliding_columns
from tests.support import to_multiset, records, rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def random_unit_vectors(distribution, count=4000, dim=24):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(count, dim))
    if distribution == "clustered":
        return (
            50
            + rng.normal(size=(100, dim))[rng.integers(100, size=count)]
            + 0.1 * noise
        )
    if distribution == "uneven lengths":
        return noise * rng.lognormal(size=(count, 1))
    return noise / np.linalg.norm(noise, axis=1, keepdims=True)


def compute_recall(result_df, vectors, k=10):
    neighbors_by_query = defaultdict(list)
    for row in sorted(records(result_df), key=lambda row: row["rank"]):
        assert row["score"] == pytest.approx(
            math.dist(vectors[row["query_id"]], vectors[row["vec_id"]]), abs=1e-12
        )
        neighbors_by_query[row["query_id"]].append((row["score"], row["vec_id"]))
    assert all(
        len(neighbors) == k and neighbors == sorted(neighbors)
        for neighbors in neighbors_by_query.values()
    )
    ground_truth = {
        query_id: {vec_id for _, vec_id in nearest(vectors, query_id, k)}
        for query_id in neighbors_by_query
    }
    hits = sum(
        vec_id in ground_truth[query_id]
        for query_id, neighbors in neighbors_by_query.items()
        for _, vec_id in neighbors
    )
    return hits / (k * len(neighbors_by_query)), set(neighbors_by_query)


@pytest.mark.parametrize("shape", ["sphere", "clustered", "uneven lengths"])
def test_recall_across_multiple_shards(spark, shape):
    vectors = dict(enumerate(random_unit_vectors(shape).astype(np.float32).tolist()))
    vectors_df = make_typed_df(spark, VECTOR_SCHEMA, list(vectors.items()))
    recall, query_ids = compute_recall(
        nearest_neighbors(
            vectors_df, vectors_df.filter("vec_id % 50 = 0"), shard_rows=1500
        ),
        vectors,
    )
    assert recall >= 0.95 and query_ids == set(range(0, 4000, 50))


@pytest.mark.parametrize("shape, share", [("sphere", 0.4), ("clustered", 0.03)])
def test_search_computes_distances_for_only_a_fraction_of_vectors(shape, share):
    vectors = random_unit_vectors(shape)
    ids = np.arange(4000)
    forest = PrefixForest(ids, vectors, trees=64, seed=0)
    results = forest.search(ids[:50], vectors[:50], k=10, recall=0.95)
    ground_truth = [
        {vec_id for _, vec_id in nearest(dict(enumerate(vectors)), query_id, 10)}
        for query_id in range(50)
    ]
    assert (
        sum(
            len(expected_ids & set(neighbor_ids))
            for expected_ids, (neighbor_ids, _) in zip(ground_truth, results)
        )
        >= 0.93 * 500
    )
    assert forest.measured < share * 50 * 4000


def test_recall_on_sample_data(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in records(spark.read.parquet(f"{input_dir}/embeddings.parquet"))
    }
    recall, query_ids = compute_recall(
        jobs.search_embeddings(spark, input_dir), vectors
    )
    assert recall >= 0.95 and query_ids == {
        vec_id for vec_id in vectors if vec_id % 100 == 0
    }


def test_breaks_ties_by_smallest_id_across_shards_and_blocks(spark):
    identical_df = make_typed_df(
        spark, VECTOR_SCHEMA, [(vec_id, [1.0, 2.0]) for vec_id in range(90)]
    )
    expected = [
        (q, rank, vec_id, 0.0)
        for q in range(90)
        for rank, vec_id in enumerate([i for i in range(3) if i != q][:2], 1)
    ]
    assert rows(
        nearest_neighbors(identical_df, identical_df, k=2, trees=4, shard_rows=40)
    ) == to_multiset(*expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    edge_cases = [
        (1, [3.0, 0.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 9.0]),
        (3, [1.0] * 500),
        (None, [3.0, 0.0]),
    ]
    vectors_df = with_colliding_columns(
        make_typed_df(
            spark, VECTOR_SCHEMA, edge_cases + list(enumerate(invalid_vectors, 10))
        ),
        "shard",
        "score",
    )
    assert rows(nearest_neighbors(vectors_df, vectors_df)) == to_multiset(
        (1, 1, 2, 4.0), (2, 1, 1, 4.0)
    )
    assert nearest_neighbors(vectors_df.limit(0), vectors_df).isEmpty()
    assert nearest_neighbors(vectors_df, vectors_df.limit(0)).isEmpty()
