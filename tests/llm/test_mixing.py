import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from enrollsync.llm import jobs
from enrollsync.llm.mixing import mix_sources, source_rates
from tests.llm.support import (
    colliding_columns_are_intact,
    get_query_plan,
    make_typed_df,
    with_colliding_columns,
    write_table,
)
from tests.support import to_multiset, records, rows

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'big' WHEN id < 19000 THEN 'small' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'0123456789' AS text", source_expr
    )


def poisson_quantile(rate, probability):
    count, cdf = 0, math.exp(-rate)
    while cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_mix_matches_source_weights_and_is_shuffled(docs, capsys):
    mixed_df = mix_sources(
        docs, source_rates(docs, {"big": 1, "small": 2, None: 1, "absent": 9}, epochs=2)
    )
    actual = records(mixed_df)
    assert Counter(row["source"] for row in actual) == pytest.approx(
        {"big": 1e4, "small": 2e4, None: 1e4}, rel=0.04
    )
    assert [row["shuffle_key"] for row in actual] == sorted(
        row["shuffle_key"] for row in actual
    )
    assert (
        abs(np.corrcoef(range(len(actual)), [row["doc_id"] for row in actual])[0, 1])
        < 0.03
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(mixed_df, capsys)
    )


@pytest.mark.parametrize("rate", [0.01, 1.0, 7.5, 2000.0])
def test_copy_counts_match_poisson_inverse_cdf(spark, docs, rate):
    subset_df = docs.where(col("doc_id") < 20_000 / (rate + 10))
    hashes = dict(
        rows(subset_df.select("doc_id", xxhash64(lit(3), "doc_id", "text"))).keys()
    )
    expected_counts = {
        doc_id: poisson_quantile(rate, doc_hash % 2**64 / 2**64)
        for doc_id, doc_hash in hashes.items()
    }
    mixed_df = mix_sources(
        subset_df,
        make_typed_df(spark, "source string, rate double", [("big", rate)]),
        seed=3,
    )
    expected_copies = [
        (doc_id, copy)
        for doc_id, count in expected_counts.items()
        for copy in range(count)
    ]
    assert rows(mixed_df, "doc_id", "copy") == to_multiset(*expected_copies)


def test_mix_depends_on_seed_but_not_partitioning(docs):
    rates = source_rates(docs)
    baseline = records(mix_sources(docs, rates))
    assert (
        baseline
        == records(mix_sources(docs.repartition(7), rates))
        != records(mix_sources(docs, rates, seed=1))
    )


def test_default_weights_are_proportional_to_square_root_of_size(spark):
    docs = make_typed_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(1, "x" * 90, "a"), (2, "x" * 10, "b"), (3, None, "empty")],
    )
    assert rows(source_rates(docs)) == to_multiset(
        ("a", 90, 0.75, 0.833333333), ("b", 10, 0.25, 2.5), ("empty", 0, 0, 0)
    )
    assert rows(source_rates(docs, {"b": 5}), "source", "rate") == to_multiset(
        ("a", 0), ("b", 10), ("empty", 0)
    )
    assert rows(source_rates(docs, {}), "rate") == {(0,): 3}
    with pytest.raises(ValueError, match="not negative"):
        source_rates(docs, {"a": -1})


def test_job_rebalances_sources(spark, tmp_path):
    docs = [
        (doc_id, "text", "small" if doc_id % 10 == 0 else "big")
        for doc_id in range(10_000)
    ]
    actual = records(
        jobs.mix_documents(
            spark, write_table(tmp_path, "documents", SOURCE_DOCUMENT_SCHEMA, docs)
        )
    )
    assert Counter(row["source"] for row in actual) == pytest.approx(
        {"big": 7500, "small": 2500}, rel=0.05
    )


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (None, "x", "a"),
        (1, None, "a"),
        (2, "", None),
        (3, "y" * 1_000_000, "a"),
        (4, "z", "a"),
        (4, "z", "a"),
    ]
    docs = with_colliding_columns(
        make_typed_df(spark, SOURCE_DOCUMENT_SCHEMA, edge_cases),
        "copy",
        "shuffle_key",
        "rate",
    )
    actual = records(
        mix_sources(docs, source_rates(docs, exponent=1, epochs=20, size=lit(1))).drop(
            "text"
        )
    )
    assert {row["doc_id"] for row in actual} == {None, 1, 2, 3, 4}
    assert {
        count
        for (doc_id, _), count in rows(actual, "doc_id", "copy").items()
        if doc_id == 4
    } == {2}
    assert [row["shuffle_key"] for row in actual] == sorted(
        row["shuffle_key"] for row in actual
    )
    assert colliding_columns_are_intact(actual)


def test_handles_empty_input(spark):
    empty_df = make_typed_df(spark, SOURCE_DOCUMENT_SCHEMA, [])
    assert mix_sources(empty_df, source_rates(empty_df)).isEmpty()
