"""Tests that the skew-aware operators match their naive equivalents and split hot keys."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from enrollsync.operators.keyed import (
    BITMAP_FILTER_BITS,
    exact_median,
    latest_by_key,
    lookup_join,
    prefilter_by_bitmap,
    skew_join,
    with_global_row_number,
    with_previous_value,
    with_rank,
)
from enrollsync.operators.rosters import join_activity_to_courses
from enrollsync.session import enable_skew_handling
from tests.support import to_multiset, frame, rows


@pytest.fixture
def cramped(spark):
    """Return a session with broadcast joins disabled and a skew threshold of a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    enable_skew_handling(session)
    return session


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_latest_by_key_keeps_entire_latest_row(spark):
    writes_df = frame(
        spark,
        "key ord value",
        [(1, 1, "old"), (1, 3, None), (1, 2, "middle"), (2, 1, "only")],
    )
    assert rows(latest_by_key(writes_df, ["key"], ["ord"])) == to_multiset(
        (1, 3, None), (2, 1, "only")
    )


def test_latest_by_key_deduplicates_before_shuffle(spark, capsys):
    writes_df = spark.range(1000).selectExpr("id % 3 AS key", "id AS ord")
    pre_shuffle_plan = get_final_plan(
        latest_by_key(writes_df, ["key"], ["ord"]), capsys
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_lookup_join_splits_hot_key_with_adjacent_aggregations(cramped, capsys):
    facts_df = cramped.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    counts_df = facts_df.groupBy("key").count()
    joined_df = (
        lookup_join(facts_df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("noise"), F.max("count").alias("size"))
    )
    assert "skew=true" in get_final_plan(joined_df.filter("size > 1"), capsys)


def test_previous_value_crosses_chunk_boundaries(spark):
    rng = random.Random(1)
    data = [
        (rng.choice([0, 0, 1, 2, order]), order)
        for order in rng.sample(range(-300, 300), 250)
    ]
    expected, previous_by_key = [], {}
    for key, order in sorted(data):
        expected.append((key, order, previous_by_key.get(key)))
        previous_by_key[key] = order
    actual_df = with_previous_value(
        frame(spark, "key ord", data), ["key"], "ord", col("ord"), chunk_bits=4
    )
    assert rows(actual_df) == to_multiset(*expected)


def test_global_row_numbers_are_contiguous_across_partitions(cramped):
    values = random.Random(2).sample(range(10**9), 3000)
    numbered_df = with_global_row_number(
        frame(cramped, "value", [(value,) for value in values]),
        [desc("value")],
        "place",
    )
    assert rows(numbered_df, "place", "value") == to_multiset(
        *enumerate(sorted(values, reverse=True))
    )


@pytest.mark.parametrize("block_rows", [50, 5000])
def test_rank_within_hot_key(cramped, block_rows):
    groups = {
        key: sorted(random.Random(key).sample(range(10**6), 900 if key == 7 else 3))
        for key in range(20)
    }
    df = frame(
        cramped,
        "key value",
        [(key, value) for key, values in groups.items() for value in reversed(values)],
    )
    expected = [
        (key, value, rank, len(values))
        for key, values in groups.items()
        for rank, value in enumerate(values, 1)
    ]
    assert rows(with_rank(df, ["key"], ["value"], block_rows)) == to_multiset(*expected)


def test_exact_median(spark):
    rng = random.Random(3)
    data = [
        (rng.choice([0, rng.randrange(80)]), rng.randrange(-40, 40)) for _ in range(600)
    ]
    groups = defaultdict(list)
    for key, value in data:
        groups[key].append(value)
    actual_df = exact_median(
        frame(spark, "key value", [*data, (0, None), (99, None)]),
        ["key"],
        "value",
        band_bits=3,
    )
    assert rows(actual_df) == to_multiset(
        *((key, statistics.median(values)) for key, values in groups.items())
    )


def test_high_fanout_units_are_joined_via_course_members(spark):
    units_df = frame(
        spark, "lms_course_id unit_id", [*((course, 0) for course in range(50)), (1, 1)]
    )
    activity_df = frame(
        spark, "unit_id lms_user_id", [*((0, user) for user in range(50)), (1, 1)]
    )
    members_df = frame(spark, "lms_user_id lms_course_id", [(1, 1), (2, 7), (99, 7)])
    actual_df = join_activity_to_courses(
        activity_df, units_df, members_df, widely_shared=10
    )
    assert rows(actual_df, "lms_user_id", "lms_course_id", "unit_id") == to_multiset(
        (1, 1, 0), (1, 1, 1), (2, 7, 0)
    )


def test_skew_join_matches_inner_join_and_splits_hot_key(spark):
    left_df = spark.range(300).selectExpr("if(id < 200, 0, id) AS key", "id AS a")
    right_df = left_df.toDF("key", "b")
    joined_df = skew_join(left_df, right_df, ["key"], block_rows=8)
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert (
        joined_df.filter("key = 0")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 4
    )


def test_bitmap_prefilter_keeps_all_matches_and_drops_most_non_matches(spark):
    keys = [0, 0, 63, 64, -1, 2**63 - 1, -(2**63), None]
    expected = [(id,) for id in (*keys, BITMAP_FILTER_BITS + 63)]
    probe_df = frame(spark, "id", [*expected, *((id,) for id in (1, 62, 65, -2, 1000))])
    assert rows(
        prefilter_by_bitmap(probe_df, frame(spark, "id", [(id,) for id in keys]), "id")
    ) == to_multiset(*expected)
    assert rows(prefilter_by_bitmap(probe_df, spark.range(0), "id")) == to_multiset(
        (None,)
    )
