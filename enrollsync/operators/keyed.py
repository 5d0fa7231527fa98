"""Skew-tolerant joins, rankings and aggregations by key."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from enrollsync.session import materialize

# Maximum number of rows from one group that a single task processes.
BLOCK_ROWS = 200_000

_UNBOUNDED_PARTITIONS = 2**31 - 1

# Bitmap filter size (2 MB). It is prime so that evenly spaced keys spread across the whole bitmap.
BITMAP_FILTER_BITS = 2**24 - 3


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column in a way that prevents downstream filters from recomputing it.

    The optimizer inlines a column's expression into each filter that it pushes down, but not across a generator.
    """
    return rows.select("*", explode(array(value)).alias(name))


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` that has few rows per key.

    Spark broadcasts the table if it is small enough, and otherwise splits the skewed partitions. Skew join handling
    requires both sides to be read directly from a shuffle, which is not the case if the table was just aggregated
    by the join key. The ``coalesce`` moves no data and only makes Spark discard that known partitioning.
    """
    return rows.join(table.coalesce(_UNBOUNDED_PARTITIONS), list(on), how)


def prefilter_by_bitmap(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Keep the ``rows`` whose integer ``column`` is null or may be present in ``keys``, without shuffling them.

    The keys are broadcast as a fixed-size bitmap, regardless of their number. This removes most non-matching rows
    but allows false positives, so an exact join must follow. Use an inner join for that, because Spark pushes a
    semi-join below the bitmap filter.
    """
    bit_index = f"pmod(`{column}`, {BITMAP_FILTER_BITS:d})"
    word_index = expr(f"{bit_index} DIV 64")
    bit_mask = expr(f"shiftleft(1L, int({bit_index} % 64))")
    bitmap_df = keys.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    probed_df = rows.join(broadcast(bitmap_df), word_index == col("sieve_word"), "left")
    return probed_df.filter(
        isnull(column) | (bit_mask.bitwiseAND(col("sieve_bits")) != 0)
    ).drop(*bitmap_df.columns)


def skew_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], block_rows: int = 256
) -> DataFrame:
    """Run a salted join of two DataFrames that may both have many rows for the same key.

    Such a join has small input and large output, so Spark, which detects skew by input size, would run it in one
    task. Each key's right rows are salted into blocks of about ``block_rows``, and its left rows are replicated
    to every block.
    """
    block_counts_df = (
        right_df.groupBy(*on)
        .agg(ceil(count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    replicated_df, salted_df = (
        lookup_join(df, block_counts_df, on, "left").fillna({"blocks": 1})
        for df in (left_df, right_df)
    )
    replicated_df = replicated_df.withColumn(
        "block", expr("explode(sequence(0L, blocks - 1))")
    ).drop("blocks")
    salted_df = salted_df.withColumn(
        "block", pmod(xxhash64(*right_df.columns), "blocks")
    ).drop("blocks")
    join_keys = [*on, "block"]
    return (
        repartition_without_coalescing(replicated_df, join_keys)
        .join(
            repartition_without_coalescing(salted_df, join_keys).hint("merge"),
            join_keys,
        )
        .drop("block")
    )


def repartition_without_coalescing(
    rows: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Repartition by key across all shuffle partitions, preventing AQE from coalescing small ones."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition up to ``row_count`` rows by key so that each task gets at most about :data:`BLOCK_ROWS`.

    Spark sizes partitions by compressed bytes, which can leave a task with millions of narrow rows in its hash tables.
    """
    return rows.repartition(max(math.ceil(row_count / BLOCK_ROWS), 1), *keys)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle (a partial ``WindowGroupLimit``), so each input task shuffles
    at most ``n`` rows per key, regardless of skew.
    """
    ranked_df = rows.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(f"rank <= {n:d}")


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest ``order``, including its nulls (last write wins).

    Like :func:`top_n_per_key`, this reduces each key to one row per task before the shuffle.
    """
    return top_n_per_key(rows, keys, [desc(column) for column in order], 1).drop("rank")


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    chunk_bits: int = 16,
) -> DataFrame:
    """Add ``previous``, the ``value`` of the preceding row with the same key, or null for the key's first row.

    ``value`` must be non-null, and ``order`` must be an integer that is unique within a key. Each key's rows are
    split into chunks of ``2**chunk_bits`` order values that are processed independently; only the first and last
    rows of each chunk are shuffled to a common task.
    """
    chunk_id = shiftright(order, chunk_bits)
    chunk_window = Window.partitionBy(*keys, chunk_id).orderBy(order)
    lagged_df = rows.withColumns(
        {
            "previous": lag(value).over(chunk_window),
            "following": lead(order).over(chunk_window),
        }
    )
    is_interior = expr("previous IS NOT NULL AND following IS NOT NULL")
    boundary_window = Window.partitionBy(*keys, when(is_interior, chunk_id)).orderBy(
        order
    )
    return lagged_df.withColumn(
        "previous", coalesce("previous", lag(value).over(boundary_window))
    ).drop("following")


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive 0-based row number by a unique ``order``, avoiding a single-partition sort.

    Rows are range-partitioned and numbered within each partition, then offset using the partition row counts.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered_df = materialize(
        sorted_df.withColumns(
            {"range_no": spark_partition_id(), name: monotonically_increasing_id()}
        ),
        "ordinals",
    )
    partition_stats = sorted(
        numbered_df.groupBy("range_no")
        .agg(count("*").alias("size"), F.min(name).alias("low"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1].range_no + 1 if partition_stats else 1)
    for partition, start_index in zip(
        partition_stats,
        accumulate((partition.size for partition in partition_stats), initial=0),
    ):
        offsets[partition.range_no] = start_index - partition.low
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    )
    return numbered_df.withColumn(name, col(name) + partition_offset).drop("range_no")


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its key by a unique ``order``, and the key's ``group_size``.

    Uses a window function if no key has more than ``block_rows`` rows. Otherwise ranks are derived from a global
    row number, whose range partitioning splits large keys across tasks.
    """
    if rows.groupBy(*keys).count().filter(col("count") > block_rows).isEmpty():
        key_window = Window.partitionBy(*keys)
        rank = row_number().over(key_window.orderBy(*order))
        return rows.withColumns(
            {"rank": rank, "group_size": count("*").over(key_window)}
        )
    numbered_df = with_global_row_number(rows, [*keys, *order], "ordinal")
    group_stats_df = numbered_df.groupBy(*keys).agg(
        F.min("ordinal").alias("first_ordinal"), count("*").alias("group_size")
    )
    joined_df = lookup_join(numbered_df, group_stats_df, keys)
    return joined_df.selectExpr(
        *rows.columns, "int(ordinal - first_ordinal + 1) AS rank", "group_size"
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], column: str, band_bits: int = 12
) -> DataFrame:
    """Compute the exact ``median`` of each key's non-null integers, averaging the middle two for an even count.

    The built-in median collects all of a key's values in one task. This instead uses a coarse histogram to find the
    band of ``2**band_bits`` consecutive integers that contains the median, and sorts only that band's value counts.
    """

    def filter_median_bins(
        counts_df: DataFrame, partition_cols: list[str], order: str, offset: Column
    ) -> DataFrame:
        running_total = F.sum("weight").over(
            Window.partitionBy(*partition_cols).orderBy(order)
        )
        cumulative_df = counts_df.withColumn(
            "below", offset + running_total - col("weight")
        )
        return cumulative_df.filter(
            "2 * below <= total AND 2 * (below + weight) >= total"
        )

    value_counts_df = (
        rows.filter(isnotnull(column))
        .groupBy(*keys, column)
        .agg(count("*").alias("weight"))
    )
    value_counts_df = value_counts_df.withColumn("band", shiftright(column, band_bits))
    histogram_df = value_counts_df.groupBy(*keys, "band").agg(
        F.sum("weight").alias("weight")
    )
    histogram_df = histogram_df.withColumn(
        "total", F.sum("weight").over(Window.partitionBy(*keys))
    )
    median_bands_df = filter_median_bins(histogram_df, list(keys), "band", lit(0)).drop(
        "weight"
    )
    median_values_df = filter_median_bins(
        lookup_join(value_counts_df, median_bands_df, [*keys, "band"]),
        [*keys, "band"],
        column,
        col("below"),
    )
    return median_values_df.groupBy(*keys).agg(avg(column).alias("median"))
