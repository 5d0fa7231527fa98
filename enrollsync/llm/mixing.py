"""Mix sources to target weights by Poisson resampling, using only built-in Spark expressions.

Each source is assigned the sampling rate that yields its target share. Each document's copy count is drawn from a
Poisson distribution with that mean, by inverse transform sampling on a hash of the document. Documents are never
grouped by source, and the draws are deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from enrollsync.llm.frames import settle, temp_column_name
from enrollsync.operators.keyed import repartition_without_coalescing

# Approximate number of copies of a single document generated per task.
COPIES_PER_CHUNK = 1024


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, target ``share`` of the mix and sampling ``rate`` of each ``source``.

    A source's size is the sum of ``size`` (by default the character length of ``text``), and the mix is ``epochs``
    times the input size. Shares are proportional to ``weights``, with unlisted sources getting zero. Without
    ``weights``, they are proportional to size raised to ``exponent``, which flattens the distribution. Null is treated
    as a regular source. Missing or zero-size sources get no share, and their weight is redistributed to the others.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    doc_size = length("text") if size is None else size
    sizes = docs.groupBy("source").agg(
        coalesce(F.sum(doc_size).cast("double"), lit(0.0)).alias("size")
    )
    weight = F.pow("size", exponent) if weights is None else _source_weight(weights)
    weighted = settle(
        sizes.withColumn("weight", when(col("size") > 0, weight).otherwise(0.0)),
        "source-sizes",
    )
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = coalesce(
        try_divide(share * epochs * (total_size or 0.0), col("size")), lit(0.0)
    )
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each row at the ``rate`` of its ``source`` (see :func:`source_rates`) and shuffle the result.

    Sets ``copy`` (the zero-based copy index) and ``shuffle_key`` (the output sort key); other columns are preserved.
    Sampling depends on ``seed``, ``doc_id`` and ``text``, any of which may be null, so duplicate rows get the same
    copy count and keys. Rows with equal keys are adjacent, in unspecified order. Rows whose source is missing from
    ``rates`` are dropped. Texts are copied unchanged, whether null or of any length, and empty input produces empty
    output.
    """
    temp_name = temp_column_name(docs)
    temp_col = col(temp_name)
    source_cdf = _poisson_cdf_table(col("rate")).withField("source", col("source"))
    # Materialize the CDF tables so Spark knows their size: it broadcasts them if small, or else splits skewed sources.
    cdf_tables = settle(rates.select(source_cdf.alias(temp_name)), "poisson-tables")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    scaled_uniform = uniform * element_at(temp_col.cumulative, -1)
    n_copies = temp_col.lowest + F.size(
        F.filter(temp_col.cumulative, lambda mass: mass < temp_col.point)
    )

    sampled = docs.join(cdf_tables, col("source").eqNullSafe(temp_col.source))
    sampled = sampled.withColumn(
        temp_name, explode(array(temp_col.withField("point", scaled_uniform)))
    ).withColumn(temp_name, n_copies)
    if cdf_tables.filter(temp_col.lowest > COPIES_PER_CHUNK).isEmpty():
        copies = sampled.withColumn(
            temp_name, explode(when(temp_col > 0, sequence(lit(0), temp_col - 1)))
        )
    else:
        copies = _explode_copies(sampled, temp_name)
    keyed = copies.withColumns(
        {
            "copy": temp_col,
            "shuffle_key": xxhash64(lit(seed), temp_col, "doc_id", "text"),
        }
    )
    return keyed.drop(temp_name).orderBy("shuffle_key")


def _explode_copies(sampled: DataFrame, col_name: str) -> DataFrame:
    """Explode the copy count in ``col_name`` into one row per copy index, spreading a row's copies across tasks."""
    value = col(col_name)
    chunk_starts = when(value > 0, sequence(lit(0), value - 1, lit(COPIES_PER_CHUNK)))
    chunk_ranges = transform(
        chunk_starts,
        lambda start: array(start, least(start + COPIES_PER_CHUNK, value) - 1),
    )
    chunks = repartition_without_coalescing(
        sampled.withColumn(col_name, explode(chunk_ranges)), ["doc_id", col_name]
    )
    return chunks.withColumn(col_name, explode(sequence(value[0], value[1])))


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())),
    )
    fallback_weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(0.0)
    return coalesce(try_element_at(weight_map, col("source")), fallback_weight)


def _poisson_cdf_table(rate: Column) -> Column:
    """Build the unnormalized Poisson CDF (``cumulative``) for the counts starting at ``lowest``.

    The counts span ten standard deviations on each side of the mean. The truncated tails are far less likely than the
    smallest possible uniform draw, and starting at ``lowest`` instead of 0 prevents overflow at high rates.
    """
    half_width = 10 * sqrt(rate) + 10
    lower_bound = greatest(floor(rate - half_width), lit(0))

    def extend_cdf(acc: Column, count: Column) -> Column:
        mass = acc.mass * rate / count
        cumulative = array_append(acc.cumulative, element_at(acc.cumulative, -1) + mass)
        return struct(mass.alias("mass"), cumulative.alias("cumulative"))

    initial = struct(lit(1.0).alias("mass"), array(lit(1.0)).alias("cumulative"))
    cdf = aggregate(
        sequence(lower_bound + 1, ceil(rate + half_width)), initial, extend_cdf
    )
    return struct(lower_bound.alias("lowest"), cdf.cumulative.alias("cumulative"))
