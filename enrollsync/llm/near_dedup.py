"""Near-duplicate document detection with HyperMinHash.

Documents with identical shingle sets are deduplicated first. The rest become candidate pairs when a band of their
sketch registers matches, which puts them in the same LSH *bucket*. Candidates are compared in *tiles* of bounded size:
first by sketch, then, unless the estimate rules out a match, by exact Jaccard similarity. A tile emits only the edges
that merge components, never all matching pairs.

There are two passes. The first assigns each document to a single neighborhood, which connects a duplicate cluster of
any size in linear time. The second is exhaustive: it compares all documents that share a bucket but not yet a
component, unless a document's count of unique shingles proves that it cannot match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from enrollsync.llm.arrays import byte_view, lengths_to_offsets, iter_text_slices
from enrollsync.llm.frames import (
    TEXT_KEY,
    keyed_texts,
    map_rows,
    settle,
    temp_column_name,
    utf8_bytes,
)
from enrollsync.llm.hyperminhash import (
    BUCKETS,
    REGISTER_BYTES,
    Sketches,
    band_width,
    shingle_sets,
    compute_sketch,
)
from enrollsync.operators.graphs import connected_components
from enrollsync.operators.keyed import lookup_join, top_n_per_key

# Number of shingles that count as one row when sizing blocks, so that blocks of long texts hold fewer documents.
SHINGLES_PER_ROW = 2048

# A pair is discarded if its estimated similarity is this many standard errors below the threshold.
ESTIMATE_MARGIN = 6

_TILE_KEY = ["bucket", "tile_row", "tile_column"]
_TILE_SCHEMA = "bucket long, tile_row long, tile_column long"
_PAIRS_PER_BATCH = 4096


class _MatchConfig(NamedTuple):
    threshold: Fraction
    band_width: int


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. There are no false
    positives, and a pair exactly at the threshold is missed with probability below ``miss_rate``. A text that is null
    or has no words matches nothing. Neither does a row with a null id, which is kept and has no component. Rows that
    share an id are treated as one document with the matches of all its texts. Other columns are ignored. Texts are
    never truncated, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "need a threshold above 0 and at most 1, and shingles of a word or more"
        )
    rule = _MatchConfig(
        Fraction(threshold).limit_denominator(1_000_000),
        band_width(threshold, miss_rate),
    )
    sketches = settle(_compute_sketches(docs, shingle_words), "sketches")
    valid_docs = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = settle(
        top_n_per_key(valid_docs, ["digest"], TEXT_KEY, 1).drop("rank"), "distinct-sets"
    )
    members = settle(
        _candidate_buckets(distinct_sets, rule.band_width), "bucket-members"
    )
    candidates = settle(
        _with_shingle_sets(distinct_sets, members, docs, shingle_words), "candidates"
    )

    first_pass_edges = settle(
        _links(_neighborhood_tiles(candidates, block_rows), candidates, rule),
        "first-links",
    )
    unresolved = settle(
        _unresolved_buckets(
            members, candidates, connected_components(first_pass_edges), block_rows
        ),
        "unsettled",
    )
    remaining_tiles = _bucket_tiles(
        _prune_oversized_buckets(unresolved, candidates, rule.threshold),
        candidates,
        block_rows,
    )
    second_pass_edges = settle(_links(remaining_tiles, candidates, rule), "last-links")

    exact_matches = lookup_join(
        valid_docs,
        distinct_sets.select("digest", col("doc_id").alias("first")),
        ["digest"],
    )
    edges = first_pass_edges.union(second_pass_edges).union(
        exact_matches.select("doc_id", "first")
    )
    components = connected_components(settle(edges.filter("a != b"), "links"))
    min_ids = lookup_join(
        components,
        components.groupBy("component").agg(F.min("node").alias("smallest")),
        ["component"],
    )

    joined = sketches.join(
        min_ids.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    result = joined.select(
        "doc_id", "n_shingles", coalesce("smallest", "doc_id").alias("component_id")
    )
    return result.withColumn("kept", expr("doc_id <=> component_id"))


def keep_group_representatives(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicates` marks as ``kept``, with all their columns.

    Rows with the same id and text are deduplicated to the first one, ordered by the JSON of the other columns. All rows
    with a null id are retained.
    """
    temp_col = temp_column_name(docs)
    duplicate_ids = groups.filter("NOT kept").select(col("doc_id").alias(temp_col))
    retained = docs.filter("doc_id IS NOT NULL").join(
        duplicate_ids, col("doc_id") == col(temp_col), "left_anti"
    )
    rows = retained.select(
        "doc_id", md5("text").alias("digest"), struct("*").alias("row")
    )
    deduplicated = top_n_per_key(
        rows, ["doc_id", "digest"], [to_json(col("row").dropFields("text"))], 1
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    summary_type = pa.struct(
        [("n_shingles", pa.int64()), ("digest", pa.binary()), ("sketch", pa.binary())]
    )

    def summarize(shingles: np.ndarray) -> tuple[int, bytes, bytes | None]:
        digest = hashlib.blake2b(shingles, digest_size=16).digest()
        return (
            len(shingles),
            digest,
            compute_sketch(shingles) if len(shingles) else None,
        )

    @arrow_udf("struct<n_shingles: long, digest: binary, sketch: binary>")
    def summarize_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(map(summarize, shingle_sets(texts, shingle_words)), summary_type)
            for texts in iter_text_slices(batches)
        )

    summary_col = summarize_texts.asNondeterministic()(utf8_bytes()).alias("found")
    keyed = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), summary_col
    )
    return keyed.select(*TEXT_KEY, "found.*")


def _candidate_buckets(distinct_sets: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``band``, ``bucket`` and ``hub`` (the bucket's smallest id) for buckets with multiple sets."""
    band_bytes = width * REGISTER_BYTES
    bands = sequence(lit(0), lit(BUCKETS // width - 1))
    band_keys = transform(
        bands,
        lambda band: xxhash64(
            band, substring("sketch", band * band_bytes + 1, band_bytes)
        ),
    )
    members = distinct_sets.select(
        "doc_id", posexplode(band_keys).alias("band", "bucket")
    )
    hubs = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("hub"), count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup_join(members, hubs.drop("size"), ["bucket"])


def _with_shingle_sets(
    distinct_sets: DataFrame, members: DataFrame, docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the sets that share a bucket, each with its ``shingles``, block ``weight`` and smallest ``hub``."""

    @arrow_udf("binary")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(
                (shingles.tobytes() for shingles in shingle_sets(texts, shingle_words)),
                pa.binary(),
            )

    candidates = distinct_sets.join(
        members.groupBy("doc_id").agg(F.min("hub").alias("hub")), "doc_id"
    )
    texts = candidates.join(keyed_texts(docs), TEXT_KEY).dropDuplicates(TEXT_KEY)
    weight = ceil(col("n_shingles") / SHINGLES_PER_ROW).alias("weight")
    return texts.select(
        *TEXT_KEY,
        "n_shingles",
        "sketch",
        "hub",
        weight,
        compute_shingles(utf8_bytes()).alias("shingles"),
    )


def _assign_block(blocks: Column, salt: Column) -> Column:
    return pmod(xxhash64(salt, "doc_id"), blocks)


def _neighborhood_tiles(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Build one tile per block of each hub's documents.

    A large hub is hash-partitioned twice with different salts, so that overlapping blocks connect its documents.
    """
    block_counts = candidates.groupBy("hub").agg(
        ceil(F.sum("weight") / block_rows).alias("blocks")
    )
    with_block_counts = lookup_join(candidates.drop("shingles"), block_counts, ["hub"])
    salted = with_block_counts.withColumn(
        "tile_row", expr("explode(sequence(1, least(blocks, 2)))")
    )
    return salted.withColumns(
        {
            "bucket": col("hub"),
            "tile_column": _assign_block(col("blocks"), col("tile_row")),
            "band": lit(None).cast("int"),
            "side": col("doc_id"),
            "component": col("doc_id"),
        }
    )


def _unresolved_buckets(
    members: DataFrame, candidates: DataFrame, components: DataFrame, block_rows: int
) -> DataFrame:
    """Return the members of buckets that span multiple ``components``. ``crowded`` flags buckets over one block."""
    doc_info = candidates.groupBy("doc_id").agg(F.sum("weight").alias("weight"))
    doc_info = doc_info.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labeled = members.drop("hub").join(
        doc_info.withColumn("component", coalesce("component", "doc_id")), "doc_id"
    )
    buckets = labeled.groupBy("bucket").agg(
        (F.sum("weight") > block_rows).alias("crowded"),
        expr("min(component) < max(component) AS open"),
    )
    return lookup_join(labeled, buckets.filter("open").drop("open"), ["bucket"])


def _prune_oversized_buckets(
    members: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop members of oversized buckets that cannot have a match there, and add the ``loose`` flag.

    Non-matching documents in an oversized bucket mostly just share boilerplate. If a document has n shingles, of which
    u occur in no other document of an oversized bucket, its similarity to any of those is at most (n - u) / n. It is
    ``loose`` if (n - u) / (n + u) is below the threshold, in which case it cannot match any other loose document.
    """

    @arrow_udf("array<long>")
    def unpack_shingles(packed_sets: pa.Array) -> pa.Array:
        data, offsets = byte_view(packed_sets)
        return pa.ListArray.from_arrays(
            (offsets // 8).astype(np.int32), data.view(np.int64)
        )

    hot_bucket_docs = candidates.join(members.filter("crowded"), "doc_id", "left_semi")
    by_shingle = hot_bucket_docs.select(
        "doc_id", explode(unpack_shingles("shingles")).alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    ).filter("holders = 1")
    sizes = hot_bucket_docs.groupBy("doc_id").agg(
        expr("if(count(*) = 1, max(n_shingles), NULL) AS n")
    )
    shingle_counts = settle(
        unique_shingles.groupBy("doc_id")
        .agg(count("*").alias("u"))
        .join(sizes, "doc_id"),
        "own-shingles",
    )

    def is_below_threshold(union_expr: str) -> Column:
        return expr(
            f"(crowded AND (n - u) * {threshold.denominator} < ({union_expr}) * {threshold.numerator}) IS TRUE"
        )

    matchable = members.join(shingle_counts, "doc_id", "left").filter(
        ~is_below_threshold("n")
    )
    return matchable.select(
        *members.columns, is_below_threshold("n + u").alias("loose")
    )


def _bucket_tiles(
    members: DataFrame, candidates: DataFrame, block_rows: int
) -> DataFrame:
    """Build tiles that cover every pair of bucket members that may still need an edge.

    An oversized bucket is split into blocks, and a tile is a pair of blocks. The bucket's ``main`` group (its largest
    component or, when null, its ``loose`` members) gets separate blocks, which need no comparison with each other.
    """
    group_members = members.selectExpr(
        "*", "explode(if(loose, array(component, NULL), array(component))) AS camp"
    )
    group_weights = group_members.groupBy("bucket", "camp").agg(
        F.sum("weight").alias("weight")
    )
    buckets = group_weights.groupBy("bucket").agg(
        expr("sum(weight) FILTER (WHERE camp IS NOT NULL) AS total"),
        expr("max(struct(weight, camp)) AS main"),
    )
    main_weight = when(col("total") > block_rows, col("main.weight")).otherwise(0)
    layouts = buckets.filter(col("total") > main_weight).select(
        "bucket",
        col("main.camp").alias("main"),
        ceil(main_weight / block_rows).alias("main_blocks"),
        ceil((col("total") - main_weight) / block_rows).alias("other_blocks"),
    )

    in_main = expr("main_blocks > 0 AND coalesce(component = main, loose)")
    n_main = col("main_blocks")
    n_other = col("other_blocks")
    block = when(in_main, n_other + _assign_block(n_main, col("band"))).otherwise(
        _assign_block(n_other, col("band"))
    )
    paired_block = explode(
        sequence(lit(0), when(in_main, n_other).otherwise(n_other + n_main) - 1)
    )
    joined = lookup_join(members, settle(layouts, "open-buckets"), ["bucket"])
    joined = joined.join(candidates.select(*TEXT_KEY, "n_shingles", "sketch"), "doc_id")
    return joined.select(
        "*", block.alias("block"), paired_block.alias("facing")
    ).withColumns(
        {
            "tile_row": least("block", "facing"),
            "tile_column": greatest("block", "facing"),
            "side": expr("if(block = facing, doc_id, block)"),
        }
    )


def _links(tiles: DataFrame, candidates: DataFrame, rule: _MatchConfig) -> DataFrame:
    """Return verified edges between the ``component`` values of rows that share a tile but differ in ``side``."""

    def partition_by_tile(rows: DataFrame, *columns: str) -> DataFrame:
        return (
            rows.select(*_TILE_KEY, *columns)
            .repartition(*_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY, *columns[:2])
        )

    screened = map_rows(
        partition_by_tile(
            tiles, *TEXT_KEY, "component", "side", "band", "n_shingles", "sketch"
        ),
        partial(_screen_tiles, rule),
        f"{_TILE_SCHEMA}, doc_id long, text_hash long, component long, slot int, partners binary",
    )
    with_shingles = screened.join(candidates.select(*TEXT_KEY, "shingles"), TEXT_KEY)
    with_shingles = partition_by_tile(
        with_shingles, "slot", "component", "partners", "shingles"
    )
    return map_rows(with_shingles, partial(_verify_pairs, rule), "a long, b long")


def _screen_tiles(rule: _MatchConfig, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Filter pairs by sketch and yield each row still in a pair, with a bitmask of its later partners in the tile."""
    threshold = float(rule.threshold)
    cutoff = (
        threshold
        - ESTIMATE_MARGIN * (threshold * (1 - threshold) / BUCKETS) ** 0.5
        - 1 / BUCKETS
    )
    for tile, tile_rows in groupby(rows, itemgetter(0, 1, 2)):
        *_, ids, hashes, components, sides, bands, sizes, packed_sketches = zip(
            *tile_rows
        )
        sketches = Sketches.unpack(packed_sketches, sizes)
        band_keys = sketches.band_keys(rule.band_width)
        pair_mask = np.triu(
            np.not_equal.outer(components, components)
            & np.not_equal.outer(sides, sides)
        )
        left_indices, right_indices = pair_mask.nonzero()
        for start in range(0, len(left_indices), _PAIRS_PER_BATCH):
            left = left_indices[start : start + _PAIRS_PER_BATCH]
            right = right_indices[start : start + _PAIRS_PER_BATCH]
            band_matches = band_keys[left] == band_keys[right]
            # A pair that shares several buckets is only compared in the bucket of its first matching band.
            is_candidate = (
                band_matches.any(axis=1)
                if bands[0] is None
                else band_matches.argmax(axis=1) == bands[0]
            )
            if is_candidate.any():
                is_candidate[is_candidate] = (
                    sketches.similarity(left[is_candidate], right[is_candidate])
                    >= cutoff
                )
            pair_mask[left, right] = is_candidate
        for slot in np.flatnonzero(
            pair_mask.any(axis=0) | pair_mask.any(axis=1)
        ).tolist():
            yield *tile, ids[slot], hashes[slot], components[slot], slot, np.packbits(
                pair_mask[slot]
            ).tobytes()


def _verify_pairs(rule: _MatchConfig, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Verify screened pairs by exact Jaccard similarity, skipping pairs already connected within the tile."""
    for _, tile_rows in groupby(rows, itemgetter(0, 1, 2)):
        *_, slots, components, partners, packed_sets = zip(*tile_rows)
        slots = np.array(slots)
        components = np.array(components)
        sets = [np.frombuffer(shingles, np.uint64) for shingles in packed_sets]
        sizes = np.array([len(shingles) for shingles in sets])
        for row, row_shingles in enumerate(sets):
            is_partner = np.unpackbits(np.frombuffer(partners[row], np.uint8)).view(
                bool
            )[slots]
            if not (
                partner_rows := np.flatnonzero(
                    is_partner & (components != components[row])
                )
            ).size:
                continue
            partner_shingles = np.concatenate(
                [sets[partner] for partner in partner_rows]
            )
            is_shared = (
                row_shingles.take(
                    row_shingles.searchsorted(partner_shingles), mode="clip"
                )
                == partner_shingles
            )
            intersection = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[partner_rows])[:-1], dtype=np.int64
            )
            union = len(row_shingles) + sizes[partner_rows] - intersection
            matched_rows = partner_rows[
                intersection * rule.threshold.denominator
                >= union * rule.threshold.numerator
            ]
            for component in set(components[matched_rows].tolist()):
                yield int(components[row]), component
                components[components == component] = components[row]
