"""Exact substring deduplication with merged Burrows-Wheeler transforms.

Candidate segments are first partitioned so that copies are co-located (see :mod:`enrollsync.llm.anchors`). Each
partition (the ``home`` column) is split into shards, whose transforms are merged (see :mod:`enrollsync.llm.bwt`).
Merged rows with a long enough common prefix form an interval of equal strings, and all but the earliest are removed.

A skewed partition, such as that of a passage found in millions of documents, is salted into blocks. Removals within a
block are always correct; first occurrences in each block are carried over to another pass. From the second pass on,
each window is its own anchor. A partition then has fewer distinct windows than fit in a block, so the input shrinks
with each pass and the loop terminates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    expr,
    get,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zip_with,
)

from enrollsync.llm.anchors import POSITION_KEY, partition_candidate_segments
from enrollsync.llm.arrays import lengths_to_offsets, batches_to_rows
from enrollsync.llm.bwt import fits_in_segment, find_repeat_starts
from enrollsync.llm.frames import (
    TEXT_KEY,
    keyed_texts,
    map_rows,
    settle,
    utf8_bytes,
    join_text_results,
)
from enrollsync.operators.keyed import (
    repartition_without_coalescing,
    lookup_join,
    union_all,
)

_LATER_PASS_PARTITION_WINDOWS = 64

# Small blocks are batched up to this size, at which the merge arrays still fit in the CPU cache.
_MERGE_BYTES = 24 << 10

# ``data`` is null for a removed span and non-null for a span that needs another pass.
_RESULT_SCHEMA = "doc_id long, text_hash long, start long, end long, data binary"


def remove_repeats(
    docs: DataFrame, length: int = 100, home_windows: int = 512
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also starts earlier in the corpus.

    Texts are encoded as UTF-8, and null is treated as empty. Earlier means a smaller ``doc_id``, or a smaller offset in
    the same text. Substrings may overlap but do not cross documents, and are matched against the original input. The
    result is exact; ``home_windows`` only controls how much text is merged at once.

    Adds ``removed``, the maximal removed spans as ``start`` and ``end`` byte offsets, and ``kept``, the remaining
    bytes, where a removal may have split a multi-byte character. All rows and other columns are preserved. A row with a
    null id keeps its full text and does not affect other rows. Duplicate rows count as one document and get the same
    result; different texts with the same id count as separate documents, ordered by hash.
    Texts are never truncated, and empty input gives an empty result.
    """
    if length < 2 or home_windows < 1:
        raise ValueError("need a length of 2 or more, and a window or more per home")
    pending = keyed_texts(docs).select(
        *TEXT_KEY, lit(0).cast("long").alias("start"), utf8_bytes().alias("data")
    )
    pending = pending.filter(F.length("data") >= length)
    span_dfs = [docs.sparkSession.createDataFrame([], _RESULT_SCHEMA).limit(0)]
    anchor_bytes = length // 2
    while total_bytes := pending.agg(F.sum(F.length("data"))).first()[0]:
        segments = settle(
            partition_candidate_segments(
                pending, total_bytes, length, anchor_bytes, home_windows
            ),
            "pieces",
        )
        merge_results = settle(
            _merge_by_partition(segments, length, 3 * home_windows * length),
            "merge-outcomes",
        )
        span_dfs.append(merge_results.filter("data IS NULL"))
        pending = merge_results.filter("data IS NOT NULL")
        # Only single windows and short runs remain, and they do not benefit from large partitions.
        anchor_bytes = length
        home_windows = min(home_windows, _LATER_PASS_PARTITION_WINDOWS)

    spans_per_text = (
        union_all(span_dfs)
        .groupBy(TEXT_KEY)
        .agg(expr("sort_array(collect_list(struct(start, end))) AS spans"))
    )
    removed_spans = spans_per_text.select(
        *TEXT_KEY, _merge_overlapping_spans(col("spans")).alias("removed")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed = coalesce(result.removed, array())
        remaining = arrow_udf(_remove_spans, "binary")(
            when(result.isNotNull(), utf8_bytes()), removed.start, removed.end
        )
        return {"removed": removed, "kept": coalesce(remaining, utf8_bytes())}

    return join_text_results(docs, removed_spans, build_output_columns)


def _merge_by_partition(
    segments: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    block_counts = segments.groupBy("home").agg(
        ceil(F.sum(F.length("data")) / block_bytes).alias("blocks")
    )
    with_block_counts = lookup_join(
        segments,
        settle(block_counts.filter("blocks > 1"), "crowded-homes"),
        ["home"],
        "left",
    )
    salted = with_block_counts.select(
        "home",
        pmod(xxhash64(*POSITION_KEY), "blocks").alias("block"),
        *POSITION_KEY,
        "data",
    )
    sorted_df = repartition_without_coalescing(
        salted, ["home", "block"]
    ).sortWithinPartitions("home", "block")
    return map_rows(sorted_df, partial(_merge_blocks, length), _RESULT_SCHEMA)


def _merge_blocks(length: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Merge whole blocks, batching small ones. This is safe because any repeat found across blocks is a real repeat.

    Identical segments are deduplicated to the earliest before merging, since every window of a later copy is a repeat.
    """
    batch, batch_bytes = [], 0
    for (_, block), block_rows in groupby(rows, itemgetter(0, 1)):
        seen = set()
        for doc_id, text_hash, start, data in sorted(row[2:] for row in block_rows):
            if data in seen:
                yield doc_id, text_hash, start, start + len(data), None
            else:
                seen.add(data)
                batch.append((doc_id, text_hash, start, data, block is not None))
                batch_bytes += len(data)
        if batch_bytes >= _MERGE_BYTES:
            yield from _classify_spans(batch, length)
            batch, batch_bytes = [], 0
    if batch:
        yield from _classify_spans(batch, length)


def _classify_spans(segments: list[tuple], length: int) -> Iterator[tuple]:
    ids, hashes, starts, texts, is_salted = zip(*sorted(segments))
    text = b"".join(texts)
    offsets = lengths_to_offsets([len(segment) for segment in texts])
    repeated = find_repeat_starts(np.frombuffer(text, np.uint8), offsets, length)
    unresolved = (
        fits_in_segment(offsets, length)
        & ~repeated
        & np.repeat(is_salted, np.diff(offsets))
    )
    for window_mask, needs_next_pass in ((repeated, False), (unresolved, True)):
        run_starts, run_ends = (
            np.flatnonzero(np.diff(window_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        segment_indices = np.searchsorted(offsets, run_starts, "right") - 1
        shifts = np.take(starts, segment_indices) - offsets[segment_indices]
        for index, shift, start, end in np.c_[
            segment_indices, shifts, run_starts, run_ends + length - 1
        ].tolist():
            yield ids[index], hashes[index], start + shift, end + shift, (
                text[start:end] if needs_next_pass else None
            )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping sorted spans. They come from distinct windows, so their ends are sorted too."""
    first_spans = F.filter(
        spans, lambda span, i: coalesce(get(spans, i - 1).end < span.start, lit(True))
    )
    last_spans = F.filter(
        spans, lambda span, i: coalesce(get(spans, i + 1).start > span.end, lit(True))
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    remaining = (
        text
        and b"".join(
            text[start:end]
            for start, end in zip([0, *span_ends], [*span_starts, len(text)])
        )
        for text, span_starts, span_ends in batches_to_rows(
            [pa.record_batch({"text": texts, "start": starts, "end": ends})]
        )
    )
    return pa.array(remaining, texts.type)
