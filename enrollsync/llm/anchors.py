"""Co-locate all occurrences of a substring without shuffling text that cannot have duplicates.

A *window* is a fixed-length substring starting at a given byte. Its *anchor* (minimizer) is the minimum hash of its
k-grams, as in winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Equal windows have equal anchors, so a window
whose anchor occurs once in the corpus is unique. All occurrences of any other anchor share a *home*: a grouping key
for the text range around one of them. Adjacent windows usually share a home and are shuffled as a single segment.

Hashes are only used for routing. A collision shuffles a segment unnecessarily but does not affect the result.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from enrollsync.llm.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    run_start_mask,
    mix64,
)
from enrollsync.llm.frames import repartition_round_robin, settle

# Columns that identify the position of a text segment; its bytes are in ``data``.
POSITION_KEY = ["doc_id", "text_hash", "start"]

# Approximate number of anchors a task holds in memory at once.
ANCHORS_PER_PARTITION = 250_000
MIN_PARTITIONS = 64

# Number of windows hashed per chunk, which also bounds the length of a candidate segment.
_CHUNK_SIZE = 1 << 15

_ANCHOR_REF_DTYPE = np.dtype([("anchor", "<u8"), ("home", "<i8"), ("again", "?")])
_MESSAGE_SCHEMA = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("mentions", pa.binary())]
)
_MESSAGE_DDL = "part int, shard int, mentions binary"


class _AnchorRuns(NamedTuple):
    """Runs of adjacent windows whose anchor comes from the same k-gram occurrence."""

    anchor: np.ndarray
    row: np.ndarray
    first: np.ndarray  # offset into the concatenated bytes of all rows
    end: np.ndarray


def partition_candidate_segments(
    segments_df: DataFrame,
    total_bytes: int,
    window_bytes: int,
    anchor_bytes: int,
    windows_per_home: int,
) -> DataFrame:
    """Return the sub-segments of ``segments_df`` whose windows may have duplicates, each with its ``home`` key.

    Each such window starts in exactly one output segment, and equal windows have equal homes. The input, of size
    ``total_bytes``, is hash-partitioned and each partition emits each of its anchors once. This limits skew: an
    anchor sends a task at most one record per partition.
    """
    num_partitions = max(
        MIN_PARTITIONS,
        math.ceil(
            total_bytes / ANCHORS_PER_PARTITION * 2 / (window_bytes - anchor_bytes + 2)
        ),
    )

    def emit_anchor_refs(partition: pa.Table) -> pa.Table:
        partition, data, offsets = _deduplicate_rows(partition)
        runs = _find_anchor_runs(data, offsets, window_bytes, anchor_bytes)
        doc_ids, text_hashes, starts = (
            partition[name].to_numpy() for name in POSITION_KEY
        )
        range_indices = (
            starts[runs.row] + runs.first - offsets[runs.row]
        ) // windows_per_home
        homes = (
            mix64(mix64(doc_ids.view(np.uint64)) + text_hashes.view(np.uint64)).view(
                np.int64
            )[runs.row]
            + range_indices
        )
        refs, _ = _aggregate_anchor_refs(
            np.rec.fromarrays(
                [runs.anchor, homes, np.zeros(len(homes), bool)], _ANCHOR_REF_DTYPE
            )
        )
        shard_ids = ((refs["anchor"] >> 32) * np.uint64(num_partitions) >> 32).astype(
            np.int32
        )
        shard_starts = np.flatnonzero(run_start_mask(shard_ids))
        partition_ids = np.full(len(shard_starts), partition["part"][0].as_py())
        return _build_messages(
            partition_ids,
            shard_ids[shard_starts],
            refs,
            np.append(shard_starts, len(shard_ids)),
        )

    def assign_homes(messages: pa.Table) -> pa.Table:
        refs, ref_offsets = _opened(messages)
        aggregated, inverse = _aggregate_anchor_refs(refs)
        is_repeated = aggregated["again"][inverse]
        return _build_messages(
            messages["part"],
            messages["shard"],
            aggregated[inverse[is_repeated]],
            lengths_to_offsets(is_repeated)[ref_offsets],
        )

    def extract_candidates(partition: pa.Table, messages: pa.Table) -> pa.Table:
        partition, data, offsets = _deduplicate_rows(partition)
        runs = _find_anchor_runs(data, offsets, window_bytes, anchor_bytes)
        repeated_refs, _ = _aggregate_anchor_refs(_opened(messages)[0])
        ref_indices = np.searchsorted(repeated_refs["anchor"], runs.anchor)
        is_repeated = ref_indices < np.searchsorted(
            repeated_refs["anchor"], runs.anchor, "right"
        )
        homes, rows, run_starts, run_ends = (
            repeated_refs["home"][ref_indices[is_repeated]],
            runs.row[is_repeated],
            runs.first[is_repeated],
            runs.end[is_repeated],
        )
        is_segment_start = (
            run_start_mask(homes)
            | (run_starts != np.roll(run_ends, 1))
            | (run_starts % _CHUNK_SIZE == 0)
        )
        homes, rows, run_starts, run_ends = (
            homes[is_segment_start],
            rows[is_segment_start],
            run_starts[is_segment_start],
            run_ends[np.roll(is_segment_start, -1)],
        )
        candidates = [
            data[start : end + window_bytes - 1].tobytes()
            for start, end in zip(run_starts.tolist(), run_ends.tolist())
        ]
        doc_ids, text_hashes, starts = (
            partition[name].to_numpy()[rows] for name in POSITION_KEY
        )
        columns = [
            doc_ids,
            text_hashes,
            starts + run_starts - offsets[rows],
            pa.array(candidates, pa.binary()),
            homes,
        ]
        return pa.table(columns, names=[*POSITION_KEY, "data", "home"])

    def group_by(key_col: str, df: DataFrame) -> GroupedData:
        return repartition_round_robin(df, key_col).groupBy(key_col)

    partitioned_df = segments_df.select(
        *POSITION_KEY,
        "data",
        pmod(xxhash64(*POSITION_KEY), lit(num_partitions)).cast("int").alias("part"),
    )
    anchor_refs_df = group_by("part", partitioned_df).applyInArrow(
        emit_anchor_refs, _MESSAGE_DDL
    )
    homes_df = group_by("shard", anchor_refs_df).applyInArrow(
        assign_homes, _MESSAGE_DDL
    )
    homes_df = settle(homes_df.filter(F.length("mentions") > 0), "anchor-homes")
    cogrouped = group_by("part", partitioned_df).cogroup(group_by("part", homes_df))
    return cogrouped.applyInArrow(
        extract_candidates,
        "doc_id long, text_hash long, start long, data binary, home long",
    )


def _deduplicate_rows(partition: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Sort and deduplicate rows by position key; return them with their concatenated bytes and row offsets."""
    keys = [partition[name].to_numpy() for name in POSITION_KEY]
    order = np.lexsort(keys)
    partition = partition.take(
        order[np.any([run_start_mask(key[order]) for key in keys], axis=0)]
    )
    return partition, *byte_view(partition["data"].combine_chunks())


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> _AnchorRuns:
    num_windows = max(len(data) - window_bytes + 1, 0)
    position_bits = (_CHUNK_SIZE + window_bytes).bit_length()
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[offsets] = is_run_start[np.maximum(offsets - window_bytes + 1, 0)] = (
        True
    )
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, num_windows, _CHUNK_SIZE):
        hashes = _rolling_hashes(
            data[start : start + _CHUNK_SIZE + window_bytes - 1], anchor_bytes
        )
        # Pack the position into the low bits so that the minimum hash also identifies its occurrence.
        min_hashes = hashes >> position_bits << position_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(1, window_bytes - anchor_bytes + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        chunk_mask = is_run_start[start : start + len(min_hashes)]
        chunk_mask |= run_start_mask(min_hashes)
        anchors.append(
            hashes[
                (min_hashes[chunk_mask] & np.uint64((1 << position_bits) - 1)).astype(
                    np.intp
                )
            ]
        )
    run_starts = np.flatnonzero(is_run_start[:num_windows])
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    fits_in_row = run_starts + window_bytes <= offsets[rows + 1]
    run_ends = np.append(run_starts, num_windows)[1:]
    return _AnchorRuns(
        mix64(np.concatenate(anchors)[fits_in_row]),
        rows[fits_in_row],
        run_starts[fits_in_row],
        run_ends[fits_in_row],
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position."""
    word_bytes = min(length, 8)
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    words = np.ndarray(len(data) - word_bytes + 1, "<u8", padded, strides=(1,))
    hashes = mix64(words << 8 * (8 - word_bytes))
    for step in _doubling_steps(word_bytes, length):
        hashes = (
            hashes[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, step, 1 << 64))
            + hashes[step:]
        )
    return hashes


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a sliding-window aggregate from ``width`` to ``target_width`` by doubling."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps


def _aggregate_anchor_refs(refs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one reference per anchor, sorted by anchor and with its minimum home, plus the inverse index."""
    order = np.argsort(refs["anchor"])
    is_group_start = run_start_mask(refs["anchor"][order])
    group_starts = np.flatnonzero(is_group_start)
    aggregated = np.empty(len(group_starts), _ANCHOR_REF_DTYPE)
    aggregated["anchor"] = refs["anchor"][order[group_starts]]
    aggregated["home"] = np.minimum.reduceat(refs["home"][order], group_starts)
    aggregated["again"] = np.logical_or.reduceat(
        refs["again"][order] | ~is_group_start, group_starts
    )
    inverse = np.empty(len(refs), np.intp)
    inverse[order] = np.cumsum(is_group_start) - 1
    return aggregated, inverse


def _build_messages(
    partition_ids: np.ndarray,
    shard_ids: np.ndarray,
    refs: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    """Serialize ``refs``, split at ``offsets``, into rows exchanged between input partitions and anchor shards."""
    return pa.table(
        [
            partition_ids,
            shard_ids,
            binary_array(refs.view(np.uint8), offsets * _ANCHOR_REF_DTYPE.itemsize),
        ],
        schema=_MESSAGE_SCHEMA,
    )


def _opened(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = byte_view(messages["mentions"].combine_chunks())
    return data.view(_ANCHOR_REF_DTYPE), offsets // _ANCHOR_REF_DTYPE.itemsize
