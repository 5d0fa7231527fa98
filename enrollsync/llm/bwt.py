"""Compute per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

A shard's rows are the sorted rotations of its text, and its BWT is the byte preceding each row. An *interleave*
specifies which shard supplies the next row at each position of the merged order. It is refined in passes (Holt and
McMillan, Bioinformatics 2014). Once it is correct for the first h bytes, rows sharing that prefix form a *block*. The
BWTs map each row to its successor h bytes later, and stably sorting a block's rows by their successors' blocks makes
the interleave correct for 2h bytes. Single-row blocks are resolved and skipped in later passes, and the pass that
separates two adjacent rows bounds their longest common prefix (Egidi and Manzini, SPIRE 2017). The merge reads only
the BWTs and preserves the row order within each shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from enrollsync.llm.arrays import split_by_size, lengths_to_offsets, run_start_mask

MAX_SHARD_BYTES = 1 << 21


class Shard(NamedTuple):
    transform: np.ndarray
    starts: np.ndarray  # start offset of each row in the text


class MergeResult(NamedTuple):
    interleave: (
        np.ndarray
    )  # row at each merged position, indexed across the concatenated shards
    common_prefix: np.ndarray  # length of the prefix shared with the previous row


class _MergePass(NamedTuple):
    depth: int
    blocks: (
        np.ndarray
    )  # block id of each row; rows in a block share their first ``depth`` bytes
    onward: np.ndarray  # successor of each row, starting ``depth`` bytes later


def transform(text: np.ndarray) -> Shard:
    """Compute the BWT of a non-empty text, sorting rotations by ranked prefixes that at least double each step."""
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    position_bits = (size - 1).bit_length()
    positions = np.arange(size)
    ranks = text.astype(np.int64)
    num_ranks = 256
    depth = 1
    while True:
        rank_bits = max(num_ranks - 1, 255).bit_length()
        num_fields = (63 - position_bits) // rank_bits
        keys = ranks.copy()
        cyclic_ranks = np.concatenate([ranks, ranks])
        for field in range(1, num_fields):
            keys <<= rank_bits
            keys |= cyclic_ranks[field * depth % size :][:size]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        starts = keys & (1 << position_bits) - 1
        sorted_ranks = run_start_mask(keys >> position_bits).astype(np.int64).cumsum()
        num_ranks = int(sorted_ranks[-1])
        depth = depth * num_fields
        if num_ranks == size or depth >= size:
            return Shard(text[starts - 1], starts)
        ranks[starts] = sorted_ranks - 1


def merge_shards(
    transforms: Sequence[np.ndarray], depth: int, stride: int = 5
) -> MergeResult:
    """Interleave the rows of all shards by their first ``depth`` bytes, comparing ``stride`` bytes in the first pass.

    Common prefix lengths are rounded down to whole strides, and equal ``depth`` if and only if that many bytes match.
    """
    bwt = np.concatenate(transforms)
    shard_offsets = lengths_to_offsets([len(shard) for shard in transforms])
    next_row = np.concatenate(
        [
            offset + np.argsort(shard, kind="stable")
            for offset, shard in zip(shard_offsets, transforms)
        ]
    )
    size = len(bwt)
    sorted_depth = min(stride, depth, 7)

    unresolved = successors = np.arange(size)
    prefix_keys = np.zeros(size, np.int64)
    for _ in range(sorted_depth):
        successors = next_row.take(successors)
        prefix_keys <<= 8
        prefix_keys |= bwt.take(successors)
    interleave, is_block_start = _stable_sort_keys(prefix_keys)
    rows = interleave
    blocks = np.empty(size, np.int64)
    passes = []
    common_prefix = ~is_block_start * depth

    while sorted_depth < depth:
        # A block's id is its first position, so splitting a block leaves the other ids unchanged.
        blocks = blocks.copy()
        blocks[rows] = np.maximum.accumulate(unresolved * is_block_start)
        unresolved = unresolved.compress(
            ~(is_block_start & np.append(is_block_start[1:], True))
        )
        rows = interleave[unresolved]
        num_steps = min(sorted_depth, depth - sorted_depth)
        target_rows = (
            successors
            if num_steps == sorted_depth
            else _compose_steps(next_row, num_steps)
        )
        order, is_block_start = _stable_sort_keys(
            blocks.take(rows) * size + blocks.take(target_rows.take(rows))
        )
        if not len(
            splits := unresolved.compress(
                is_block_start & (common_prefix[unresolved] == depth)
            )
        ):
            break
        interleave[unresolved] = rows = rows[order]
        common_prefix[splits] = sorted_depth + _common_prefix_lengths(
            successors[interleave[splits - 1]], successors[interleave[splits]], passes
        )
        passes.append(_MergePass(sorted_depth, blocks, successors))
        successors = successors.take(successors)
        sorted_depth = sorted_depth + num_steps
    return MergeResult(interleave, common_prefix)


def _stable_sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of non-negative keys and the run-start mask of the sorted keys."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, run_start_mask(keys[order])
    # When a key and its index fit in one integer, sorting the packed values is several times faster.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1, run_start_mask(packed >> index_bits)


def _compose_steps(next_row: np.ndarray, num_steps: int) -> np.ndarray:
    """Return the row reached from each row by applying the ``next_row`` mapping ``num_steps`` times."""
    if num_steps == 1:
        return next_row
    half = _compose_steps(next_row, num_steps // 2)
    return next_row[half[half]] if num_steps % 2 else half[half]


def _common_prefix_lengths(
    left_rows: np.ndarray, right_rows: np.ndarray, passes: Sequence[_MergePass]
) -> np.ndarray:
    """Return the common prefix length of each row pair, at the resolution of the blocks from earlier ``passes``."""
    lengths = np.zeros(len(left_rows), np.int64)
    for depth, blocks, successors in reversed(passes):
        matches = np.flatnonzero(blocks[left_rows] == blocks[right_rows])
        lengths[matches] += depth
        left_rows[matches], right_rows[matches] = (
            successors[left_rows[matches]],
            successors[right_rows[matches]],
        )
    return lengths


def find_repeat_starts(
    text: np.ndarray, offsets: np.ndarray, length: int, shard_bytes: int = 1 << 13
) -> np.ndarray:
    """Return a mask of the positions in ``text`` whose next ``length`` bytes also occur at an earlier position.

    ``offsets`` split the text into segments. Substrings that cross a segment boundary are ignored.
    """
    spans = [
        (offsets[first], offsets[end])
        for first, end in split_by_size(offsets, shard_bytes)
    ]
    shards = [transform(text[start:end]) for start, end in spans]
    merged = merge_shards([shard.transform for shard in shards], length)
    positions = np.concatenate(
        [start + shard.starts for (start, _), shard in zip(spans, shards)]
    )[merged.interleave]

    is_valid = fits_in_segment(offsets, length)[positions]
    interval_starts = np.flatnonzero(merged.common_prefix < length)
    first_occurrences = np.minimum.reduceat(
        np.where(is_valid, positions, len(text)), interval_starts
    )
    is_repeat = np.zeros(len(text), bool)
    is_repeat[positions] = is_valid & (
        positions
        > np.repeat(first_occurrences, np.diff(interval_starts, append=len(text)))
    )
    return is_repeat


def fits_in_segment(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions with at least ``length`` bytes remaining in their segment."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1]) >= length
