"""Word shingling and HyperMinHash sketches (Yu and Weber, IEEE TKDE 2020).

Each shingle is hashed into one of :data:`BUCKETS` buckets. A bucket's register stores only the leading zero count
and the next :data:`MANTISSA_BITS` bits of its minimum hash, so 16 bits are enough for sets of any size. Registers
can therefore collide by chance, which the similarity estimate corrects for.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from enrollsync.llm.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    run_start_mask,
    mix64,
)

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_BYTES = 2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEVELS = 0.5 ** np.arange(1, 41)


def _build_densification_order() -> np.ndarray:
    """Build the densification lookup table, indexed by (source bucket, target bucket).

    Each entry is ``rank * BUCKETS + source``, where ``rank`` is the source's position in the target's probe order.
    """
    sort_keys = mix64(np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    np.fill_diagonal(sort_keys, 0)
    return (
        sort_keys.argsort(axis=0).argsort(axis=0) * BUCKETS
        + np.arange(BUCKETS)[:, None]
    ).astype(np.uint16)


_DENSIFICATION_ORDER = _build_densification_order()


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each binary text's shingles of ``shingle_size`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words becomes a single shingle.
    """
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(binary_array(*byte_view(texts)).view(pa.string()))
    )
    tokens = token_lists.values.view(pa.binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)),
        np.uint64,
        len(encoded.dictionary),
    )
    ngram_hashes = [vocab_hashes[encoded.indices.to_numpy()[is_word]]]
    for length in range(1, shingle_size):
        ngram_hashes.append(
            ngram_hashes[-1][:-1] * _HASH_MULTIPLIER + ngram_hashes[0][length:]
        )
    for start, end in pairwise(
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()].tolist()
    ):
        length = max(1, min(shingle_size, end - start))
        hashes = np.sort(mix64(ngram_hashes[length - 1][start : end - length + 1]))
        yield hashes[run_start_mask(hashes)]


def compute_sketch(shingles: np.ndarray) -> bytes:
    """Serialize the sketch of a non-empty sorted shingle set: the registers, then a bitmap of filled buckets.

    Densification (Shrivastava, ICML 2017) copies into each empty bucket the first filled register in its fixed
    probe order, so that LSH bands match as often for short texts as for long ones.
    """
    min_hashes = shingles[run_start_mask(shingles >> 64 - BUCKET_BITS)]
    buckets = (min_hashes >> 64 - BUCKET_BITS).astype(np.intp)
    fraction, exponent = np.frexp(
        (min_hashes << BUCKET_BITS >> 11 | 1).astype(np.float64)
    )
    registers = np.zeros(BUCKETS, "<u2")
    registers[buckets] = (54 - exponent) << MANTISSA_BITS | np.ldexp(
        2 * fraction - 1, MANTISSA_BITS
    ).astype(np.int32)
    return (
        registers[_DENSIFICATION_ORDER[buckets].min(axis=0) % BUCKETS].tobytes()
        + np.packbits(registers > 0).tobytes()
    )


class Sketches(NamedTuple):
    """A batch of sketches and set cardinalities, with one row per set."""

    registers: np.ndarray
    filled: np.ndarray
    sizes: np.ndarray

    @classmethod
    def unpack(cls, packed: Sequence[bytes], sizes: Sequence[int]) -> Sketches:
        rows = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)
        registers, filled = np.hsplit(rows, [BUCKETS * REGISTER_BYTES])
        return cls(
            registers.view("<u2"), filled.view(np.uint64), np.array(sizes, np.float64)
        )

    def band_keys(self, width: int) -> np.ndarray:
        """Return one hash per set and LSH band of ``width`` registers."""
        bands = self.registers[:, : BUCKETS // width * width].reshape(
            len(self.sizes), -1, width
        )
        return bands @ mix64(np.arange(1, width + 1, dtype=np.uint64))

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of rows."""
        match_bits = np.packbits(
            self.registers[left] == self.registers[right], axis=1
        ).view(np.uint64)
        num_matches = np.bitwise_count(
            match_bits & self.filled[left] & self.filled[right]
        ).sum(axis=1)
        num_filled = np.bitwise_count(self.filled[left] | self.filled[right]).sum(
            axis=1
        )
        return (
            num_matches - expected_collisions(self.sizes[left], self.sizes[right])
        ) / num_filled


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum hash is exponentially distributed. For each leading zero count, the product of the two
    densities is integrated over its range and weighted by the width of one mantissa step.
    """
    left_rate = left_sizes / BUCKETS
    right_rate = right_sizes / BUCKETS
    survival = np.exp(-(left_rate + right_rate)[:, None] * _LEVELS)
    return (
        BUCKETS
        * left_rate
        * right_rate
        / (left_rate + right_rate)
        * ((survival - survival**2) @ _LEVELS)
        / (1 << MANTISSA_BITS)
    )


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate of at most ``miss_rate`` at ``threshold``."""
    widths = (
        width
        for width in range(1, BUCKETS + 1)
        if (1 - threshold**width) ** (BUCKETS // width) <= miss_rate
    )
    return max(widths, default=1)
