"""Numerical routines for a hashed maximum-entropy language model with a class-factored softmax.

A token's probability is P(class) times P(token | class) (Goodman, ICASSP 2001). Both factors are softmaxes over sums
of weights, which are looked up by hashing n-gram and skip-gram features of the context into a table
(Mikolov et al., ASRU 2011). Each table row has ``width`` weights: one per class, or one per *slot* within a class.

A *cell* is a (class, slot) pair. The most frequent tokens get dedicated cells in the first half of the classes. All
other tokens are hashed to a shared cell by their first and last bytes. Tokens in the same cell share feature weights
and differ only in their unigram weight, the log of their smoothed count. A sum over a class's tokens therefore
reduces to a sum over its slots, and the softmax is exact for any vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from enrollsync.llm.arrays import byte_view, mix64

# Distances back to each feature's context tokens: a bigram, a trigram and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_MAX_CONTEXT_LENGTH = max(map(max, FEATURES))
_HASH_MULTIPLIER = 0x9E3779B1

# A batch fits in the CPU cache. A chunk of batches is accumulated into each table column while that column is cached.
_TOKENS_PER_BATCH = 1536
_BATCHES_PER_CHUNK = 32

# Weights are quantized to int16 multiples of this unit. Lookups dominate the runtime and are twice as fast as for floats.
WEIGHT_UNIT = 2.0**-10
_MAX_WEIGHT = np.iinfo(np.int16).max // len(FEATURES)


class Weights(NamedTuple):
    table: np.ndarray  # axes: feature, row, class or slot
    priors: (
        np.ndarray
    )  # unigram slot probabilities, one row per class; the last row holds the class probabilities

    @classmethod
    def untrained(cls, cell_counts: np.ndarray, rows: int) -> Weights:
        """Create a unigram model with zero feature weights from ``cell_counts``, indexed by class and slot."""
        node_counts = np.vstack([cell_counts, cell_counts.sum(axis=1)])
        priors = node_counts / np.maximum(node_counts.sum(axis=1, keepdims=True), 1e-30)
        return cls(
            np.zeros((len(FEATURES), rows, len(cell_counts)), np.int16),
            priors.astype(np.float32),
        )

    @property
    def width(self) -> int:
        return self.table.shape[-1]


class _SoftmaxBatch(NamedTuple):
    """A batch of softmax predictions: the class of every token, followed by the slot of every token."""

    rows: np.ndarray  # axes: feature, prediction
    chosen: np.ndarray
    odds: np.ndarray  # unnormalized probabilities; axes: prediction, class or slot
    total: np.ndarray  # normalizing constant of each prediction
    prior: np.ndarray  # unigram probability of the target class or slot


def num_dedicated_cells(width: int) -> int:
    """Return the number of leading cells reserved for a single token each."""
    return width // 2 * width


def assign_cells(tokens: pa.Array, ranks: np.ndarray, width: int) -> np.ndarray:
    """Map each binary token to a cell, given its frequency rank (negative for rare tokens)."""
    data, offsets = byte_view(tokens)
    data = np.append(data, np.uint8(0))
    n_dedicated = num_dedicated_cells(width)
    cells = ranks.astype(np.int32)
    hashes = (mix64(np.arange(1 << 16, dtype=np.uint64)) >> 33).astype(np.int32)
    classes = n_dedicated + hashes % (width - width // 2) * width
    slots = hashes % width
    for chunk_start in range(0, len(cells), _TOKENS_PER_BATCH * _BATCHES_PER_CHUNK):
        chunk = cells[
            chunk_start : chunk_start + _TOKENS_PER_BATCH * _BATCHES_PER_CHUNK
        ]
        rare_indices = chunk_start + np.flatnonzero(
            (chunk < 0) | (chunk >= n_dedicated)
        )
        starts = offsets[rare_indices]
        ends = offsets[rare_indices + 1]
        non_empty = ends > starts
        last = np.maximum(ends - 1, starts)
        prefix = (
            data[starts].astype(np.intp) << 8 | data[np.minimum(starts + 1, last)]
        ) * non_empty
        suffix = (
            data[np.maximum(last - 1, starts)].astype(np.intp) << 8 | data[last]
        ) * non_empty
        cells[rare_indices] = classes[suffix] + slots[prefix]
    return cells


def context_log_ratios(
    weights: Weights, cells: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return log10(model probability / unigram probability) for each token of the texts delimited by ``offsets``."""
    log_ratios = [np.empty(0)]
    for batch in _iter_softmax_batches(weights, cells, offsets):
        ratios = (
            batch.odds[np.arange(len(batch.chosen)), batch.chosen]
            / batch.total
            / batch.prior
        )
        log_ratios.append(np.log10(ratios).reshape(2, -1).sum(axis=0, dtype=np.float64))
    return np.concatenate(log_ratios)


def add_feature_counts(
    counts: np.ndarray, weights: Weights, cells: np.ndarray, offsets: np.ndarray
) -> None:
    """Accumulate the observed and expected feature counts of each weight into ``counts``.

    ``counts`` has the table's shape plus a trailing (observed, expected) axis. The difference between the two is the
    gradient of the log-likelihood.
    """
    n_features, table_rows, width = weights.table.shape
    observed = np.zeros((n_features, table_rows * width), np.uint32)
    # Scatter-add has a per-element cost, so pack each pair of adjacent columns into one complex number.
    expected = np.zeros((n_features, width // 2, table_rows), np.complex64)
    buffer = np.empty(
        (width // 2, 2 * min(len(cells), _TOKENS_PER_BATCH * _BATCHES_PER_CHUNK) + 1),
        np.complex64,
    )
    batches = _iter_softmax_batches(weights, cells, offsets)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        targets = np.concatenate([batch.chosen for batch in chunk])
        packed = [
            np.divide(batch.odds, batch.total[:, None], out=batch.odds)
            .view(np.complex64)
            .T
            for batch in chunk
        ]
        probabilities = np.concatenate(packed, axis=1, out=buffer[:, : len(targets)])
        for feature, rows in enumerate(np.hstack([batch.rows for batch in chunk])):
            np.add.at(observed[feature], rows * width + targets, np.uint32(1))
            for sums, column in zip(expected[feature], probabilities):
                np.add.at(sums, rows, column)
    counts[..., 0] += observed.reshape(weights.table.shape)
    counts[..., 1] += np.ascontiguousarray(expected.transpose(0, 2, 1)).view(np.float32)


def apply_gradient_step(
    table: np.ndarray, curvature: np.ndarray, counts: np.ndarray, learning_rate: float
) -> None:
    """Apply a gradient ascent step to ``table`` and accumulate ``counts`` into ``curvature``, both in place.

    Dividing by the accumulated curvature adapts the step size to both frequent and rare features.
    """
    observed, expected = counts.reshape(-1, 2).T
    curvature += (observed + expected) / 2
    updated = table + np.rint(
        learning_rate / WEIGHT_UNIT * (observed - expected) / curvature
    )
    table[:] = updated.clip(-_MAX_WEIGHT, _MAX_WEIGHT)


def _iter_softmax_batches(
    weights: Weights, cells: np.ndarray, offsets: np.ndarray
) -> Iterator[_SoftmaxBatch]:
    _, table_rows, width = weights.table.shape
    # Left-pad each text with an out-of-range sentinel so that features never cross into the previous text.
    padded = np.insert(
        cells, np.repeat(offsets[:-1], _MAX_CONTEXT_LENGTH), width * width
    )
    positions = np.flatnonzero(padded < width * width)
    for start in range(0, len(cells), _TOKENS_PER_BATCH):
        batch_slice = slice(start, start + _TOKENS_PER_BATCH)
        lagged = [
            padded.take(positions[batch_slice] - lag).astype(np.intp)
            for lag in range(_MAX_CONTEXT_LENGTH + 1)
        ]
        classes = lagged[0] // width
        nodes = np.array([np.full_like(classes, width), classes])
        targets = np.append(classes, lagged[0] - classes * width)
        # A linear hash keeps each softmax's rows together and avoids bigram collisions if the table is large enough.
        rows = np.repeat([nodes * (width * width + 1)], len(FEATURES), axis=0)
        for feature_rows, lags in zip(rows, FEATURES):
            feature_rows += reduce(
                lambda acc, cell: acc * _HASH_MULTIPLIER + cell,
                (lagged[lag] for lag in lags),
            )
        rows = (rows - rows // table_rows * table_rows).reshape(len(FEATURES), -1)
        logits = weights.table[0].take(rows[0], axis=0)
        for table, feature_rows in zip(weights.table[1:], rows[1:]):
            logits += table.take(feature_rows, axis=0)
        odds = logits.astype(weights.priors.dtype)
        odds *= WEIGHT_UNIT
        np.exp(odds, out=odds)
        odds *= weights.priors.take(nodes.ravel(), axis=0)
        normalizer = odds @ np.ones(width, np.float32)
        yield _SoftmaxBatch(
            rows,
            targets,
            odds,
            normalizer,
            weights.priors.take(nodes.ravel() * width + targets),
        )
