"""NumPy and Arrow steps that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

# The text that a task works on at once, unless a single document is larger.
SLICE_BYTES = 2 << 20


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, not copied, and the ``len(values) + 1`` offsets into them."""
    _, offsets, data = values.buffers()
    width = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offsets, width, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`byte_view`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_by_size(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of the items between ``offsets``, each about ``size`` long. No item is split."""
    firsts = np.flatnonzero(run_start_mask(offsets[:-1] // size))
    return pairwise([*firsts.tolist(), len(offsets) - 1])


def iter_text_slices(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The same binary values in arrays of about :data:`SLICE_BYTES`."""
    for texts in columns:
        for first, end in split_by_size(byte_view(texts)[1], SLICE_BYTES):
            yield texts[first:end]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; true for the first."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit words in which every bit depends on all others (the SplitMix64 finalizer)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def batches_to_rows(
    batches: Iterable[pa.RecordBatch], at_once: int = 512
) -> Iterator[tuple]:
    """The rows of a task as tuples."""
    for batch in batches:
        for first in range(0, len(batch), at_once):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(first, at_once).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, at_once: int = 512
) -> Iterator[pa.RecordBatch]:
    """The inverse of :func:`rows_of`."""
    rows = iter(rows)
    while some := list(islice(rows, at_once)):
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*some), schema)
        ]
        yield pa.record_batch(columns, schema=schema)
