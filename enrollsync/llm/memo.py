"""A fixed-size cache for memoizing an expensive function from short byte strings to short byte strings."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from enrollsync.llm.arrays import binary_array, byte_view, lengths_to_offsets, mix64

# A field holds a zero-padded string and stores its length plus one in the last byte, so that even the empty string
# is distinguishable from an unused field.
FIELD_BYTES = 32


class DirectMappedCache:
    """A direct-mapped cache with one key-value pair per slot. On a collision, the new entry evicts the old one.

    Lookups compare the full key, and keys or values too long for a field are never cached, so results are exact.
    The table is allocated lazily, so an unused cache is cheap to serialize to a task.
    """

    def __init__(self, slots: int) -> None:
        self._slots = slots
        self._table: np.ndarray | None = None

    def map(self, func: Callable[[bytes], bytes], inputs: pa.Array) -> pa.Array:
        """Apply ``func`` to each value of a binary array without nulls. Every call must pass the same function."""
        if self._table is None:
            self._table = np.zeros((self._slots, 2, FIELD_BYTES), np.uint8)
        keys = _to_fixed_width(inputs)
        slots = (
            reduce(lambda acc, word: mix64(acc ^ word), keys.view(np.uint64).T, 0)
            % self._slots
        )
        cached = self._table[slots]
        is_hit = (cached[:, 0] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        computed = pa.array(map(func, inputs.take(misses).to_numpy(False)), pa.binary())
        self._store(
            slots[misses], np.stack([keys[misses], _to_fixed_width(computed)], axis=1)
        )
        results = pa.concat_arrays([_from_fixed_width(cached[hits, 1]), computed])
        return results.take(np.argsort(np.concatenate([hits, misses]), kind="stable"))

    def _store(self, slots: np.ndarray, entries: np.ndarray) -> None:
        cacheable = (entries[:, :, -1] <= FIELD_BYTES).all(axis=1)
        unique_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        self._table[unique_slots] = entries[cacheable][first_indices]


def _to_fixed_width(strings: pa.Array) -> np.ndarray:
    """Encode each string as a fixed-width field. A last byte above :data:`FIELD_BYTES` marks an oversized string."""
    data, offsets = byte_view(strings)
    lengths = np.minimum(np.diff(offsets), FIELD_BYTES)
    fields = sliding_window_view(np.pad(data, (0, FIELD_BYTES)), FIELD_BYTES)[
        offsets[:-1]
    ]
    fields *= np.arange(FIELD_BYTES) < lengths[:, None]
    fields[:, -1] = lengths + 1
    return fields


def _from_fixed_width(fields: np.ndarray) -> pa.Array:
    lengths = fields[:, -1] - 1
    return binary_array(
        fields[np.arange(FIELD_BYTES) < lengths[:, None]], lengths_to_offsets(lengths)
    )
