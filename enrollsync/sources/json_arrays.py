"""A splittable data source for files that each contain one large JSON array, the format of LMS list exports.

A task cannot tell whether its byte range starts inside a string, or at what nesting depth. The first pass therefore
summarizes each range for both string states, and a prefix scan over the summaries gives each range's start state
(Ge et al., SIGMOD 2019). In the second pass, each task emits the elements that start in its range, reading past the
end of the range to complete the last one.

Tasks open the files directly, so the directory must be accessible through ``pyarrow.fs`` from every executor.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

# Pickle this module by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 32 << 20

_READ_AHEAD_BYTES = 1 << 16
_WHITESPACE = b" \t\r\n"
_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)


class _ScanState(NamedTuple):
    in_string: bool = False
    depth: int = 0


class _Split(NamedTuple):
    file: str
    start: int
    end: int
    state: _ScanState = _ScanState()


def read_json_arrays(
    spark: SparkSession, file_sizes: Mapping[str, int], split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read JSON array files into one row per element, with its ``file``, byte ``offset`` and ``element`` JSON text.

    ``file_sizes`` maps file URIs to sizes in bytes. A file that is not exactly one complete array also produces a
    row with a null element. The elements themselves are not validated.
    """

    def load_splits(source: type[DataSource], splits: list[_Split]) -> DataFrame:
        spark.dataSource.register(source)
        return (
            spark.read.format(source.name()).option("splits", json.dumps(splits)).load()
        )

    ranges = [
        _Split(file, start, min(start + split_bytes, size))
        for file, size in file_sizes.items()
        for start in range(0, max(size, 1), split_bytes)
    ]
    # Only one summary row per range is collected to the driver, and the last range of each file is skipped.
    non_final_ranges = [split for split in ranges if split.end < file_sizes[split.file]]
    summaries = (
        {
            (row.file, row.end): row
            for row in load_splits(_RangeSummarySource, non_final_ranges).collect()
        }
        if non_final_ranges
        else {}
    )
    splits = []
    for split in ranges:
        if prev_summary := summaries.get((split.file, split.start)):
            in_string, depth = splits[-1].state
            split = split._replace(
                state=_ScanState(
                    in_string != prev_summary.flips,
                    depth + prev_summary.deepens[in_string],
                )
            )
        splits.append(split)
    return load_splits(_ArrayElementSource, splits).selectExpr(
        "file", "offset", "make_valid_utf8(string(element)) AS element"
    )


class _SplitReader(DataSourceReader):
    def __init__(
        self,
        splits_json: str,
        read_split: Callable[[pa.NativeFile, _Split], Iterator[tuple]],
    ) -> None:
        self._splits = splits_json
        self._rows_of = read_split

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(split) for split in json.loads(self._splits)]

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        if partition is not None:
            file, start, end, state = partition.value
            filesystem, path = FileSystem.from_uri(file)
            with filesystem.open_input_file(path) as source:
                yield from self._rows_of(
                    source, _Split(file, start, end, _ScanState(*state))
                )


class _RangeSummarySource(DataSource):
    """First-pass data source that summarizes how each byte range changes the scan state.

    ``flips`` is true if the range toggles the in-string flag. ``deepens`` holds the change in nesting depth when the
    range starts outside and inside a string, respectively.
    """

    @classmethod
    def name(cls) -> str:
        return "json_array_ranges"

    def schema(self) -> str:
        return "file string, end bigint, flips boolean, deepens array<bigint>"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _SplitReader(self.options["splits"], _summarize_range)


class _ArrayElementSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "json_array"

    def schema(self) -> str:
        return "file string, offset bigint, element binary"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _SplitReader(self.options["splits"], _elements)


def _summarize_range(source: pa.NativeFile, split: _Split) -> Iterator[tuple]:
    _, data = _read_range(source, split.start, split.end)
    outside_state, inside_state = (
        _scan(data, _ScanState(in_string))[1] for in_string in (False, True)
    )
    yield split.file, split.end, outside_state.in_string, [
        outside_state.depth,
        inside_state.depth,
    ]


def _elements(source: pa.NativeFile, split: _Split) -> Iterator[tuple]:
    if split.start == 0 and _skip_bytes(source, 0, _WHITESPACE)[1] != b"[":
        yield split.file, 0, None
        return
    start, data = _read_range(source, split.start, split.end)
    boundaries, state = _scan(data, split.state)
    if not boundaries:
        return
    chunks, end, lookahead_boundaries = [data], start + len(data), []
    while not lookahead_boundaries and end < source.size():
        chunks.append(_read_range(source, end, end + _READ_AHEAD_BYTES)[1])
        chunk_boundaries, state = _scan(chunks[-1], state)
        lookahead_boundaries, end = [
            end - start + boundary for boundary in chunk_boundaries[:1]
        ], end + len(chunks[-1])
    data = b"".join(chunks)

    for boundary, next_boundary in pairwise(
        [*boundaries, *(lookahead_boundaries or [None])]
    ):
        if data[boundary] in b"]}":
            if (
                data[boundary] != ord("]")
                or _skip_bytes(source, start + boundary + 1, _WHITESPACE)[1]
            ):
                yield split.file, start + boundary, None
        elif next_boundary is None:
            yield split.file, start + boundary + 1, None
        else:
            element = data[boundary + 1 : next_boundary].strip(_WHITESPACE)
            if element or ord(",") in (data[boundary], data[next_boundary]):
                yield split.file, start + boundary + 1, element


def _scan(data: bytes, state: _ScanState) -> tuple[list[int], _ScanState]:
    """Return the offsets of the top-level array's brackets and commas, and the scan state at the end of ``data``."""
    characters = np.frombuffer(_ESCAPE_PATTERN.sub(b"__", data), np.uint8)
    offsets = np.flatnonzero(
        np.isin(characters, np.frombuffer(b'",[]{}', np.uint8), kind="sort")
    )
    if not len(offsets):
        return [], state
    tokens = characters[offsets]
    in_string = np.logical_xor.accumulate(tokens == ord('"')) ^ state.in_string
    is_open, is_close, is_comma = (
        np.isin(tokens, list(symbols)) & ~in_string for symbols in (b"[{", b"]}", b",")
    )
    depths = state.depth + np.cumsum(is_open) - np.cumsum(is_close)
    is_boundary = (is_open | is_comma) & (depths == 1) | is_close & (depths == 0)
    return offsets[is_boundary].tolist(), _ScanState(
        bool(in_string[-1]), int(depths[-1])
    )


def _read_range(source: pa.NativeFile, start: int, end: int) -> tuple[int, bytes]:
    """Return a range's start offset and bytes, after advancing both ends so that neither splits an escape sequence."""
    start, end = (
        offset and min(_skip_bytes(source, offset - 1, b"\\")[0] + 1, source.size())
        for offset in (start, end)
    )
    return start, source.read_at(end - start, start)


def _skip_bytes(
    source: pa.NativeFile, offset: int, skip_chars: bytes
) -> tuple[int, bytes]:
    """Return the offset and value of the first byte at or after ``offset`` not in ``skip_chars`` (``b""`` at EOF)."""
    while offset < source.size():
        data = source.read_at(_READ_AHEAD_BYTES, offset)
        if remaining := data.lstrip(skip_chars):
            return offset + len(data) - len(remaining), remaining[:1]
        offset += len(data)
    return offset, b""
