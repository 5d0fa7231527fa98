"""Fill-in-the-middle (FIM) transformation of training documents (Bavarian et al., 2022).

Split points are measured in code points and applied as UTF-8 byte offsets, without decoding: a :class:`CodePointIndex`
stores only the multibyte characters of a batch, and between two of them the offsets differ by a constant.
Rows are processed independently with hash-derived split points, so there is no shuffle and retries are deterministic.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    sha2,
    substring_index,
    unhex,
    when,
)

from enrollsync.llm.arrays import byte_view, lengths_to_offsets
from enrollsync.llm.frames import with_derived

UNITS = ("line", "character")

_OUTPUT_FIELDS = {
    "n": "long",
    "form": "string",
    "prefix_chars": "long",
    "middle_chars": "long",
    "output": "binary",
}


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Reject overlapping sentinels, which could produce false matches at segment boundaries."""
        for (i, left), (j, right) in product(enumerate(self), repeat=2):
            overlap = any(left.endswith(right[:size]) for size in range(1, len(right)))
            if overlap or (i != j and right in left):
                raise ValueError(f"the sentinels {left!r} and {right!r} overlap")


class CodePointIndex(NamedTuple):
    """Index for converting between byte and code point offsets in valid UTF-8.

    Stores the start offset of each multibyte character. ``excess`` is the cumulative number of continuation bytes
    before each of them, followed by the total.
    """

    bytes: np.ndarray
    code_points: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> CodePointIndex:
        starts = np.flatnonzero(data >= 0xC0)
        lead_bytes = data[starts]
        excess = lengths_to_offsets(1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0))
        return cls(starts, starts - excess[:-1], excess)

    def to_code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - self.excess[self.bytes.searchsorted(byte_offsets)]

    def to_bytes(self, code_point_offsets: np.ndarray) -> np.ndarray:
        return (
            code_point_offsets
            + self.excess[self.code_points.searchsorted(code_point_offsets)]
        )


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Split ``percent`` of the texts at two line or character boundaries and move the middle segment to the end.

    Adds ``n`` (the number of units), ``form``, ``prefix_chars`` and ``middle_chars`` (in code points) and ``output``.
    Form 'psm' is ordered prefix, suffix, middle; 'spm' puts the suffix first. A text that is not sampled, is empty or
    contains a sentinel is 'plain': it is output unchanged and both lengths are null. If the split points are equal,
    the middle is empty. Lines include their trailing line feed.

    Random values are the first four 32-bit words of the SHA-256 of ``<seed>:<doc_id>`` (``<seed>:`` for a null id),
    so duplicate rows get the same result. Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    All rows and other columns are preserved. Texts of any length and empty DataFrames are supported.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")
    sentinels.check()
    markers = [sentinel.encode() for sentinel in sentinels]

    def transform_batch(texts: pa.Array, digests: pa.Array) -> pa.Array:
        data, offsets = byte_view(texts)
        draws = byte_view(digests)[0].view(">u4").reshape(-1, 8).T.astype(np.int64)
        n, byte_splits, char_splits = _choose_split_points(
            data, offsets, draws[:2], unit
        )
        forms = np.where(draws[3] % 100 < suffix_first_percent, "spm", "psm")
        forms = np.where(draws[2] % 100 < percent, forms, "plain").tolist()
        samples = [
            _format_sample(*row, markers)
            for row in zip(texts.to_pylist(), *byte_splits.tolist(), forms)
        ]
        is_plain = np.array([form == "plain" for form, _ in samples], bool)
        columns = [
            n,
            pa.array([form for form, _ in samples], pa.string()),
            pa.array(char_splits[0], mask=is_plain),
            pa.array(char_splits[1] - char_splits[0], mask=is_plain),
            pa.array([output for _, output in samples], pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, list(_OUTPUT_FIELDS))

    def extract_columns(result: Column) -> dict[str, Column]:
        return {name: result[name] for name in _OUTPUT_FIELDS} | {
            "output": result.output.cast("string")
        }

    fim_udf = arrow_udf(
        transform_batch,
        ", ".join(f"{name} {dtype}" for name, dtype in _OUTPUT_FIELDS.items()),
    )
    text = make_valid_utf8(coalesce("text", lit(""))).cast("binary")
    digest = unhex(
        sha2(concat_ws("", lit(f"{seed:d}:"), col("doc_id").cast("string")), 256)
    )
    return with_derived(
        docs, fim_udf.asNondeterministic()(text, digest), extract_columns
    )


def restore(output: Column, form: Column, sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text from the ``output`` of :func:`fill_in_middle`."""

    def extract_between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(output, closing, 1), opening, -1)

    prefix, suffix, middle = sentinels
    middle_text = substring_index(output, middle, -1)
    return (
        when(
            form == "psm",
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )


def _choose_split_points(
    data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, unit: str
) -> tuple[np.ndarray, ...]:
    """Return each text's unit count and two sorted split points, as byte and code point offsets from its start."""
    index = CodePointIndex.of(data)
    char_offsets = index.to_code_points(offsets)
    if unit == "character":
        n = np.diff(char_offsets)
        char_splits = char_offsets[:-1] + np.sort(draws % (n + 1), axis=0)
        byte_splits = index.to_bytes(char_splits)
    else:
        line_offsets = np.union1d(np.flatnonzero(data == ord("\n")) + 1, offsets)
        first_line_indices = line_offsets.searchsorted(offsets)
        n = np.diff(first_line_indices)
        byte_splits = line_offsets[
            first_line_indices[:-1] + np.sort(draws % (n + 1), axis=0)
        ]
        char_splits = index.to_code_points(byte_splits)
    return n, byte_splits - offsets[:-1], char_splits - char_offsets[:-1]


def _format_sample(
    text: bytes, start: int, end: int, form: str, markers: list[bytes]
) -> tuple[str, bytes]:
    if form == "plain" or not text or any(marker in text for marker in markers):
        return "plain", text
    prefix, suffix, middle = (
        marker + part
        for marker, part in zip(markers, (text[:start], text[end:], text[start:end]))
    )
    return form, b"".join(
        (prefix, suffix, middle) if form == "psm" else (suffix, prefix, middle)
    )
