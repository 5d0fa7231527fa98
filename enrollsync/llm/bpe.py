"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

A word's symbols form a doubly linked list, and a priority queue yields the adjacent pair with the lowest merge
rank. Entries invalidated by an earlier merge are skipped, so a word of n symbols takes O(n log n) steps.
Normalization and pre-tokenization follow the file's rules and are delegated to the ``tokenizers`` package because
they depend on its Unicode tables. No shuffle is needed; the fixed-size vocabulary is broadcast.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import count, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer

from enrollsync.llm.arrays import (
    SLICE_BYTES,
    binary_array,
    byte_view,
    split_by_size,
    iter_text_slices,
)
from enrollsync.llm.frames import utf8_bytes, with_derived
from enrollsync.llm.memo import DirectMappedCache

# Number of encoded chunks cached per Python worker, at 64 bytes each. Cache misses are re-encoded.
MEMO_ENTRIES = 1 << 20

_TOMBSTONE = -1
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def read_tokenizer(path: str | Path) -> dict[str, Any]:
    """Load a ``tokenizer.json`` file. It must define a plain BPE model whose words never extend into whitespace."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if spec["model"].get(option)
    ]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        for token in spec["added_tokens"]
        if token[option]
    ]
    if spec["model"].get("type", "BPE") != "BPE":
        unsupported.append(f"a {spec['model']['type']} model")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"a {spec['decoder']['type']} decoder")
    if not spec["pre_tokenizer"]:
        unsupported.append("no pre-tokenizer")
    if unsupported:
        raise ValueError(f"{path} has {', '.join(unsupported)}, which is not supported")
    return spec


def encode(docs: DataFrame, tokenizer: Mapping[str, Any]) -> DataFrame:
    """Tokenize each row's ``text`` into a ``token_ids`` column, preserving the other columns.

    Null or empty text produces no tokens. Special tokens are recognized where they appear in the text but are never
    inserted. Invalid UTF-8 is treated as U+FFFD. Text is not truncated, duplicate rows are each encoded,
    and empty input produces empty output.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        _build_encoding_tables(tokenizer)
    )

    @arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            _Encoder(**broadcast_tables.value).encode_texts, iter_text_slices(batches)
        )

    return docs.withColumn("token_ids", token_ids.asNondeterministic()(utf8_bytes()))


def decode(encoded_df: DataFrame, tokenizer: Mapping[str, Any]) -> DataFrame:
    """Concatenate the vocabulary strings of ``token_ids``, including special tokens, into a ``decoded`` column.

    With a byte-level decoder this restores the text. Without a decoder, the tokens are joined by spaces.
    A null list decodes to an empty string, and null or unknown ids are skipped.
    """
    broadcast_tables = encoded_df.sparkSession.sparkContext.broadcast(
        _build_decoding_tables(tokenizer)
    )

    @arrow_udf("binary")
    def decode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start, end in split_by_size(
                id_lists.offsets.to_numpy(), SLICE_BYTES // 4
            ):
                yield _join_tokens(id_lists[start:end], **broadcast_tables.value)

    return encoded_df.withColumn("decoded", _to_valid_utf8(decode_tokens("token_ids")))


def round_trip(docs: DataFrame, tokenizer: Mapping[str, Any]) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in a single UDF, using one Python worker per task instead of two."""
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (_build_encoding_tables(tokenizer), _build_decoding_tables(tokenizer))
    )

    @arrow_udf("struct<ids: array<int>, decoded: binary>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding_tables, decoding_tables = broadcast_tables.value
        for ids in map(
            _Encoder(**encoding_tables).encode_texts, iter_text_slices(batches)
        ):
            yield pa.StructArray.from_arrays(
                [ids, _join_tokens(ids, **decoding_tables)], ["ids", "decoded"]
            )

    result_col = token_ids.asNondeterministic()(utf8_bytes())
    return with_derived(
        docs,
        result_col,
        lambda result: {
            "token_ids": result.ids,
            "decoded": _to_valid_utf8(result.decoded),
        },
    )


def apply_merges(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply ``merges``, which map a pair of ids to its rank and merged id: lowest rank first, then leftmost."""
    queue = [
        (*merges[pair], left, pair)
        for left, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]
    heapify(queue)
    # A single sentinel node terminates the list at both ends, since index -1 also refers to it.
    symbols = [*symbols, _TOMBSTONE]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    while queue:
        _, merged, left, pair = heappop(queue)
        right = next_index[left]
        if (symbols[left], symbols[right]) != pair:
            continue
        symbols[left], symbols[right] = merged, _TOMBSTONE
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        if (pair := (symbols[prev_index[left]], merged)) in merges:
            heappush(queue, (*merges[pair], prev_index[left], pair))
        if (pair := (merged, symbols[next_index[left]])) in merges:
            heappush(queue, (*merges[pair], left, pair))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class _PickleByValue:
    """Unpickles as the wrapped value and ships its class code, which a broadcast would only pickle by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


class _Encoder:
    """Encodes texts in chunks, once per distinct chunk. A chunk is a run of whitespace and the text that follows it."""

    def __init__(
        self,
        rules: str,
        symbols: dict,
        last_symbols: dict,
        merges: dict,
        added: dict,
        id_type: str,
        memo: DirectMappedCache,
    ) -> None:
        preprocessor = Tokenizer.from_str(rules)
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._cut_into_words = preprocessor.pre_tokenizer.pre_tokenize_str
        added_token_pattern = (
            "|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)"
        )
        self._cut_at_added = re.compile(f"({added_token_pattern})").split
        self._symbols = symbols
        self._last_symbols = last_symbols
        self._merges = merges
        self._added = added
        self._id_type = id_type
        self._memo = memo

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        data, offsets = byte_view(texts)
        boundaries = _chunk_boundaries(data, offsets)
        chunks = binary_array(data, boundaries).dictionary_encode()
        id_bytes, id_offsets = byte_view(
            self._memo.map(self._encode_chunk, chunks.dictionary).take(chunks.indices)
        )
        ids = id_bytes.view(self._id_type)
        list_offsets = id_offsets[np.searchsorted(boundaries, offsets)] // ids.itemsize
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), ids.astype(np.int32)
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = array(self._id_type)
        for part in self._cut_at_added(chunk.decode(errors="replace")):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word, _ in self._cut_into_words(self._normalize(part)):
                symbols = [
                    *map(self._symbols.get, word[:-1]),
                    self._last_symbols.get(word[-1]),
                ]
                ids.extend(
                    apply_merges(
                        [symbol for symbol in symbols if symbol is not None],
                        self._merges,
                    )
                )
        return ids.tobytes()


def _build_encoding_tables(tokenizer: Mapping[str, Any]) -> dict[str, Any]:
    model = tokenizer["model"]
    vocabulary = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    rules = {name: tokenizer[name] for name in ("normalizer", "pre_tokenizer")}
    added = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    return {
        "rules": json.dumps(
            {**rules, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        ),
        "symbols": {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        },
        "last_symbols": {
            token[0]: token_id
            for token, token_id in vocabulary.items()
            if token[1:] == word_suffix
        },
        "merges": {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(pairs)
        },
        "added": added,
        "id_type": np.min_scalar_type(
            max([*vocabulary.values(), *added.values()])
        ).char,
        # Workers retain broadcast values between tasks, so the cache is reused across tasks.
        "memo": _PickleByValue(DirectMappedCache(MEMO_ENTRIES)),
    }


def _build_decoding_tables(tokenizer: Mapping[str, Any]) -> dict[str, Any]:
    id_to_token = {
        token_id: token for token, token_id in tokenizer["model"]["vocab"].items()
    }
    symbol_to_byte = _symbol_to_byte_map()
    to_bytes = (
        (lambda token: bytes(map(symbol_to_byte.get, token)))
        if tokenizer["decoder"]
        else str.encode
    )
    added = {
        token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]
    }
    id_to_bytes = {
        token_id: to_bytes(token)
        for token_id, token in id_to_token.items()
        if token_id not in added
    } | added
    return {
        "vocabulary": pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1))),
        "separator": b"" if tokenizer["decoder"] else b" ",
    }


def _to_valid_utf8(decoded: Column) -> Column:
    return make_valid_utf8(decoded.cast("string"))


def _chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces and line feeds that are known to follow non-whitespace."""
    candidates = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    may_follow_whitespace = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[~may_follow_whitespace]] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _symbol_to_byte_map() -> dict[str, int]:
    """Map byte-level symbols to bytes. Printable Latin-1 bytes represent themselves; the rest count up from U+0100."""
    substitute_code_points = count(0x100)
    return {
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(substitute_code_points)
        ): byte
        for byte in range(256)
    }


def _join_tokens(
    id_lists: pa.Array, vocabulary: pa.Array, separator: bytes
) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary))))
    offsets = np.concatenate(
        [[0], np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())]
    )
    if tokens.null_count:
        offsets -= np.searchsorted(
            np.flatnonzero(tokens.is_null().to_numpy(False)), offsets
        )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), tokens.drop_null()),
        separator,
    )
