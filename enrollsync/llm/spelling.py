"""Spelling variant grouping by neighborhood generation over a reduced alphabet (Boytsov, ACM JEA 2011).

Letters are hashed to a small set of symbols. Two words at edit distance 1 then have *reduced words* that are equal or
at edit distance 1, and the alphabet is small enough to enumerate all such neighbors of a reduced word. The neighbors
are joined to the reduced vocabulary, and each match is verified against the original spellings.

A reduced word shared by many words is a *hot key*. Two hot keys are never cross-joined: their words are deferred to
another pass, where a different hash seed redistributes them. This bounds the number of comparisons per word for each
match without missing any pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitmap_construct_agg,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    shiftright,
    shiftrightunsigned,
    struct,
    translate,
    when,
)

from enrollsync.llm.arrays import (
    binary_array,
    byte_view,
    split_by_size,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from enrollsync.llm.frames import settle
from enrollsync.operators.keyed import lookup_join, union_all

LATIN_LETTERS = r"A-Za-z\u00C0-\u00FF"

# Most generated neighbors are not in the reduced vocabulary. A fixed 8 MB bitmap filters out nearly all of those
# before the shuffle. Its false positive rate grows as it fills up, but the join result is unaffected.
_BITMAP_BITS = 26
_PAGE_BITS = 15

_SYMBOLS_PER_BATCH = 1 << 13
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 1 << 64))


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Tokenize texts into one ``doc_id`` and ``word`` row per maximal run of at least ``min_length`` ``letters``.

    Only A to Z are lowercased. Null and empty texts produce no rows, texts are never truncated, and duplicate rows
    produce duplicate words. The id may be null, and other columns are ignored.
    """
    tokens = regexp_extract_all(
        "text", lit(f"[{letters}]{{{max(min_length, 1):d},}}"), 0
    )
    is_ascii = octet_length("run") == length("run")
    word = when(is_ascii, lower("run")).otherwise(
        translate("run", ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: float = 10,
    symbols: int = 8,
) -> DataFrame:
    """Map spelling variants to their canonical forms.

    Returns one row per ``word`` with at least ``min_length`` code points and at least ``min_count`` occurrences.

    ``n`` is the word's frequency and ``n_near`` is the number of words at edit distance 1. ``form`` is the most
    frequent of those, with ties broken by code-point order, provided it is at least ``ratio`` times as frequent as the
    word; ``form_n`` is its frequency. Otherwise both are null. ``root`` is the end of the chain of forms, or the word
    itself if it has no form.

    Null and empty words are ignored, as are other columns. Words may be of any length, and empty input gives an empty
    result. ``symbols`` only affects performance.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variant: need a ratio above 1"
        )
    eligible_words = occurrences.select("word").filter(
        length("word") >= max(min_length, 1)
    )
    word_counts = eligible_words.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = settle(word_counts.filter(col("n") >= min_count), "vocabulary")

    symmetric_pairs = find_one_edit_pairs(vocabulary, symbols).selectExpr(
        "stack(2, one, other, other, one) AS (one, other)"
    )
    neighbor_stats = symmetric_pairs.groupBy("one.word").agg(
        F.count("*").alias("n_near"),
        expr("min(struct(-other.n AS rarity, other.word)) AS best"),
    )
    meets_ratio = -col("best.rarity") >= ratio * col("n")
    word_forms = vocabulary.join(neighbor_stats.hint("merge"), "word", "left").select(
        "word",
        when(meets_ratio, col("best.word")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(meets_ratio, -col("best.rarity")).alias("form_n"),
    )
    word_forms = settle(word_forms, "forms")
    with_roots = lookup_join(
        word_forms, _resolve_root_forms(word_forms), ["form"], "left"
    )
    return with_roots.select(
        "word",
        "form",
        coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, symbols: int = 8, max_words_per_key: int = 64
) -> DataFrame:
    """Return each pair of rows whose ``word`` values are at edit distance 1, as the structs ``one`` and ``other``.

    An edit inserts, deletes or substitutes one code point. Words must be distinct and non-empty. A reduced word shared
    by more than ``max_words_per_key`` words is treated as a hot key.
    """
    if not 2 <= symbols <= 255 or max_words_per_key < 1:
        raise ValueError("need 2 to 255 symbols, and room for a word per reduced word")
    entries = vocabulary.select(struct("*").alias("entry"))
    pair_dfs = []
    for seed in count():
        words = entries.select(
            "entry", _reduce_alphabet(col("entry.word"), symbols, seed).alias("found")
        )
        words = settle(words.select("entry", "found.*"), "reduced-words")
        reduced_vocab = settle(
            words.groupBy("reduced", "key").count(), "reduced-vocabulary"
        )
        hot_keys = reduced_vocab.filter(col("count") > max_words_per_key).select(
            "key", "count"
        )

        matches = _neighbor_keys(reduced_vocab, symbols)
        if hot_keys.isEmpty():
            pair_dfs.append(_verify_matches(matches, words))
            return union_all(pair_dfs)
        for join_key in ("key", "neighbor"):
            matches = lookup_join(
                matches,
                hot_keys.toDF(join_key, f"{join_key}_crowd"),
                [join_key],
                "left",
            )
        pair_dfs.append(
            _verify_matches(
                matches.filter("key_crowd IS NULL OR neighbor_crowd IS NULL"), words
            )
        )
        entries = lookup_join(words, hot_keys, ["key"], "left_semi").select("entry")


def _verify_matches(matches: DataFrame, words: DataFrame) -> DataFrame:
    """Expand the key ``matches`` to word pairs and keep those whose original spellings are at edit distance 1."""
    left_words = lookup_join(
        words.selectExpr("key", "entry AS one"),
        matches.select("key", "neighbor").hint("merge"),
        ["key"],
    )
    pairs = left_words.join(
        words.selectExpr("key AS neighbor", "entry AS other").hint("merge"), "neighbor"
    )
    is_one_edit = arrow_udf(_one_edit_apart, "boolean").asNondeterministic()(
        "one.word", "other.word"
    )
    candidates = pairs.filter("key != neighbor OR one.word < other.word").select(
        "one", "other"
    )
    return settle(candidates.filter(is_one_edit).distinct(), "near-words")


def _neighbor_keys(reduced_vocab: DataFrame, symbols: int) -> DataFrame:
    """Pair each reduced word's ``key`` with itself and, once per pair, with each possible one-edit ``neighbor``."""
    bit_position = shiftrightunsigned("key", 64 - _BITMAP_BITS)
    pages = reduced_vocab.groupBy(shiftright(bit_position, _PAGE_BITS)).agg(
        bitmap_construct_agg(bit_position % (1 << _PAGE_BITS))
    )
    bitmap = np.zeros((1 << _BITMAP_BITS - _PAGE_BITS, 1 << _PAGE_BITS - 3), np.uint8)
    for page_index, page in pages.collect():
        bitmap[page_index] = np.frombuffer(page, np.uint8)
    broadcast_bitmap = reduced_vocab.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def generate_neighbors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_by_size(
                byte_view(batch["reduced"])[1], _SYMBOLS_PER_BATCH
            ):
                keys, neighbors = _neighborhoods(
                    *byte_view(batch["reduced"][start:end]), symbols
                )
                positions = (neighbors >> 64 - _BITMAP_BITS).view(np.int64)
                # The neighbor relation is symmetric, so emit each pair only from the smaller key.
                mask = (keys <= neighbors) & (
                    broadcast_bitmap.value[positions >> 3] >> (positions & 7) & 1
                ).astype(bool)
                yield pa.record_batch(
                    [column[mask].view(np.int64) for column in (keys, neighbors)],
                    ["key", "neighbor"],
                )

    return reduced_vocab.select("reduced").mapInArrow(
        generate_neighbors, "key long, neighbor long"
    )


def _resolve_root_forms(word_forms: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``form`` that has a form itself. Pointer jumping doubles the distance each pass."""
    edges = word_forms.filter("form IS NOT NULL").selectExpr(
        "word AS form", "form AS root"
    )
    roots = settle(
        lookup_join(edges, word_forms.select("form").distinct(), ["form"], "left_semi"),
        "roots",
    )
    while True:
        next_hops = lookup_join(roots, roots.toDF("root", "next"), ["root"], "left")
        if next_hops.filter("next IS NOT NULL").isEmpty():
            return roots
        roots = settle(
            next_hops.select("form", coalesce("next", "root").alias("root")), "roots"
        )


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words and the offset of each word."""
    text = byte_view(words.cast(pa.binary()))[0].tobytes().decode()
    return np.frombuffer(text.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(words).to_numpy()
    )


def _reduce_alphabet(word: Column, symbols: int, seed: int) -> Column:
    """Return a struct of the ``reduced`` word, with symbols numbered from 1, and its join ``key``."""

    @arrow_udf("reduced binary, key long")
    def reduce_words(words: pa.Array) -> pa.Array:
        code_points, offsets = _code_points(words)
        data = (
            mix64(code_points.astype(np.uint64) + np.uint64(seed << 32)) % symbols + 1
        ).astype(np.uint8)
        keys = np.diff(_polynomial_hash_tables(data, offsets)[1][offsets]).view(
            np.int64
        )
        return pa.StructArray.from_arrays(
            [binary_array(data, offsets), keys], ["reduced", "key"]
        )

    return reduce_words.asNondeterministic()(word)


def _polynomial_hash_tables(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the base powers and prefix sums for the polynomial hash used as each word's key."""
    lengths = np.diff(offsets)
    powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_BASE))[
        concat_ranges(np.zeros_like(lengths), lengths)
    ]
    return powers, np.cumulative_sum(powers * data, include_initial=True)


def _neighborhoods(
    data: np.ndarray, offsets: np.ndarray, symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of reduced-word keys and their distinct neighbor keys, each computed in constant time."""
    powers, prefix_sums = _polynomial_hash_tables(data, offsets)
    lengths = np.diff(offsets)
    word_keys = np.diff(prefix_sums[offsets])
    keys = np.repeat(word_keys, lengths)
    prefix_hash = prefix_sums[:-1] - np.repeat(prefix_sums[offsets[:-1]], lengths)
    suffix_hash = keys - prefix_hash - powers * data
    alphabet = np.arange(1, symbols + 1, dtype=np.uint64)[:, None]
    # Every position in a run of the same symbol gives the same result, so only the last one is edited.
    is_run_end = data != np.roll(data, -1)
    is_run_end[offsets[1:] - 1] = True
    edits = [
        (word_keys, word_keys, True),
        (keys, prefix_hash + suffix_hash * _HASH_BASE_INVERSE, is_run_end),
        (keys, prefix_hash + alphabet * powers + suffix_hash, alphabet != data),
        (
            keys,
            prefix_hash + alphabet * powers + (keys - prefix_hash) * _HASH_BASE,
            alphabet != data,
        ),
        (
            word_keys,
            word_keys + alphabet * (powers[offsets[1:] - 1] * _HASH_BASE),
            True,
        ),
    ]
    expanded_edits = [np.broadcast_arrays(*edit) for edit in edits]
    return tuple(
        np.concatenate([edit[side][edit[2]] for edit in expanded_edits])
        for side in (0, 1)
    )


def _one_edit_apart(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Test for edit distance 1 using each pair's first mismatch when left-aligned and last when right-aligned."""
    (left, left_offsets), (right, right_offsets) = _code_points(ones), _code_points(
        others
    )
    left_lengths = np.diff(left_offsets)
    right_lengths = np.diff(right_offsets)
    min_lengths = np.minimum(left_lengths, right_lengths)
    length_diff = abs(left_lengths - right_lengths)
    positions = concat_ranges(np.zeros_like(min_lengths), min_lengths)
    pair_offsets = lengths_to_offsets(min_lengths)[:-1]

    def find_mismatches(
        left_starts: np.ndarray, right_starts: np.ndarray, fill_value: int
    ) -> np.ndarray:
        is_equal = (
            left[np.repeat(left_starts, min_lengths) + positions]
            == right[np.repeat(right_starts, min_lengths) + positions]
        )
        return np.where(is_equal, fill_value, positions)

    first_mismatch = np.minimum.reduceat(
        find_mismatches(left_offsets[:-1], right_offsets[:-1], len(positions)),
        pair_offsets,
    )
    last_mismatch = np.maximum.reduceat(
        find_mismatches(
            left_offsets[1:] - min_lengths, right_offsets[1:] - min_lengths, -1
        ),
        pair_offsets,
    )
    return pa.array(
        (length_diff == 0) & (last_mismatch == first_mismatch)
        | (length_diff == 1) & (last_mismatch < first_mismatch)
    )
