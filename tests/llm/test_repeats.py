import hashlib
import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from enrollsync.llm import bwt, jobs
from enrollsync.llm.repeats import remove_repeats
from tests.llm.brute_force import without_repeats
from tests.llm.support import (
    colliding_columns_are_intact,
    make_corpus,
    replace_random_words,
    random_text,
    with_colliding_columns,
)
from tests.support import to_multiset, records, rows

SHARDS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40).map(bytes),
    min_size=1,
    max_size=4,
)


def get_removal_result(row):
    return [(span["start"], span["end"]) for span in row["removed"]], row["kept"]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(SHARDS, st.integers(1, 14), st.integers(1, 5))
def test_merge_shards_matches_sorting_all_rotations(texts, depth, stride):
    shards = [bwt.transform(np.frombuffer(text, np.uint8)) for text in texts]
    merged = bwt.merge_shards([shard.transform for shard in shards], depth, stride)
    prefixes = [
        (text * 15)[start : start + depth]
        for text, shard in zip(texts, shards)
        for start in shard.starts
    ]
    merged_prefixes = [prefixes[row] for row in merged.interleave]
    assert merged_prefixes == sorted(prefixes) and sorted(merged.interleave) == list(
        range(len(prefixes))
    )
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in pairwise(merged_prefixes)
    ]
    assert merged.common_prefix.tolist() == [
        0,
        *(lcp if lcp == depth else lcp - lcp % stride for lcp in lcp_lengths),
    ]


def test_bwt_of_known_input():
    assert (
        bwt.transform(np.frombuffer(b"banana$", np.uint8)).transform.tobytes()
        == b"annb$aa"
    )


@pytest.mark.parametrize("length, home_windows", [(2, 64), (12, 4), (25, 1024)])
def test_matches_brute_force_on_repetitive_texts(spark, length, home_windows):
    rng = random.Random(1)
    motifs = ["a", "ab", "é", "abaab", "\x00b", "aaaaaaaaaaab"]
    texts = {
        i - 20: "".join(rng.choices(motifs, k=rng.randrange(40))) for i in range(150)
    }
    actual = records(remove_repeats(make_corpus(spark, texts), length, home_windows))
    assert {
        row["doc_id"]: get_removal_result(row) for row in actual
    } == without_repeats(texts, length)


def test_frequent_passage_is_split_across_blocks(spark):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    texts = {
        i: f"{random_text(rng, 9)} {replace_random_words(rng, passage, i % 3)} {random_text(rng, 9)}"
        for i in range(400)
    }
    actual = records(remove_repeats(make_corpus(spark, texts), home_windows=32))
    assert {
        row["doc_id"]: get_removal_result(row) for row in actual
    } == without_repeats(texts, 100)


def test_report_matches_brute_force_on_sample_data(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    texts = dict(
        rows(
            spark.read.parquet(f"{input_dir}/documents.parquet"), "doc_id", "text"
        ).keys()
    )
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in without_repeats(texts, 100).items()
    ]
    assert rows(jobs.remove_repeated_strings(spark, input_dir)) == to_multiset(
        *expected
    )


def test_long_texts_and_min_length_boundary(spark):
    rng = random.Random(3)
    long_text = random_text(rng, 60_000, "abcdefgh")
    short_text = random_text(rng, 60, "stuvwxyz")
    texts = {
        1: long_text,
        2: long_text[1000:],
        3: "z" * 200_000,
        4: short_text,
        5: f"<{short_text[:99]}>",
        6: f"[{short_text[:100]}]",
    }
    texts |= {7: short_text[100:160], 8: short_text[160:220]}
    actual = {
        row["doc_id"]: get_removal_result(row)
        for row in records(remove_repeats(make_corpus(spark, texts)))
    }
    assert actual == without_repeats(texts, 100)
    assert (actual[3][1], actual[5][0], actual[6][1]) == (b"z", [], b"[]")


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "abcdef"),
        (3, "abcdef"),
        (3, "abcdef"),
        (4, "xabcdey"),
        (4, "other"),
    ]
    actual = records(
        remove_repeats(
            with_colliding_columns(
                make_corpus(spark, edge_cases), "kept", "removed", "data"
            ),
            length=5,
        )
    )
    assert rows(actual, "doc_id", "kept") == to_multiset(
        (1, b""),
        (2, b""),
        (None, b"abcdef"),
        (3, b"abcdef"),
        (3, b"abcdef"),
        (4, b"xy"),
        (4, b"other"),
    )
    assert colliding_columns_are_intact(actual)


def test_handles_empty_input(spark):
    assert remove_repeats(make_corpus(spark, [])).isEmpty()
