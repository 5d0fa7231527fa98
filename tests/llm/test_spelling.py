import random
from itertools import combinations, product

import numpy as np
import pytest

from enrollsync.llm import jobs, spelling
from enrollsync.llm.arrays import lengths_to_offsets
from tests.llm.brute_force import is_one_edit_apart, spelling_variants
from tests.llm.support import (
    make_corpus,
    make_typed_df,
    with_colliding_columns,
    write_table,
)
from tests.support import to_multiset, records, rows


def make_words_df(spark, words):
    return make_typed_df(spark, "word string", [(word,) for word in words])


def test_neighborhood_contains_each_reduced_word_within_one_edit_once():
    reduced_words = [
        bytes(word)
        for length in range(1, 6)
        for word in product((1, 2, 3), repeat=length)
    ]
    data = np.frombuffer(b"".join(reduced_words), np.uint8)
    offsets = lengths_to_offsets([len(word) for word in reduced_words])
    keys, neighbors = spelling._neighborhoods(data, offsets, symbols=3)
    key_by_word = dict(zip(reduced_words, keys.tolist()))
    for word in (word for word in reduced_words if 1 < len(word) < 5):
        expected = [
            key_by_word[other]
            for other in reduced_words
            if other == word or is_one_edit_apart(word, other)
        ]
        assert sorted(neighbors[keys == key_by_word[word]].tolist()) == sorted(expected)


@pytest.mark.parametrize("symbols, crowd", [(8, 64), (2, 12)])
def test_one_edit_pairs_match_brute_force_despite_reduced_word_collisions(
    spark, symbols, crowd
):
    rng = random.Random(1)
    words = sorted(
        {"".join(rng.choices("abcé😀", k=rng.randint(1, 5))) for _ in range(900)}
    )
    actual = records(
        spelling.find_one_edit_pairs(make_words_df(spark, words), symbols, crowd)
    )
    pairs = sorted(
        tuple(sorted((row["one"]["word"], row["other"]["word"]))) for row in actual
    )
    assert pairs == [
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]


def test_forms_and_roots_match_brute_force(spark):
    rng = random.Random(2)
    vocabulary = sorted(
        {"".join(rng.choices("abÿ", k=rng.randint(2, 6))) for _ in range(400)}
    )
    words = [word for word in vocabulary for _ in range(2 ** rng.randrange(7))]
    variant_chain = ["z" * (3 + step) for step in range(11) for _ in range(2 << step)]
    actual_df = spelling.group_variants(
        make_words_df(spark, words + variant_chain), min_length=3, ratio=2
    )
    assert rows(actual_df) == to_multiset(
        *spelling_variants(words + variant_chain, min_length=3, ratio=2)
    )
    assert ("zzz", "z" * 13) in rows(actual_df, "word", "root")


def test_job_handles_edge_case_rows(spark, tmp_path):
    long_word = "ab" * 150_000
    texts = [
        (1, None),
        (2, ""),
        (None, "Receive, RECEIVE; " * 10 + "deceive " * 20),
        *[(3, "beceive 9Éclairs_éclairs short")] * 2,
        (4, f"{long_word} {long_word} {long_word}c {long_word}c singular"),
    ]
    actual_df = jobs.group_spelling_variants(
        spark, write_table(tmp_path, "documents", "doc_id long, text string", texts)
    )
    assert rows(actual_df) == to_multiset(
        ("receive", None, "receive", 20, 2, None),
        ("deceive", None, "deceive", 20, 2, None),
        ("beceive", "deceive", "deceive", 2, 2, 20),
        *(
            (word, None, word, 2, 1, None)
            for word in ("Éclairs", "éclairs", long_word, f"{long_word}c")
        ),
    )


def test_handles_nulls_colliding_columns_and_empty_input(spark):
    docs_df = with_colliding_columns(make_corpus(spark, {1: "Ab c"}), "word", "run")
    assert rows(spelling.word_occurrences(docs_df)) == to_multiset((1, "ab"), (1, "c"))
    edge_cases_df = with_colliding_columns(
        make_words_df(spark, [None, "", "a"] * 2), "n", "form", "key"
    )
    assert rows(spelling.group_variants(edge_cases_df, min_length=0)) == to_multiset(
        ("a", None, "a", 2, 0, None)
    )
    assert spelling.group_variants(
        spelling.word_occurrences(make_corpus(spark, []))
    ).isEmpty()
