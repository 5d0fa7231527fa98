import random

import numpy as np
import pyarrow as pa
import pytest

from enrollsync.llm import jobs, near_dedup
from enrollsync.llm.hyperminhash import (
    Sketches,
    band_width,
    expected_collisions,
    shingle_sets,
    compute_sketch,
)
from enrollsync.llm.near_dedup import keep_group_representatives, near_duplicates
from tests.llm.brute_force import near_duplicate_groups, shingles
from tests.llm.support import (
    colliding_columns_are_intact,
    make_corpus,
    replace_random_words,
    random_text,
    with_colliding_columns,
    random_words,
)
from tests.support import to_multiset, records, rows


def collect_groups(result_df):
    return {
        row["doc_id"]: (row["n_shingles"], row["component_id"])
        for row in records(result_df)
    }


def build_pair_sketches(num_shared, num_unique, num_pairs):
    """Return sketches for random pairs of sets, plus the left and right row indices of each pair."""
    rng, packed = np.random.default_rng(1), []
    for _ in range(num_pairs):
        hashes = rng.integers(0, 2**64, num_shared + 2 * num_unique, np.uint64)
        packed += [
            compute_sketch(np.sort(hashes[: num_shared + num_unique])),
            compute_sketch(np.sort(hashes[num_unique:])),
        ]
    return (
        Sketches.unpack(packed, [num_shared + num_unique] * len(packed)),
        np.arange(0, 2 * num_pairs, 2),
        np.arange(1, 2 * num_pairs, 2),
    )


def make_borderline_texts():
    """Return a large cluster near the similarity threshold, a chain of successive edits, and many short texts."""
    rng = random.Random(2)
    base_text = random_text(rng, 150)
    edit_chain = [random_text(rng, 100)]
    for _ in range(40):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    cluster = [
        replace_random_words(rng, base_text, rng.choice([1, 2, 2, 3, 3]))
        for _ in range(120)
    ]
    cluster += [replace_random_words(rng, text, 1) for text in cluster[:40]]
    words = random_words(rng, 30)
    short_texts = [
        " ".join(words[start : start + size])
        for start in range(4)
        for size in range(1, 26)
    ]
    texts = cluster + edit_chain + short_texts
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_shingle_set_sizes_and_intersections_match_reference():
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aAÉé \n\x0b\x1c\xa0", k=rng.randrange(40)))
        for _ in range(400)
    ]
    hashed_sets = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(["x", *texts], pa.binary())[1:], 5)
    ]
    reference_sets = [shingles(text) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@pytest.mark.parametrize("shared, own", [(8, 1), (160, 20), (8000, 1000)])
def test_similarity_estimates_and_band_match_rates_hold_across_set_sizes(shared, own):
    sketches, left, right = build_pair_sketches(shared, own, 500)
    estimates, keys = sketches.similarity(left, right), sketches.band_keys(
        width := band_width(0.8, 1e-5)
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.005) and estimates.std() < 0.03
    assert (keys[left] == keys[right]).mean() == pytest.approx(0.8**width, abs=0.02)
    assert (keys[left] == keys[right]).any(axis=1).all()


def test_similarity_corrects_for_random_collisions():
    sketches, left, right = build_pair_sketches(0, 3000, 4000)
    collisions = (
        (sketches.registers[left] == sketches.registers[right]).sum(axis=1).mean()
    )
    assert collisions == pytest.approx(
        expected_collisions(sketches.sizes[:1], sketches.sizes[:1])[0], rel=0.2
    )
    assert abs(sketches.similarity(left, right).mean()) < 0.2 * collisions / 256


@pytest.mark.parametrize(
    "threshold, block_rows", [("0.85", 512), ("0.85", 8), ("0.8", 30)]
)
def test_groups_match_all_pairs_comparison(spark, threshold, block_rows):
    texts = make_borderline_texts()
    expected = near_duplicate_groups(texts, threshold)
    assert 10 < len({group for _, group in expected.values()}) < 200
    assert (
        collect_groups(
            near_duplicates(
                make_corpus(spark, texts), float(threshold), block_rows=block_rows
            )
        )
        == expected
    )


def test_second_pass_alone_finds_all_links(spark, monkeypatch):
    original_tiles = near_dedup._neighborhood_tiles
    monkeypatch.setattr(
        near_dedup, "_neighborhood_tiles", lambda *args: original_tiles(*args).limit(0)
    )
    texts = make_borderline_texts()
    assert collect_groups(
        near_duplicates(make_corpus(spark, texts), 0.85, block_rows=16)
    ) == near_duplicate_groups(texts, "0.85")


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    tile_row_counts = []
    original_links = near_dedup._links
    passage = random_text(rng, 100)
    texts = {
        doc_id: f"{passage} {random_text(rng, rng.choice([12, 30]))}"
        for doc_id in range(600)
    }
    texts |= {600: passage + " and", 601: texts[0] + " more", 602: texts[1] + " more"}

    def links_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    assert collect_groups(
        near_duplicates(make_corpus(spark, texts), 0.85, block_rows=8)
    ) == near_duplicate_groups(texts, "0.85")
    assert tile_row_counts[1] < 36 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    word_lists = [random_words(random.Random(seed), 104) for seed in (1, 2)]
    words_by_id = {
        1: word_lists[0],
        2: word_lists[0][:89],
        3: word_lists[1],
        4: word_lists[1][:88],
    }
    result_df = near_duplicates(
        make_corpus(
            spark, {doc_id: " ".join(words) for doc_id, words in words_by_id.items()}
        ),
        0.85,
    )
    assert rows(result_df) == to_multiset(
        (1, 100, 1, True), (2, 85, 1, False), (3, 100, 3, True), (4, 84, 4, True)
    )


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    texts = dict(
        rows(
            spark.read.parquet(f"{input_dir}/documents.parquet"), "doc_id", "text"
        ).keys()
    )
    assert collect_groups(
        jobs.find_near_duplicates(spark, input_dir)
    ) == near_duplicate_groups(texts, "0.85")


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(4), 200_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a b"),
        (-4, "A  b"),
        (5, "a b"),
        (6, long_text),
        (7, long_text + " end"),
    ]
    edge_cases += [(8, "twice"), (8, "twice"), (9, "other"), (9, "twice")]
    docs = with_colliding_columns(
        make_corpus(spark, edge_cases), "kept", "component_id", "sketch"
    )
    groups_df = near_duplicates(docs)
    assert rows(groups_df) == to_multiset(
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)),
        (None, 1, None, True),
        (-4, 1, -4, True),
        (5, 1, -4, False),
        (6, 199_996, 6, True),
        (7, 199_997, 6, False),
        *[(8, 1, 8, True), (9, 1, 8, False)] * 2,
    )
    representatives = records(keep_group_representatives(docs, groups_df))
    assert rows(representatives, "doc_id") == to_multiset(
        *((doc_id,) for doc_id in (1, 2, 3, None, -4, 6, 8))
    )
    assert colliding_columns_are_intact(representatives)


def test_handles_empty_input(spark):
    assert near_duplicates(make_corpus(spark, [])).isEmpty()
