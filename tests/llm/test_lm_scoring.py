import math
import pickle
import random
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from enrollsync.llm import jobs, maxent
from enrollsync.llm.lm_scoring import fit_text_model, score_texts
from tests.llm.brute_force import tokens, compute_unigram_stats
from tests.llm.support import (
    colliding_columns_are_intact,
    make_corpus,
    random_text,
    with_colliding_columns,
    random_words,
)
from tests.support import records


def get_unigram_stats(row):
    return row["n_tokens"], row["n_known"], pytest.approx(row["base_score"], rel=1e-9)


def compute_scores(spark, model, texts):
    scored_rows = records(
        score_texts(make_corpus(spark, dict(enumerate(texts))), model)
    )
    return [row["score"] for row in sorted(scored_rows, key=lambda row: row["doc_id"])]


@pytest.fixture(scope="module")
def bracketed():
    """Return texts where a keyword determines the token two positions later, regardless of the token in between."""
    rng = random.Random(1)
    fillers = random_words(rng, 40)
    phrases = [
        f"{left} {filler} {right}"
        for left, right in (("if", "then"), ("either", "or"))
        for filler in fillers
    ]
    return {doc_id: " ".join(rng.choices(phrases, k=12)) for doc_id in range(200)}


@pytest.fixture(scope="module")
def model(spark, bracketed):
    return fit_text_model(
        make_corpus(spark, bracketed), width=4, table_rows=1024, steps=3, max_common=100
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = maxent.Weights.untrained(rng.random((4, 4)) + 0.1, rows=16)
    weights = weights._replace(
        table=rng.normal(size=weights.table.shape) / maxent.WEIGHT_UNIT
    )
    cells = rng.integers(0, 16, 70_000)
    offsets = np.array([0, 1, 4, 70_000])
    counts = np.zeros((*weights.table.shape, 2))
    maxent.add_feature_counts(counts, weights, cells, offsets)

    def log_likelihood(delta):
        perturbed_weights = maxent.Weights(
            weights.table + delta / maxent.WEIGHT_UNIT, weights.priors.astype(float)
        )
        return maxent.context_log_ratios(
            perturbed_weights, cells, offsets
        ).sum() * math.log(10)

    delta = rng.normal(size=weights.table.shape) * 1e-5
    directional_derivative = ((counts[..., 0] - counts[..., 1]) * delta).sum()
    assert (log_likelihood(delta) - log_likelihood(-delta)) / 2 == pytest.approx(
        directional_derivative, rel=1e-4
    )


def test_score_matches_two_level_softmax_over_full_vocabulary(spark, bracketed, model):
    counts = Counter(token for text in bracketed.values() for token in tokens(text))
    ranked_tokens = sorted(counts, key=lambda token: (-counts[token], token))
    top_tokens = [
        token for token in ranked_tokens[:8] if counts[token] > counts.total() / 100
    ]

    def get_cells(token_list):
        ranks = np.array(
            [
                top_tokens.index(token) if token in top_tokens else -1
                for token in token_list
            ]
        )
        return maxent.assign_cells(pa.array(token_list), ranks, 4)

    oov_entries = [(cell, 0.5) for cell in range(8, 16)]
    vocabulary = [
        *zip(
            get_cells(ranked_tokens), (counts[token] + 0.5 for token in ranked_tokens)
        ),
        *oov_entries,
    ]
    text = f"{bracketed[0]} never\tSEEN then"
    text_tokens, expected = tokens(text), 0
    [batch] = maxent._iter_softmax_batches(
        model.weights, get_cells(text_tokens), np.array([0, len(text_tokens)])
    )
    odds = np.exp(
        sum(
            table[row_indices]
            for table, row_indices in zip(
                model.weights.table * maxent.WEIGHT_UNIT, batch.rows
            )
        )
    )
    for token, cell, class_odds, slot_odds in zip(
        text_tokens, get_cells(text_tokens), odds, odds[len(text_tokens) :]
    ):
        class_members = [
            (other_cell, mass)
            for other_cell, mass in vocabulary
            if other_cell // 4 == cell // 4
        ]
        class_prob = sum(mass for _, mass in class_members) * class_odds[cell // 4]
        class_prob /= sum(
            mass * class_odds[other_cell // 4] for other_cell, mass in vocabulary
        )
        in_class_prob = (
            (counts[token] + 0.5)
            * slot_odds[cell % 4]
            / sum(
                mass * slot_odds[other_cell % 4] for other_cell, mass in class_members
            )
        )
        expected += math.log10(class_prob * in_class_prob)
    assert compute_scores(spark, model, [text]) == [pytest.approx(expected, rel=1e-5)]


def test_skip_gram_features_span_unknown_token(spark, model):
    matched_score, mismatched_score = compute_scores(
        spark,
        model,
        ["if new then either new or " * 5, "if new or either new then " * 5],
    )
    assert matched_score > mismatched_score + 3


def test_training_is_independent_of_partitioning(spark, bracketed, model, monkeypatch):
    monkeypatch.setattr("enrollsync.llm.lm_scoring._TOKENS_PER_TASK", 100)
    docs = with_colliding_columns(
        make_corpus(spark, bracketed).repartition(5), "n", "token"
    )
    retrained_model = fit_text_model(
        docs, width=4, table_rows=1024, steps=3, max_common=100
    )
    assert np.allclose(
        retrained_model.weights.table,
        model.weights.table,
        atol=1e-3 / maxent.WEIGHT_UNIT,
    )


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    input_dir = str(data_dir / "sf0.01")
    texts = {
        row["doc_id"]: row["text"]
        for row in records(spark.read.parquet(f"{input_dir}/documents.parquet"))
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    actual = records(jobs.score_documents(spark, input_dir))
    assert len(actual) == len(texts) and {row["train_tokens"] for row in actual} == {
        counts.total()
    }
    assert all(
        compute_unigram_stats(texts[row["doc_id"]], counts) == get_unigram_stats(row)
        for row in actual
    )

    held_out_rows = [row for row in actual if row["held_out"]]
    assert {row["doc_id"] for row in held_out_rows} == held_out_ids
    assert np.mean([row["score"] > row["base_score"] for row in held_out_rows]) > 0.95
    assert sum(row["score"] - row["base_score"] for row in held_out_rows) > 0.2 * sum(
        row["n_tokens"] for row in held_out_rows
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 200_000, "abcÉ")
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \x0b\n"),
        (None, "A b\xa0c"),
        (4, "a  b \r\n"),
        (4, "a  b \r\n"),
        (5, long_text),
    ]
    edge_cases.append((6, f"{'x' * 300_000} " * 2))
    docs = with_colliding_columns(
        make_corpus(spark, edge_cases), "score", "n_tokens", "row", "n"
    )
    actual = records(
        score_texts(
            docs, fit_text_model(docs, width=4, table_rows=64, steps=2, max_common=50)
        )
    )
    counts = Counter(token for _, text in edge_cases for token in tokens(text))
    assert len(actual) == len(edge_cases) and colliding_columns_are_intact(actual)
    assert all(
        compute_unigram_stats(dict(edge_cases)[row["doc_id"]], counts)
        == get_unigram_stats(row)
        for row in actual
    )
    assert all(-math.inf < row["score"] < 0 for row in actual)
    for same_score_ids in ((1, 2, 3), (4,)):
        assert (
            len({row["score"] for row in actual if row["doc_id"] in same_score_ids})
            == 1
        )


def test_handles_empty_input(spark):
    empty_model = fit_text_model(make_corpus(spark, []), width=4, table_rows=8)
    assert score_texts(make_corpus(spark, []), empty_model).isEmpty()
    [row] = records(score_texts(make_corpus(spark, {1: "a"}), empty_model))
    assert (row["n_known"], row["base_score"], row["score"]) == (
        0,
        0,
        pytest.approx(2 * math.log10(1 / 8)),
    )


def test_broadcast_values_do_not_reference_library_classes(spark):
    docs = make_corpus(spark, {1: "a b"})
    sc = spark.sparkContext
    with patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        score_texts(docs, fit_text_model(docs, width=2, table_rows=8, steps=1))
    assert broadcast_spy.call_count == 2
    assert b"enrollsync" not in pickle.dumps(
        [call.args for call in broadcast_spy.call_args_list]
    )
