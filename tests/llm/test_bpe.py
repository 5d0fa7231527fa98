import hashlib
import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from enrollsync.llm import bpe, jobs
from tests.llm.support import (
    colliding_columns_are_intact,
    make_corpus,
    get_query_plan,
    make_typed_df,
    with_colliding_columns,
)
from tests.support import to_multiset, records, rows

# Synthetic fragments that exercise edge cases in normalization, pre-tokenization and merging.
TEXT_FRAGMENTS = [
    *"aeint'sS.!7 \n\t\r\x00\x1c\x85\xa0 　​́éİΣß漢😀\U0001e900가",
    *(
        " the",
        "ing",
        "'ll",
        "  ",
        " \n ",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def in_two_steps(docs, tokenizer):
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


def test_merges_lowest_rank_first_and_skips_stale_entries():
    a, b, c, ab, bc, aa, abc = range(7)
    merges = {(b, c): (0, bc), (a, b): (1, ab), (a, a): (2, aa), (a, bc): (3, abc)}
    assert bpe.apply_merges([a, b, c, a, b], merges) == [abc, ab]
    assert bpe.apply_merges([a] * 5, merges) == [aa, aa, a]
    assert bpe.apply_merges([c], merges) == [c] and bpe.apply_merges([], merges) == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("there_and_back", [in_two_steps, bpe.round_trip])
def test_token_ids_and_decoded_text_match_tokenizers_library(
    spark, name, there_and_back, monkeypatch
):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 100)
    rng = random.Random(1)
    texts = [None, "", " ", "ab" * 50_000, "word " * 500_000]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    tokenizer = bpe.read_tokenizer(tokenizer_file(name))
    reference = Tokenizer.from_file(tokenizer_file(name))
    actual = records(
        there_and_back(make_corpus(spark, dict(enumerate(texts))), tokenizer)
    )
    assert len(actual) == len(texts)
    for row in actual:
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["token_ids"], row["decoded"]) == (
            ids,
            reference.decode(ids, skip_special_tokens=False),
        )
        assert not tokenizer["decoder"] or row["decoded"] == (row["text"] or "")


def test_report_matches_reference_on_sample_data(spark, data_dir, capsys):
    input_dir = str(data_dir / "sf0.001")
    reference = Tokenizer.from_file(tokenizer_file(jobs.DEFAULT_TOKENIZER))
    expected = []
    for doc in records(spark.read.parquet(f"{input_dir}/documents.parquet")):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
            )
        )
    report_df = jobs.tokenize_documents(spark, input_dir)
    plan = get_query_plan(report_df, capsys)
    assert rows(report_df) == to_multiset(*expected)
    assert (
        plan.count("token_ids(") == 1
        and "concatenated(" not in plan
        and "Exchange" not in plan
    )


@pytest.mark.parametrize("there_and_back", [in_two_steps, bpe.round_trip])
def test_handles_edge_case_rows(spark, there_and_back):
    tokenizer = jobs.load_tokenizer()
    docs = with_colliding_columns(
        make_corpus(spark, [(None, "A"), (1, "b"), (1, "b")]), "token_ids", "decoded"
    )
    actual = records(there_and_back(docs, tokenizer))
    assert rows(actual, "doc_id", "decoded") == to_multiset(
        (None, "a</w>"), (1, "b</w>"), (1, "b</w>")
    )
    assert colliding_columns_are_intact(actual)
    assert there_and_back(make_corpus(spark, []), tokenizer).isEmpty()

    token_ids_df = make_typed_df(
        spark, "token_ids array<int>", [(None,), ([0, None, 10**8, 1, -5],), ([2],)]
    ).coalesce(1)
    assert rows(bpe.decode(token_ids_df, tokenizer), "decoded") == to_multiset(
        ("",), ('! "',), ("#",)
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = jobs.load_tokenizer()
    (tmp_path / "other.json").write_text(
        json.dumps({**spec, "model": {**spec["model"], "dropout": 0.1}})
    )
    with pytest.raises(ValueError, match="dropout"):
        bpe.read_tokenizer(tmp_path / "other.json")
