import random

import pytest

import corpus_pipeline
from enrollsync.llm.frames import settle
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    random_text,
    make_typed_df,
    with_colliding_columns,
    write_table,
)
from tests.support import to_multiset, records, rows

ALPHABETS = {"aa": "abcdefgh", "zz": "stuvwxyz"}


@pytest.fixture(scope="module")
def raw():
    """Return 60 clean documents in two synthetic languages, plus edge cases that exercise the pipeline stages."""
    rng = random.Random(1)
    docs = {
        doc_id: (random_text(rng, 120, ALPHABETS[lang]), lang, f"s{doc_id % 7 // 6}")
        for doc_id, lang in enumerate([*ALPHABETS] * 30)
    }
    docs |= {
        doc_id: (f"{docs[doc_id][0]}\nPage {doc_id} of 99", *docs[doc_id][1:])
        for doc_id in range(10)
    }
    docs |= {100: (None, "aa", "s0"), 101: ("", None, None), 102: ("12 34", "aa", "s0")}
    docs |= {110: ("Page 77 of 99", "aa", "s0")}
    docs |= {
        120: docs[20],
        121: (replace_random_words(rng, docs[21][0], 1), "zz", "s0"),
    }
    docs |= {130: (random_text(rng, 100_000, ALPHABETS["zz"]), None, None)}
    docs |= {None: (random_text(rng, 50, ALPHABETS["aa"]), "aa", "s0")}
    return [
        (doc_id, *doc, len(doc[0] or ""))
        for doc_id, doc in [*docs.items(), (30, docs[30])]
    ]


def test_each_stage_produces_expected_output(spark, raw, tmp_path):
    docs = make_typed_df(spark, DOCUMENT_SCHEMA, raw)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(
            spark, with_colliding_columns(docs, "score", "copy", "kept"), ""
        ).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = records(docs)
        assert (
            name == "bpe"
            or docs.dtypes == make_typed_df(spark, DOCUMENT_SCHEMA, []).dtypes
        )
    ids = {
        name: {row["doc_id"] for row in stage_rows}
        for name, stage_rows in outputs.items()
    }

    assert {row[0] for row in raw} - ids["language_id"] == {100, 101, 102}
    assert {row["lang"] for row in outputs["language_id"] if row["doc_id"] == 130} == {
        "zz"
    }
    assert ids["language_id"] - ids["line_dedup"] == {110}
    assert [
        row["doc_id"] for row in outputs["line_dedup"] if "Page" in row["text"]
    ] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["line_dedup"])
    assert (
        ids["line_dedup"] - ids["near_dedup"] == {120, 121}
        and len(outputs["near_dedup"]) == 62
    )
    assert ids["mix_sources"] <= ids["near_dedup"] and len(
        outputs["mix_sources"]
    ) > len(ids["mix_sources"])
    assert rows(outputs["bpe"], "doc_id") == rows(outputs["mix_sources"], "doc_id")
    assert all(
        row["n_tokens"] == len(row["token_ids"]) == len(row["decoded"].split())
        for row in outputs["bpe"]
    )


def test_pipeline_runs_on_sample_data(spark, data_dir):
    actual = records(corpus_pipeline.run(spark, str(data_dir / "sf0.001")))
    assert 130 < len(actual) < 250 and all(row["n_tokens"] for row in actual)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", DOCUMENT_SCHEMA, [])
    ).isEmpty()


def test_ten_near_duplicates_reduce_to_one_intact_document(spark):
    rng = random.Random(2)
    original = "\n".join(random_text(rng, 14) for _ in range(40))
    texts = [
        replace_random_words(rng, original, 7),
        original,
        *(replace_random_words(rng, original, 1 + i % 4) for i in range(8)),
    ]
    docs = make_typed_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "aa", "s0", len(text)) for doc_id, text in enumerate(texts)],
    )
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = settle(stage(spark, docs, ""), "stage")
    assert rows(docs, "doc_id", "text") == to_multiset((0, texts[0]))


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup", "mix_sources", "bpe"])
def test_individual_stage_handles_edge_case_rows(spark, name):
    long_text = random_text(random.Random(3), 60_000)
    edge_cases = [
        (1, None, None),
        (2, "", "aa"),
        (3, long_text, "aa"),
        (4, "one two", "zz"),
        (4, "one two", "aa"),
    ]
    edge_cases += [(None, "no id", "aa")] * 2
    docs = with_colliding_columns(
        make_typed_df(
            spark, DOCUMENT_SCHEMA, [(*row, None, None) for row in edge_cases]
        )
    )
    actual = records(dict(corpus_pipeline.STAGES)[name](spark, docs, ""))
    if name == "bpe":
        assert rows(actual, "doc_id") == to_multiset(*(row[:1] for row in edge_cases))
        assert {row["doc_id"] for row in actual if not row["n_tokens"]} == {1, 2}
        assert max(row["n_tokens"] for row in actual) >= 60_000
    elif name == "mix_sources":
        copy_counts = rows(actual, "doc_id", "text", "lang")
        assert (
            copy_counts
            and set(copy_counts) <= set(edge_cases)
            and copy_counts[edge_cases[3]] == copy_counts[edge_cases[4]]
        )
    else:
        assert rows(actual, "doc_id", "text", "lang") == to_multiset(
            *(
                edge_cases[2:]
                if name == "line_dedup"
                else edge_cases[:3] + edge_cases[4:]
            )
        )
