import random
import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import expr

from enrollsync.llm import jobs
from enrollsync.llm.unit_dedup import SEPARATORS, remove_repeated_units
from tests.llm.support import (
    colliding_columns_are_intact,
    make_corpus,
    random_text,
    with_colliding_columns,
    write_table,
)
from tests.support import to_multiset, records, rows


def test_line_dedup_matches_sequential_reference(spark):
    rng = random.Random(1)
    lines = ["", " ", "ab", *(random_text(rng, 4) + "😀" for _ in range(300))]
    transforms = [
        str,
        str.upper,
        lambda line: f" {line}\r",
        lambda line: line.replace(" ", "\xa0\t"),
    ]
    texts = {
        doc_id: "\n".join(
            rng.choice(transforms)(line) for line in rng.choices(lines, k=6)
        )
        for doc_id in range(200)
    }

    first_occurrences, expected = {}, {}
    for doc_id, text in texts.items():
        start, kept_text, removed_spans = 0, "", []
        for line in text.split("\n"):
            end = min(start + len(line) + 1, len(text))
            normalized = " ".join(line.upper().split())
            if normalized and first_occurrences.setdefault(
                normalized, (doc_id, start)
            ) != (doc_id, start):
                removed_spans.append((start, end, *first_occurrences[normalized]))
            else:
                kept_text += text[start:end]
            start = end
        expected[doc_id] = kept_text, len(text) - len(kept_text), removed_spans
    actual = records(remove_repeated_units(make_corpus(spark, texts)))
    assert {
        row["doc_id"]: (
            row["text"],
            row["n_removed"],
            [tuple(span.values()) for span in row["removed"]],
        )
        for row in actual
    } == expected


def test_job_matches_sequential_reference_on_sample_data(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    seen = set()
    expected = {}
    for doc_id, text in sorted(
        rows(spark.read.parquet(f"{input_dir}/documents.parquet"), "doc_id", "text")
    ):
        mask = bytearray(ord(" " if char.isspace() else ".") for char in text)
        for unit, marker in (("clause", b"c"), ("line", b"L")):
            for start, end in pairwise(
                [
                    0,
                    *(match.end() for match in re.finditer(SEPARATORS[unit], text)),
                    len(text),
                ]
            ):
                if (normalized := " ".join(text[start:end].casefold().split())) and (
                    unit,
                    normalized,
                ) in seen:
                    mask[start:end] = marker * (end - start)
                seen.add((unit, normalized))
        mask = re.sub(
            b"[cL](?: *[cL])*",
            lambda match: match[0].upper() if len(match[0]) >= 100 else match[0],
            mask,
        )
        expected[doc_id] = "".join(
            char for char, marker in zip(text, mask) if marker not in b"CL"
        )
    actual = rows(jobs.remove_repeated_lines(spark, input_dir), "doc_id", "text")
    assert {doc_id: "".join(text.split()) for doc_id, text in actual} == {
        doc_id: "".join(expected[doc_id].split()) for doc_id in expected
    }


def test_paragraph_dedup_with_custom_rank(spark):
    docs_df = make_corpus(
        spark, {1: "one\ntwo\n\nmine", 2: "yours\n \n\nONE two", 3: "ｏｎｅ two\n\none"}
    )
    actual_df = remove_repeated_units(
        docs_df, "paragraph", rank=expr("nullif(-doc_id, -3)")
    )
    assert rows(actual_df, "doc_id", "text") == to_multiset(
        (1, "mine"), (2, "yours\n \n\nONE two"), (3, "one")
    )
    with pytest.raises(ValueError, match="unit must be"):
        remove_repeated_units(docs_df, "word")


def test_job_removes_duplicate_passages_even_within_lines_and_keeps_short_phrases(
    spark, tmp_path
):
    rng = random.Random(2)
    first_sentence, *other_sentences = (f"{random_text(rng, 14)}." for _ in range(4))
    passage = " ".join([first_sentence, *other_sentences])
    cases = [
        (f"{passage}\nThe end.", f"{passage}\nThe end."),
        (f"{passage}\nMine", "Mine"),
        (f"I quote {passage} and go on", f"I quote {first_sentence} and go on"),
        (f"At the end {passage}\nNext", f"At the end {first_sentence} \nNext"),
        ("Clean\nThe end.", "Clean\n"),
        ("This line is my very own. The end.", "This line is my very own. The end."),
    ]
    texts, expected = zip(*cases)
    input_dir = write_table(
        tmp_path, "documents", "doc_id long, text string", list(enumerate(texts))
    )
    assert rows(
        jobs.remove_repeated_lines(spark, input_dir), "doc_id", "text"
    ) == to_multiset(*enumerate(expected))


def test_job_removes_short_line_shared_by_many_distinct_documents(spark, tmp_path):
    rng = random.Random(3)
    # The shared line is synthetic test data.
    line = "Sign up for our letter to get the news every week."
    assert len(line) == 50
    unique_parts = {
        doc_id: (f"{random_text(rng, 9)}\n", random_text(rng, 9))
        for doc_id in range(60)
    }
    texts = [
        (doc_id, f"{head}{line}\n{tail}")
        for doc_id, (head, tail) in unique_parts.items()
    ]
    input_dir = write_table(tmp_path, "documents", "doc_id long, text string", texts)

    expected = {
        doc_id: (
            head + tail,
            51,
            [(len(head), len(head) + 51, 0, len(unique_parts[0][0]))],
        )
        for doc_id, (head, tail) in unique_parts.items()
    }
    assert {
        row["doc_id"]: (
            row["text"],
            row["n_removed"],
            [tuple(span.values()) for span in row["removed"]],
        )
        for row in records(jobs.remove_repeated_lines(spark, input_dir))
    } == expected | {0: (texts[0][1], 0, [])}


def test_min_chars_keeps_short_clauses_only_in_unseen_lines(spark):
    first_clause = "The first of two clauses, "
    second_clause = "and then the other one."
    long_clause = "word " * 20 + "end."
    cases = [
        (
            f"{first_clause}{second_clause}\nShort at first, then more\n好。\n{long_clause}",
        )
        * 2,
        (f"A\n{first_clause}{second_clause} \nB\nB", "A\nB\n"),
        ("C\n好。\nD", "C\nD"),
        # The padding makes the comma a clause boundary, which it is not in the first document.
        ("E\nSHORT      at      first, then more\nF", "E\nF"),
        (
            f"A beginning of my own, {second_clause}\nB\n{first_clause}mine",
            f"A beginning of my own, {second_clause}\n{first_clause}mine",
        ),
        (f"G\n{second_clause}\nH",) * 2,
        (f"I\n{second_clause}\nJ", "I\nJ"),
        (
            f"Another start of my own, {long_clause}\nB\nK",
            "Another start of my own, \nK",
        ),
        (
            f"A third start of my own, {long_clause} \nB\nL",
            "A third start of my own, \nL",
        ),
    ]
    texts, expected = zip(*cases)
    actual_df = remove_repeated_units(
        make_corpus(spark, dict(enumerate(texts))), "clause", min_chars=100
    )
    assert rows(actual_df, "doc_id", "text", "n_removed") == to_multiset(
        *(
            (doc_id, kept_text, len(texts[doc_id]) - len(kept_text))
            for doc_id, kept_text in enumerate(expected)
        )
    )


def test_duplicate_line_references_retained_occurrence(spark):
    prefix = "An opening of its very own, "
    passage = "word " * 20 + "end."
    docs_df = make_corpus(spark, {1: prefix + passage, 2: passage, 3: passage})
    actual = records(remove_repeated_units(docs_df, "clause", min_chars=100))
    expected_span = {
        "start": 0,
        "end": len(passage),
        "first_doc_id": 1,
        "first_start": len(prefix),
    }
    assert {row["doc_id"]: row["removed"] for row in actual} == {
        1: [],
        2: [expected_span],
        3: [expected_span],
    }


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a"),
        (3, "a"),
        (4, "a"),
        (4, "b"),
        (5, "c\n" * 100_000),
    ]
    docs_df = with_colliding_columns(
        make_corpus(spark, edge_cases), "removed", "n_removed", "first"
    )
    actual = records(remove_repeated_units(docs_df).drop("removed"))
    assert rows(actual, "doc_id", "text", "n_removed") == to_multiset(
        (1, None, 0),
        (2, "", 0),
        (None, "a", 0),
        (3, "a", 0),
        (3, "a", 0),
        (4, "", 1),
        (4, "b", 0),
        (5, "c\n", 199_998),
    )
    assert colliding_columns_are_intact(actual)


def test_handles_empty_input(spark):
    assert remove_repeated_units(make_corpus(spark, [])).isEmpty()
