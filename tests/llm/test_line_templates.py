"""All lines in these tests, including addresses, are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from enrollsync.llm import jobs
from enrollsync.llm.line_templates import drop_template_lines, mine_templates
from tests.llm.support import (
    colliding_columns_are_intact,
    make_corpus,
    get_query_plan,
    random_text,
    with_colliding_columns,
    write_table,
)
from tests.support import to_multiset, records, rows


def mine_and_drop_templates(docs, keep_first=False, **mining_options):
    return records(
        drop_template_lines(docs, mine_templates(docs, **mining_options), keep_first)
    )


def expected_dropped_lines(texts, min_docs, similarity):
    def mask_line(line):
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in line.split()
        ]
        return tuple(masked if set(masked) - {"<*>"} else line.split())

    patterns = {
        (doc_id, line_no): mask_line(line)
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
    }
    support = Counter()
    docs_by_template = defaultdict(set)
    template_by_line = {}
    for _, pattern in {(doc_id, pattern) for (doc_id, _), pattern in patterns.items()}:
        support.update(
            (len(pattern), pattern[:2], *field) for field in enumerate(pattern)
        )
    for (doc_id, line_no), pattern in patterns.items():
        if counts := [
            support[len(pattern), pattern[:2], *field] for field in enumerate(pattern)
        ]:
            min_support = sorted(counts, reverse=True)[
                math.ceil(similarity * len(pattern)) - 1
            ]
            template_by_line[doc_id, line_no] = tuple(
                token if count >= min_support else "<*>"
                for token, count in zip(pattern, counts)
            )
            docs_by_template[template_by_line[doc_id, line_no]].add(doc_id)
    return {
        line
        for line, template in template_by_line.items()
        if len(docs_by_template[template]) >= min_docs
    }


def test_job_drops_only_lines_shared_by_at_least_five_documents(spark, tmp_path):
    rng = random.Random(5)
    bodies = {
        doc_id: random_text(rng, 9) + "\nSee you soon" * (doc_id < 4)
        for doc_id in range(5)
    }
    texts = [
        (doc_id, f"Page {doc_id} of 99\n{body}") for doc_id, body in bodies.items()
    ]
    result_df = jobs.drop_boilerplate_lines(
        spark, write_table(tmp_path, "documents", "doc_id long, text string", texts)
    )
    assert rows(result_df) == to_multiset(
        *((doc_id, 2 + (doc_id < 4), 1, "[0]", body) for doc_id, body in bodies.items())
    )


def test_masks_variable_fields_and_preserves_prose(spark, capsys):
    rng = random.Random(1)
    bodies = {
        doc_id: f"It was {random_text(rng, 5)}\n\n{doc_id} {doc_id * doc_id}"
        for doc_id in range(8)
    }
    texts = {
        doc_id: f"Page {doc_id} of 99\n{body}\nPosted by the user {random_text(rng, 1)} in {random_text(rng, 1)}\nMail {doc_id}@example"
        for doc_id, body in bodies.items()
    }
    docs = make_corpus(spark, texts)
    mined = mine_templates(docs)
    assert rows(mined.templates, "template", "n_docs") == to_multiset(
        ("Page <*> of <*>", 8), ("Posted by the user <*> in <*>", 8), ("Mail <*>", 8)
    )
    result_df = drop_template_lines(docs, mined)
    assert rows(result_df) == to_multiset(
        *((doc_id, body, "[0, 4, 5]", 6, 3) for doc_id, body in bodies.items())
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df, capsys))
    assert rows(
        drop_template_lines(docs, mined, keep_first=True), "doc_id", "text"
    ) == to_multiset(*(bodies | {0: texts[0]}).items())


@pytest.mark.parametrize("similarity", [0.7, 1.0])
def test_matches_brute_force_with_many_patterns_per_leaf(spark, similarity):
    rng = random.Random(2)

    def random_line():
        return rng.choice([" ", "\t", "  "]).join(
            rng.choices(["a", "b", "c", "7", "x9"], k=rng.randrange(8))
        )

    texts = {
        doc_id: "\n".join(random_line() for _ in range(6)) for doc_id in range(250)
    }
    actual = mine_and_drop_templates(
        make_corpus(spark, texts), min_docs=3, similarity=similarity
    )
    expected = expected_dropped_lines(texts, 3, similarity)
    assert 100 < len(expected) < 1200
    assert {
        (row["doc_id"], line_no) for row in actual for line_no in row["dropped_lines"]
    } == expected


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(["all rights kept", "only in here"] * 30_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "all rights kept"),
        (3, long_text),
        (4, "all rights kept"),
        (4, "x\nall  rights kept"),
    ]
    edge_cases += [(5, "all rights kept\r\nmine"), *[(6, "same row again")] * 4]
    actual = mine_and_drop_templates(
        with_colliding_columns(
            make_corpus(spark, edge_cases), "n_lines", "dropped_lines", "line_no"
        ),
        min_docs=3,
    )
    assert rows(actual, "doc_id", "text", "n_lines", "n_dropped") == to_multiset(
        (1, None, 0, 0),
        (2, "", 1, 0),
        (None, "all rights kept", 1, 0),
        (3, "\n".join(["only in here"] * 30_000), 60_000, 30_000),
        (4, "", 1, 1),
        (4, "x", 2, 1),
        (5, "mine", 2, 1),
        *[(6, "same row again", 1, 0)] * 4,
    )
    assert colliding_columns_are_intact(actual)


def test_handles_empty_input(spark):
    assert mine_and_drop_templates(make_corpus(spark, [])) == []
