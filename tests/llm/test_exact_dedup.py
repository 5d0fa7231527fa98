import hashlib
import random

import duckdb

from enrollsync.definitions import sql_definition
from enrollsync.llm import exact_dedup, jobs
from enrollsync.llm.cuckoo import CuckooFilter, ContentEntry, ContentStore
from enrollsync.llm.exact_dedup import DigestIndex, deduplicate
from tests.llm.support import (
    make_corpus,
    table,
    make_typed_df,
    with_colliding_columns,
    write_table,
)
from tests.support import to_multiset, rows

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def digest(number):
    return hashlib.sha256(b"%d" % number).digest()


def test_store_matches_set_semantics_across_resizes_and_deletes():
    rng = random.Random(1)
    store = ContentStore()
    live_keys = set()
    for step in range(30_000):
        key = rng.randrange(8000)
        if rng.random() < 0.3:
            store.delete(digest(key))
            live_keys.discard(key)
        else:
            assert (
                store.insert(ContentEntry(digest(key), b"%d" % key, step, 0, 1)).copies
                > 1
            ) == (key in live_keys)
            live_keys.add(key)
    restored_filter = CuckooFilter(store.digests.to_bytes())
    assert restored_filter.buckets == 2048
    assert all(digest(key) in restored_filter for key in live_keys)
    assert (
        sum(digest(key) in restored_filter for key in set(range(50_000)) - live_keys)
        < 20
    )


def test_full_filter_reports_overflow():
    small_filter = CuckooFilter.empty(buckets=64)
    assert (
        230
        < next(key for key in range(999) if not small_filter.add(digest(key)))
        <= 256
    )


def test_digest_collisions_are_resolved_by_content():
    store = ContentStore()
    for doc_id, content in enumerate([b"one", b"other", b"one"]):
        store.insert(ContentEntry(digest(0), content, doc_id, 0, 1))
    assert [(entry.content, entry.copies) for entry in store] == [
        (b"one", 2),
        (b"other", 1),
    ]


def test_multi_block_dedup_matches_sql_definition_and_brute_force(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "BLOCK_BYTES", 20_000)
    rng = random.Random(2)
    schema = "doc_id long, text string"
    alphabet = "aA😀 \t\n\x0b\x0c\r\x1c\xa0"
    docs = [
        (i - 500, "".join(rng.choices(alphabet, k=rng.randrange(7))))
        for i in range(3000)
    ]
    conn = duckdb.connect()
    conn.register("documents", table(schema, docs))
    actual = rows(
        jobs.find_exact_duplicates(
            spark, write_table(tmp_path, "documents", schema, docs)
        )
    )
    assert actual == to_multiset(
        *conn.sql(sql_definition("exact_duplicates")).fetchall()
    )

    contents = {doc_id: b"".join(text.encode().split()) for doc_id, text in docs}
    expected = []
    for doc_id, content in contents.items():
        group = sorted(
            (-len(text), other_id)
            for other_id, text in docs
            if contents[other_id] == content
        )
        expected.append(
            (
                doc_id,
                group[0][1],
                len(group),
                doc_id == group[0][1],
                hashlib.sha256(content).hexdigest(),
            )
        )
    assert actual == to_multiset(*expected)


def test_index_supports_save_load_insert_and_delete(spark, tmp_path):
    index, first_decisions = DigestIndex.empty(spark, shards=3).insert(
        make_corpus(spark, {i: f"text {i}" for i in range(400)})
    )
    index.save(str(tmp_path / "index"))
    index, second_decisions = DigestIndex.load(spark, str(tmp_path / "index")).insert(
        make_corpus(spark, {500: "text1", 501: " text  2 ", 502: "new"})
    )
    assert rows(second_decisions, *DECISION_COLUMNS) == to_multiset(
        (500, 1, 2, False), (501, 501, 2, True), (502, 502, 1, True)
    )

    unknown_digests_df = make_typed_df(
        spark, "text_sha256 string", [(None,), ("nonsense",), ("0" * 64,)]
    )
    pruned_index = index.delete(
        first_decisions.filter("doc_id IN (1, 3)")
        .select("text_sha256")
        .union(unknown_digests_df)
    )
    query_df = make_corpus(
        spark,
        {1: "text\v1", 2: "text 2", 3: "text 3", 4: "text 4", 5: "never seen", 6: None},
    )
    assert rows(index.find(query_df)) == to_multiset((1, 1), (2, 501), (3, 3), (4, 4))
    assert rows(pruned_index.find(query_df)) == to_multiset((2, 501), (4, 4))
    assert rows(
        pruned_index.insert(make_corpus(spark, {600: "text 3"}))[1], *DECISION_COLUMNS
    ) == to_multiset((600, 600, 1, True))


def test_index_reshards_as_it_grows(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_BYTES", 20_000)
    small_index, _ = DigestIndex.empty(spark, shards=2).insert(
        make_corpus(spark, {i: f"text {i % 20}" for i in range(40)})
    )
    resharded_index, decisions = small_index.insert(
        make_corpus(spark, {100 + i: f"text {i}" for i in range(600)})
    )
    assert small_index.shards == 2 and resharded_index.shards >= 16
    assert rows(decisions.filter("NOT kept"), *DECISION_COLUMNS) == to_multiset(
        *((100 + i, i, 3, False) for i in range(20))
    )
    assert rows(
        resharded_index.find(
            make_corpus(spark, {1: "text 7", 2: "text 599", 3: "text 600"})
        )
    ) == to_multiset((1, 7), (2, 699))


def test_handles_edge_case_rows(spark):
    long_text = "word " * 1_000_000
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a"),
        (4, "a"),
        (None, "b"),
        (5, long_text),
        (6, long_text),
        (7, "c"),
        (7, "c"),
    ]
    assert rows(
        deduplicate(
            with_colliding_columns(make_corpus(spark, edge_cases), "kept", "kind")
        ),
        *DECISION_COLUMNS,
    ) == to_multiset(
        *((doc_id, 3, 3, doc_id == 3) for doc_id in (1, 2, 3)),
        (None, 4, 2, False),
        (4, 4, 2, True),
        (None, None, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        *[(7, 7, 2, True)] * 2,
    )


def test_find_and_delete_handle_nulls_and_duplicate_rows(spark):
    index, decisions = DigestIndex.empty(spark, shards=2).insert(
        make_corpus(spark, {1: "", 2: "a"})
    )
    query_df = make_corpus(spark, [(3, None), (None, "a"), (4, "a"), (4, "a")])
    assert rows(index.delete(decisions.limit(0)).find(query_df)) == to_multiset(
        (3, 1), (None, 2), (4, 2), (4, 2)
    )
    assert (
        index.delete(decisions.union(decisions)).find(query_df).isEmpty()
        and index.find(query_df.limit(0)).isEmpty()
    )


def test_handles_empty_input(spark):
    assert deduplicate(make_corpus(spark, [])).isEmpty()
    assert DigestIndex.empty(spark).find(make_corpus(spark, {1: "a"})).isEmpty()
