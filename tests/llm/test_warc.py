"""The pages, and the damage done to some bundles, are made up for the tests."""

import hashlib
import io
import random
from datetime import UTC, datetime

import duckdb
import pytest
import zstandard

from enrollsync.definitions import sql_definition
from enrollsync.llm import jobs, warc
from enrollsync.llm.seekable import SeekableReader, SeekableWriter
from tests.llm.support import (
    random_text,
    table,
    make_typed_df,
    with_colliding_columns,
    write_table,
)
from tests.support import to_multiset, records, rows

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(1)
    texts = [random_text(rng, rng.randrange(400)) for _ in range(60)] + [
        "é" * 500,
        "x" * 999,
        "",
        None,
    ]
    texts.append("\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40)
    return [
        (page_id, f"https://site.example/{page_id}", html)
        for page_id, html in enumerate(rng.choices(texts, k=300) + texts)
    ]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = make_typed_df(spark, PAGE_SCHEMA, pages)
    warc.write_archive(
        pages_df,
        str(archive_dir),
        datetime(2024, 5, 3, tzinfo=UTC),
        frame_bytes=5000,
        bundle_bytes=12_000,
    )
    return archive_dir


def test_pages_round_trip(spark, pages, archive):
    actual_df = warc.resolve_revisits(
        warc.read_records(warc.read_index(spark, str(archive)), str(archive))
    )
    expected = [(page_id, url, (html or "").encode()) for page_id, url, html in pages]
    assert rows(actual_df, "page_id", "url", "payload") == to_multiset(*expected)
    assert len(list(archive.glob("*.warc.zst"))) > 3


def test_bundles_are_standard_zstd_and_index_locates_records_in_frames(spark, archive):
    index = records(warc.read_index(spark, str(archive)))
    for bundle in archive.glob("*.warc.zst"):
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        reader = SeekableReader(io.BytesIO(bundle.read_bytes()))
        locations = sorted(
            (row["frame"], row["offset"], row["length"])
            for row in index
            if row["bundle"] == bundle.name
        )
        raw_records = [
            reader.frame(frame)[offset : offset + length]
            for frame, offset, length in locations
        ]
        assert b"".join(raw_records) == decompressed
        assert all(
            record.startswith(b"WARC/1.1\r\n")
            and b"Date: 2024-05-03T00:00:00Z" in record
            for record in raw_records
        )


def test_frames_are_read_independently():
    sink = io.BytesIO()
    writer = SeekableWriter(sink, frame_bytes=8)
    assert [writer.append(record) for record in (b"first", b"second", b"third")] == [
        (0, 0),
        (0, 5),
        (1, 0),
    ]
    writer.finish()
    corrupt_reader = SeekableReader(io.BytesIO(bytes(10) + sink.getvalue()[10:]))
    assert corrupt_reader.frame(1) == b"third"
    with pytest.raises(zstandard.ZstdError):
        corrupt_reader.frame(0)
    for truncated in (sink.getvalue()[:-1], sink.getvalue()[1:], b""):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(io.BytesIO(truncated))


def test_rejects_truncated_record():
    _, record = warc.format_record(
        1, b"https://site.example", b"body", None, "2024-05-03T00:00:00Z"
    )
    with pytest.raises(ValueError, match="complete WARC record"):
        warc.parse_record(record[:-5])


def test_report_matches_sql_definition(spark, pages, tmp_path):
    conn = duckdb.connect()
    conn.register("pages", table(PAGE_SCHEMA, pages))
    expected = to_multiset(*conn.sql(sql_definition("archived_pages")).fetchall())
    assert (
        rows(
            jobs.archive_pages(
                spark, write_table(tmp_path, "pages", PAGE_SCHEMA, pages)
            )
        )
        == expected
    )
    size_type_pairs = {(size, record_type) for _, size, _, record_type, _ in expected}
    assert (1000, "revisit") in size_type_pairs and (
        999,
        "revisit",
    ) not in size_type_pairs
    assert (0, hashlib.sha1().hexdigest()) in {
        (size, digest) for _, size, digest, _, _ in expected
    }


def test_report_matches_brute_force(spark, pages, tmp_path):
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    expected = []
    for page_id, payload in payloads.items():
        canonical_id = (
            max(other_id for other_id in payloads if payloads[other_id] == payload)
            if len(payload) >= 1000
            else page_id
        )
        record = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record)
        )
    assert rows(
        jobs.archive_pages(spark, write_table(tmp_path, "pages", PAGE_SCHEMA, pages))
    ) == to_multiset(*expected)


def test_handles_edge_case_rows(spark, tmp_path):
    long_html, archive_dir = "y" * 3_000_000, str(tmp_path / "odd pages #1")
    edge_cases = [
        (None, "u", long_html),
        (1, "a b\r\nWARC-Type: é", long_html),
        (2, None, long_html),
        (2, None, long_html),
    ]
    warc.write_archive(
        with_colliding_columns(
            make_typed_df(spark, PAGE_SCHEMA, edge_cases), "payload", "original_id"
        ),
        archive_dir,
    )
    actual_df = warc.resolve_revisits(
        warc.read_records(warc.read_index(spark, archive_dir), archive_dir)
    )
    assert rows(
        actual_df.selectExpr(
            "page_id", "url", "record_type", "refers_to", "length(payload)"
        )
    ) == to_multiset(
        (None, "u", "response", None, len(long_html)),
        (1, "a%20b%0D%0AWARC-Type:%20%C3%A9", "revisit", 2, len(long_html)),
        *[(2, "about:blank", "response", None, len(long_html))] * 2,
    )


def test_handles_empty_input(spark, tmp_path):
    assert jobs.archive_pages(
        spark, write_table(tmp_path, "pages", PAGE_SCHEMA, [])
    ).isEmpty()
