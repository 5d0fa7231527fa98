"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory of ``*.warc.zst`` bundles plus an ``index`` table that maps each record id to its bundle,
frame and offset within the frame. Fetching a record reads only one seek table and one frame.

Tasks write bundles directly, so the directory must be accessible through ``pyarrow.fs`` from every executor. Each
task attempt uses unique file names and Spark commits the index, so files orphaned by a lost executor are never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    nullif,
    sha2,
    unhex,
    when,
)

from enrollsync.files import Location
from enrollsync.llm.frames import map_rows, settle, utf8_bytes
from enrollsync.llm.seekable import SeekableReader, SeekableWriter
from enrollsync.operators.keyed import repartition_without_coalescing, lookup_join

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
RECORD_SCHEMA = "record_id string, page_id long, url string, record_type string, refers_to_id string, payload binary"

_FRAMES_PER_READ = 4


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive. Other columns are ignored.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` gets the ``response`` record and the others get
    ``revisit`` records with no payload. A row with a null id is always a response and is never a revisit target.
    Rows with the same id and payload each get a record and share one record id. URL characters that are invalid in
    a header are percent-encoded, and a missing URL becomes ``about:blank``. A page is never split across frames,
    regardless of size. Empty input produces an empty index and no bundles.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    uri = _resolve_uri(pages.sparkSession, archive_dir)

    def write_bundles(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(uri)
        for first_row in rows:
            fs.create_dir(root)
            bundle = f"{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(f"{root}/{bundle}", compression=None) as sink:
                writer = SeekableWriter(sink, frame_bytes)
                for page_id, url, payload, original_id in chain([first_row], rows):
                    record_id, record = format_record(
                        page_id, url, payload, original_id, warc_date
                    )
                    yield record_id, page_id, bundle, *writer.append(record), len(
                        record
                    )
                    if sink.tell() >= bundle_bytes:
                        break
                writer.finish()

    payloads = pages.select(
        col("page_id").cast("long"),
        utf8_bytes("url").alias("url"),
        utf8_bytes("html").alias("payload"),
    )
    is_dedup_candidate = isnotnull("page_id") & (
        F.length("payload") >= min_revisit_bytes
    )
    payloads = payloads.withColumn(
        "digest", when(is_dedup_candidate, unhex(sha2("payload", 256)))
    )
    digest_groups = payloads.groupBy("digest").agg(
        F.max("page_id").alias("original_id"), count("digest").alias("copies")
    )
    originals = settle(
        digest_groups.filter("copies > 1").drop("copies"), "revisited-payloads"
    )
    records = lookup_join(payloads, originals, ["digest"], "left")
    records = records.select(
        "page_id",
        "url",
        "payload",
        nullif("original_id", "page_id").alias("original_id"),
    )
    map_rows(records, write_bundles, INDEX_SCHEMA).write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_records(index: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records referenced by :func:`read_index` rows, with schema :data:`RECORD_SCHEMA`.

    Only the frames that contain those records are read.
    """
    uri = _resolve_uri(index.sparkSession, archive_dir)

    def read_frames(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(uri)
        for bundle, bundle_rows in groupby(rows, itemgetter(0)):
            with fs.open_input_file(f"{root}/{bundle}") as source:
                reader = SeekableReader(source)
                for frame_idx, frame_rows in groupby(bundle_rows, itemgetter(1)):
                    frame = reader.frame(frame_idx)
                    yield from (
                        parse_record(frame[offset : offset + length])
                        for _, _, offset, length in frame_rows
                    )

    locations = index.select("bundle", "frame", "offset", "length")
    locations = repartition_without_coalescing(
        locations, ["bundle", floor(col("frame") / _FRAMES_PER_READ)]
    )
    return map_rows(
        locations.sortWithinPartitions("bundle", "frame", "offset"),
        read_frames,
        RECORD_SCHEMA,
    )


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy ``inherited_columns`` from each response to its revisits, and add its ``page_id`` as ``refers_to``.

    These columns are null for a revisit whose response is not in ``records``.
    """
    records = settle(records, "records")
    responses = records.filter("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *inherited_columns
    )
    revisits = records.filter("record_type = 'revisit'").drop(*inherited_columns)
    resolved = lookup_join(
        revisits, targets.dropDuplicates(["refers_to_id"]), ["refers_to_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def format_record(
    page_id: int | None,
    url: bytes,
    payload: bytes,
    original_id: int | None,
    warc_date: str,
) -> tuple[str, bytes]:
    """Serialize a page and return its record id and bytes. The record is a revisit if ``original_id`` is set."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_page_id}/{digest}').urn}>"

    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url, safe=punctuation) or "about:blank",
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
    }
    if original_id is None:
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_id),
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return (
        fields["WARC-Record-ID"],
        _format_header("WARC/1.1", fields) + block + b"\r\n\r\n",
    )


def parse_record(record: bytes) -> tuple:
    """Parse bytes into a :data:`RECORD_SCHEMA` row. Raises ``ValueError`` unless they are exactly one record."""
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    content_length = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or body[content_length:] != b"\r\n\r\n":
        raise ValueError("not a complete WARC record")
    return (
        fields["WARC-Record-ID"],
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        fields.get("WARC-Refers-To"),
        body[:content_length].partition(b"\r\n\r\n")[2],
    )


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a PyArrow filesystem URI.

    A path without a scheme resolves against the session's default filesystem, not each executor's local one.
    """
    return quote(Location(spark, path).uri(), safe=":/@").replace("s3a://", "s3://", 1)
