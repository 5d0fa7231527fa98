"""Exact deduplication using a persistable digest index that supports inserts and deletes.

Texts are duplicates if they are identical after removing all ASCII whitespace; null is treated as empty. The index is
sharded by digest. Each shard has a cuckoo filter and stores the contents needed to verify filter hits.
Documents are first pre-aggregated map-side using the same kind of filter, so a duplicate group of any size sends
its shard only one row per input block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    pmod,
    sha2,
    struct,
    translate,
    unhex,
    xxhash64,
)

from enrollsync.files import Location
from enrollsync.llm.cuckoo import CuckooFilter, ContentEntry, ContentStore
from enrollsync.llm.frames import map_rows, settle, utf8_bytes
from enrollsync.operators.keyed import lookup_join, union_all

WHITESPACE = b" \t\n\v\f\r"

# Content bytes a task holds in memory at once, for either one input block or one index shard.
BLOCK_BYTES = 32 << 20
MIN_SHARDS = 256

_ENTRY_OVERHEAD_BYTES = 256

# Row kinds. A shard processes its rows in this order, so its saved state is loaded before any requests.
_FILTER, _ENTRY, _DELETE, _INSERT, _PROBE, _ANSWER = range(6)
_ROW_SCHEMA = "shard int, kind int, digest binary, content binary, doc_id long, length long, copies long, sender long"
_COLUMNS = [field.split()[0] for field in _ROW_SCHEMA.split(",")]


def deduplicate(docs: DataFrame) -> DataFrame:
    """Return a deduplication decision for each row of ``docs`` using a new index; see :meth:`DigestIndex.insert`."""
    return DigestIndex.empty(docs.sparkSession).insert(docs)[1]


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of all shards' filters and entries. Updates return a new index and leave the old one valid."""

    rows: DataFrame
    shards: int | None

    @classmethod
    def empty(cls, spark: SparkSession, shards: int | None = None) -> DigestIndex:
        """Create an empty index. If ``shards`` is omitted, the first insert sets it. Later inserts may increase it."""
        return cls(spark.createDataFrame([], _ROW_SCHEMA).limit(0), shards)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DigestIndex:
        shards = Location(spark, f"{folder}/_index.json").read_json()["shards"]
        return cls(spark.read.schema(_ROW_SCHEMA).parquet(folder), shards)

    def save(self, folder: str) -> None:
        """Write the index to ``folder``, which must not already exist."""
        self.rows.write.parquet(folder)
        Location(self.rows.sparkSession, f"{folder}/_index.json").publish_json(
            {"shards": self.shards}
        )

    def insert(self, docs: DataFrame) -> tuple[DigestIndex, DataFrame]:
        """Insert ``docs`` and return the updated index and a deduplication decision for each row.

        Decisions have ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, and account for earlier
        inserts. Among duplicates, the text with the most code points is kept, with ties broken by smallest id (nulls
        last). Repeated rows are each counted, and are all kept if their id is kept. Other columns are
        ignored. Texts are compared in full regardless of length, and empty input produces no decisions.
        """
        texts = docs.select(
            col("doc_id").cast("long"), coalesce(F.length("text"), lit(0)), utf8_bytes()
        )
        preaggregated_df = settle(
            map_rows(
                texts.toDF("doc_id", "length", "text"),
                _preaggregate_blocks,
                _ROW_SCHEMA,
            ),
            "block-groups",
        )
        inserts_df = preaggregated_df.filter(col("kind") == _INSERT)
        index, responses_df = self._with_room_for(inserts_df)._apply(inserts_df)

        members_df = preaggregated_df.filter(col("kind") == _ANSWER).select(
            "doc_id", _group_key()
        )
        decisions_df = responses_df.select(
            _group_key(), col("doc_id").alias("keep_id"), "copies"
        ).distinct()
        return index, lookup_join(members_df, decisions_df, ["group"]).select(
            "doc_id",
            "keep_id",
            col("copies").alias("group_size"),
            col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
            lower(F.hex("group.digest")).alias("text_sha256"),
        )

    def delete(self, digests_df: DataFrame) -> DigestIndex:
        """Return an index without the texts identified by ``text_sha256``. Later inserts treat them as new.

        Null, malformed and unknown digests are ignored, duplicates are applied once, and empty input is a no-op.
        """
        valid_df = digests_df.filter(col("text_sha256").rlike(r"\A\p{XDigit}{64}\z"))
        requests_df = valid_df.select(
            lit(_DELETE).alias("kind"), unhex("text_sha256").alias("digest")
        )
        return self._apply(requests_df.distinct())[0]

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``keep_id`` for the rows of ``docs`` whose text is in the index, without modifying it.

        Filters are probed with digests only; contents are compared only for hits. Null text is treated as empty, ids
        may be null, repeated rows are each returned, and empty input produces no matches.
        """
        content = translate(coalesce("text", lit("")), WHITESPACE.decode(), "").cast(
            "binary"
        )
        queries_df = docs.select("doc_id", content.alias("content")).withColumn(
            "digest", unhex(sha2("content", 256))
        )
        probes_df = self._addressed(
            queries_df.select(lit(_PROBE).alias("kind"), "digest").distinct()
        )
        hits_df = settle(
            _apply_shard_requests(self.rows.filter(col("kind") == _FILTER), probes_df),
            "filter-hits",
        )
        hits_df = hits_df.filter(col("kind") == _ANSWER).select("digest")
        entries_df = self.rows.filter(col("kind") == _ENTRY).join(
            hits_df, "digest", "left_semi"
        )
        entries_df = entries_df.select(
            "digest", "content", col("doc_id").alias("keep_id")
        )
        return lookup_join(
            queries_df.join(hits_df, "digest", "left_semi"),
            entries_df,
            ["digest", "content"],
        ).select("doc_id", "keep_id")

    def _with_room_for(self, inserts_df: DataFrame) -> DigestIndex:
        """Return this index, resharded to twice the required shard count if the inserts could exceed its capacity."""
        if self.shards is None:
            return DigestIndex(
                self.rows, max(MIN_SHARDS, _required_shard_count(inserts_df))
            )
        entries_df = self.rows.filter(col("kind") == _ENTRY)
        if (
            required_shards := _required_shard_count(entries_df.unionByName(inserts_df))
        ) <= self.shards:
            return self
        resized_index = DigestIndex.empty(self.rows.sparkSession, 2 * required_shards)
        return resized_index._apply(entries_df.withColumn("kind", lit(_INSERT)))[0]

    def _addressed(self, requests_df: DataFrame) -> DataFrame:
        return requests_df.withColumn(
            "shard", pmod(xxhash64("digest"), lit(self.shards or 1)).cast("int")
        )

    def _apply(self, requests_df: DataFrame) -> tuple[DigestIndex, DataFrame]:
        """Apply the requests and return the updated index and the responses. Only affected shards are rewritten."""
        requests_df = self._addressed(requests_df)
        affected_shards_df = requests_df.select("shard").distinct()
        processed_df = settle(
            _apply_shard_requests(
                self.rows.join(affected_shards_df, "shard", "left_semi"), requests_df
            ),
            "digest-index",
        )
        rows = self.rows.join(affected_shards_df, "shard", "left_anti").unionByName(
            processed_df.filter(col("kind") != _ANSWER)
        )
        return DigestIndex(rows, self.shards), processed_df.filter(
            col("kind") == _ANSWER
        )


def _group_key() -> Column:
    return struct("digest", "sender").alias("group")


def _required_shard_count(entries_df: DataFrame) -> int:
    total_bytes = entries_df.agg(
        F.sum(F.length("content") + _ENTRY_OVERHEAD_BYTES)
    ).first()[0]
    return math.ceil((total_bytes or 0) / BLOCK_BYTES)


def _apply_shard_requests(state: DataFrame, requests_df: DataFrame) -> DataFrame:
    rows = union_all([state, requests_df]).select(_COLUMNS)
    return map_rows(
        rows.repartition("shard").sortWithinPartitions("shard", "kind"),
        _process_shard_requests,
        _ROW_SCHEMA,
    )


def _preaggregate_blocks(texts: Iterator[tuple]) -> Iterator[tuple]:
    """For each input block, yield one insert request per distinct content and each row's request id (``sender``)."""
    while True:
        store, members, total_bytes = ContentStore(), [], 0
        for doc_id, length, text in texts:
            content = text.translate(None, WHITESPACE)
            members.append(
                (
                    doc_id,
                    store.insert(
                        ContentEntry(
                            hashlib.sha256(content).digest(), content, doc_id, length, 1
                        )
                    ),
                )
            )
            if (
                total_bytes := total_bytes + len(content) + _ENTRY_OVERHEAD_BYTES
            ) >= BLOCK_BYTES:
                break
        if not members:
            return
        yield from ((None, _INSERT, *astuple(entry), entry.doc_id) for entry in store)
        yield from (
            (None, _ANSWER, entry.digest, None, doc_id, None, None, entry.doc_id)
            for doc_id, entry in members
        )


def _process_shard_requests(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For each shard, yield the responses to its requests, followed by its updated state."""
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        store, inserted = ContentStore(), []
        for _, kind, digest, content, doc_id, length, copies, sender in shard_rows:
            if kind == _FILTER:
                store = ContentStore(CuckooFilter(content))
            elif kind == _ENTRY:
                store.restore(ContentEntry(digest, content, doc_id, length, copies))
            elif kind == _DELETE:
                store.delete(digest)
            elif kind == _INSERT:
                inserted.append(
                    (
                        sender,
                        store.insert(
                            ContentEntry(digest, content, doc_id, length, copies)
                        ),
                    )
                )
            elif digest in store.digests:
                yield shard, _ANSWER, digest, None, None, None, None, None
        for sender, entry in inserted:
            yield shard, _ANSWER, entry.digest, None, entry.doc_id, entry.length, entry.copies, sender
        yield shard, _FILTER, None, store.digests.to_bytes(), None, None, None, None
        yield from ((shard, _ENTRY, *astuple(entry), None) for entry in store)
