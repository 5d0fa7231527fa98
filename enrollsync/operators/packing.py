"""Bin-pack messages into request bodies limited by both message count and size in bytes.

Messages in the same ``lane`` may share a request. Each lane is hashed into buckets of about :data:`REQUESTS_PER_BUCKET`
requests, and each bucket is packed independently using worst-fit decreasing: largest message first, each into the
least loaded request with capacity. This spreads out large messages and fills the remaining space with small ones.
A request is added only when no existing one has capacity, so the request count is at most about twice the optimum.

The function that runs on executors is nested so that it is pickled by value.
"""

from __future__ import annotations

import heapq
import math
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from enrollsync.operators.keyed import with_pushdown_barrier

REQUESTS_PER_BUCKET = 50

_OPENING, _CLOSING = b'{"inputs":[', b"]}"

_REQUEST_SCHEMA = "lane int, place bigint, record_keys array<string>, starts array<bigint>, body binary"


class RequestLimits(NamedTuple):
    max_messages: int = 100
    max_bytes: int = 65_536

    @property
    def room(self) -> int:
        """The payload capacity in bytes, where each payload counts one extra byte for its separator."""
        return self.max_bytes - len(_OPENING + _CLOSING) + 1

    def check(self) -> None:
        if self.max_messages < 1 or self.room < 1:
            raise ValueError(
                f"a request needs room for a message and more than {len(_OPENING + _CLOSING)} bytes"
            )

    def buckets_for(self, message_count: int, payload_bytes: int) -> int:
        estimated_requests = max(
            message_count / self.max_messages,
            (payload_bytes + message_count) / self.room,
        )
        return math.ceil(estimated_requests / REQUESTS_PER_BUCKET)


def pack_requests(messages: DataFrame, limits: RequestLimits) -> DataFrame:
    """Pack messages with ``lane``, ``buckets`` (the lane's bucket count), ``record_key`` and ``payload`` into requests.

    Each request has a ``lane``, an index within it (``place``), a ``body``, and its messages' ``record_keys`` and byte
    offsets in the body (``starts``), in order. An oversized message gets its own request. So does a ``bare`` message,
    whose payload is the whole body, with no envelope. The packing is deterministic.
    """
    limits.check()
    max_messages = limits.max_messages
    capacity = limits.room

    def pack_bucket(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lane, num_buckets, is_bare, bucket = (value.as_py() for value in key)
        bucket_messages = zip(
            table["payload"].to_pylist(), table["record_key"].to_pylist()
        )
        largest_first = sorted(
            bucket_messages,
            key=lambda message: (-len(message[0]), message[1] or "", message[0]),
        )
        message_limit = 1 if is_bare else max_messages
        sizes = [min(len(payload) + 1, capacity) for payload, _ in largest_first]
        min_requests = math.ceil(max(len(sizes) / message_limit, sum(sizes) / capacity))
        requests = [[] for _ in range(min_requests)]
        load_heap = [(0, index) for index in range(min_requests)]
        for message, size in zip(largest_first, sizes):
            if not load_heap or load_heap[0][0] + size > capacity:
                heapq.heappush(load_heap, (0, len(requests)))
                requests.append([])
            load, index = heapq.heappop(load_heap)
            requests[index].append(message)
            if len(requests[index]) < message_limit:
                heapq.heappush(load_heap, (load + size, index))

        prefix, suffix = (b"", b"") if is_bare else (_OPENING, _CLOSING)
        payloads, keys = zip(*(zip(*request) for request in requests))
        columns = {
            "lane": pa.array([lane] * len(requests), pa.int32()),
            "place": [index * num_buckets + bucket for index in range(len(requests))],
            "record_keys": pa.array(keys, pa.list_(pa.string())),
            "starts": [
                list(
                    accumulate(
                        (len(payload) + 1 for payload in batch), initial=len(prefix)
                    )
                )
                for batch in payloads
            ],
            "body": [prefix + b",".join(batch) + suffix for batch in payloads],
        }
        return pa.table(columns)

    bucket = pmod(xxhash64("record_key", "payload"), "buckets").alias("bucket")
    bucketed = messages.select(
        "lane", "buckets", "bare", bucket, "record_key", col("payload").cast("binary")
    )
    requests = bucketed.groupBy("lane", "buckets", "bare", "bucket").applyInArrow(
        pack_bucket, _REQUEST_SCHEMA
    )
    return requests.withColumn("body", col("body").cast("string"))


def unpack(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per message: its ``record_key``, ``position`` and ``payload`` sliced from the body."""
    payload_expr = "string(substring(bytes, int(starts[at] + 1), int(starts[at + 1] - starts[at] - 1)))"
    messages_expr = f"transform(record_keys, (key, at) -> struct(key AS record_key, at AS position, {payload_expr} AS payload))"
    with_bytes = with_pushdown_barrier(requests, "bytes", col("body").cast("binary"))
    return with_bytes.selectExpr(
        "* EXCEPT (record_keys, starts, body, bytes)", f"inline({messages_expr})"
    )
