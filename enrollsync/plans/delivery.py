"""Job that batches published outbox messages into a single ordered queue of CRM requests."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, struct

from enrollsync.model import DEFAULT_RUN, OBJECT_TYPES, CrmNames, Run
from enrollsync.operators.attempts import PublishTime
from enrollsync.operators.keyed import union_all
from enrollsync.operators.links import LINK_KINDS, get_crm_object_mapping
from enrollsync.operators.messages import ROUTE_COLUMNS
from enrollsync.operators.packing import RequestLimits, pack_requests, unpack
from enrollsync.sinks.outbox import Outbox, PublishedPart
from enrollsync.sinks.tables import Table

_LANE_KEY = ["part", *ROUTE_COLUMNS, "from_object", "to_object"]
_SEND_ORDER = [
    "add_option",
    *OBJECT_TYPES,
    *(kind.action for kind in LINK_KINDS),
    "link",
]

_LANE_SCHEMA = (
    "lane int, given struct<part int, object_type string, action string, from_object string, to_object string>, "
    "section string, from_object string, to_object string, bare boolean, buckets bigint, first_request bigint"
)

# Each lane reserves a range of request numbers, with far more per bucket than a bucket can use.
_REQUEST_NUMBERS_PER_BUCKET = 1 << 16


def queue_requests(
    spark: SparkSession,
    outbox_dir: str,
    run_name: str = DEFAULT_RUN.name,
    sections: str | None = None,
    max_messages: int = RequestLimits().max_messages,
    max_bytes: int = RequestLimits().max_bytes,
    crm: CrmNames | None = None,
) -> DataFrame:
    """Batch a run's published messages into requests, limited by count and bytes and numbered in send order.

    ``run_name`` is the value after ``run=`` in the directory name. ``sections`` is an ordered, comma-separated list of
    section names or kinds (run, follow_up, adopted, recovered, changes, custom and links). By default, all sections
    are queued in publication order and target the CRM objects in their manifests; ``crm`` overrides those targets.
    Naming a section that a standalone job has written but not published, such as ``resends``, publishes it.

    Requests are appended to the ``queue`` section. Messages that are already queued, or that a rerun of their job has
    since dropped, are skipped. Each template option gets its own request. Returns every message in the queue with
    its request number and position.
    """
    limits = RequestLimits(max_messages, max_bytes)
    outbox = Outbox(spark, outbox_dir, Run.named(run_name))
    limits.check()
    queue = outbox.section("queue", ROUTE_COLUMNS)
    parts = _select_parts(outbox, sections)
    last_request_by_part = (
        dict(queue.read().groupBy("part").agg(F.max("request_no")).collect())
        if queue.exists()
        else {}
    )
    if unqueued_dfs := list(
        _iter_unqueued_messages(outbox, parts, queue, last_request_by_part.keys())
    ):
        messages = union_all(unqueued_dfs).select(
            struct(*_LANE_KEY).alias("given"), "record_key", "payload"
        )
        lanes = _plan_lanes(
            messages,
            parts,
            limits,
            crm,
            next_request=max(last_request_by_part.values(), default=-1) + 1,
        )
        if lanes or not queue.exists():
            queue.append(
                _build_requests(
                    messages, spark.createDataFrame(lanes, _LANE_SCHEMA), limits
                )
            )
    return unpack(queue.read()).select(
        "section", *ROUTE_COLUMNS, "record_key", "request_no", "position", "payload"
    )


def _select_parts(outbox: Outbox, sections: str | None) -> list[PublishedPart]:
    selected_parts = {}
    for name in sections.split(",") if sections else [None]:
        if not (
            parts := _get_parts_by_name(outbox, name) if name else outbox.published()
        ):
            raise ValueError(
                f"the outbox of run {outbox.run.name} has published no {name or 'section'}"
            )
        selected_parts |= {part.number: part for part in parts}
    return list(selected_parts.values())


def _get_parts_by_name(outbox: Outbox, name: str) -> list[PublishedPart]:
    """Return the parts whose kind is ``name``, falling back to a match on section name.

    An unpublished section written by a standalone job is published as a side effect.
    """
    published_parts = outbox.published()
    section = outbox.section(name)
    for field in ("kind", "section"):
        if parts := [part for part in published_parts if getattr(part, field) == name]:
            return parts
    # Runs and follow-ups give their sections a string tag and publish them on completion, so skip those here.
    # A resends section is tagged with the last reply it processed.
    if (
        not section.exists()
        or isinstance(section.tag(), str)
        or "payload" not in section.read().columns
    ):
        return []
    outbox.publish(
        name, name, PublishTime(outbox.run.start_us, after_ack=section.tag())
    )
    return outbox.published()[-1:]


def _iter_unqueued_messages(
    outbox: Outbox,
    parts: Sequence[PublishedPart],
    queue: Table,
    queued_part_numbers: Collection[int],
) -> Iterator[DataFrame]:
    """Yield DataFrames of messages not yet queued. Only overwritten sections need a row-level anti join."""
    for part in parts:
        section_part_numbers = [
            other.number for other in parts if other.section == part.section
        ]
        if (current_messages := outbox.rewritten(part)) is None:
            if part.number not in queued_part_numbers:
                yield outbox.messages([part])
        elif part.number == max(section_part_numbers):
            queued_messages = (
                unpack(queue.read().filter(col("part").isin(section_part_numbers)))
                if queued_part_numbers
                else current_messages.limit(0)
            )
            yield current_messages.join(
                queued_messages, [*ROUTE_COLUMNS, "payload"], "left_anti"
            )


def _plan_lanes(
    messages: DataFrame,
    parts: Sequence[PublishedPart],
    limits: RequestLimits,
    crm: CrmNames | None,
    next_request: int,
) -> list[tuple]:
    """Return the lanes in send order. A lane groups the messages of one part and route, so there are only a few dozen."""
    parts_by_number = {part.number: part for part in parts}

    def get_sort_key(stats_row: Row) -> tuple:
        lane_key = stats_row.given
        send_rank = _SEND_ORDER.index(
            lane_key.action if lane_key.action in _SEND_ORDER else lane_key.object_type
        )
        return (
            list(parts_by_number).index(lane_key.part),
            send_rank,
            lane_key.action not in ("create", "resend"),
            str(lane_key),
        )

    lanes = []
    lane_stats = (
        messages.groupBy("given")
        .agg(count("*"), F.sum(octet_length("payload")))
        .collect()
    )
    for lane_key, message_count, payload_bytes in sorted(lane_stats, key=get_sort_key):
        part, num_buckets = parts_by_number[lane_key.part], limits.buckets_for(
            message_count, payload_bytes
        )
        object_mapping = (
            part.crm_objects if crm is None else get_crm_object_mapping(crm)
        )
        lane_objects = (
            lane_key.asDict()
            if lane_key.to_object
            else object_mapping.get(lane_key.action)
            or {"to_object": object_mapping[lane_key.object_type]}
        )
        target = lane_objects.get("from_object"), lane_objects["to_object"]
        lanes.append(
            (
                len(lanes),
                lane_key,
                part.kind,
                *target,
                lane_key.action == "add_option",
                num_buckets,
                next_request,
            )
        )
        next_request += num_buckets * min(message_count, _REQUEST_NUMBERS_PER_BUCKET)
    return lanes


def _build_requests(
    messages: DataFrame, lanes: DataFrame, limits: RequestLimits
) -> DataFrame:
    lanes = broadcast(lanes)
    requests = pack_requests(messages.join(lanes, "given"), limits).join(lanes, "lane")
    return requests.selectExpr(
        "first_request + place AS request_no",
        "section",
        *(f"given.{name}" for name in ("part", *ROUTE_COLUMNS)),
        "from_object",
        "to_object",
        "record_keys",
        "starts",
        "body",
    )
