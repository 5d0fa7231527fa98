import json
import math
import random
from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from enrollsync import plans
from enrollsync.model import DEFAULT_RUN, CrmNames, Run
from enrollsync.operators.attempts import PublishTime
from enrollsync.operators.packing import RequestLimits, pack_requests, unpack
from enrollsync.sinks.outbox import Outbox
from tests.support import (
    Stopped,
    to_multiset,
    make_conflict_body,
    make_course,
    records,
    make_reply,
    rows,
    stopping_at,
    make_user,
)

MESSAGE_SCHEMA = (
    "lane int, buckets bigint, bare boolean, record_key string, payload string"
)

SIZE_GENERATORS = {
    "small": lambda rng: rng.randrange(20),
    "a few large among many small": lambda rng: 300 if rng.random() < 0.1 else 5,
    "of any size": lambda rng: rng.randrange(330),
}


def pack_payloads(spark, payloads, limits, partitions=3):
    num_buckets = limits.buckets_for(
        len(payloads), sum(len(payload.encode()) for payload in payloads)
    )
    messages = [
        (0, num_buckets, False, str(key), payload)
        for key, payload in enumerate(payloads)
    ]
    return pack_requests(
        spark.createDataFrame(messages, MESSAGE_SCHEMA).repartition(partitions), limits
    )


@pytest.mark.parametrize("sizes", SIZE_GENERATORS)
def test_packing_respects_limits_with_near_minimal_request_count(spark, sizes):
    rng = random.Random(1)
    limits = RequestLimits(10, 1000)
    payloads = [f'"{"é" * SIZE_GENERATORS[sizes](rng)}"' for _ in range(3000)]
    requests = records(pack_payloads(spark, payloads, limits))
    for request in requests:
        assert (
            request["body"]
            == '{"inputs":['
            + ",".join(payloads[int(key)] for key in request["record_keys"])
            + "]}"
        )
        assert (
            len(request["record_keys"]) <= 10 and len(request["body"].encode()) <= 1000
        )
    min_requests = max(300, math.ceil(len(",".join(payloads).encode()) / limits.room))
    assert (
        len({request["place"] for request in requests})
        == len(requests)
        < 1.1 * min_requests
    )

    repacked_df = pack_payloads(spark, payloads, limits, partitions=5)
    assert rows(repacked_df) == rows(requests)
    assert rows(unpack(repacked_df), "record_key", "payload") == to_multiset(
        *((str(key), payload) for key, payload in enumerate(payloads))
    )


def test_byte_limit_is_inclusive_and_oversized_message_gets_own_request(spark):
    def pack_bodies(max_bytes):
        return sorted(
            row["body"]
            for row in records(
                pack_payloads(spark, ["1", "22", "3" * 50], RequestLimits(5, max_bytes))
            )
        )

    oversized_body = '{"inputs":[' + "3" * 50 + "]}"
    assert pack_bodies(17) == ['{"inputs":[22,1]}', oversized_body]
    assert pack_bodies(16) == ['{"inputs":[1]}', '{"inputs":[22]}', oversized_body]
    with pytest.raises(ValueError, match="needs room"):
        RequestLimits(0).check()


def test_every_section_is_queued_once_and_in_order(spark, landing, tmp_path):
    landing.add(
        user_list=[make_user(user_id, user_id) for user_id in (1, 2, 3, 4)],
        course_list=[make_course(0, 5, "NEW-T", "New")],
        contact_history=[{"lms_user_id": 4, "crm_contact_id": 74}],
        course_history=[{"lms_course_id": 5, "crm_course_id": 85}],
        instance_history=[
            {"lms_user_id": 4, "lms_course_id": 5, "crm_instance_id": 94}
        ],
    )
    dirs = {
        "state_dir": str(tmp_path / "state"),
        "outbox_dir": str(tmp_path / "outbox"),
    }
    outbox = Outbox(spark, dirs["outbox_dir"], DEFAULT_RUN)
    sql_file = tmp_path / "own.sql"

    def queue_and_collect(**options):
        messages_df = plans.queue_requests(
            spark, dirs["outbox_dir"], max_messages=2, **options
        )
        return sorted(records(messages_df), key=itemgetter("request_no", "position"))

    with pytest.raises(ValueError, match="has published no section"):
        queue_and_collect()
    plans.sync_run(
        spark,
        landing.path,
        **dirs,
        run=Run(DEFAULT_RUN.start_ms, crm=CrmNames(contacts="people")),
    )
    initial_messages = queue_and_collect(sections="options,contacts")
    landing.add(
        crm_replies=[make_reply(1, "contacts", make_conflict_body(71), 409, user_id=1)]
    )
    plans.follow_up(spark, landing.path, **dirs)
    sql_file.write_text("VALUES (1, 2), (1, 2), (3, 4)")
    plans.links_from_sql_file(spark, landing.path, str(sql_file), **dirs)
    all_messages = queue_and_collect()
    assert (
        all_messages[: len(initial_messages)] == initial_messages
        and queue_and_collect() == all_messages
    )

    published_df = outbox.messages(outbox.published())
    assert rows(all_messages, "action", "record_key", "payload") == rows(
        published_df, "action", "record_key", "payload"
    )
    groups = groupby(all_messages, itemgetter("section", "object_type", "action"))
    assert [(*group_key, len(list(group))) for group_key, group in groups] == [
        ("run", "courses", "add_option", 1),
        ("run", "instances", "add_option", 1),
        ("run", "contacts", "create", 3),
        ("run", "contacts", "update", 1),
        ("run", "courses", "update", 1),
        ("run", "instances", "link_contact", 1),
        ("run", "instances", "link_course", 1),
        ("follow_up", "contacts", "resend", 2),
        ("follow_up", "contacts", "retry", 1),
        ("links", "contacts", "link", 2),
    ]
    requests = {
        request["action"]: request
        for request in records(outbox.section("queue").read())
    }
    assert json.loads(requests["add_option"]["body"]) == {
        "label": "New",
        "value": "NEW",
    }
    object_pairs = [
        itemgetter("from_object", "to_object")(requests[action])
        for action in ("resend", "link_course", "link")
    ]
    assert object_pairs == [
        (None, "people"),
        ("courses", "instances"),
        ("contact", "2-1001"),
    ]


def test_single_job_section_is_queued_by_name_and_not_resent(spark, landing, tmp_path):
    dirs = (
        landing.add(user_list=[make_user(1, 1)]).path,
        str(tmp_path / "state"),
        str(tmp_path / "outbox"),
    )
    with pytest.raises(Stopped), stopping_at("_manifest.json"):
        plans.sync_run(spark, *dirs)
    with pytest.raises(ValueError, match="has published no contacts"):
        plans.queue_requests(spark, dirs[2], sections="contacts")
    plans.sync_run(spark, *dirs)
    assert plans.queue_requests(spark, dirs[2], sections="links").isEmpty()
    landing.add(crm_replies=[make_reply(1, "contacts", None, 502, user_id=1)])
    plans.settle_creates(spark, *dirs)
    queued_df = plans.queue_requests(
        spark, dirs[2], sections="resends", crm=CrmNames(contacts="people")
    )
    assert rows(queued_df, "section", "record_key") == to_multiset(("resends", "1"))
    assert rows(
        Outbox(spark, dirs[2], DEFAULT_RUN).section("queue").read(), "to_object"
    ) == to_multiset(("people",))
    assert plans.follow_up(spark, *dirs).isEmpty()


def test_rerun_replaces_unqueued_messages_without_duplicates(spark, landing, tmp_path):
    outbox_dir = str(tmp_path / "outbox")
    sql_file = tmp_path / "own.sql"

    def publish_and_queue(*values_clauses):
        for values_clause in values_clauses:
            sql_file.write_text(f"VALUES {values_clause}")
            plans.links_from_sql_file(
                spark, landing.path, str(sql_file), outbox_dir=outbox_dir
            )
        return [
            row["record_key"]
            for row in records(
                plans.queue_requests(spark, outbox_dir).orderBy("request_no")
            )
        ]

    assert publish_and_queue("(1, 2), (3, 4)", "(3, 4)") == ["3:4"]
    assert publish_and_queue("(3, 4), (5, 6)") == ["3:4", "5:6"]
    assert publish_and_queue("(1, 2), (5, 6)") == ["3:4", "5:6", "1:2"]
    outbox = Outbox(spark, outbox_dir, DEFAULT_RUN)
    assert rows(outbox.messages(outbox.published()), "record_key") == to_multiset(
        ("1:2",), ("3:4",), ("5:6",)
    )


def test_messages_and_requests_use_zstd_compression(spark, landing, tmp_path):
    outbox_dir = tmp_path / "outbox"
    plans.sync_contacts(
        spark,
        landing.add(
            user_list=[make_user(user_id, user_id) for user_id in range(5)]
        ).path,
        outbox_dir=str(outbox_dir),
    )
    Outbox(spark, str(outbox_dir), DEFAULT_RUN).publish(
        "contacts", "custom", PublishTime(DEFAULT_RUN.start_us)
    )
    assert plans.queue_requests(spark, str(outbox_dir)).count() == 5
    for section in ("2_contacts", "queue"):
        files = outbox_dir.glob(f"*/{section}/**/*.parquet")
        assert {
            pq.read_metadata(file).row_group(0).column(0).compression for file in files
        } == {"ZSTD"}
