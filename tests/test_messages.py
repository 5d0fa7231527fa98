import math
from collections import Counter, defaultdict

import pytest

from enrollsync import plans
from enrollsync.model import DEFAULT_RUN
from enrollsync.operators.messages import MESSAGE_COLUMNS, assign_request_batches
from enrollsync.sinks.outbox import Outbox
from tests import brute_force
from tests.support import to_multiset, make_course, records, rows, make_user


def test_instance_payloads_match_reference(spark, sample):
    expected = [
        (action, payload)
        for object_type, action, _, payload in brute_force.record_messages(sample)
        if object_type == "instances"
    ]
    assert rows(
        plans.sync_instances(spark, sample.path), "action", "payload"
    ) == to_multiset(*expected)


def test_conflict_retries_match_reference(spark, sample):
    expected = [
        (object_type, key, payload)
        for object_type, _, key, payload in brute_force.expected_retry_messages(sample)
    ]
    assert rows(
        plans.retry_conflicts(spark, sample.path),
        "object_type",
        "record_key",
        "payload",
    ) == to_multiset(*expected)


def test_rerun_overwrites_previous_messages(spark, landing, tmp_path):
    landing.add(
        user_list=[make_user(0, 1), make_user(1, 2)],
        contact_history=[{"lms_user_id": 2, "crm_contact_id": None}],
    )
    plans.sync_contacts(spark, landing.path, outbox_dir=str(tmp_path / "outbox"))
    landing.add(contact_history=[{"lms_user_id": 1, "crm_contact_id": 71}])
    plans.sync_contacts(spark, landing.path, outbox_dir=str(tmp_path / "outbox"))

    section = Outbox(spark, str(tmp_path / "outbox"), DEFAULT_RUN).section("contacts")
    assert rows(section.read(), "record_key", "action", "crm_id") == to_multiset(
        ("1", "update", 71), ("2", "create", None)
    )
    assert (
        spark.read.parquet(
            f"{section.folders()[0]}/object_type=contacts/action=update"
        ).count()
        == 1
    )


def test_request_batches_contain_each_message_exactly_once(spark, sample, tmp_path):
    batched = records(
        plans.batch_outbox(spark, sample.path, outbox_dir=str(tmp_path), batch_size=3)
    )
    expected = brute_force.record_messages(sample) + brute_force.expected_link_messages(
        sample, "sync_associations"
    )
    assert rows(batched, *MESSAGE_COLUMNS) == to_multiset(*expected)

    requests = defaultdict(list)
    for message in sorted(batched, key=lambda message: message["position"]):
        inputs = requests[
            message["object_type"], message["action"], message["request_no"]
        ]
        assert message["position"] == len(inputs) < 3
        inputs.append(message["payload"])
    written_df = Outbox(spark, str(tmp_path), DEFAULT_RUN).section("requests").read()
    assert rows(
        written_df, "object_type", "action", "request_no", "body"
    ) == to_multiset(
        *(
            (*request, '{"inputs":[' + ",".join(inputs) + "]}")
            for request, inputs in requests.items()
        )
    )
    request_counts = Counter(request[:2] for request in requests)
    assert all(
        request_counts[route] <= 2 * math.ceil(size / 3)
        for route, size in rows(batched, "object_type", "action").items()
    )


def test_batching_does_not_depend_on_partitioning(spark):
    messages_df = (
        spark.range(2000)
        .selectExpr("'contacts'", "'create'", "string(id)", "'{}'")
        .toDF(*MESSAGE_COLUMNS)
    )
    assert rows(assign_request_batches(messages_df.coalesce(1), 7)) == rows(
        assign_request_batches(messages_df.repartition(5), 7)
    )


def test_payloads_from_example_sql_file(spark, sample):
    crm_ids = brute_force.index_by_record(sample, "stored_ids", "crm_id")
    columns = [
        "lms_user_id",
        "lms_course_id",
        "completed_on",
        "company_cohort_id",
        "assignment_complete",
    ]
    expected = [
        (
            row[columns[0]],
            row[columns[1]],
            crm_id,
            brute_force.build_payload({name: row[name] for name in columns}, crm_id),
        )
        for record, row in brute_force.staged(sample).items()
        if (crm_id := crm_ids.get(record))
        and row.get("completion_status") == "Completed"
    ]
    assert rows(plans.payloads_from_sql_file(spark, sample.path)) == to_multiset(
        *expected
    )


def test_payloads_from_custom_sql_file(spark, landing, tmp_path):
    landing.add(
        user_list=[make_user(0, 1), make_user(1, 2)],
        contact_history=[{"lms_user_id": 1, "crm_contact_id": 71}],
    )
    sql_file = tmp_path / "logins.sql"
    sql_file.write_text(
        "SELECT upper(login) AS `user.login`, crm_contact_id AS target\n"
        "FROM Contacts LEFT JOIN contact_history USING (lms_user_id);\n-- a closing remark\n"
    )

    def collect_payloads(id_column):
        return rows(
            plans.payloads_from_sql_file(
                spark, landing.path, str(sql_file), "contacts", id_column
            ),
            "payload",
        )

    assert collect_payloads("target") == to_multiset(
        ('{"id":71,"properties":{"user.login":"U1"}}',)
    )
    assert ('{"properties":{"user.login":"U2","target":null}}',) in collect_payloads("")
    with pytest.raises(ValueError, match="no column 'crm_id'"):
        collect_payloads("crm_id")
    assert not spark.catalog.tableExists("contacts")


def test_sql_links_read_persisted_staging_and_preserve_caller_views(
    spark, landing, tmp_path
):
    dirs = {
        "state_dir": str(tmp_path / "state"),
        "outbox_dir": str(tmp_path / "outbox"),
    }
    plans.sync_run(
        spark,
        landing.add(user_list=[make_user(0, 1), make_user(1, 2), make_user(2, 3)]).path,
        **dirs,
    )
    sql_file = tmp_path / "pairs.sql"
    session = spark.newSession()
    session.range(9).createTempView("contacts")

    def collect_links(query):
        sql_file.write_text(query)
        return rows(
            plans.links_from_sql_file(
                session, landing.path, str(sql_file), "t", "a", "b", **dirs
            )
        )

    pairs_query = "WITH own AS (TABLE contacts) SELECT nullif(lms_user_id % 2, 0) AS id, 7 AS id, '{x}' FROM own"
    assert collect_links(pairs_query) == {
        ("t", "a", "b", 1, 7, '{"from":{"id":"1"},"to":{"id":"7"},"type":"t"}'): 2
    }
    assert collect_links(f"{pairs_query} WHERE false") == {}
    assert (
        Outbox(spark, dirs["outbox_dir"], DEFAULT_RUN)
        .section("links_t")
        .read()
        .isEmpty()
    )
    assert session.table("contacts").count() == 9


def test_only_changed_properties_are_sent(spark, landing):
    landing.add(
        course_list=[
            make_course(0, 1, custom_field_3="2024-05-03", description="a {b}"),
            make_course(1, 2, custom_field_3="2024-05-03"),
            make_course(2, 3),
            make_course(3, 5),
            make_course(10, 1, name="New", custom_field_3="5/4/2024", poll=1),
            make_course(11, 2, custom_field_3="May 3, 2024", poll=1),
            make_course(12, 3, name="Not in the CRM", poll=1),
            make_course(13, 4, "LEAD-T", "Only in the later poll", poll=1),
            make_course(14, 5, poll=1),
        ],
        course_history=[
            {"lms_course_id": id, "crm_course_id": None if id == 3 else 70 + id}
            for id in range(1, 6)
        ],
    )
    assert rows(plans.changed_course_properties(spark, landing.path)) == to_multiset(
        (
            1,
            71,
            3,
            '{"id":71,"properties":{"course_name":"New","start_date":1714780800000,"description":null}}',
        ),
        (5, 75, 1, '{"id":75,"properties":{"course_template_name":"LEAD"}}'),
    )


def test_changed_properties_match_diff_of_staged_snapshots(spark, sample, landing):
    course_rows = records(sample.read("course_list"))
    first_poll = min(row["polled_at"] for row in course_rows)
    landing.add(
        course_list=[row for row in course_rows if row["polled_at"] == first_poll],
        **{
            name: records(sample.read(name))
            for name in ("template_property", "time_tracking")
        },
    )
    previous_by_id = {
        row["lms_course_id"]: row for row in records(landing.defined("stage_courses"))
    }
    expected = []
    for row in records(sample.defined("courses_to_update")):
        course_id, crm_id = row["lms_course_id"], row.pop("crm_course_id")
        changes = {
            name: value
            for name, value in row.items()
            if value != previous_by_id.get(course_id, row)[name]
        }
        if changes and crm_id is not None:
            expected.append(
                (
                    course_id,
                    crm_id,
                    len(changes),
                    brute_force.build_payload(changes, crm_id),
                )
            )
    assert expected and rows(
        plans.changed_course_properties(spark, sample.path)
    ) == to_multiset(*expected)
