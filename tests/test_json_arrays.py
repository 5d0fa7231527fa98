import json
import random

import pytest

from enrollsync import plans
from enrollsync.plans.ingest import parse_responses
from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.json_arrays import read_json_arrays
from enrollsync.sources.landing import Landing
from tests.support import (
    AFTER_WATERMARK,
    POLL_TIMES,
    to_multiset,
    records,
    make_response,
    rows,
)


def write(folder, name, text):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")
    return {(folder / name).as_uri(): len(text.encode())}


def collect_ordered_ids(df):
    return [row["id"] for row in records(df.orderBy("src_ord"))]


@pytest.mark.parametrize("elements, split_bytes", [(3, 3), (3000, 9973)])
def test_array_is_parsed_in_parallel_across_arbitrary_split_boundaries(
    spark, tmp_path, elements, split_bytes
):
    rng = random.Random(1)

    def random_special_chars():
        return "".join(rng.choices('\\\\"",[]{}é', k=rng.randrange(8)))

    values = [
        rng.choice(
            [
                random_special_chars(),
                [random_special_chars(), []],
                {random_special_chars(): {"a": [1, random_special_chars()]}},
            ]
        )
        for _ in range(elements)
    ]
    values.insert(1, '\\",' * 10 * (elements - 3))
    files = write(
        tmp_path, "a list.json", f" {json.dumps(values, ensure_ascii=False)}\n"
    )
    actual = read_json_arrays(spark, files, split_bytes).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    actual = sorted(records(actual), key=lambda row: row["offset"])
    assert [json.loads(row["element"]) for row in actual] == values
    assert len({row["task"] for row in actual}) > 3


def test_malformed_array_files_are_flagged(spark, tmp_path):
    # All but the first two are deliberately malformed.
    texts = [
        "[]",
        " [ 1 ] ",
        "",
        "[1, 2",
        '[1, "]',
        "[1]]",
        "[1][2]",
        "[1}",
        '{"a": [1, 2]}',
        "<html>[1]",
    ]
    files = {
        uri: size
        for i, text in enumerate(texts)
        for uri, size in write(tmp_path, str(i), text).items()
    }
    malformed_df = read_json_arrays(spark, files, split_bytes=4).filter(
        "element IS NULL"
    )
    assert {row["file"] for row in records(malformed_df)} == set(list(files)[2:])


def test_new_files_continue_existing_source_order(spark, tmp_path):
    def load():
        return plans.load_json_arrays(
            spark, str(tmp_path / "lists"), str(tmp_path / "landing"), split_bytes=100
        )

    def make_page(*user_ids):
        return json.dumps(
            [
                {
                    "id": user_id,
                    "login": f"u{user_id}",
                    "last_updated_timestamp": AFTER_WATERMARK,
                }
                for user_id in user_ids
            ]
        )

    poll_dir = tmp_path / "lists" / f"poll={int(POLL_TIMES[0].timestamp()) * 1000}"
    write(poll_dir, "1.json", make_page(9, "8", "x", 7)[:-1] + ", 5]")
    write(poll_dir, "2.json", make_page(6))
    write(poll_dir, "3.json", make_page(5, 4)[:-9])
    initial_rows = records(load())
    assert collect_ordered_ids(load()) == [9, 8, 7, 6] and {
        row["polled_at"] for row in initial_rows
    } == {POLL_TIMES[0]}
    quarantined_df = (
        OutputFolder(spark, tmp_path / "landing").quarantine("user_list_arrays").read()
    )
    assert rows(quarantined_df, "reason") == to_multiset(
        ("bad_id",), ("not_an_object",), ("bad_body",)
    )

    write(poll_dir, "3.json", make_page(5, 4))
    assert collect_ordered_ids(load()) == [9, 8, 7, 6, 5, 4] and not rows(
        initial_rows
    ) - rows(load())
    assert plans.stage_contacts(spark, str(tmp_path / "landing")).count() == 6


def test_raw_lists_are_numbered_incrementally_unless_response_arrives_late(
    spark, landing, tmp_path
):
    output = OutputFolder(spark, tmp_path / "state")

    def add_and_parse_response(request_ord, *user_ids):
        landing.add(
            lms_responses=[
                make_response(
                    request_ord, "users/", [{"id": user_id} for user_id in user_ids]
                )
            ]
        )
        users_df = parse_responses(
            Landing(spark, landing.path)["lms_responses"], output
        )["user_list"]
        data_dirs = output.table("parsed/user_list").folders()
        return collect_ordered_ids(users_df), [
            spark.read.parquet(data_dir).count() for data_dir in data_dirs
        ]

    assert add_and_parse_response(1, 9, 8) == ([9, 8], [2])
    assert add_and_parse_response(5, 7) == ([9, 8, 7], [2, 1])
    assert add_and_parse_response(3, 6) == ([9, 8, 6, 7], [4])
