"""Test helpers for populating landing folders, building rows and comparing results."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from enrollsync.definitions import sql_definition
from enrollsync.files import Location
from enrollsync.sources.schemas import LANDING_SCHEMAS

POLL_TIMES = [datetime(2024, 11, day, 6, tzinfo=UTC) for day in (4, 5, 6, 8)]
WATERMARK_MS = 1_729_490_400_000
BEFORE_WATERMARK = str(WATERMARK_MS // 1000 - 60)
AFTER_WATERMARK = str(WATERMARK_MS // 1000 + 60)
HOUR = timedelta(hours=1)
ANSWERED_EVENT = "unitprogress_assignment_answered"


class LandingFolder:
    """A directory of landing tables. Each :meth:`add` call appends one Parquet file to each given table."""

    def __init__(self, path: Path) -> None:
        self.path = str(path)
        self._file_numbers = count()
        self._database = None
        for name in LANDING_SCHEMAS:
            self._folder(name).mkdir(parents=True)

    def add(self, **tables: list[dict]) -> LandingFolder:
        self._database = None
        for name, table_rows in tables.items():
            file_number = next(self._file_numbers)
            temp_file = self._folder(name) / "_landing"
            pq.write_table(
                pa.Table.from_pylist(table_rows, _arrow_schema(name)), temp_file
            )
            # Streaming sources process files in modification-time order and must never see a partially written file.
            os.utime(
                temp_file,
                (
                    temp_file.stat().st_atime,
                    temp_file.stat().st_mtime - 3600 + file_number,
                ),
            )
            temp_file.rename(temp_file.with_name(f"part-{file_number}.parquet"))
        return self

    def read(self, name: str) -> pa.Table:
        return pq.read_table(self._folder(name), schema=_arrow_schema(name))

    def query(self, sql: str) -> pa.Table:
        """Run a SQL query against the landing tables in DuckDB."""
        if self._database is None:
            self._database = duckdb.connect()
            self._database.execute("SET TimeZone = 'UTC'")
            for name in LANDING_SCHEMAS:
                self._database.register("landed", self.read(name))
                self._database.execute(f"CREATE TABLE {name} AS SELECT * FROM landed")
        return pa.table(self._database.sql(sql))

    def defined(self, name: str) -> pa.Table:
        """Run the named SQL definition against the landing tables."""
        return self.query(sql_definition(name))

    def _folder(self, name: str) -> Path:
        return Path(self.path) / f"{name}.parquet"


def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(LANDING_SCHEMAS[name]))


class Stopped(Exception):
    """Raised to simulate a job crash."""


def fail_before_publish(table_name: str):
    """Simulate a crash after the table's files are written but before they are published."""
    return stopping_at(f"/{table_name}/_journal/")


@contextmanager
def stopping_at(path: str):
    """Raise :class:`Stopped` instead of publishing a journal entry or manifest whose path contains ``path``."""
    original_publish = Location.publish_json

    def publish_or_fail(location, content):
        if path in location.path:
            raise Stopped(path)
        original_publish(location, content)

    with patch.object(Location, "publish_json", publish_or_fail):
        yield


def records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    return json.dumps(value) if isinstance(value, (list, dict)) else value


def rows(data: DataFrame | pa.Table | list[dict], *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, projected to ``columns`` if any are given."""
    row_dicts = data if isinstance(data, list) else records(data)
    return Counter(
        tuple(_to_comparable(record[name]) for name in columns or record)
        for record in row_dicts
    )


def to_multiset(*expected: tuple) -> Counter:
    return Counter(expected)


def evaluate_expressions(spark, values: list, *expressions) -> list:
    """Evaluate the expressions for each input value, which is exposed as the string column ``text``."""
    input_df = spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))
    result_df = input_df.select(
        *(expression.alias(f"c{i}") for i, expression in enumerate(expressions))
    )
    return [
        tuple(record.values()) if len(record) > 1 else record["c0"]
        for record in records(result_df)
    ]


def generate_typos(texts: list[str], keys: str, each: int) -> list[str]:
    """Return distinct variants of the texts with one or two random edits.

    An edit deletes a character, or inserts or substitutes one from ``keys``.
    """
    rng, variants = random.Random(0), set()
    for text in texts * each:
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *keys])
                + text[position + rng.randrange(2) :]
            )
        variants.add(text)
    return sorted(variants)


def frame(spark, column_names: str, data: list[tuple]) -> DataFrame:
    """Create a DataFrame from row tuples and space-separated column names."""
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*data)))))
    )


# All names, addresses and messages in the builders below are synthetic.


def make_user(src_ord, id, stamp=AFTER_WATERMARK, poll=0, **fields):
    profile = {
        "first_name": "Ann",
        "last_name": "Lee",
        "login": f"u{id}",
        "email": f"u{id}@mail.example",
    }
    base_fields = {
        "src_ord": src_ord,
        "polled_at": POLL_TIMES[poll],
        "id": id,
        "last_updated_timestamp": stamp,
    }
    return {**base_fields, **profile, "status": "active", **fields}


def make_course(
    src_ord,
    id,
    code="24LEAD-C1",
    name="Leading",
    stamp=AFTER_WATERMARK,
    poll=0,
    **fields,
):
    base_fields = {
        "src_ord": src_ord,
        "polled_at": POLL_TIMES[poll],
        "id": id,
        "last_update_on": stamp,
    }
    return {**base_fields, "code": code, "name": name, **fields}


def enrollment(id, percent="0", status="incomplete", **fields):
    progress = {"completion_status": status, "completion_percentage": percent}
    return {"id": id, "name": "Leading", "role": "learner", **progress, **fields}


def make_user_detail(src_ord, id, courses, poll=0, **fields):
    profile = {"first_name": "Ann", "last_name": "Lee", "status": "active"}
    return {
        "src_ord": src_ord,
        "polled_at": POLL_TIMES[poll],
        "id": id,
        "courses": courses,
        **profile,
        **fields,
    }


def make_course_detail(id, users=(), assignments=(), poll=0, **fields):
    units = [{"id": unit_id, "type": "Assignment"} for unit_id in assignments]
    return {
        "id": id,
        "polled_at": POLL_TIMES[poll],
        "units": units,
        "users": [{"id": user_id} for user_id in users],
        **fields,
    }


def make_event(unit_id, user_id, at=POLL_TIMES[0] - HOUR, kind=ANSWERED_EVENT, poll=0):
    return {
        "unit_id": unit_id,
        "event_type": kind,
        "user_id": user_id,
        "event_time": at,
        "polled_at": POLL_TIMES[poll],
    }


def _serialize_body(body):
    return body if body is None or isinstance(body, str) else json.dumps(body)


def make_response(request_ord, path, body, status=200, at=POLL_TIMES[0]):
    request = {"request_ord": request_ord, "requested_at": at, "method": "GET"}
    return {
        **request,
        "url": f"https://lms.example/api/v1/{path}",
        "status_code": status,
        "body": _serialize_body(body),
    }


def make_reply(
    ack_ord,
    object_type,
    body,
    status=201,
    user_id=None,
    course_id=None,
    at=POLL_TIMES[0] + HOUR,
):
    key = {
        "object_type": object_type,
        "lms_user_id": user_id,
        "lms_course_id": course_id,
    }
    return {
        "ack_ord": ack_ord,
        "received_at": at,
        **key,
        "status_code": status,
        "body": _serialize_body(body),
    }


def result(crm_id, user_id=None, course_id=None):
    return {
        "id": crm_id,
        "properties": {"lms_user_id": user_id, "lms_course_id": course_id},
    }


def make_conflict_body(existing_id):
    return {
        "status": "error",
        "message": f"Already there. Existing ID: {existing_id}",
        "category": "CONFLICT",
    }


def options(object_type, *pairs):
    return {
        "object_type": object_type,
        "options": [{"value": value, "label": label} for value, label in pairs],
    }
