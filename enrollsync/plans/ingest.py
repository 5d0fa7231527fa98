"""Jobs that parse raw LMS responses and JSON Lines files into typed tables and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros
from pyspark.sql.types import StructType

from enrollsync.functions.dates import utc_date
from enrollsync.functions.json_text import parse_json_strict
from enrollsync.functions.numbers import parse_digits, floor_div
from enrollsync.model import COURSE_ID, EVENT_KEY, USER_ID
from enrollsync.operators.keyed import (
    with_pushdown_barrier,
    latest_by_key,
    lookup_join,
    union_all,
    with_global_row_number,
)
from enrollsync.operators.quarantine import filter_valid
from enrollsync.operators.rosters import IS_DATED_EVENT, merge_bitmaps
from enrollsync.session import run_concurrently, materialize
from enrollsync.sinks.appends import append_missing_rows
from enrollsync.sinks.tables import OutputFolder, Table
from enrollsync.sources import responses
from enrollsync.sources.index import ANSWER_BITMAPS, DETAIL_TABLES, LandingIndex
from enrollsync.sources.json_arrays import SPLIT_BYTES, read_json_arrays
from enrollsync.sources.json_lines import read_json_lines
from enrollsync.sources.landing import TIMELINE_BACKFILL, Landing
from enrollsync.sources.schemas import (
    COURSE_FIELDS,
    ENROLLMENT_FIELDS,
    LANDING_SCHEMAS,
    LIST_FIELDS,
    USER_DETAIL_FIELDS,
    USER_FIELDS,
    string_fields_ddl,
)

_LIST_ORDER = ["request_ord", "position"]


def _write_with_quarantine(
    output: OutputFolder, name: str, rejected: DataFrame, write: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``write`` and quarantine the rejected rows concurrently, and return the result of ``write``."""
    return run_concurrently(
        output.spark, write, lambda: output.quarantine(name).replace(rejected)
    )[0]


def _upsert_details(
    output: OutputFolder, name: str, details: DataFrame, key: str
) -> DataFrame:
    """Upsert the latest usable response for each key into the named table, and return that table."""
    parsed = materialize(details, name)
    deduplicate = partial(latest_by_key, keys=[key], order=["request_ord"])
    table = output.merged_table(name, deduplicate)
    changes = deduplicate(responses.filter_usable_details(parsed))
    _write_with_quarantine(
        output,
        name,
        responses.get_rejected_details(parsed),
        lambda: table.upsert(changes),
    )
    return table.read()


def _append_in_order(table: Table, parsed: DataFrame) -> None:
    """Append list rows, continuing the table's ``src_ord``. A late response or missing ``src_ord`` forces a full re-sort."""
    start_ord = 0
    if table.exists():
        stored = table.read()
        start_ord, last_request = stored.agg(count("*"), F.max("request_ord")).first()
        if (
            "src_ord" not in stored.columns
            or not parsed.filter(col("request_ord") < last_request).isEmpty()
        ):
            table.replace(
                with_global_row_number(
                    stored.drop("src_ord").unionByName(parsed), _LIST_ORDER, "src_ord"
                )
            )
            return
    table.append(
        with_global_row_number(parsed, _LIST_ORDER, "src_ord").withColumn(
            "src_ord", col("src_ord") + start_ord
        )
    )


def parse_responses(raw: DataFrame, output: OutputFolder) -> dict[str, DataFrame]:
    """Parse raw responses into the five LMS tables that the sync reads, and quarantine invalid records.

    Parsing is incremental: parsed rows are stored in ``output``, and only new responses are parsed. Events with an
    unparseable timestamp are kept, since staging only needs to know which users answered.
    """
    parsers = {
        "user_list": (
            responses.USER_LIST,
            lambda df: responses.parse_list_records(
                df, responses.USER_LIST, USER_FIELDS
            ),
        ),
        "course_list": (
            responses.COURSE_LIST,
            lambda df: responses.parse_list_records(
                df, responses.COURSE_LIST, COURSE_FIELDS
            ),
        ),
        "unit_timeline": (
            responses.TIMELINE,
            partial(responses.timeline_events, needs_time=False),
        ),
        "user_details": (responses.USER_DETAIL, responses.user_details),
        "course_details": (responses.COURSE_DETAIL, responses.course_details),
    }

    def build_landing_table(name: str) -> DataFrame:
        (endpoint, parse), table = parsers[name], output.table(f"parsed/{name}")
        new_responses = raw.filter(endpoint.matches())
        if table.exists():
            new_request_ords = new_responses.select("request_ord").subtract(
                table.read().select("request_ord").distinct()
            )
            new_responses = new_responses.join(
                materialize(new_request_ords, "new-responses"),
                "request_ord",
                "left_semi",
            )
        if name in LIST_FIELDS:
            _append_in_order(table, materialize(parse(new_responses), name))
        else:
            table.append(parse(new_responses))
        parsed = table.read()
        if "usable" in parsed.columns:
            valid = responses.filter_usable_details(parsed).withColumn(
                "src_ord", col("request_ord")
            )
            rejected = responses.get_rejected_details(parsed)
        else:
            valid = filter_valid(parsed)
            rejected = responses.get_rejected_elements(parsed)
        output.quarantine(f"raw_{name}").replace(rejected)
        renamed = valid.withColumnsRenamed(
            {"requested_at": "polled_at", USER_ID: "id", COURSE_ID: "id"}
        )
        return renamed.select(StructType.fromDDL(LANDING_SCHEMAS[name]).names)

    return dict(
        zip(
            parsers,
            run_concurrently(
                output.spark, *(partial(build_landing_table, name) for name in parsers)
            ),
        )
    )


def classify_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each raw LMS response by keywords and by structure, exposing valid bodies that keywords flag as errors."""
    classified = responses.classify(Landing(spark, input_dir)["lms_responses"])
    return classified.select("request_ord", "endpoint", "verdict", "usable").distinct()


def ingest_user_list(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw user-list responses into the ``users`` table, preserving each user's list position."""
    output = OutputFolder(spark, output_dir)
    raw = Landing(spark, input_dir)["lms_responses"]
    parsed = materialize(
        responses.parse_list_records(raw, responses.USER_LIST, USER_FIELDS), "users"
    )
    users = filter_valid(parsed).select(*_LIST_ORDER, "id", *USER_FIELDS)
    return _write_with_quarantine(
        output,
        "users",
        responses.get_rejected_elements(parsed),
        lambda: output.table("users").replace(users),
    )


def ingest_course_list(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw course-list responses into the ``courses`` table.

    ``list_ord`` numbers the courses across all pages, because templates are discovered in list order.
    """
    output = OutputFolder(spark, output_dir)
    raw = Landing(spark, input_dir)["lms_responses"]
    parsed = materialize(
        responses.parse_list_records(raw, responses.COURSE_LIST, COURSE_FIELDS),
        "courses",
    )

    def write() -> DataFrame:
        ordered = with_global_row_number(filter_valid(parsed), _LIST_ORDER, "list_ord")
        return output.table("courses").replace(
            ordered.select(*_LIST_ORDER, "list_ord", "id", *COURSE_FIELDS)
        )

    return _write_with_quarantine(
        output, "courses", responses.get_rejected_elements(parsed), write
    )


def ingest_course_details(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert raw course-detail responses into ``latest_course_details``, and return its exploded units and rosters."""
    parsed = responses.course_details(Landing(spark, input_dir)["lms_responses"])
    details = _upsert_details(
        OutputFolder(spark, output_dir), "latest_course_details", parsed, COURSE_ID
    )
    users_expr = (
        "transform(users, seat -> named_struct('id', seat.id, 'type', string(NULL)))"
    )
    member_lists = details.selectExpr(
        "*", f"explode(map('unit', units, 'user', {users_expr})) AS (kind, members)"
    )
    members = member_lists.selectExpr(
        "*", "posexplode(members) AS (position, member)"
    ).filter("member.id IS NOT NULL")
    return members.selectExpr(
        COURSE_ID,
        "kind",
        "position",
        "member.id AS member_id",
        "member.type AS unit_type",
        "request_ord",
    )


def ingest_user_details(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert raw user-detail responses into ``latest_user_details``, and return its exploded enrollments."""
    parsed = responses.user_details(Landing(spark, input_dir)["lms_responses"])
    details = _upsert_details(
        OutputFolder(spark, output_dir), "latest_user_details", parsed, USER_ID
    )
    enrollments = details.selectExpr(
        "*", "posexplode(courses) AS (position, course)"
    ).filter("course IS NOT NULL")
    return enrollments.selectExpr(
        USER_ID,
        "position",
        "request_ord",
        *USER_DETAIL_FIELDS,
        f"course.id AS {COURSE_ID}",
        *(f"course.{name}" for name in ENROLLMENT_FIELDS),
    )


def ingest_unit_timeline(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw timeline responses, and backfill events missing from the landed timeline.

    Missing events are appended to the ``timeline_backfill`` table. If ``output_dir`` is the landing folder, the sync
    and the reports read them as part of the timeline. Reloading the same responses is idempotent.
    """
    landing = Landing(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    parsed = materialize(
        responses.timeline_events(landing["lms_responses"]), "fetched-events"
    )

    def write() -> DataFrame:
        fetched = (
            filter_valid(parsed)
            .groupBy(EVENT_KEY)
            .agg(
                F.min("request_ord").alias("first_request_ord"),
                F.min("requested_at").alias("polled_at"),
            )
        )
        # The landed timeline is far larger than one fetch, so filter it with a semi join before deduplicating.
        landed = (
            lookup_join(landing["unit_timeline"], fetched, EVENT_KEY, "left_semi")
            .select(EVENT_KEY)
            .distinct()
        )
        compared = fetched.join(
            landed.withColumn("is_new", lit(False)), EVENT_KEY, "left"
        ).fillna({"is_new": True})
        events = materialize(compared, "compared-events")
        backfill = output.table(TIMELINE_BACKFILL)
        missing = events.filter("is_new").drop("is_new")
        backfill.append(
            missing.join(backfill.read(), EVENT_KEY, "left_anti")
            if backfill.exists()
            else missing
        )
        return events.drop("polled_at")

    return _write_with_quarantine(
        output, "timeline", responses.get_rejected_elements(parsed), write
    )


def compact_timeline(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the repeatedly fetched timeline into ``events``, partitioned by date, with each event's ingestion delay.

    Rows without a user or a timestamp are written to the ``incomplete_events`` table.
    """
    timeline = Landing(spark, input_dir)["unit_timeline"]
    output = OutputFolder(spark, output_dir)
    by_event = timeline.filter(IS_DATED_EVENT).groupBy(EVENT_KEY)
    events = by_event.agg(
        F.min("polled_at").alias("first_polled_at"), count("*").alias("copies")
    ).select(
        *EVENT_KEY,
        utc_date("event_time").alias("event_date"),
        "first_polled_at",
        "copies",
        floor_div(
            unix_micros("first_polled_at") - unix_micros("event_time"), 1_000_000
        ).alias("delay_seconds"),
    )
    # Rebalancing writes a small date partition as one file and splits a skewed one across many tasks.
    return run_concurrently(
        spark,
        lambda: output.table("events", ["event_date"]).replace(
            events.hint("rebalance", "event_date")
        ),
        lambda: output.table("incomplete_events").replace(
            timeline.filter(f"NOT ({IS_DATED_EVENT})")
        ),
    )[0]


def load_json_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "user_details",
) -> DataFrame:
    """Load the JSON Lines files under ``input_dir`` into the typed landing ``table``, and quarantine invalid lines.

    Batch jobs can read the table from ``output_dir`` like any Parquet landing table.
    """
    if table not in LANDING_SCHEMAS:
        raise ValueError(
            f"unknown table {table!r}; expected one of {list(LANDING_SCHEMAS)}"
        )
    output = OutputFolder(spark, output_dir)
    lines = materialize(read_json_lines(spark, input_dir, table), "json-lines")
    rejected = lines.filter("reason IS NOT NULL").select("file", "reason", "raw")
    valid = filter_valid(lines).drop("file", "raw")
    return _write_with_quarantine(
        output, table, rejected, lambda: output.table(table).replace(valid)
    )


def load_json_arrays(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "user_list",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Load files that each contain one JSON array of any size into the landing ``table``, and return the table.

    Each task parses ``split_bytes`` of a file. New files under ``input_dir`` are loaded in path order, and ``src_ord``
    continues from the table's maximum using byte offsets, which avoids sorting the records. The poll time comes from
    ``poll=<epoch milliseconds>`` in the path, falling back to the file's modification time.

    Invalid elements are quarantined. A file that is not a complete array is quarantined and retried on the next run.
    """
    if table not in LIST_FIELDS:
        raise ValueError(f"unknown list {table!r}; expected one of {list(LIST_FIELDS)}")
    output = OutputFolder(spark, output_dir)
    fields = LIST_FIELDS[table]
    start_ord = 0
    target = output.table(table)
    poll_time_expr = r"timestamp_millis(try_cast(regexp_extract(path, 'poll=([0-9]{1,15})', 1) AS BIGINT))"
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    listing = listing.selectExpr(
        "path AS file",
        "length",
        f"coalesce({poll_time_expr}, modificationTime) AS polled_at",
    )
    if target.exists():
        listing = listing.join(
            target.read().select("file").distinct(), "file", "left_anti"
        )
        start_ord = target.read().selectExpr("coalesce(max(src_ord) + 1, 0)").first()[0]
    # Collects only one row per new file, which Spark also holds on the driver to plan a scan.
    sizes = dict(sorted(listing.select("file", "length").collect()))
    offsets = spark.createDataFrame(
        zip(sizes, accumulate(sizes.values(), initial=start_ord)),
        "file string, start bigint",
    )

    record = parse_json_strict(
        "element", f"struct<{string_fields_ddl(['id', *fields])}>"
    )
    elements = with_pushdown_barrier(
        read_json_arrays(spark, sizes, split_bytes), "record", record
    )
    reason = """
        CASE WHEN element IS NULL THEN 'bad_body' WHEN record IS NULL THEN 'not_an_object' WHEN id IS NULL THEN 'bad_id'
        END AS reason"""
    parsed = elements.withColumn("id", parse_digits(col("record.id"))).selectExpr(
        "file",
        "offset",
        "id",
        *(f"record.{name}" for name in fields),
        reason,
        "nvl2(reason, element, NULL) AS raw",
    )
    parsed = materialize(parsed, "json-elements")
    complete_files = listing.join(offsets, "file").join(
        parsed.filter("reason = 'bad_body'"), "file", "left_anti"
    )
    records = lookup_join(filter_valid(parsed), complete_files, ["file"])
    rejected = parsed.filter("reason IS NOT NULL").select(
        "file", "offset", "reason", "raw"
    )
    append_missing_rows(
        output.quarantine(f"{table}_arrays"), rejected, ["file", "offset"]
    )
    target.append(
        records.selectExpr(
            "start + offset AS src_ord", "polled_at", "id", *fields, "file"
        )
    )
    return target.read()


def index_landing(
    spark: SparkSession, input_dir: str, state_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Index the landed details by key and the timeline's answers as bitmaps, so that small runs scan less data.

    Each later sync with this state folder adds newly landed files to the index and stages from it. The details are
    partitioned into ``shards`` folders; choose more shards than the number of users affected by a low-volume run.
    Returns the entry count and distinct key count of each index table.
    """
    index = LandingIndex(Landing(spark, input_dir), OutputFolder(spark, state_dir))
    index.create(shards)
    tables, stats = index.tables(), {}
    for name in DETAIL_TABLES:
        stats[name] = tables[name].selectExpr(
            "count(*) AS entries", "count(DISTINCT id) AS keys"
        )
    if ANSWER_BITMAPS in tables:
        bitmaps = merge_bitmaps(tables[ANSWER_BITMAPS])
        answer_count_expr = "zeroifnull(sum(bit_count(users))) AS entries"
        stats[ANSWER_BITMAPS] = bitmaps.selectExpr(
            answer_count_expr, "count(DISTINCT unit_id) AS keys"
        )
    return union_all(
        df.select(lit(name).alias("indexed"), "*") for name, df in stats.items()
    )
