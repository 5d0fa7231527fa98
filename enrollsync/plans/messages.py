"""Jobs that each write one message type to the outbox. Rerunning a job with the same run overwrites its messages."""

from __future__ import annotations

import re
from collections import ChainMap
from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, inline, lit

from enrollsync.model import (
    CONTACTS,
    COURSE_ID,
    COURSES,
    DEFAULT_RUN,
    ENROLLMENT_KEY,
    ENTITIES,
    INSTANCES,
    Entity,
    Run,
    get_entity,
)
from enrollsync.operators import messages
from enrollsync.operators.attempts import PublishTime
from enrollsync.operators.keyed import lookup_join, union_all
from enrollsync.operators.links import build_link_edges
from enrollsync.operators.quarantine import filter_valid
from enrollsync.plans.extract import Extract
from enrollsync.plans.staging import Staging
from enrollsync.session import run_concurrently, materialize
from enrollsync.sinks.outbox import Outbox
from enrollsync.sinks.state import SyncState
from enrollsync.sources.landing import Landing

EXAMPLE_SQL_FILE = str(Path(__file__).with_name("completed_instances.sql"))
EXAMPLE_LINKS_FILE = str(Path(__file__).with_name("course_instructors.sql"))

_TRAILING_SEMICOLON = re.compile(r";(?:\s|--[^\n]*+|(?>/\*.*?\*/))*\Z", re.DOTALL)


def build_routed_records(
    staged: DataFrame, histories: DataFrame, entity: Entity
) -> DataFrame:
    """Convert staged rows to records with rendered properties and their ``crm_id``, if any."""
    return messages.join_fact_column(
        messages.to_records(staged, entity), histories, entity, "crm_id"
    )


def build_all_routed_records(extract: Extract) -> DataFrame:
    """Return the union of the routed records of all three entities."""
    histories = extract.state.histories
    return union_all(
        build_routed_records(staged, histories, entity)
        for entity, staged in extract.all_records().items()
    )


def _sync_entity(entity: Entity, extract: Extract, outbox: Outbox) -> DataFrame:
    records = build_routed_records(
        extract.records(entity), extract.state.histories, entity
    )
    written = outbox.write(entity.object_type, messages.record_messages(records))
    return written.select(*entity.keys, "action", "crm_id", "payload")


def sync_contacts(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Split the changed users into CRM creates and updates using the id history, and write their payloads."""
    return _sync_entity(
        CONTACTS,
        Extract.open(spark, input_dir, state_dir, run),
        Outbox(spark, outbox_dir, run),
    )


def sync_courses(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Split the due courses into CRM creates and updates using the id history, and write their payloads."""
    return _sync_entity(
        COURSES,
        Extract.open(spark, input_dir, state_dir, run),
        Outbox(spark, outbox_dir, run),
    )


def sync_instances(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Split the staged enrollments into CRM creates and updates, keyed by user and course, and write their payloads."""
    return _sync_entity(
        INSTANCES,
        Extract.open(spark, input_dir, state_dir, run),
        Outbox(spark, outbox_dir, run),
    )


def sync_associations(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Link every instance that has a CRM id to its contact and its course, regardless of what is staged."""
    histories = SyncState(Landing(spark, input_dir), state_dir).histories
    written = Outbox(spark, outbox_dir, run).write(
        "links", messages.build_link_messages(build_link_edges(histories))
    )
    return written.select("edge_type", *ENROLLMENT_KEY, "from_id", "to_id", "payload")


def batch_outbox(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    batch_size: int = 100,
) -> DataFrame:
    """Group a run's creates, updates and links into batch requests of at most ``batch_size`` messages.

    If a full sync has sealed this run's outbox, its messages are batched. Otherwise they are computed from the
    current state. Request bodies are written to the ``requests`` section; the result maps each message to its request.
    ``queue_requests`` also batches follow-ups and all other sections, and limits the request size in bytes.
    """
    outbox = Outbox(spark, outbox_dir, run)
    if outbox.is_sealed():
        unbatched = outbox.read().filter("action != 'add_option'")
    else:
        extract = Extract.open(spark, input_dir, state_dir, run)
        links = messages.build_link_messages(build_link_edges(extract.state.histories))
        rendered = union_all(
            [messages.record_messages(build_all_routed_records(extract)), links]
        )
        unbatched = materialize(rendered.select(messages.MESSAGE_COLUMNS), "messages")
    requests = materialize(
        messages.group_into_requests(
            messages.assign_request_batches(unbatched, batch_size)
        ),
        "requests",
    )
    outbox.write("requests", messages.build_request_bodies(requests, run.crm))
    batched = requests.select("*", inline("inputs"))
    return batched.select(
        *messages.ROUTE_COLUMNS, "record_key", "request_no", "position", "payload"
    )


def _publish(
    outbox: Outbox, kind: str, extract: Extract, sections: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Overwrite additional outbox sections, publish their new messages in order, and return the written sections."""
    publish_time, *written = run_concurrently(
        extract.state.output.spark,
        partial(
            PublishTime.after,
            extract.state.landing.or_empty("crm_replies"),
            extract.run.start_us,
        ),
        *(partial(outbox.write, name, df) for name, df in sections.items()),
    )
    for name in sections:
        outbox.publish_new(name, kind, publish_time)
    return written


def _run_sql_file(extract: Extract, sql_file: str) -> DataFrame:
    """Run a SQL file against the staging and history tables, exposed as CTEs scoped to this query.

    Staging tables are read from the state folder if saved there, and otherwise computed from the current input.
    """
    query = _TRAILING_SEMICOLON.sub("", Path(sql_file).read_text(encoding="utf-8"))
    tables = {
        entity.history_table: entity.history(extract.state.histories)
        for entity in ENTITIES
    }
    # Preparing a staging table triggers Spark jobs, so skip those that the query text does not reference.
    referenced = [entity for entity in ENTITIES if entity.object_type in query.lower()]
    tables |= {
        entity.object_type: Staging(extract).current(entity) for entity in referenced
    }
    ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in tables)
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return extract.state.output.spark.sql(
        f"WITH {ctes} (\n{escaped_query}\n)", **tables
    )


def payloads_from_sql_file(
    spark: SparkSession,
    input_dir: str,
    sql_file: str = EXAMPLE_SQL_FILE,
    object_type: str = INSTANCES.object_type,
    id_column: str = INSTANCES.id_column,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Send the result of a custom SQL file to the CRM, one update per row.

    The query may read the staging tables ``contacts``, ``courses`` and ``instances`` and the three history
    tables. ``id_column`` holds the CRM id, and the other columns become the properties. With an empty
    ``id_column`` the rows are sent as creates.
    """
    extract = Extract.open(spark, input_dir, state_dir, run)
    outbox = Outbox(spark, outbox_dir, run)
    custom = messages.query_result_to_messages(
        _run_sql_file(extract, sql_file), get_entity(object_type), id_column or None
    )
    [written] = _publish(
        outbox, "custom", extract, {f"custom_{Path(sql_file).stem}": custom}
    )
    return written.drop("object_type", "action", "record_key")


def links_from_sql_file(
    spark: SparkSession,
    input_dir: str,
    sql_file: str = EXAMPLE_LINKS_FILE,
    edge_type: str = "instructor_to_course",
    from_object: str = "contact",
    to_object: str = "2-1001",
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Send the id pairs from a custom SQL file to the CRM, as links of one type between two CRM objects.

    The query may read the same tables as for ``payloads_from_sql_file``. Its first column holds the ``from_object``
    CRM id and its second the ``to_object`` CRM id; rows missing either are skipped. All remaining rows are
    returned, but duplicates are sent only once.
    """
    extract = Extract.open(spark, input_dir, state_dir, run)
    outbox = Outbox(spark, outbox_dir, run)
    links = messages.query_result_to_links(
        _run_sql_file(extract, sql_file), edge_type, from_object, to_object
    )
    message_columns = {
        "object_type": lit(run.crm.object_type(from_object)),
        "action": lit("link"),
        "record_key": concat_ws(":", "from_id", "to_id"),
    }
    distinct_links = links.groupBy(links.columns).count().withColumns(message_columns)
    [written] = _publish(
        outbox, "links", extract, {f"links_{edge_type}": distinct_links}
    )
    return written.withColumn("copy", expr("explode(sequence(1, count))")).select(
        links.columns
    )


def sync_recovered_courses(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Stage and send the due courses that a run quarantines only for free-text dates, with their instances.

    A course qualifies if all its rejected dates, such as '3rd of May 2024', parse unambiguously and it has no later
    valid row. If it has an earlier valid row, the main run creates its records, and only updates are sent here. The
    staging tables and outbox sections are named ``recovered_*``, and are sent and settled with those of the main run.
    To include these courses in the main run instead, set its ``recover_dates``.
    """
    extract = Extract.open(
        spark, input_dir, state_dir, replace(run, recover_dates=True)
    )
    outbox = Outbox(spark, outbox_dir, run)
    histories = extract.state.histories
    by_course = filter_valid(extract.due_courses).groupBy(col("id").alias(COURSE_ID))
    recovered = by_course.agg(
        expr("max_by(recovered, src_ord) AS wanted"),
        expr("every(recovered) AS left_out"),
    )
    recovered = materialize(recovered.filter("wanted"), "recovered-courses")

    def build_section(entity: Entity) -> tuple[str, DataFrame]:
        name = f"recovered_{entity.object_type}"
        matched = lookup_join(
            extract.records(entity), recovered, [COURSE_ID], "left_semi"
        ).select(*entity.properties)
        staged = extract.state.output.table(f"staging/{name}").replace(matched)
        records = lookup_join(
            build_routed_records(staged, histories, entity), recovered, [COURSE_ID]
        )
        return name, messages.record_messages(
            records.filter("left_out OR crm_id IS NOT NULL")
        )

    sections = dict(
        run_concurrently(
            spark, partial(build_section, COURSES), partial(build_section, INSTANCES)
        )
    )
    written = _publish(outbox, "recovered", extract, sections)
    return union_all(written).select(
        *messages.ROUTE_COLUMNS, "record_key", "crm_id", "payload"
    )


def changed_course_properties(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Update only the course properties that changed since the earliest landed poll, which is treated as already sent.

    The diff compares staged values, so the same date in a different format is not a change.
    """
    current = Extract.open(spark, input_dir, state_dir, run)
    course_list = current.lms["course_list"]
    first_poll = course_list.filter(
        col("polled_at") == course_list.select(F.min("polled_at")).scalar()
    )
    baseline = Extract(
        ChainMap({"course_list": first_poll}, current.lms), current.state, run
    )
    before, after = run_concurrently(
        spark, partial(baseline.records, COURSES), partial(current.records, COURSES)
    )
    changes = messages.with_crm_id(
        messages.diff_properties(before, after, COURSES),
        current.state.histories,
        COURSES,
    )
    updates = messages.record_messages(changes.filter("crm_id IS NOT NULL"))
    [written] = _publish(
        Outbox(spark, outbox_dir, run), "changes", current, {"course_changes": updates}
    )
    return written.select(*COURSES.keys, "crm_id", "changed_properties", "payload")
