"""Append-only log of the messages published for each record, across all runs and their follow-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from enrollsync.files import Journal
from enrollsync.model import DEFAULT_RUN, OBJECT_TYPES, RECORD_KEY_COLUMNS
from enrollsync.operators.attempts import PublishTime
from enrollsync.operators.keyed import union_all
from enrollsync.sinks.outbox import RESENDS, SECTIONS, Outbox, PublishedPart
from enrollsync.sinks.state import SyncState


def held_section_name(object_type: str) -> str:
    """Return the name of the unpublished outbox section that stores a run's withheld creates."""
    return f"held_{object_type}"


class SendLog:
    """A log with one row per create, resend, retry, update and 'held' create, ordered by ``run_us`` and ``part``.

    Rows are copied from published outbox parts, so an interrupted job never logs a message that was not sent,
    and the next job backfills any missing rows.
    """

    def __init__(self, state: SyncState, outbox_dir: str | None) -> None:
        self._state = state
        self._outbox_dir = outbox_dir
        self._table = state.output.table("send_log", partition_by=["run_us"])
        self._progress = Journal(state.output.spark, f"{self._table.path}/_settled")

    def unsettled(self, since_us: int) -> DataFrame:
        """Return the rows of runs at or after ``since_us``, plus any earlier runs that a settlement left unfinished."""
        return self.since(
            min(since_us, self._progress.newest()[1].get("before_us", since_us))
        )

    def since(self, since_us: int) -> DataFrame:
        """Return the rows of runs at or after ``since_us``. Runs whose outbox was deleted have only previously copied rows."""
        for start_us in self._state.runs_since(since_us):
            self._enter(
                Outbox(self._table.spark, self._outbox_dir, DEFAULT_RUN.at(start_us))
            )
        return self._table.read().filter(col("run_us") >= since_us)

    def mark_settled(self, before_us: int) -> None:
        """Record that all attempts from runs before ``before_us`` are resolved, so their rows are not read again."""
        version, entry = self._progress.newest()
        if entry.get("before_us") != before_us:
            self._progress.add(version, {"before_us": before_us})

    def _enter(self, outbox: Outbox) -> None:
        if not outbox.is_sealed():
            return
        parts = [
            part
            for part in outbox.published()
            if part.section in OBJECT_TYPES or part.section not in SECTIONS
        ]
        checkpoint = Journal(
            self._table.spark, f"{self._table.path}/_entered/run={outbox.run.name}"
        )
        version, entry = checkpoint.newest()
        if entry.get("part") == parts[-1].number:
            return
        if self._table.exists():
            # Query the table itself, since a job may have stopped between appending and updating the checkpoint.
            max_logged_part = (
                self._table.read()
                .filter(col("run_us") == outbox.run.start_us)
                .agg(F.max("part"))
                .first()[0]
            )
            missing_parts = [
                part for part in parts if part.number > (max_logged_part or 0)
            ]
        else:
            missing_parts = parts
        if missing_parts:
            self._table.append(
                union_all(_rows_of(outbox, part) for part in missing_parts)
            )
        checkpoint.add(version, {"part": parts[-1].number})


def _rows_of(outbox: Outbox, part: PublishedPart) -> DataFrame:
    messages = outbox.messages([part])
    held_table = outbox.section(held_section_name(part.section))
    if held_table.exists() and held_table.tag() == part.tag:
        messages = union_all([messages, held_table.read()])
    return messages.filter(
        "record_key IS NOT NULL AND NOT startswith(action, 'link')"
    ).select(
        *RECORD_KEY_COLUMNS,
        lit("resend").alias("action") if part.kind == RESENDS else "action",
        expr("if(action IN ('update', 'retry'), NULL, payload) AS payload"),
        lit(outbox.run.name).alias("run"),
        lit(outbox.run.start_us).cast("bigint").alias("run_us"),
        lit(part.number).alias("part"),
        lit(part.section).alias("section"),
        *(
            lit(value).cast("bigint").alias(name)
            for name, value in zip(PublishTime._fields, part.moment)
        ),
    )
