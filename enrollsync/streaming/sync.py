"""Continuous sync: execute one run for each LMS poll that lands."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from enrollsync.functions.json_text import compact_json
from enrollsync.model import DEFAULT_RUN, ENTITIES, RECORD_KEY_COLUMNS, Entity, Run
from enrollsync.operators import messages
from enrollsync.operators.keyed import union_all
from enrollsync.operators.open_creates import (
    PENDING_CREATES_SCHEMA,
    decide,
    get_pending_creates,
)
from enrollsync.operators.quarantine import to_quarantine_rows
from enrollsync.operators.rosters import ANSWER_EVENT
from enrollsync.plans.extract import Extract
from enrollsync.plans.replies import IdMerge
from enrollsync.plans.sync import SyncRun
from enrollsync.session import (
    built_once,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
)
from enrollsync.sinks.buckets import LAYER_COLUMN, filter_by_record_keys
from enrollsync.sinks.state import SyncState
from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.index import DETAIL_TABLES, LandingIndex
from enrollsync.sources.landing import Landing, empty_frame
from enrollsync.streaming.batches import run_batches

LIST_TABLES = ("user_list", "course_list")

# A backlog of polls is processed in groups of this size: the first poll runs while the rest are prepared.
_MAX_POLLS_PER_BATCH = 4

_SUBMISSION_KEY = ["unit_id", "event_type", "user_id"]

_SYNC_LOG_TABLE = "sync_log"
_SYNC_LOG_SCHEMA = (
    "run_start timestamp, object_type string, record_key string, action string, crm_id bigint, "
    "release struct<held_since timestamp, staged_at timestamp, action string, crm_id bigint, payload string>"
)


class PollRun(SyncRun):
    """Sync run for a single poll. Unlike a standalone run, it may start while earlier creates are still pending."""

    STATE_TABLES = (*SyncRun.STATE_TABLES, "decisions")

    @built_once
    def id_merge(self) -> IdMerge:
        """Carry earlier claims forward, so the histories do not depend on how replies are split across runs."""
        return IdMerge(self.crm_replies, self.state, keep_claims=True)

    def record_messages(self, entity: Entity) -> DataFrame:
        entity_decisions = self.decisions.filter(
            isnotnull("message") & (col("object_type") == entity.object_type)
        )
        actions = messages.with_retries(
            entity_decisions.withColumn("action", col("message"))
        )
        return messages.with_payload(
            actions.select(*RECORD_KEY_COLUMNS, "action", "crm_id", "properties")
        )

    def other_writes(self) -> list[Callable[[], object]]:
        return [*super().other_writes(), self._log_decisions]

    def _log_decisions(self) -> None:
        """Log the action for each staged record, and a ``release`` struct for each record released from hold."""
        to_log = self.decisions.filter(
            "action IS NOT NULL OR released_from_us IS NOT NULL"
        )
        with_crm_id = to_log.withColumn(
            "crm_id", expr("if(message = 'retry', existing_id, crm_id)")
        )
        release_expr = """if(released_from_us IS NULL, NULL, struct(
            timestamp_micros(released_from_us) AS held_since, timestamp_micros(staged_us) AS staged_at,
            message AS action, crm_id, payload)) AS release"""
        run_start_expr = f"timestamp_micros({self.run.start_us:d}) AS run_start"
        entries = messages.with_payload(with_crm_id).selectExpr(
            run_start_expr, *RECORD_KEY_COLUMNS, "action", "crm_id", release_expr
        )
        self.state.output.table(_SYNC_LOG_TABLE).append(
            entries, self._outbox.run.start_us
        )

    @built_once
    def decisions(self) -> DataFrame:
        """Per-record decisions, computed once and persisted so that a restarted run sends the same messages."""
        table = self.draft.table("decisions", partition_by=["object_type"])
        if table.exists():
            return table.read()
        staged, *_ = run_concurrently(
            self.spark,
            self.staged_records,
            lambda: self.merged_histories,
            lambda: self.answers,
        )
        return table.replace(self.decide(staged))

    def staged_records(self) -> DataFrame:
        return union_all(
            messages.to_records(self.staged[entity], entity).select(
                *RECORD_KEY_COLUMNS, "properties"
            )
            for entity in ENTITIES
        )

    def decide(self, staged: DataFrame) -> DataFrame:
        prior_decisions = self.state.saved("decisions")
        pending = (
            empty_frame(self.spark, PENDING_CREATES_SCHEMA)
            if prior_decisions is None
            else get_pending_creates(prior_decisions)
        )
        record_keys = staged.select(RECORD_KEY_COLUMNS).union(
            pending.select(RECORD_KEY_COLUMNS)
        )
        state_dfs = self.merged_histories.select(
            *RECORD_KEY_COLUMNS, "crm_id"
        ), self.answers.drop(LAYER_COLUMN)
        record_state = union_all(
            filter_by_record_keys(df, record_keys) for df in state_dfs
        )
        return decide(staged, pending, record_state, self.run.start_us)


class ContinuousSync:
    """Buffers incoming list rows by poll and runs each poll once, in time order, with the settings of ``run``.

    Staging only needs the timeline for the first poll in which each user answered each unit. That aggregate is
    maintained incrementally from incoming files, so no event is read twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        state_dir: str | None,
        outbox_dir: str | None,
        run: Run,
    ):
        self._spark = spark
        self._input_dir = input_dir
        self._outbox_dir = outbox_dir or new_scratch_path(spark, "outbox")
        self._settings = run
        self._output = OutputFolder(spark, state_dir)
        self._inbox = self._output.table("inbox", partition_by=["source", "poll_us"])
        self._submissions = self._output.merged_table(
            "submissions", _get_first_poll_times
        )

    def follow(self, every: str | None) -> DataFrame:
        """Run all available polls or, with ``every``, keep running until stopped. Return the log of all runs."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            run_concurrently(
                self._spark,
                lambda: self._receive(
                    batch_df.filter("source IS NOT NULL").drop(*_SUBMISSION_KEY),
                    batch_id,
                ),
                lambda: self._submissions.upsert(
                    _get_first_poll_times(batch_df.filter("source IS NULL")), batch_id
                ),
            )
            self._run_polls(include_newest=every is None)

        run_batches(self._stream(), process_batch, self._inbox, every)
        # A previous continuous job may have left its latest poll in the inbox, with no new file to trigger it.
        self._run_polls(include_newest=every is None)
        log = self._output.table(_SYNC_LOG_TABLE)
        return (
            log.read() if log.exists() else empty_frame(self._spark, _SYNC_LOG_SCHEMA)
        )

    def run_for(self, extract: Extract, received_replies: DataFrame) -> PollRun:
        if extract.state.path_of("attempts"):
            raise ValueError(
                f"{self._output.folder} has a ledger of creates; go on with stream_create_ledger"
            )
        return PollRun(extract, received_replies, self._outbox_dir)

    def _stream(self) -> DataFrame:
        """Union the streams of both list tables, tagged with their ``source``, and the timeline's answer events."""
        landing = Landing(self._spark, self._input_dir)
        list_streams = [
            landing.stream(name).withColumn("source", lit(name)) for name in LIST_TABLES
        ]
        answers = (
            landing.stream("unit_timeline")
            .filter(col("event_type") == ANSWER_EVENT)
            .drop("event_time")
        )
        return union_all([*list_streams, answers]).withColumn(
            "poll_us", unix_micros("polled_at")
        )

    def _receive(self, list_rows: DataFrame, batch_id: int) -> None:
        """Append list rows to the inbox. Late rows for polls that have already run are also quarantined."""
        last_run_us = self._state().last_run_us
        if last_run_us is not None and self._inbox.tag() != batch_id:
            late_rows = list_rows.filter(col("poll_us") <= last_run_us).withColumn(
                "reason", lit("poll_already_synced")
            )
            raw_json = compact_json(*list_rows.columns)
            self._output.quarantine("late_rows").append(
                to_quarantine_rows(late_rows, "lists", "src_ord", raw_json), batch_id
            )
        self._inbox.append(list_rows, batch_id)

    def _run_polls(self, include_newest: bool) -> None:
        """Run the polls after the watermark. The latest poll in either list table may still be incomplete."""
        pending_rows = self._rows_after_mark()
        landed_polls = pending_rows.select("source", "poll_us").distinct().collect()
        ready_polls = [
            poll_us
            for poll_us in sorted({poll.poll_us for poll in landed_polls})
            if include_newest
            or {poll.source for poll in landed_polls if poll.poll_us > poll_us}
            == set(LIST_TABLES)
        ]
        for offset in range(0, len(ready_polls), _MAX_POLLS_PER_BATCH):
            self._run_in_order(
                ready_polls[offset : offset + _MAX_POLLS_PER_BATCH], pending_rows
            )
        if ready_polls:
            self._inbox.replace(self._rows_after_mark(), self._inbox.tag())

    def _state(self) -> SyncState:
        return SyncState(Landing(self._spark, self._input_dir), self._output.folder)

    def _rows_after_mark(self) -> DataFrame:
        inbox_rows = self._inbox.read()
        last_run_us = self._state().last_run_us
        return (
            inbox_rows
            if last_run_us is None
            else inbox_rows.filter(col("poll_us") > last_run_us)
        )

    @scratch_scope()
    def _run_in_order(self, polls_us: list[int], list_rows: DataFrame) -> None:
        watermarks_ms = [None, *(poll_us // 1000 for poll_us in polls_us)]
        landing = Landing(self._spark, self._input_dir)
        details = LandingIndex(landing, self._output).tables(DETAIL_TABLES)
        extracts = [
            self._extract(poll_us, list_rows, details, watermark_ms)
            for poll_us, watermark_ms in zip(polls_us, watermarks_ms)
        ]
        crm_replies = landing.or_empty("crm_replies")

        def run_all() -> None:
            for extract in extracts:
                extract.state = self._state()
                received_replies = crm_replies.filter(
                    col("received_at") < timestamp_micros(lit(extract.run.start_us))
                )
                self.run_for(extract, received_replies).execute()

        run_concurrently(
            self._spark,
            run_all,
            lambda: [extract.prepare() for extract in extracts[1:]],
        )

    def _extract(
        self,
        poll_us: int,
        list_rows: DataFrame,
        details: Mapping[str, DataFrame],
        watermark_ms: int | None,
    ) -> Extract:
        landing = Landing(self._spark, self._input_dir)
        run_start = timestamp_micros(lit(poll_us))
        detail_tables = {name: details[name] for name in DETAIL_TABLES}
        detail_tables["unit_timeline"] = landing.with_backfill(
            self._submissions.changes()
        )
        poll_rows = list_rows.filter(col("poll_us") == poll_us)
        lms_tables = {
            name: poll_rows.filter(col("source") == name).select(landing[name].columns)
            for name in LIST_TABLES
        }
        lms_tables |= {
            name: table.filter(col("polled_at") <= run_start)
            for name, table in detail_tables.items()
        }
        return Extract(
            lms_tables, self._state(), self._settings.at(poll_us), watermark_ms
        )


def _get_first_poll_times(answers: DataFrame) -> DataFrame:
    return answers.groupBy(_SUBMISSION_KEY).agg(F.min("polled_at").alias("polled_at"))


def sync_stream(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    every: str | None = None,
) -> DataFrame:
    """Run the sync once for each newly landed poll, carrying the watermark, catalog and id histories forward.

    Each run uses its poll time as its start time and takes all other settings from ``run``. It reads that poll's
    list rows, the details polled up to that time and the replies received before it. After a restart, the job
    resumes from the first unfinished run.

    Without ``every``, all landed polls are treated as complete. With it, the job runs continuously and processes a
    poll once the next one starts to land. Returns the action taken for each staged record in each run.
    """
    log = ContinuousSync(spark, input_dir, state_dir, outbox_dir, run).follow(every)
    return log.filter("action IS NOT NULL").drop("release")


def released_records(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Process the landed polls as ``sync_stream`` does, and return the messages sent for records released from hold.

    A record is held while its create or resend is awaiting a reply. Each row is the message that released a hold,
    with the most recently staged values.
    """
    log = ContinuousSync(spark, input_dir, state_dir, outbox_dir, run).follow(
        every=None
    )
    return log.filter("release IS NOT NULL").select(
        "run_start", *RECORD_KEY_COLUMNS, "release.*"
    )
