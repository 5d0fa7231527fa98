"""Continuous sync with a ledger of create attempts, so that no create request stays pending indefinitely."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from enrollsync.model import DEFAULT_RUN, RECORD_KEY_COLUMNS, Run
from enrollsync.operators import ledger
from enrollsync.operators.attempts import (
    ATTEMPT_KEY,
    DEADLINE_HOURS,
    HOUR_US,
    PublishTime,
)
from enrollsync.operators.keyed import latest_by_key, union_all
from enrollsync.operators.messages import build_create_payload
from enrollsync.operators.open_creates import get_pending_creates
from enrollsync.plans.extract import Extract
from enrollsync.plans.replies import record_rejected_attempts
from enrollsync.session import built_once, materialize
from enrollsync.sinks.buckets import LAYER_COLUMN, filter_by_record_keys
from enrollsync.sinks.outbox import Outbox
from enrollsync.sinks.state import SyncState
from enrollsync.sources.landing import Landing, empty_frame
from enrollsync.streaming.sync import PollRun, ContinuousSync

_MICROS_PER_SECOND = 1_000_000


class LedgerRun(PollRun):
    """A poll run that maintains the ledger.

    Attempts are committed together with the high-water mark, so a restart does not duplicate them.
    """

    STATE_TABLES = (*PollRun.STATE_TABLES, "attempts")

    def __init__(
        self,
        extract: Extract,
        crm_replies: DataFrame,
        outbox_dir: str,
        deadline_hours: float,
    ) -> None:
        super().__init__(extract, crm_replies, outbox_dir)
        self._deadline_us = round(deadline_hours * HOUR_US)

    def decide(self, staged: DataFrame) -> DataFrame:
        open_attempts = materialize(
            self._ledger.filter("outcome = 'open'").select(
                *RECORD_KEY_COLUMNS, "sent_us"
            ),
            "open-attempts",
        )
        earliest_sent_at = open_attempts.select(
            timestamp_micros(F.min("sent_us"))
        ).scalar()
        recent_replies = self.crm_replies.filter(col("received_at") >= earliest_sent_at)
        affected_keys = staged.select(RECORD_KEY_COLUMNS).union(
            open_attempts.select(RECORD_KEY_COLUMNS)
        )
        latest_attempts = latest_by_key(
            filter_by_record_keys(self._ledger, affected_keys),
            RECORD_KEY_COLUMNS,
            ["attempt"],
        )
        known_ids = filter_by_record_keys(self.merged_histories, affected_keys)
        return ledger.decide_attempt_actions(
            latest_attempts,
            staged,
            known_ids,
            recent_replies,
            self.run.start_us,
            self._deadline_us,
        )

    def other_writes(self) -> list[Callable[[], object]]:
        return [*super().other_writes(), self._save_attempts, self._report_refusals]

    @built_once
    def _ledger(self) -> DataFrame:
        return _load_attempts(self.state)

    def _save_attempts(self) -> None:
        changes = ledger.get_changed_attempts(self.decisions)
        if self.state.path_of("attempts") is None:
            changes = union_all(
                [changes, self._ledger.join(changes, ATTEMPT_KEY, "left_anti")]
            )
        self.state.upsert(self.draft, "attempts", changes)

    def _report_refusals(self) -> None:
        rejected = self.decisions.filter("judged.outcome = 'refused'")
        detail_columns = {
            "run": lit(self.run.name),
            "payload": build_create_payload(col("judged.properties")),
        }
        record_rejected_attempts(
            self.state.output, rejected.withColumns(detail_columns)
        )


class FinalizationRun(LedgerRun):
    """A run that resolves open attempts without staging any records.

    It does not advance the high-water mark, because the LMS has not been read up to the run's start time.
    """

    new_mark = None

    def __init__(
        self,
        extract: Extract,
        crm_replies: DataFrame,
        outbox_dir: str,
        deadline_hours: float,
    ) -> None:
        super().__init__(extract, crm_replies, outbox_dir, deadline_hours)
        # Offset the outbox name by one microsecond to avoid colliding with a poll that has the same start time.
        self._outbox = Outbox(
            self.spark, outbox_dir, self.run.at(self.run.start_us + 1)
        )

    @built_once
    def new_templates(self) -> DataFrame:
        return empty_frame(self.spark, "value string, label string, added_ord bigint")

    def staged_records(self) -> DataFrame:
        return empty_frame(
            self.spark, "object_type string, record_key string, properties string"
        )

    def other_writes(self) -> list[Callable[[], object]]:
        return [self._log_decisions, self._save_attempts, self._report_refusals]

    def _is_finished(self) -> bool:
        """Return whether the run has committed: its outbox is sealed and was written from an earlier state version."""
        return self._outbox.is_sealed() and not self._is_written("links")


class LedgerSync(ContinuousSync):
    """A continuous sync whose runs maintain the ledger."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        state_dir: str | None,
        outbox_dir: str | None,
        run: Run,
        deadline_hours: float,
    ) -> None:
        super().__init__(spark, input_dir, state_dir, outbox_dir, run)
        self._deadline_hours = deadline_hours

    def run_for(self, extract: Extract, received_replies: DataFrame) -> PollRun:
        return LedgerRun(
            extract, received_replies, self._outbox_dir, self._deadline_hours
        )

    def attempts(self) -> DataFrame:
        return _load_attempts(self._state())

    def close(self) -> None:
        """Reconcile open attempts with all landed replies, as of one second after the latest reply or run."""
        landing = Landing(self._spark, self._input_dir)
        state = self._state()
        if state.last_run_us is not None:
            crm_replies = landing.or_empty("crm_replies")
            run = self._settings.at(
                PublishTime.after(crm_replies, state.last_run_us).sent_us
                + _MICROS_PER_SECOND
            )
            FinalizationRun(
                Extract(landing, state, run),
                crm_replies,
                self._outbox_dir,
                self._deadline_hours,
            ).execute()


def _load_attempts(state: SyncState) -> DataFrame:
    if (saved_attempts := state.saved("attempts")) is not None:
        return saved_attempts.drop(LAYER_COLUMN)
    empty_ledger = empty_frame(state.output.spark, ledger.LEDGER_SCHEMA)
    decisions = state.saved("decisions")
    return (
        empty_ledger
        if decisions is None
        else union_all(
            [
                empty_ledger,
                ledger.pending_creates_to_attempts(get_pending_creates(decisions)),
            ]
        )
    )


def stream_create_ledger(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    resend_after_hours: float = DEADLINE_HOURS,
    every: str | None = None,
) -> DataFrame:
    """Run the continuous sync like ``sync_stream``, resolve every create request, and return the attempt ledger.

    A create is retried with its latest values once per failure and whenever it has had no reply for
    ``resend_after_hours``, whether or not its record is due to sync again. A conflict is retried once, and a
    permanently rejected create is written to ``errors/refused_creates``.

    If ``every`` is not set, the job ends with a finalization run that stages no records and processes the replies
    received after the last poll. The job can resume from a ``sync_stream`` state directory, but the migration is
    one-way.
    """
    sync = LedgerSync(spark, input_dir, state_dir, outbox_dir, run, resend_after_hours)
    sync.follow(every)
    if every is None:
        sync.close()
    return sync.attempts().select(
        *ATTEMPT_KEY,
        timestamp_micros("sent_us").alias("sent_at"),
        "outcome",
        timestamp_micros("closed_us").alias("closed_at"),
        "ack_ord",
        "crm_id",
        build_create_payload(col("properties")).alias("payload"),
    )
