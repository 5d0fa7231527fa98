"""The end-to-end incremental sync as a single restartable batch job."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from enrollsync.model import (
    DEFAULT_RUN,
    OBJECT_TYPES,
    RECORD_KEY_COLUMNS,
    RUN_INTERVAL_MS,
    Entity,
    Run,
    get_entity,
)
from enrollsync.operators import attempts, messages, replies, templates
from enrollsync.operators.attempts import DEADLINE_HOURS, PublishTime
from enrollsync.operators.keyed import union_all
from enrollsync.operators.links import build_link_edges
from enrollsync.plans.extract import Extract
from enrollsync.plans.ingest import parse_responses
from enrollsync.plans.messages import build_routed_records
from enrollsync.plans.replies import IdMerge, resolve_attempts
from enrollsync.plans.staging import Staging
from enrollsync.session import (
    built_once,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
)
from enrollsync.sinks.outbox import SECTIONS, Outbox
from enrollsync.sinks.send_log import SendLog, held_section_name
from enrollsync.sinks.state import SyncState
from enrollsync.sources.landing import Landing
from enrollsync.sources.schemas import RAW_RESPONSE_TABLES

log = logging.getLogger(__name__)


class SyncRun:
    """A single attempt at a run: stage records, write the outbox, merge the replies, and commit the state.

    An attempt's writes take effect only with the final commit, which advances the watermark. A retry with the same
    run start and state reuses the completed staging tables and outbox sections, and writes the rest.
    """

    STATE_TABLES = (*IdMerge.TABLES, "catalog")

    def __init__(
        self, extract: Extract, crm_replies: DataFrame, outbox_dir: str | None
    ) -> None:
        self.spark = crm_replies.sparkSession
        self.run = extract.run
        self.state = extract.state
        self.draft = self.state.draft(f"run-{self.run.name}")
        self.crm_replies = crm_replies
        # The draft folder name identifies both the run and the state it started from.
        self._tag = self.draft.folder
        self._staging = Staging(extract, self._tag)
        self._outbox_dir = outbox_dir
        self._outbox = Outbox(self.spark, outbox_dir, extract.run)

    @classmethod
    def over(
        cls,
        landing: Landing,
        state_dir: str | None,
        outbox_dir: str | None,
        run: Run,
        adopt_landed: bool = True,
    ) -> SyncRun:
        """Create a run that processes all landed data."""
        extract = Extract(
            landing, SyncState(landing, state_dir, adopt_landed), run
        ).indexed()
        return cls(extract, landing.or_empty("crm_replies"), outbox_dir)

    @scratch_scope()
    def execute(self, stop_after: str | None = None) -> Outbox:
        """Run to completion, or stop after the outbox section ``stop_after`` without committing the state."""
        if stop_after not in (None, *SECTIONS):
            raise ValueError(
                f"unknown outbox section {stop_after!r}; expected one of {SECTIONS}"
            )
        if self._is_finished():
            log.info("run %s has finished already", self.run.name)
        elif stop_after is not None:
            run_concurrently(
                self.spark,
                *self._section_writes(SECTIONS[: SECTIONS.index(stop_after) + 1]),
            )
            log.info("run %s stopped after its %s", self.run.name, stop_after)
        else:
            write_tasks = [
                *self._section_writes(SECTIONS),
                lambda: self.answers,
                *self.other_writes(),
            ]
            publish_time, *_ = run_concurrently(self.spark, self.moment, *write_tasks)
            self._outbox.seal(publish_time)
            self.state.commit(
                self.draft,
                self.STATE_TABLES,
                self.new_mark,
                IdMerge.outdated(self.draft),
            )
            log.info("run %s finished", self.run.name)
        return self._outbox

    @property
    def new_mark(self) -> Run | None:
        """The run whose start time becomes the new watermark."""
        return self.run

    def moment(self) -> PublishTime:
        """Return the publish time. Replies that have already landed cannot be responses to this run's messages."""
        return PublishTime.after(self.crm_replies, self.run.start_us)

    @built_once
    def staged(self) -> dict[Entity, DataFrame]:
        return self._staging.stage_all()

    @built_once
    def new_templates(self) -> DataFrame:
        return self._staging.stage_new_templates()

    @built_once
    def id_merge(self) -> IdMerge:
        return IdMerge(self.crm_replies, self.state)

    @built_once
    def merged_histories(self) -> DataFrame:
        if not self._is_written("links"):
            return self.id_merge.save_ids(self.draft)
        return self.state.saved("histories", self.draft)

    @built_once
    def answers(self) -> DataFrame:
        return self.id_merge.save_answers(self.draft)

    @property
    def known_ids(self) -> DataFrame:
        """The histories as of the run's start, used for routing so that no record is both created and updated."""
        return self.state.histories

    def record_messages(self, entity: Entity) -> DataFrame:
        # Request conflicts first so that replies are parsed while staging is in progress.
        conflicts = replies.existing_ids(self.answers)
        routed_df = build_routed_records(self.staged[entity], self.known_ids, entity)
        actions_df = messages.join_fact_column(
            messages.with_action(routed_df), conflicts, entity, "existing_id"
        )
        return messages.with_payload(messages.with_retries(actions_df))

    def other_writes(self) -> list[Callable[[], object]]:
        """Return the write tasks that run alongside the outbox writes, before the state is committed."""
        return [self._save_catalog, lambda: self._staging.record_counts(self.staged)]

    def _save_catalog(self) -> None:
        updated_catalog = templates.append_to_catalog(
            self.state.catalog, self.new_templates, self.run.start_ms
        )
        self.draft.table("catalog").replace(updated_catalog)

    def _is_finished(self) -> bool:
        """Return whether the run has already finished.

        Raises ``ValueError`` if it would move the watermark backwards or change messages that may have been sent.
        """
        last_run_us = self.state.last_run_us
        is_sealed = self._outbox.is_sealed()
        is_finished = last_run_us is not None and last_run_us >= self.run.start_us
        if is_finished and not is_sealed:
            raise ValueError(
                f"a run cannot start at {self.run.name}: the mark is at {self.state.mark} already"
            )
        if is_sealed and not is_finished and self._section_writes(SECTIONS):
            raise ValueError(
                f"the outbox of run {self.run.name} was sealed from another state; start a new run"
            )
        return is_finished

    def _is_written(self, section: str) -> bool:
        return self._outbox.section(section).tag() == self._tag

    def _section_writes(self, sections: Sequence[str]) -> list[Callable[[], None]]:
        return [
            partial(self._write_section, section)
            for section in sections
            if not self._is_written(section)
        ]

    def _write_section(self, section: str) -> None:
        if section == "options":
            messages_df = messages.build_option_messages(self.new_templates)
        elif section == "links":
            messages_df = messages.build_link_messages(
                build_link_edges(self.merged_histories)
            )
        else:
            messages_df = self.record_messages(get_entity(section))
        self._outbox.section(section).replace(messages_df, self._tag)


class CarryOverRun(SyncRun):
    """A run that also carries over the previous run's unresolved creates, whether or not they are due for sync again.

    A record is carried over until the CRM has it or permanently rejects it. While a resend is awaiting a reply, the
    record is not created again: newly staged values are held until the reply arrives or the deadline passes.
    """

    def __init__(
        self, extract: Extract, crm_replies: DataFrame, outbox_dir: str | None
    ) -> None:
        super().__init__(extract, crm_replies, outbox_dir)
        self._last = Outbox(
            self.spark, outbox_dir, self.run.at(self.state.last_run_us or 0)
        )
        # Invalidate the output of an interrupted attempt if a follow-up has been published since.
        self._tag += f" after {len(self._last.published())} parts"

    def moment(self) -> PublishTime:
        """Return the publish time. Failures received before this run belong to earlier attempts, even if they land late."""
        return super().moment()._replace(not_before_us=self.run.start_us)

    @property
    def known_ids(self) -> DataFrame:
        """The merged histories, so that a record whose create was just acknowledged is routed as an update."""
        return self.merged_histories

    def record_messages(self, entity: Entity) -> DataFrame:
        """Build the entity's messages, including follow-ups. A restaged record is sent with its new values only."""
        current_messages = super().record_messages(entity)
        if self.state.last_run_us is None:
            return current_messages
        pending_df = self._pending.filter(col("object_type") == entity.object_type)
        in_flight_keys = pending_df.filter("outcome = 'open'").select(
            RECORD_KEY_COLUMNS
        )
        held_messages = current_messages.join(
            in_flight_keys, RECORD_KEY_COLUMNS, "left_semi"
        ).withColumn("action", lit("held"))
        self._outbox.section(held_section_name(entity.object_type)).replace(
            held_messages.select(messages.MESSAGE_COLUMNS), self._tag
        )
        unstaged_df = pending_df.join(
            self.staged[entity].select(*entity.record_columns()),
            RECORD_KEY_COLUMNS,
            "left_anti",
        )
        return union_all(
            [
                current_messages.join(in_flight_keys, RECORD_KEY_COLUMNS, "left_anti"),
                attempts.build_follow_up_messages(unstaged_df),
            ]
        )

    @built_once
    def _pending(self) -> DataFrame:
        last_run = self._last.run
        if not self._last.is_sealed():
            raise ValueError(
                f"cannot take over the creates of run {last_run.name}: its outbox is gone"
            )
        return resolve_attempts(
            SendLog(self.state, self._outbox_dir),
            self.state,
            self.crm_replies,
            self.merged_histories,
            self.answers,
            followed_us=last_run.start_us,
            now_us=self.run.start_us,
            deadline_hours=DEADLINE_HOURS,
        )


def sync_run(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    carry_creates: bool = False,
) -> DataFrame:
    """Run the end-to-end incremental sync and return its outbox, one row per message.

    Stages the records due for sync, writes new template options, creates, updates, retries and links, records the
    CRM-assigned ids, and then advances the watermark to the run's start time. To resume an interrupted run, rerun it
    with the same start time. Rerunning a finished run is a no-op.

    With ``carry_creates``, it also does the work of ``follow_up`` for the previous run: conflicts are retried, failed
    and unanswered creates are resent, and rejected ones go to the error table. The two can be combined in any order.
    """
    run_cls = CarryOverRun if carry_creates else SyncRun
    return (
        run_cls.over(Landing(spark, input_dir), state_dir, outbox_dir, run)
        .execute()
        .read()
    )


def sync_initial_load(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run the initial full load, creating every record in the CRM from a watermark of 0 and empty histories.

    Any landed watermark and histories are ignored. Later runs continue from the state that this run saves.
    """
    return (
        SyncRun.over(
            Landing(spark, input_dir), state_dir, outbox_dir, run, adopt_landed=False
        )
        .execute()
        .read()
    )


def sync_from_responses(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    carry_creates: bool = False,
) -> DataFrame:
    """Run the end-to-end sync directly from raw LMS responses, for fetchers that land nothing else.

    Reads ``lms_responses`` and ``poll_responses`` and parses each response once. A response is valid if its body has
    the expected structure, regardless of its text. The rest are quarantined. See ``sync_run`` for ``carry_creates``.
    """
    run_cls = CarryOverRun if carry_creates else SyncRun
    landing = Landing(spark, input_dir)
    state = SyncState(landing, state_dir)
    with scratch_scope():
        raw_responses = union_all(
            landing.or_empty(name) for name in RAW_RESPONSE_TABLES
        )
        extract = Extract(parse_responses(raw_responses, state.output), state, run)
        return (
            run_cls(extract, landing.or_empty("crm_replies"), outbox_dir)
            .execute()
            .read()
        )


def sync_resume(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    stop_after: str = "contacts",
) -> DataFrame:
    """Simulate failure recovery: interrupt a run, resume it, rerun it, and summarize the outbox.

    Every message must appear exactly once, and the watermark must advance only when the run completes.
    """
    landing = Landing(spark, input_dir)
    state_dir = state_dir or new_scratch_path(spark, "state")
    outbox_dir = outbox_dir or new_scratch_path(spark, "outbox")
    new_attempt = partial(SyncRun.over, landing, state_dir, outbox_dir, run)
    new_attempt().execute(stop_after)
    watermark_after_stop = SyncState(landing, state_dir).mark
    new_attempt().execute()
    outbox_df = new_attempt().execute().read()
    return outbox_df.groupBy(messages.ROUTE_COLUMNS).agg(
        count("*").alias("messages"),
        count_distinct("record_key").alias("records"),
        lit(watermark_after_stop).cast("bigint").alias("mark_after_stop"),
        lit(SyncState(landing, state_dir).mark).cast("bigint").alias("mark_at_end"),
    )


def sync_next_run(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    interval_ms: int = RUN_INTERVAL_MS,
) -> DataFrame:
    """Finish ``run`` if necessary, then execute the next scheduled run from the saved state.

    Returns the second run's action for each record. Records that the CRM has acknowledged are updated.
    """
    landing = Landing(spark, input_dir)
    state_dir = state_dir or new_scratch_path(spark, "state")
    outbox_dir = outbox_dir or new_scratch_path(spark, "outbox")
    SyncRun.over(landing, state_dir, outbox_dir, run).execute()
    outbox = SyncRun.over(
        landing,
        state_dir,
        outbox_dir,
        replace(run, start_ms=run.start_ms + interval_ms),
    ).execute()
    messages_df = union_all(
        outbox.section(object_type).read() for object_type in OBJECT_TYPES
    )
    return messages_df.filter("action != 'retry'").select(
        *RECORD_KEY_COLUMNS, "action", "crm_id"
    )
