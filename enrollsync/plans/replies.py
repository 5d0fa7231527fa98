"""Jobs that process CRM replies: record the assigned ids and follow up on create requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from enrollsync.model import DEFAULT_RUN, RECORD_KEY_COLUMNS, Run
from enrollsync.operators import attempts, histories, messages, replies
from enrollsync.operators.attempts import PublishTime
from enrollsync.operators.keyed import lookup_join, union_all
from enrollsync.operators.messages import MESSAGE_COLUMNS
from enrollsync.plans.extract import Extract
from enrollsync.plans.messages import build_all_routed_records
from enrollsync.session import built_once, run_concurrently, materialize
from enrollsync.sinks.appends import append_missing_rows
from enrollsync.sinks.buckets import (
    SMALL_KEY_SET_LIMIT,
    LAYER_COLUMN,
    filter_by_record_keys,
)
from enrollsync.sinks.outbox import RESENDS, Outbox
from enrollsync.sinks.send_log import SendLog
from enrollsync.sinks.state import SyncState
from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.landing import Landing

ERROR_TABLE = "errors/refused_creates"
ERROR_COLUMNS = ["run", *RECORD_KEY_COLUMNS, "payload", "last_status", "last_reply"]


class IdMerge:
    """Incrementally merge unprocessed CRM replies into the sync state, parsing each reply only once.

    Id conflicts are resolved against the stored histories. With ``keep_claims``, they are resolved against all id
    claims since the last merge without that option, so the result does not depend on how replies are batched.
    After the first merge, only changed rows are written.
    """

    TABLES = ("histories", "claims", "merged_replies", "answers")

    def __init__(
        self, crm_replies: DataFrame, state: SyncState, keep_claims: bool = False
    ) -> None:
        self.state = state
        self._landed = crm_replies
        self._keep_claims = keep_claims
        self._merged_before = state.saved("merged_replies")

    @classmethod
    def open(
        cls, spark: SparkSession, input_dir: str, state_dir: str | None = None
    ) -> IdMerge:
        landing = Landing(spark, input_dir)
        return cls(landing.or_empty("crm_replies"), SyncState(landing, state_dir))

    @built_once
    def is_needed(self) -> bool:
        """Return whether this is the first merge or new replies have landed. If neither, nothing is written."""
        return self._merged_before is None or self._new_span.replies > 0

    @built_once
    def parsed(self) -> DataFrame:
        return materialize(replies.parse_results(self._new_replies), "reply-results")

    @built_once
    def claims(self) -> DataFrame:
        return histories.merge_claims(
            self._earlier, replies.get_assigned_ids(self.parsed)
        )

    def preview(self) -> DataFrame:
        """Return the merged histories without saving them."""
        return histories.merged_histories(self.claims)

    def commit(self) -> None:
        """Run the merge as a standalone commit, without advancing the watermark."""
        if self.is_needed:
            draft = self.state.draft("ids")
            run_concurrently(
                draft.spark,
                lambda: self.save_ids(draft),
                lambda: self.save_answers(draft),
            )
            self.state.commit(draft, self.TABLES, drop=self.outdated(draft))

    @staticmethod
    def outdated(draft: OutputFolder) -> list[str]:
        """Return the tables to drop on commit. Saved claims become stale when the histories change without them."""
        return ["claims"] if draft.table("histories").exists() else []

    def save_answers(self, draft: OutputFolder) -> DataFrame:
        """Upsert the per-record aggregate of single-record replies into the draft state and return the full table."""
        existing_df = self.state.saved("answers")
        if existing_df is None:
            changes_df = replies.aggregate_record_replies(self._landed)
        elif self.is_needed:
            affected_df = filter_by_record_keys(
                existing_df,
                replies.get_single_record_replies(self._new_replies),
                self._is_small,
            )
            changes_df = replies.aggregate_record_replies(
                self._new_replies, affected_df
            )
        else:
            return existing_df
        self.state.upsert(draft, "answers", changes_df)
        return self.state.saved("answers", draft)

    def save_ids(self, draft: OutputFolder) -> DataFrame:
        """Write the merged histories to the draft state, quarantine invalid results, and return the histories."""
        if not self.is_needed:
            return self.state.histories
        if (
            self._merged_before is None
            or self._keep_claims
            and self.state.path_of("claims") is None
        ):
            resolved_claims = self._save_claims(draft, self.claims)
            changes_df = histories.merged_histories(resolved_claims)
        else:
            assigned_ids = replies.get_assigned_ids(self.parsed)
            resolved_claims = self._save_claims(
                draft, histories.merge_claims(self._rivals(assigned_ids), assigned_ids)
            )
            prior_claims = filter_by_record_keys(
                self._earlier, resolved_claims, self._is_small
            ).join(resolved_claims, RECORD_KEY_COLUMNS, "left_semi")
            unaffected_claims = lookup_join(
                prior_claims, resolved_claims, histories.CRM_RECORD_KEY, "left_anti"
            )
            changes_df = histories.resolve_current_ids(
                union_all([resolved_claims, unaffected_claims])
            )
        run_concurrently(
            draft.spark,
            lambda: self.state.upsert(
                draft, "histories", changes_df.select(histories.SAVED_COLUMNS)
            ),
            lambda: self.state.upsert(draft, "merged_replies", self._new_acks),
            lambda: self._quarantine(resolved_claims),
        )
        return self.state.saved("histories", draft)

    @built_once
    def _earlier(self) -> DataFrame:
        saved_claims = self.state.saved("claims") if self._keep_claims else None
        return (
            histories.get_stored_claims(self.state.histories)
            if saved_claims is None
            else saved_claims
        )

    @built_once
    def _new_acks(self) -> DataFrame:
        acks = self._landed.select("ack_ord").distinct()
        if self._merged_before is None:
            return acks
        return materialize(
            acks.join(self._merged_before, "ack_ord", "left_anti"), "new-replies"
        )

    @built_once
    def _new_span(self) -> Row:
        return self._new_acks.selectExpr(
            "count(*) AS replies", "min(ack_ord) AS low", "max(ack_ord) AS high"
        ).first()

    @property
    def _is_small(self) -> bool:
        return self._new_span.replies <= SMALL_KEY_SET_LIMIT

    @built_once
    def _new_replies(self) -> DataFrame:
        """Return the unmerged replies. The ``ack_ord`` range is pushed down so the scan skips older reply bodies."""
        if self._merged_before is None:
            return self._landed
        recent_replies = self._landed.filter(
            col("ack_ord").between(self._new_span.low, self._new_span.high)
        )
        return recent_replies.join(self._new_acks, "ack_ord", "left_semi")

    def _rivals(self, assigned_ids: DataFrame) -> DataFrame:
        """Return existing claims on the ids in ``assigned_ids``, looking up only records that ever held one of them.

        New ids are usually higher than existing ones, so file statistics let the range filter skip most files.
        """
        min_id, max_id = assigned_ids.agg(F.min("crm_id"), F.max("crm_id")).first()
        has_claims = self._keep_claims and self.state.path_of("claims")
        all_versions = self.state.with_superseded(
            "claims" if has_claims else "histories"
        )
        matching_records = lookup_join(
            all_versions.filter(col("crm_id").between(min_id, max_id)),
            assigned_ids,
            histories.CRM_RECORD_KEY,
            "left_semi",
        )
        candidate_claims = filter_by_record_keys(
            self._earlier, matching_records, self._is_small
        )
        return lookup_join(
            candidate_claims, assigned_ids, histories.CRM_RECORD_KEY, "left_semi"
        )

    def _save_claims(self, draft: OutputFolder, claims: DataFrame) -> DataFrame:
        """Materialize ``claims``, upserting them into the draft state if ``keep_claims`` is set."""
        if self._keep_claims:
            return self.state.upsert(draft, "claims", claims).changes()
        return materialize(claims, "decided-claims")

    def _quarantine(self, claims: DataFrame) -> None:
        """Quarantine malformed results and results that claim another record's id.

        Each reply is merged only once, so earlier rejections are kept. Those from an interrupted attempt are replaced.
        """
        id_conflicts = histories.get_rejected_results(
            replies.get_assigned_ids(self.parsed), claims
        )
        rejected_df = replies.get_malformed_results(self.parsed).unionByName(
            id_conflicts
        )
        table = self.state.output.quarantine("replies")
        tag = f"after {self.state.path_of('merged_replies')}"
        if table.exists() and table.tag() in (tag, None):
            retained_df = lookup_join(
                table.read(), self._new_acks.toDF("src_ord"), ["src_ord"], "left_anti"
            )
            table.replace(rejected_df.unionByName(retained_df), tag)
        else:
            table.append(rejected_df, tag)


def harvest_crm_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the CRM-assigned ids from batch and single-record replies."""
    parsed_df = materialize(
        replies.parse_results(Landing(spark, input_dir)["crm_replies"]), "reply-results"
    )
    OutputFolder(spark, output_dir).quarantine("replies").replace(
        replies.get_malformed_results(parsed_df)
    )
    return replies.get_assigned_ids(parsed_df)


def merge_id_history(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert newly assigned CRM ids into the three histories in one atomic commit.

    Nothing is deleted, and a result that claims another record's id is quarantined.
    """
    merge = IdMerge.open(spark, input_dir, state_dir)
    merge.commit()
    is_new = col(LAYER_COLUMN) > merge.state.version if merge.is_needed else lit(False)
    change_type = when(is_new, col("change")).otherwise("kept")
    return merge.state.reopened().histories.select(
        *RECORD_KEY_COLUMNS, "crm_id", change_type.alias("change")
    )


def _load_sent_creates(
    extract: Extract, outbox_dir: str | None
) -> tuple[Outbox, DataFrame]:
    """Return the outbox that the replies refer to, along with its create messages.

    Uses the outbox of the extract's run if it is sealed, otherwise that of the state's last run. Restaging would not
    find these creates because the watermark has advanced. They are derived from the state only if no run has finished.
    """
    spark = extract.state.output.spark
    state = extract.state
    current_outbox = Outbox(spark, outbox_dir, extract.run)
    last_outbox = (
        current_outbox
        if state.last_run_us is None
        else Outbox(spark, outbox_dir, extract.run.at(state.last_run_us))
    )
    for outbox in (current_outbox, last_outbox):
        if outbox.is_sealed():
            return outbox, outbox.creates()
    return current_outbox, messages.record_messages(
        build_all_routed_records(extract).filter("crm_id IS NULL")
    ).select(MESSAGE_COLUMNS)


def _report_refusals(output: OutputFolder, settled_df: DataFrame, run: Run) -> None:
    """Overwrite this run's rows in the error table, preserving those of other runs."""
    table = output.table(ERROR_TABLE)
    errors_df = (
        settled_df.filter("outcome = 'refused'")
        .withColumn("run", lit(run.name))
        .select(ERROR_COLUMNS)
    )
    table.replace(
        errors_df.unionByName(table.read().filter(col("run") != run.name))
        if table.exists()
        else errors_df
    )


def resolve_attempts(
    send_log: SendLog,
    state: SyncState,
    crm_replies: DataFrame,
    merged_histories: DataFrame,
    reply_summaries: DataFrame,
    followed_us: int,
    now_us: int,
    deadline_hours: float,
) -> DataFrame:
    """Return the attempts that need a follow-up message or are still open.

    Covers the run that started at ``followed_us``, all later runs, and attempts left open by earlier calls. Unanswered
    creates up to and including that run are treated as lost; any other attempt only once it is ``deadline_hours`` old.
    Permanently rejected attempts are written to the error table.
    """
    sent_attempts = send_log.unsettled(followed_us)
    creates = sent_attempts.filter(attempts.IS_CREATE)
    # An adopted id does not prove that the CRM received the values, so those records are still retried.
    created_records = filter_by_record_keys(merged_histories, creates).filter(
        "change != 'adopted'"
    )
    conflicts = replies.existing_ids(filter_by_record_keys(reply_summaries, creates))
    (ack_cutoff,) = creates.selectExpr(
        "if(count(after_ack) = count(*), min(after_ack), NULL)"
    ).first()
    recent_replies = (
        crm_replies
        if ack_cutoff is None
        else crm_replies.filter(col("ack_ord") > ack_cutoff)
    )
    expiry_us = now_us - round(deadline_hours * attempts.HOUR_US)
    is_overdue = (
        f"action = 'create' AND run_us <= {followed_us:d} OR sent_us <= {expiry_us:d}"
    )
    evaluated_df = attempts.evaluate_attempts(
        sent_attempts, recent_replies, created_records, conflicts, is_overdue
    )
    evaluated_df = materialize(
        evaluated_df.filter("outcome != 'created' OR next_action IS NOT NULL"),
        "judged-attempts",
    )
    pending_df = evaluated_df.filter("outcome = 'open' OR next_action IS NOT NULL")
    _, (oldest_pending_us,) = run_concurrently(
        state.output.spark,
        lambda: record_rejected_attempts(
            state.output, evaluated_df.filter("outcome = 'refused'")
        ),
        pending_df.agg(F.min("run_us")).first,
    )
    send_log.mark_settled(
        state.last_run_us if oldest_pending_us is None else oldest_pending_us
    )
    return pending_df


def record_rejected_attempts(output: OutputFolder, rejected_df: DataFrame) -> None:
    """Append permanently rejected attempts to the error table, skipping those already recorded."""
    append_missing_rows(
        output.table(ERROR_TABLE),
        rejected_df.select(ERROR_COLUMNS),
        ["run", *RECORD_KEY_COLUMNS, "payload"],
    )


def retry_conflicts(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Convert creates that the CRM rejected as duplicates into updates of the existing records.

    Uses the creates sent by ``run``, or by the last finished run if ``run`` has not finished.
    """
    extract = Extract.open(spark, input_dir, state_dir, run)
    outbox, creates = _load_sent_creates(extract, outbox_dir)
    conflicts = replies.get_conflicts(extract.lms["crm_replies"]).withColumnRenamed(
        "existing_id", "crm_id"
    )
    retries = messages.creates_to_retries(creates.join(conflicts, RECORD_KEY_COLUMNS))
    return outbox.write("retries", retries).select(
        *RECORD_KEY_COLUMNS, "crm_id", "payload"
    )


def settle_creates(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Classify each create of a run as created, already existing, permanently rejected, or to be resent.

    Uses the creates sent by ``run``, or by the last finished run if ``run`` has not finished. Rejected creates are
    written to ``errors/refused_creates`` in the state folder with their payload and the CRM's reply. Creates to resend
    are written to the outbox section ``resends``. That section is not published because it ignores what follow-ups
    have already sent; pass its name to ``queue_requests`` to send it.
    """
    extract = Extract.open(spark, input_dir, state_dir, run)
    crm_replies = extract.lms["crm_replies"]
    merge = IdMerge(crm_replies, extract.state)
    (outbox, creates), merged_histories = run_concurrently(
        spark, lambda: _load_sent_creates(extract, outbox_dir), merge.preview
    )
    settled_df = materialize(
        replies.settle(creates, crm_replies, merged_histories), "settled-creates"
    )
    resends = (
        settled_df.filter("outcome = 'resend'")
        .withColumn("action", lit("create"))
        .select(MESSAGE_COLUMNS)
    )
    run_concurrently(
        spark,
        lambda: _report_refusals(extract.state.output, settled_df, outbox.run),
        lambda: outbox.section(RESENDS).replace(
            resends, PublishTime.after(crm_replies, run.start_us).after_ack
        ),
    )
    return settled_df.drop("last_reply", "payload")
