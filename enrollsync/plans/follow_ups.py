"""Jobs that process CRM replies after a run has finished. They leave the run's watermark unchanged."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get_json_object, lit

from enrollsync.functions.json_text import compact_json
from enrollsync.model import DEFAULT_RUN, RECORD_KEY_COLUMNS, Run
from enrollsync.operators import attempts, histories
from enrollsync.operators.attempts import (
    ATTEMPT_KEY,
    DEADLINE_HOURS,
    IS_CREATE,
    PublishTime,
)
from enrollsync.operators.keyed import union_all
from enrollsync.operators.links import build_link_edges
from enrollsync.operators.messages import MESSAGE_COLUMNS, build_link_messages
from enrollsync.operators.quarantine import to_quarantine_rows
from enrollsync.plans.replies import ERROR_TABLE, IdMerge, resolve_attempts
from enrollsync.plans.sync import SyncRun
from enrollsync.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from enrollsync.sinks.appends import append_missing_rows
from enrollsync.sinks.outbox import ADOPTED, FOLLOW_UP, Outbox, PublishedPart
from enrollsync.sinks.send_log import SendLog
from enrollsync.sinks.state import SyncState
from enrollsync.sources.landing import Landing

_LINK_SECTIONS = ("links", FOLLOW_UP, ADOPTED)


@scratch_scope()
def follow_up(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    outbox_dir: str,
    start_ms: int | None = None,
    adopt_ids: bool = False,
    resend_after_hours: float = DEADLINE_HOURS,
) -> DataFrame:
    """Process the CRM's replies to the finished run that started at ``start_ms`` (default: the latest run).

    Records the new CRM ids, then publishes conflict retries, create resends and the links enabled by the new ids to
    the latest run's outbox. Returns those messages and the run's permanently rejected creates, which are written to
    ``errors/refused_creates`` instead. Without new replies, the job is idempotent and returns the same rows.

    The run's unanswered creates are treated as lost. A resend is repeated only if it also fails or gets no reply
    within ``resend_after_hours``, so later calls publish only new messages. If ``adopt_ids`` is set, the job then
    adopts existing ids, as ``adopt_existing_ids`` does.
    """
    landing = Landing(spark, input_dir)
    job = FollowUp(
        SyncState(landing, state_dir),
        landing.or_empty("crm_replies"),
        outbox_dir,
        start_ms,
    )
    messages = job.settle(resend_after_hours)
    if adopt_ids:
        job.adopt()
    return messages


@scratch_scope()
def adopt_existing_ids(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Store the ids of records that the CRM reported as already existing, so they are linked and never created again.

    Completes ``run`` first if needed. Each of its creates that hit a conflict then claims the existing id. A claim is
    'known' if the record already has an id, 'taken' if another record owns that id or claimed it first, and otherwise
    'adopted' into the id histories. Taken claims are quarantined. Returns the claims and the new links, which are
    published only once.
    """
    landing = Landing(spark, input_dir)
    state_dir = state_dir or new_scratch_path(spark, "state")
    outbox_dir = outbox_dir or new_scratch_path(spark, "outbox")
    SyncRun.over(landing, state_dir, outbox_dir, run).execute()
    return FollowUp(
        SyncState(landing, state_dir),
        landing.or_empty("crm_replies"),
        outbox_dir,
        run.start_ms,
    ).adopt()


def list_attempts(
    spark: SparkSession, input_dir: str, state_dir: str, outbox_dir: str
) -> DataFrame:
    """List every published create and resend, with the replies attributed to that specific attempt."""
    landing = Landing(spark, input_dir)
    state = SyncState(landing, state_dir)
    _get_finished_outbox(state, outbox_dir)
    sent_attempts = attempts.attempt_numbers(SendLog(state, outbox_dir).since(0))
    attempts_with_replies = sent_attempts.join(
        attempts.replies_by_attempt(sent_attempts, landing.or_empty("crm_replies")),
        ATTEMPT_KEY,
        "left",
    )
    return attempts_with_replies.fillna({"replies": 0}).select(
        *ATTEMPT_KEY, "run", "action", "replies", "ack_ord", "last_status"
    )


class FollowUp:
    """Merges CRM replies into the state on construction and publishes follow-up messages to the latest run's outbox."""

    def __init__(
        self,
        state: SyncState,
        crm_replies: DataFrame,
        outbox_dir: str,
        start_ms: int | None = None,
    ) -> None:
        self._followed = _get_finished_outbox(state, outbox_dir, start_ms)
        self._outbox = _get_finished_outbox(state, outbox_dir)
        self._outbox_dir = outbox_dir
        self._replies = crm_replies
        _, self._moment = run_concurrently(
            state.output.spark,
            IdMerge(crm_replies, state).commit,
            lambda: PublishTime.after(crm_replies, state.last_run_us),
        )
        self._state = state.reopened()

    def settle(self, resend_after_hours: float = DEADLINE_HOURS) -> DataFrame:
        """Publish retries and resends for open attempts, plus new links. Return them with the rejected creates."""
        run = self._followed.run
        published_parts = self._outbox.published()
        other_part_count = sum(
            part.kind not in (FOLLOW_UP, ADOPTED) for part in published_parts
        )
        tag = f"{run.name} {other_part_count} {self._state.path_of('merged_replies')}"
        if tag not in [part.tag for part in published_parts]:
            due_attempts = resolve_attempts(
                SendLog(self._state, self._outbox_dir),
                self._state,
                self._replies,
                self._state.histories,
                self._state.saved("answers"),
                followed_us=run.start_us,
                now_us=self._moment.sent_us,
                deadline_hours=resend_after_hours,
            )
            self._outbox.section(FOLLOW_UP).replace(
                attempts.build_follow_up_messages(due_attempts).union(
                    self._unpublished_links()
                ),
                tag,
            )
            self._outbox.publish(FOLLOW_UP, FOLLOW_UP, self._moment)
        messages = self._outbox.messages(
            [part for part in self._parts(FOLLOW_UP) if part.tag == tag]
        )
        errors = (
            self._state.output.table(ERROR_TABLE)
            .read()
            .filter(col("run").isin(run.name, self._outbox.run.name))
        )
        return union_all(
            [messages, errors.withColumn("action", lit("refused"))]
        ).select(MESSAGE_COLUMNS)

    def adopt(self) -> DataFrame:
        """Classify new id claims and publish new links. Return all of the run's claims and links."""
        messages = union_all(
            outbox.messages(outbox.published()) for outbox in self._outboxes()
        )
        creates_and_retries = messages.filter(f"{IS_CREATE} OR action = 'retry'")
        conflicts = self._state.saved("answers").filter("existing_id IS NOT NULL")
        claims = conflicts.join(
            creates_and_retries, RECORD_KEY_COLUMNS, "left_semi"
        ).selectExpr(*RECORD_KEY_COLUMNS, "existing_id AS crm_id", "conflict_ord")
        if self._state.path_of("adoptions") is None:
            self._commit_claims(claims)
        elif not (
            claims := claims.join(self._claims(), histories.CLAIM_KEY, "left_anti")
        ).isEmpty():
            self._commit_claims(claims)

        tag = self._state.path_of("histories")
        if tag not in [part.tag for part in self._parts(ADOPTED)]:
            self._outbox.section(ADOPTED).replace(self._unpublished_links(), tag)
            self._outbox.publish(ADOPTED, ADOPTED, self._moment)
        links = self._outbox.messages(self._parts(ADOPTED))
        links = links.withColumn(
            "crm_id", get_json_object("payload", "$.to.id").cast("bigint")
        )
        return union_all([self._claims(), links]).select(
            "object_type", "action", "record_key", "crm_id", "payload"
        )

    def _commit_claims(self, claims: DataFrame) -> None:
        state = self._state
        draft = self._state.draft("adoptions")
        classified_claims = materialize(
            histories.classify_existing_ids(claims, state.histories), "adoptions"
        )
        adopted_ids = histories.get_adopted_ids(classified_claims)
        upserts = {
            "adoptions": classified_claims.withColumn(
                "run", lit(self._followed.run.name)
            ),
            "histories": adopted_ids,
        }
        if (saved_claims := state.saved("claims")) is not None:
            upserts["claims"] = union_all(
                [saved_claims.limit(0), histories.get_stored_claims(adopted_ids)]
            )
        flagged_claims = classified_claims.withColumn(
            "reason", expr("if(action = 'taken', 'id_taken', NULL)")
        )
        quarantine_rows = to_quarantine_rows(
            flagged_claims,
            "crm_replies",
            "conflict_ord",
            compact_json(*histories.CLAIM_KEY),
        )
        run_concurrently(
            draft.spark,
            lambda: append_missing_rows(
                state.output.quarantine("existing_ids"), quarantine_rows, ["src_ord"]
            ),
            *(partial(state.upsert, draft, name, df) for name, df in upserts.items()),
        )
        state.commit(draft, upserts)
        self._state = state.reopened()

    def _claims(self) -> DataFrame:
        return self._state.saved("adoptions").filter(
            col("run") == self._followed.run.name
        )

    def _unpublished_links(self) -> DataFrame:
        """Return links not yet published. Each run sends all known links, so only the latest outbox is checked."""
        published_messages = self._outbox.messages(
            [
                part
                for part in self._outbox.published()
                if part.section in _LINK_SECTIONS
            ]
        )
        known_links = build_link_messages(
            build_link_edges(self._state.histories)
        ).select(MESSAGE_COLUMNS)
        return known_links.join(published_messages, MESSAGE_COLUMNS, "left_anti")

    def _outboxes(self) -> list[Outbox]:
        return list(
            {
                outbox.run.name: outbox for outbox in (self._followed, self._outbox)
            }.values()
        )

    def _parts(self, kind: str) -> list[PublishedPart]:
        return [part for part in self._outbox.published() if part.kind == kind]


def _get_finished_outbox(
    state: SyncState, outbox_dir: str, start_ms: int | None = None
) -> Outbox:
    """Return the outbox of the finished run that started at ``start_ms`` (default: the latest run)."""
    run = DEFAULT_RUN.at(state.last_run_us or 0) if start_ms is None else Run(start_ms)
    outbox = Outbox(state.output.spark, outbox_dir, run)
    if (
        state.last_run_us is None
        or state.last_run_us < run.start_us
        or not outbox.is_sealed()
    ):
        raise ValueError(
            f"{state.output.folder} and {outbox_dir} hold no such finished run"
        )
    return outbox
