"""Maintain id histories and links from streaming CRM replies, tolerating out-of-order and duplicate delivery."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from enrollsync.model import ENROLLMENT_KEY, INSTANCES, RECORD_KEY_COLUMNS
from enrollsync.operators import histories, replies
from enrollsync.operators.keyed import lookup_join, union_all
from enrollsync.operators.links import LINK_KINDS, LinkKind
from enrollsync.operators.messages import ROUTE_COLUMNS, build_link_messages
from enrollsync.session import run_concurrently, materialize, scratch_scope
from enrollsync.sinks.state import SyncState
from enrollsync.sinks.tables import OutputFolder
from enrollsync.sources.landing import Landing
from enrollsync.streaming.batches import (
    deduplicate_across_batches,
    open_upsert_table,
    run_batches,
    upsert_batch,
)

_LINK_KEY = ["edge_type", *ENROLLMENT_KEY]


class IdTracker:
    """Incrementally maintains the claim and id history tables from CRM replies, seeded with ``stored_histories``.

    A late-arriving reply may hold the earliest claim on an id, which reassigns the id from its current owner.
    Each batch therefore recomputes ownership of the ids it references, then updates every record that claims them.
    """

    def __init__(self, output: OutputFolder, stored_histories: DataFrame) -> None:
        self._output = output
        self._stored = stored_histories
        self._results = output.table("seen_results")
        self._claims = open_upsert_table(
            output, "claims", histories.CLAIM_KEY, partition_by=["object_type"]
        )
        self.ids = open_upsert_table(
            output, "histories", RECORD_KEY_COLUMNS, partition_by=["object_type"]
        )

    def apply(self, crm_replies: DataFrame, batch_id: int) -> DataFrame:
        """Process a micro-batch of replies and return the upserted history rows."""
        parsed = deduplicate_across_batches(
            self._results, replies.parse_results(crm_replies), batch_id, near="ack_ord"
        )
        new_claims = replies.get_assigned_ids(parsed)
        if self.ids.exists():
            competing_claims = self._claims.read(
                matching=new_claims.select(histories.CRM_RECORD_KEY)
            )
            resolved_claims = upsert_batch(
                self._claims,
                histories.merge_claims(competing_claims, new_claims),
                batch_id,
            )
            claims = self._claims.read(
                matching=resolved_claims.select(RECORD_KEY_COLUMNS)
            )
        else:
            stored_claims = histories.get_stored_claims(self._stored)
            claims = resolved_claims = upsert_batch(
                self._claims,
                histories.merge_claims(stored_claims, new_claims),
                batch_id,
            )
        update_histories = partial(
            upsert_batch, self.ids, histories.resolve_current_ids(claims), batch_id
        )
        return run_concurrently(
            self._output.spark,
            update_histories,
            partial(self._quarantine, parsed, resolved_claims),
        )[0]

    def _quarantine(self, parsed: DataFrame, resolved_claims: DataFrame) -> None:
        """Update the quarantine for one batch. Rejections can be reversed, so this small table is overwritten."""
        table = self._output.quarantine("replies")
        results = replies.get_assigned_ids(parsed)
        rejected_dfs = [replies.get_malformed_results(parsed)]
        if table.exists():
            # Only earlier results whose id is contested in this batch need rechecking; filter them by ack_ord range.
            contested = lookup_join(
                resolved_claims,
                resolved_claims.filter("NOT owner"),
                histories.CRM_RECORD_KEY,
                "left_semi",
            )
            min_ord, max_ord = contested.agg(
                F.min("first_ack_ord"), F.max("last_ack_ord")
            ).first()
            prior_results = replies.get_assigned_ids(self._results.read()).filter(
                col("ack_ord").between(min_ord, max_ord)
            )
            results = lookup_join(
                prior_results, contested, histories.CLAIM_KEY, "left_semi"
            )
            rechecked_keys = union_all([parsed, results]).selectExpr(
                "ack_ord AS src_ord", "position"
            )
            rejected_dfs.append(
                table.read().join(rechecked_keys, rechecked_keys.columns, "left_anti")
            )
        table.replace(
            union_all(
                [
                    *rejected_dfs,
                    histories.get_rejected_results(results, resolved_claims),
                ]
            )
        )


def stream_id_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the id histories from CRM replies, handling late and duplicate replies."""
    landing = Landing(spark, input_dir)
    tracker = IdTracker(
        OutputFolder(spark, output_dir), SyncState(landing, state_dir).histories
    )
    run_batches(
        landing.stream("crm_replies", files_per_batch),
        tracker.apply,
        tracker.ids,
        every,
    )
    return (
        tracker.ids.read()
        .filter("change IS NOT NULL")
        .select(*RECORD_KEY_COLUMNS, "crm_id", "last_ack_ord", "accepted_results")
    )


def _compute_link_states(
    instances: DataFrame, origins: DataFrame, kind: LinkKind
) -> DataFrame:
    """Return each instance's ``kind`` link, marked ``ready`` if both endpoints have ids and at least one id is new."""
    origin_ids = origins.selectExpr(
        *kind.origin.keys, "crm_id AS from_id", "assigned_at AS origin_assigned_at"
    )
    return lookup_join(instances, origin_ids, kind.origin.keys, "left").selectExpr(
        f"'{kind.edge_type}' AS edge_type",
        *ENROLLMENT_KEY,
        "from_id",
        "crm_id AS to_id",
        f"'{kind.action}' AS action",
        "greatest(assigned_at, origin_assigned_at) AS ready_at",
        "from_id IS NOT NULL AND to_id IS NOT NULL AND ready_at IS NOT NULL AS ready",
    )


def _get_affected_links(
    tracker: IdTracker, updated_ids: DataFrame, kind: LinkKind
) -> DataFrame:
    """Return the state of each ``kind`` link with an endpoint in the ``updated_ids`` history rows."""
    join_keys = list(kind.origin.keys)
    all_instances = _filter_by_object_type(tracker.ids.changes(), INSTANCES.object_type)
    neighbors = lookup_join(
        all_instances,
        _filter_by_object_type(updated_ids, kind.origin.object_type).select(join_keys),
        join_keys,
        "left_semi",
    )
    affected = _filter_by_object_type(updated_ids, INSTANCES.object_type).unionByName(
        neighbors
    )
    instances = _filter_by_object_type(
        tracker.ids.read(matching=affected.select(RECORD_KEY_COLUMNS)),
        INSTANCES.object_type,
    )
    origins = tracker.ids.read(matching=affected.select(*kind.origin.record_columns()))
    return _compute_link_states(
        instances, _filter_by_object_type(origins, kind.origin.object_type), kind
    )


def _filter_by_object_type(df: DataFrame, object_type: str) -> DataFrame:
    return df.filter(col("object_type") == object_type)


def stream_associations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each new link into the outbox as soon as both endpoints have CRM ids, regardless of reply order.

    Pending links never time out. A later id for either endpoint overwrites the link. If an endpoint loses its
    id, the link is retracted with a tombstone row that is not ``ready`` and has no payload.
    """
    landing = Landing(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    tracker = IdTracker(
        OutputFolder(spark, f"{output.folder}/link_ends"),
        SyncState(landing, state_dir).histories,
    )
    links = open_upsert_table(
        output, "outbox/links", _LINK_KEY, partition_by=ROUTE_COLUMNS
    )

    @scratch_scope()
    def process_batch(crm_replies: DataFrame, batch_id: int) -> None:
        updated_ids = tracker.apply(crm_replies, batch_id)
        if links.exists():
            states = materialize(
                union_all(
                    _get_affected_links(tracker, updated_ids, kind)
                    for kind in LINK_KINDS
                ),
                "links",
            )
            links_to_retract = links.read(
                matching=states.filter("NOT ready").select(_LINK_KEY)
            ).filter("ready")
            states = states.filter("ready").unionByName(
                states.join(links_to_retract, _LINK_KEY, "left_semi")
            )
        else:
            # The first batch upserts every record, and there are no existing links to retract.
            instances = _filter_by_object_type(updated_ids, INSTANCES.object_type)
            states = union_all(
                _compute_link_states(
                    instances,
                    _filter_by_object_type(updated_ids, kind.origin.object_type),
                    kind,
                )
                for kind in LINK_KINDS
            ).filter("ready")
        upsert_batch(
            links,
            build_link_messages(states).withColumn(
                "payload", expr("if(ready, payload, NULL)")
            ),
            batch_id,
        )

    run_batches(
        landing.stream("crm_replies", files_per_batch), process_batch, links, every
    )
    return (
        links.read()
        .filter("ready")
        .select(*_LINK_KEY, "from_id", "to_id", "payload", "ready_at")
    )
