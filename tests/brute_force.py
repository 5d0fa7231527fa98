"""Row-by-row Python reference implementations for instances and payloads, since SQL cannot decode HTML entities."""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from datetime import timedelta

from enrollsync.definitions import sql_definition
from tests.support import LandingFolder, records


def render_json(value) -> str:
    """Serialize to compact JSON with upper-case hex digits in Unicode escapes."""
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        r"\\(u....|.)", lambda match: match[0][:2] + match[0][2:].upper(), text
    )


def build_payload(properties: dict, crm_id: int | None = None) -> str:
    return render_json(
        {"properties": properties}
        if crm_id is None
        else {"id": crm_id, "properties": properties}
    )


def display_name(row: dict) -> str:
    return f"{row['lastname']} {row['firstname']}: {html.unescape(row['course_name'])}"


def instances(landing: LandingFolder) -> list[dict]:
    return [
        {"instance_name": display_name(row), **row}
        for row in records(landing.defined("unnamed_instances"))
    ]


def staged(landing: LandingFolder) -> dict[tuple[str, str], dict]:
    """Return the properties of every staged record, keyed by object type and record key."""
    return {
        **{
            ("contacts", str(row["lms_user_id"])): row
            for row in records(landing.defined("stage_contacts"))
        },
        **{
            ("courses", str(row["lms_course_id"])): row
            for row in records(landing.defined("stage_courses"))
        },
        **{
            ("instances", f"{row['lms_user_id']}:{row['lms_course_id']}"): row
            for row in instances(landing)
        },
    }


def index_by_record(
    landing: LandingFolder, definition: str, column: str
) -> dict[tuple[str, str], int]:
    """Return the non-null values of a SQL definition's column, keyed by object type and record key."""
    rows = records(landing.defined(definition))
    return {
        (row["object_type"], row["record_key"]): row[column]
        for row in rows
        if row[column] is not None
    }


def record_messages(landing: LandingFolder) -> list[tuple]:
    ids = index_by_record(landing, "stored_ids", "crm_id")
    return [
        (
            object_type,
            "update" if (object_type, key) in ids else "create",
            key,
            build_payload(properties, ids.get((object_type, key))),
        )
        for (object_type, key), properties in staged(landing).items()
    ]


def expected_retry_messages(landing: LandingFolder) -> list[tuple]:
    properties = staged(landing)
    conflicts = index_by_record(landing, "answered_creates", "existing_id")
    return [
        (object_type, "retry", key, build_payload(properties[object_type, key], crm_id))
        for (object_type, key), crm_id in conflicts.items()
    ]


def expected_link_messages(landing: LandingFolder, definition: str) -> list[tuple]:
    return [
        (
            "instances",
            "link_contact" if edge["edge_type"].endswith("contact") else "link_course",
            f"{edge['lms_user_id']}:{edge['lms_course_id']}",
            render_json(
                {
                    "from": {"id": str(edge["from_id"])},
                    "to": {"id": str(edge["to_id"])},
                    "type": edge["edge_type"],
                }
            ),
        )
        for edge in records(landing.defined(definition))
    ]


def expected_outbox(landing: LandingFolder) -> list[tuple]:
    """Return every message of a full run as (object type, action, record key, payload)."""
    added_options = records(landing.defined("publish_template_options"))
    return [
        *(
            (option["object_type"], "add_option", option["value"], option["payload"])
            for option in added_options
        ),
        *record_messages(landing),
        *expected_retry_messages(landing),
        *expected_link_messages(landing, "merged_edges"),
    ]


def expected_releases(landing: LandingFolder) -> list[tuple]:
    """Simulate the continuous sync run by run and return the messages sent for held records, without payloads."""
    polls = landing.query(
        "SELECT polled_at FROM user_list UNION SELECT polled_at FROM course_list ORDER BY 1"
    )
    sync_log = records(landing.defined("sync_stream"))
    replies = records(landing.defined("own_replies"))
    requested_at, holds, releases = {}, {}, []
    for run_start in polls["polled_at"].to_pylist():
        replies_cte = f"WITH crm_replies AS (FROM main.crm_replies WHERE received_at < '{run_start}')"
        id_history = records(
            landing.query(f"{replies_cte} FROM ({sql_definition('merge_id_history')})")
        )
        ids = {
            (row["object_type"], row["record_key"]): row["crm_id"] for row in id_history
        }
        staged_keys = {
            (row["object_type"], row["record_key"])
            for row in sync_log
            if row["run_start"] == run_start
        }
        for key in staged_keys | set(holds):
            record_replies = [
                row for row in replies if (row["object_type"], row["record_key"]) == key
            ]
            record_replies = sorted(
                (row for row in record_replies if row["received_at"] < run_start),
                key=lambda row: row["ack_ord"],
            )
            crm_id = ids.get(key)
            existing_ids = [
                row["existing_id"]
                for row in record_replies
                if row["existing_id"] is not None
            ]
            held_since, staged_at = holds.get(key, (run_start, run_start))
            staged_at = run_start if key in staged_keys else staged_at
            if (
                crm_id is None
                and key in requested_at
                and all(
                    row["received_at"] < requested_at[key] for row in record_replies
                )
            ):
                holds[key] = held_since, staged_at
                continue
            if crm_id is not None:
                action = "update"
            elif existing_ids and key not in staged_keys:
                action, crm_id = "retry", existing_ids[-1]
            else:
                action, requested_at[key] = (
                    "create" if key in staged_keys else "resend"
                ), run_start
            if holds.pop(key, None):
                releases.append(
                    (run_start, *key, held_since, staged_at, action, crm_id)
                )
    return releases


def create_attempts(
    landing: LandingFolder, timeout: timedelta = timedelta(hours=48)
) -> list[tuple]:
    """Simulate the continuous sync run by run and return its ledger of create attempts, without payloads."""
    polls = landing.query(
        "SELECT polled_at FROM user_list UNION SELECT polled_at FROM course_list ORDER BY 1"
    )
    run_starts = polls["polled_at"].to_pylist()
    run_starts.append(
        max(run_starts + landing.read("crm_replies")["received_at"].to_pylist())
        + timedelta(seconds=1)
    )
    sync_log = records(landing.defined("sync_stream"))
    replies = records(landing.defined("own_replies"))
    attempt_counts = Counter()
    pending = {}
    conflicted = set()
    closed_attempts = []
    for run_start in run_starts:
        replies_cte = f"WITH crm_replies AS (FROM main.crm_replies WHERE received_at < '{run_start}')"
        id_history = records(
            landing.query(f"{replies_cte} FROM ({sql_definition('merge_id_history')})")
        )
        ids = {
            (row["object_type"], row["record_key"]): row["crm_id"]
            for row in id_history
            if row["crm_id"] is not None
        }
        candidate_keys = {
            (row["object_type"], row["record_key"])
            for row in sync_log
            if row["run_start"] == run_start
        }
        for key, sent_at in list(pending.items()):
            record_replies = [
                row for row in replies if (row["object_type"], row["record_key"]) == key
            ]
            record_replies = [
                row
                for row in record_replies
                if sent_at <= row["received_at"] < run_start
            ]
            last_reply = max(record_replies, key=lambda row: row["ack_ord"], default={})
            crm_id = ids.get(key, last_reply.get("existing_id"))
            if crm_id is not None:
                outcome = "created" if key in ids else "conflict"
            elif last_reply:
                outcome = (
                    "refused"
                    if last_reply["status_code"] // 100 == 4
                    and last_reply["status_code"] != 429
                    else "failed"
                )
            elif run_start - sent_at >= timeout:
                outcome = "expired"
            else:
                continue
            closed_attempts.append(
                (
                    *key,
                    attempt_counts[key],
                    pending.pop(key),
                    outcome,
                    run_start,
                    last_reply.get("ack_ord"),
                    crm_id,
                )
            )
            conflicted |= {key} if outcome == "conflict" else set()
            candidate_keys |= {key} if outcome in ("failed", "expired") else set()
        for key in candidate_keys - ids.keys() - pending.keys() - conflicted:
            attempt_counts[key] += 1
            pending[key] = run_start
    return closed_attempts + [
        (*key, attempt_counts[key], sent_at, "open", None, None, None)
        for key, sent_at in pending.items()
    ]
