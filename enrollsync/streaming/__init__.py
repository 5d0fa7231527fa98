"""Structured Streaming jobs that update tables incrementally as files arrive and resume from checkpoints."""

from enrollsync.streaming.contacts import stream_contact_upserts
from enrollsync.streaming.health import stream_response_health
from enrollsync.streaming.ledger import stream_create_ledger
from enrollsync.streaming.progress import stream_progress_changes
from enrollsync.streaming.replies import stream_associations, stream_id_history
from enrollsync.streaming.sync import released_records, sync_stream
from enrollsync.streaming.timeline import (
    stream_assignment_answers,
    stream_study_sessions,
)

__all__ = [
    "released_records",
    "stream_assignment_answers",
    "stream_associations",
    "stream_contact_upserts",
    "stream_create_ledger",
    "stream_id_history",
    "stream_progress_changes",
    "stream_response_health",
    "stream_study_sessions",
    "sync_stream",
]
