"""Treat the full lists as a series of snapshots, one per poll.

After :func:`get_poll_snapshots`, a record has at most one row per poll, so per-record window partitions are bounded
by the number of polls and do not grow with data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array

from enrollsync.operators.keyed import latest_by_key


def get_poll_snapshots(polled_rows: DataFrame) -> DataFrame:
    """Deduplicate to the last ingested row for each poll and record."""
    return latest_by_key(
        polled_rows.filter("id IS NOT NULL"), ["id", "polled_at"], ["src_ord"]
    )


def get_latest_rows(polled_rows: DataFrame) -> DataFrame:
    """Return the last ingested row for each record across all polls."""
    return latest_by_key(polled_rows.filter("id IS NOT NULL"), ["id"], ["src_ord"])


def build_poll_schedule(polled_rows: DataFrame) -> DataFrame:
    """Return each poll with its ``previous_poll`` and ``next_poll``, null for the first and last poll respectively."""
    polls = polled_rows.agg(sort_array(collect_set("polled_at")).alias("polls"))
    return polls.selectExpr(
        """inline(transform(polls, (poll, place) -> named_struct(
            'polled_at', poll, 'previous_poll', get(polls, place - 1), 'next_poll', get(polls, place + 1))))"""
    )
