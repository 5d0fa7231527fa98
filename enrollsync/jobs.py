"""Registry of all jobs by name. Each job takes a SparkSession and an input directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from enrollsync import audits, learning, plans, reports, streaming

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (plans, streaming, audits, reports, learning)
    for name in package.__all__
}

# These jobs resume from saved state. Without persistent directories, every run would create the same records again.
STATEFUL_JOBS = {
    "adopt_existing_ids",
    "follow_up",
    "index_landing",
    "list_attempts",
    "merge_id_history",
    "publish_template_options",
    "released_records",
    "stream_create_ledger",
    "sync_from_responses",
    "sync_initial_load",
    "sync_next_run",
    "sync_run",
    "sync_stream",
}
