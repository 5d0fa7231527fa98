"""Jobs that keep the CRM's list of course templates in sync with the LMS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrollsync.model import DEFAULT_RUN, Run
from enrollsync.operators import courses, templates
from enrollsync.operators.messages import build_option_messages
from enrollsync.session import run_concurrently
from enrollsync.sinks.outbox import Outbox
from enrollsync.sinks.state import SyncState
from enrollsync.sources.landing import Landing


def _get_due_courses(landing: Landing, state: SyncState) -> DataFrame:
    """Return the courses due for sync with their parsed code parts. Custom dates are not needed, so are not read."""
    return courses.with_code_parts(
        courses.with_sync_decision(landing["course_list"], state.mark).filter("due")
    )


def template_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the CRM's option lists into ordered catalogs that map template codes to labels."""
    return templates.build_option_lists(Landing(spark, input_dir)["template_property"])


def discover_templates(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find templates that are not yet in the CRM, skipping any whose code or label matches an earlier addition."""
    landing = Landing(spark, input_dir)
    state = SyncState(landing, state_dir)
    return templates.discover_new_templates(
        _get_due_courses(landing, state), state.catalog
    )


def resolve_course_templates(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Resolve each due course's template against the catalog as of that course's position in the source order."""
    landing = Landing(spark, input_dir)
    state = SyncState(landing, state_dir)
    due_courses = _get_due_courses(landing, state)
    eligible_courses = due_courses.filter(
        "code IS NOT NULL AND NOT (is_template AND name IS NULL)"
    )
    resolved_df = templates.resolve_templates(
        eligible_courses,
        state.catalog,
        templates.discover_new_templates(due_courses, state.catalog),
    )
    return resolved_df.select(
        "src_ord", "id", "outcome", "course_template_code", "course_template_name"
    )


def publish_template_options(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    outbox_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Publish each new template to the CRM's option lists for courses and instances, and save the updated catalog.

    Later runs that start from the saved catalog do not resend these templates.
    """
    landing = Landing(spark, input_dir)
    state = SyncState(landing, state_dir)
    new_templates = templates.discover_new_templates(
        _get_due_courses(landing, state), state.catalog
    )
    draft = state.draft("templates")
    # Append, tagged with the state version: a rerun with the same run start finds no new templates, and must
    # not overwrite options that are already in the catalog but may not have been sent yet.
    option_messages, _ = run_concurrently(
        spark,
        lambda: Outbox(spark, outbox_dir, run)
        .section("new_options")
        .append(build_option_messages(new_templates), state.version),
        lambda: draft.table("catalog").replace(
            templates.append_to_catalog(state.catalog, new_templates, run.start_ms)
        ),
    )
    state.commit(draft, ["catalog"])
    return option_messages.selectExpr(
        "object_type", "record_key AS value", "label", "payload"
    )
