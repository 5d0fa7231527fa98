"""Reports on learner enrollment, activity and course completion."""

from enrollsync.reports.activity import (
    approx_active_learners,
    course_unit_funnel,
    weekly_learner_retention,
)
from enrollsync.reports.completion import (
    approx_study_time_quantiles,
    co_enrolled_courses,
    course_completion_report,
    learner_transcripts,
    template_cohort_rollup,
)
from enrollsync.reports.follow_ups import (
    assignment_deadline_status,
    live_session_clashes,
    stalled_learners,
)

__all__ = [
    "approx_active_learners",
    "approx_study_time_quantiles",
    "assignment_deadline_status",
    "co_enrolled_courses",
    "course_completion_report",
    "course_unit_funnel",
    "learner_transcripts",
    "live_session_clashes",
    "stalled_learners",
    "template_cohort_rollup",
    "weekly_learner_retention",
]
