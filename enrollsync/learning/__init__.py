"""Models trained on the synced data to produce scores, suggestions and segments for the CRM."""

from enrollsync.learning.completion import predict_completion
from enrollsync.learning.recommendations import recommend_courses
from enrollsync.learning.segments import learner_segments
from enrollsync.learning.templates import suggest_course_templates

__all__ = [
    "learner_segments",
    "predict_completion",
    "recommend_courses",
    "suggest_course_templates",
]
