"""Incremental sync of users, courses and enrollments from a learning platform (LMS) to a CRM, on Spark."""

__version__ = "0.1.0"
