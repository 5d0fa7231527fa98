"""Sinks for job output: atomically published tables, the outbox and the state persisted between runs."""
