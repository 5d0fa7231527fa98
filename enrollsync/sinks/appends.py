"""Idempotent appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from enrollsync.sinks.tables import Table


def append_missing_rows(
    table: Table, df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Append the rows of ``df`` whose key is not already in the table."""
    table.append(
        df.join(table.read(), list(key_columns), "left_anti").select(df.columns)
        if table.exists()
        else df
    )
