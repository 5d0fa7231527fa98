"""Quarantine records that cannot be converted, with a reason, instead of failing the job.

Conversion operators add a ``reason`` column, which is null for valid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``reason`` column."""
    return df.filter("reason IS NULL").drop("reason")


def to_quarantine_rows(
    df: DataFrame, source: str, order: str, raw: Column
) -> DataFrame:
    """Return the invalid rows in the schema shared by all quarantine tables.

    ``src_ord`` is the sequence number of the ingested row, ``position`` is the index in its array (0 if it has none)
    and ``raw`` contains the original values.
    """
    position = coalesce("position", lit(0)) if "position" in df.columns else lit(0)
    return df.filter("reason IS NOT NULL").select(
        lit(source).alias("source"),
        col(order).alias("src_ord"),
        position.alias("position"),
        "reason",
        raw.alias("raw"),
    )
