"""Fold assignment for cross-fitting, where every row is scored by a model that was not trained on it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod

NUM_FOLDS = 5


def assign_fold(id_column: str) -> Column:
    return pmod(id_column, lit(NUM_FOLDS)).cast("int").alias("fold")
