"""Reader for landing tables delivered as JSON Lines, where IDs may be numbers or strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from enrollsync.functions.json_text import parse_json_strict
from enrollsync.operators.keyed import with_pushdown_barrier
from enrollsync.sources.schemas import LANDING_SCHEMAS, REQUIRED_COLUMNS


def _integers_to_strings(data_type: DataType) -> DataType:
    """Recursively replace ``LongType`` with ``StringType``, so that both ``7`` and ``"7"`` can be parsed."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _integers_to_strings(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_integers_to_strings(data_type.elementType))
    return StringType() if isinstance(data_type, LongType) else data_type


def read_json_lines(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Recursively read the JSON Lines files in ``input_dir`` using the landing schema of ``table_name``.

    Lines that are malformed, do not match the schema or lack a required value are returned with a rejection
    ``reason``, the ``raw`` text and the source ``file``.
    """
    schema = StructType.fromDDL(LANDING_SCHEMAS[table_name])
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(input_dir)
        .filter("trim(value) != ''")
    )
    # Casting to the declared schema converts IDs to numbers; non-numeric IDs become null.
    record = parse_json_strict(
        "raw", _integers_to_strings(schema).simpleString()
    ).try_cast(schema)
    parsed = with_pushdown_barrier(
        lines.selectExpr("value AS raw", "_metadata.file_path AS file"),
        "record",
        record,
    )
    reason = when(isnull("record"), "broken_line")
    for column in REQUIRED_COLUMNS[table_name]:
        reason = reason.when(isnull(f"record.{column}"), f"bad_{column}")
    diagnostic_columns = [
        when(reason.isNotNull(), col(name)).alias(name) for name in ("raw", "file")
    ]
    return parsed.select("record.*", reason.alias("reason"), *diagnostic_columns)
