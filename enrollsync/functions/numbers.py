"""Parse numbers from strings. Invalid or out-of-range values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    substring_index,
    try_multiply,
    when,
)

# HyperLogLog sketches with 2**14 buckets use at most 16 KB and have a standard error of 0.8%.
SKETCH_BITS = 14


def parse_digits(text: Column, most: int = 18) -> Column:
    """Parse a string of only ASCII digits, 1 to ``most`` long. Up to 18 digits always fit in a BIGINT."""
    return when(text.rlike(rf"\A[0-9]{{1,{most}}}\z"), text.try_cast("bigint"))


def parse_integer(text: Column) -> Column:
    """Parse an integer of up to 15 digits, allowing a sign, surrounding spaces and a zero fraction (``50.0``)."""
    integer_part = substring_index(text, ".", 1)
    return when(
        text.rlike(r"\A *[+-]?[0-9]{1,15}(?:\.0+)? *\z"),
        integer_part.try_cast("bigint"),
    )


def epoch_seconds_to_ms(text: Column) -> Column:
    """Convert an update timestamp from epoch seconds to milliseconds. Fractional seconds are invalid."""
    return when(
        text.rlike(r"\A *[+-]?[0-9]{1,15} *\z"),
        try_multiply(text.try_cast("bigint"), lit(1000)),
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, avoiding the precision loss of floating-point division."""
    divisor_col = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor_col), divisor_col)
