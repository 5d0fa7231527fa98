"""Parse manually entered dates without depending on Python UDFs, the system clock or the session time zone.

Supported date formats are ``yyyy-MM-dd``, ``M/d/yyyy`` (day first only if the first number exceeds 12) and
``Month d, yyyy``. A time ``H:mm[:ss[.fraction]]`` may follow, then AM, PM or an offset. Leading and trailing words
without digits are ignored. Partial and nonexistent dates are invalid.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    lit,
    octet_length,
    regexp_replace,
    try_to_timestamp,
    unix_seconds,
    when,
)

from enrollsync.functions.numbers import parse_digits, floor_div

DAY_SECONDS = 86_400
DAY_MICROS = DAY_SECONDS * 1_000_000

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_YEAR = r"(?!0000)\d{4}"
_MONTH_NAME = "|".join(f"{month}|{month[:3]}" for month in MONTHS)
_DATE = "|".join(
    [
        rf"(?<y1>{_YEAR})-(?<m1>\d\d)-(?<d1>\d\d)",
        rf"(?<m2>1[0-2]|0?\d)/(?<d2>\d\d?)/(?<y2>{_YEAR})",
        rf"(?<d3>\d\d)/(?<m3>\d\d?)/(?<y3>{_YEAR})",
        rf"(?=(?<m4>[a-z]{{3}}))(?:{_MONTH_NAME}) (?<d4>\d\d?), (?<y4>{_YEAR})",
    ]
)
_TIME = r"(?:t|,? )(?<minutes>\d\d?:\d\d)(?:(?<seconds>:\d\d)(?:\.\d+)?)?"
_OFFSET = r"z|[+-](?:[01]\d|2[0-3]):[0-5]\d"

# Every input format is normalized to this one. Spark's strict parser then rejects nonexistent dates and times.
_CANONICAL_REPLACEMENT = "${y1}${y2}${y3}${y4}-${m1}${m2}${m3}${m4}-${d1}${d2}${d3}${d4} ${half}${minutes}${seconds}Z"
_CANONICAL_FORMAT = "yyyy-[M][MMM]-d [ah:mm][H:mm][:ss]X"


def parse_wall_time(text: Column | str, allow_offset: bool) -> Column:
    """Parse the date and time in the text as a UTC timestamp, or return null if the text is invalid.

    Fractional seconds are dropped. An offset is accepted only if ``allow_offset`` is set, and is then ignored.
    """
    time_suffix = f" (?<half>[ap]m)|{_OFFSET}" if allow_offset else " (?<half>[ap]m)"
    # The catch-all alternative consumes unsupported text so that it cannot be mistaken for the canonical format.
    pattern = (
        rf"(?is)\A(?:(?:\D* )?(?:{_DATE})(?:{_TIME}(?:{time_suffix})?)?(?: \D*)?|.*)\z"
    )
    return try_to_timestamp(
        regexp_replace(text, pattern, _CANONICAL_REPLACEMENT), lit(_CANONICAL_FORMAT)
    )


def epoch_ms(text: Column) -> Column:
    """Convert text to epoch milliseconds, or return null if it is null, empty or invalid.

    Digit-only text is treated as epoch seconds. Other text is parsed as UTC wall time, ignoring any offset.
    """
    parsed_seconds = when(
        octet_length(text) > 0, unix_seconds(parse_wall_time(text, allow_offset=True))
    )
    return coalesce(parse_digits(text, most=15), parsed_seconds) * 1000


def is_blank_or_parsed(raw_col: str, parsed_col: str) -> Column:
    """Check whether ``raw_col`` is null or empty, or was successfully parsed into ``parsed_col``."""
    return expr(f"{parsed_col} IS NOT NULL OR {raw_col} IS NULL OR {raw_col} = ''")


def wall_time_to_instant(wall_col: str, zone: str) -> Column:
    """Convert the :func:`parse_wall_time` result in ``wall_col`` from local time in ``zone`` to an instant.

    Wall times that are ambiguous or skipped during a DST transition resolve to standard time.
    """
    # Spark resolves a skipped wall time to standard time, but an ambiguous one to its first occurrence.
    # The second occurrence exists if the next day's offset also round-trips to the same wall time.
    tz = ZoneInfo(zone).key
    candidate = (
        f"to_utc_timestamp({wall_col} + INTERVAL 23 HOURS, '{tz}') - INTERVAL 23 HOURS"
    )
    return expr(
        f"if(from_utc_timestamp({candidate}, '{tz}') = {wall_col}, {candidate}, to_utc_timestamp({wall_col}, '{tz}'))"
    )


def time_label(wall_col: str, instant_col: str, zone: str) -> Column:
    """Format a label such as ``18:00:00 EDT`` from a wall time and its :func:`wall_time_to_instant` result.

    Offsets that the zone has not used since 1970 fall back to the standard time abbreviation.
    """
    samples = [
        datetime(year, month, 15, tzinfo=ZoneInfo(zone))
        for year in range(1970, 2038)
        for month in (1, 7)
    ]
    labels_by_offset = {
        int(sample.utcoffset().total_seconds()): sample.tzname() for sample in samples
    }
    standard_label = min(samples[-2:], key=datetime.utcoffset).tzname()
    when_clauses = " ".join(
        f"WHEN {offset} THEN '{label}'" for offset, label in labels_by_offset.items()
    )
    return expr(
        f"""format_string('%02d:%02d:%02d %s',
            pmod(unix_seconds({wall_col}), 86400) DIV 3600,
            pmod(unix_seconds({wall_col}), 3600) DIV 60,
            pmod(unix_seconds({wall_col}), 60),
            CASE unix_seconds({wall_col}) - unix_seconds({instant_col}) {when_clauses} ELSE '{standard_label}' END)"""
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor_div(unix_seconds(timestamp), DAY_SECONDS).cast("int")
    )
