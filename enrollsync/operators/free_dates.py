"""A second reading of dates that the fixed forms refuse, such as '3rd of May 2024' or 'mid Q3'.

It says how sure each reading is, and never fills a gap from the clock: a missing year is the one that puts
the date nearest to the row's own ``anchor``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    from_csv,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    trim,
    when,
)

from enrollsync.functions.dates import DAY_SECONDS, MONTHS, wall_time_to_instant
from enrollsync.functions.numbers import parse_digits
from enrollsync.operators.keyed import with_pushdown_barrier

_DATE_PART_PATTERNS = {
    "year": r"\d{4}|\d\d",
    "fullyear": r"\d{4}",
    "month": r"\d\d?",
    "name": r"(?<![a-z])(?:sept|"
    + "|".join(f"{month}|{month[:3]}" for month in MONTHS)
    + ")(?![a-z])",
    "day": r"\d\d?",
    "quarter": "[1-4]",
}
_DATE_PART_SCHEMA = "year INT, fullyear INT, month INT, name STRING, day INT, quarter INT, swappable BOOLEAN"


@dataclass(frozen=True)
class DateFormat:
    """A date format. In ``layout``, ``{part}`` is a key of ``_DATE_PART_PATTERNS`` and ``~`` matches any separators.

    If ``swappable`` is set, day and month are swapped when the month is greater than 12.
    """

    layout: str
    swappable: bool = False

    def read(self, text: Column) -> Column:
        """Extract the date parts as a CSV line, or null unless the format matches every digit in the text."""
        pattern = self.layout.replace("~", "[-/., ']*")
        for part, part_pattern in _DATE_PART_PATTERNS.items():
            lookahead = "" if part == "name" else r"(?!\d)"
            pattern = pattern.replace(
                f"{{{part}}}", f"(?<{part}>{part_pattern}){lookahead}"
            )
        full_pattern = rf"(?s)\A\D*?{pattern}\D*\z"
        csv_template = ",".join(
            f"${{{part}}}" if f"{{{part}}}" in self.layout else ""
            for part in _DATE_PART_PATTERNS
        )
        return when(
            text.rlike(full_pattern),
            regexp_replace(text, full_pattern, f"{csv_template},{self.swappable}"),
        )


# The first match wins. Dot-separated dates are day-first; other separators are month-first, as in the strict formats.
DATE_FORMATS = (
    DateFormat("{fullyear}~{month}~{day}"),
    DateFormat("{fullyear}~{name}~{day}"),
    DateFormat("{day}~{name}~{year}"),
    DateFormat("{name}~{day}~{year}"),
    DateFormat(r"{day}\. ?{month}\. ?{year}", swappable=True),
    DateFormat("{month}~{day}~{year}", swappable=True),
    DateFormat("{name}~{fullyear}"),
    DateFormat("{fullyear}~{name}"),
    DateFormat("{name} ?'{year}"),
    DateFormat("{name}~{day}"),
    DateFormat("{day}~{name}"),
    DateFormat(r"\bq{quarter}(?:~{year})?"),
    DateFormat("{fullyear}~q{quarter}"),
    DateFormat("{fullyear}[-/.]{month}"),
    DateFormat("{month}[-/.]{fullyear}"),
    DateFormat("{month}/{day}", swappable=True),
    DateFormat(r"\b(?:early|start|beginning|mid|middle|late|end|in)~{name}"),
)

# A hyphen directly after the minutes indicates a time range, as in 9:00-10:00, rather than a UTC offset.
_UTC_OFFSET_PATTERN = (
    r"(?:(?:utc|gmt)[+-]|\+|(?<=:\d\d:\d\d|\d{3})-)\d\d:?\d\d|(?:z|utc|gmt)\b"
)
_TIME_RANGE_END_PATTERN = r" ?(?:-|–|to|until) ?\d\d?:\d\d(?! ?[ap]\.?m)"

# Captures hour, minute, second, AM/PM and UTC offset. An hour without minutes requires AM/PM.
_TIME_PATTERN = (
    r"(?:(?<=\d)t|(?<![\d:]))(\d\d?)(?=:\d\d| ?[ap]\.?m\b)(?::(\d\d)(?::(\d\d)(?:\.\d+)?)?)?"
    rf"(?: ?([ap])\.?m\b\.?)?(?: ?({_UTC_OFFSET_PATTERN})|{_TIME_RANGE_END_PATTERN})?"
)
_FILLER_PATTERN = r"(?<=\d)(?:st|nd|rd|th)\b|\b(?:of|the)\b"

# Ordinal words for days of the month, 1 to 31.
_UNIT_ORDINALS = "first second third fourth fifth sixth seventh eighth ninth".split()
_TEEN_ORDINALS = "tenth eleventh twelfth thirteenth fourteenth fifteenth sixteenth seventeenth eighteenth nineteenth".split()
_DAY_ORDINALS = [
    *_UNIT_ORDINALS,
    *_TEEN_ORDINALS,
    "twentieth",
    *(f"twenty-{unit}" for unit in _UNIT_ORDINALS),
    "thirtieth",
    "thirty-first",
]
_NUMBER_WORDS = {
    "noon": "12:00",
    **{word: str(day) for day, word in enumerate(_DAY_ORDINALS, 1)},
}


def _normalize_number_words(column: str) -> Column:
    """Lowercase the column and replace spelled-out days and 'noon' with digits."""
    map_entries = ", ".join(
        f"'{word}', '{number}'" for word, number in _NUMBER_WORDS.items()
    )
    hyphenated = rf"regexp_replace(lower({column}), r'\b(twenty|thirty) ', '$1-')"
    tokens = f"regexp_extract_all({hyphenated}, '[a-z-]+|[^a-z-]+', 0)"
    return expr(
        f"array_join(transform({tokens}, piece -> coalesce(map({map_entries})[piece], piece)), '')"
    )


def _extract_time_of_day(df: DataFrame) -> DataFrame:
    """Extract the time of day from ``text`` and store the remaining text in ``bare``.

    Adds ``has_time``, ``seconds`` since midnight (null for an invalid time) and ``utc_offset`` in seconds.
    """
    normalized_df = with_pushdown_barrier(df, "plain", _normalize_number_words("text"))
    field_names = ("hour", "minute", "second", "half", "zone")
    time_parts = struct(
        *(
            regexp_extract("plain", _TIME_PATTERN, group).alias(name)
            for group, name in enumerate(field_names, 1)
        )
    )
    # Only the first time is removed. A second one leaves extra digits, so no date format will match.
    date_text = regexp_replace(
        array_join(split("plain", _TIME_PATTERN, 2), " "), _FILLER_PATTERN, " "
    )
    return with_pushdown_barrier(
        with_pushdown_barrier(normalized_df, "clock", time_parts), "bare", date_text
    ).selectExpr(
        "*",
        *(f"int('0' || clock.{name}) AS {name}" for name in field_names[:3]),
        "clock.hour != '' AS has_time",
        r"coalesce(try_cast(regexp_replace(clock.zone, r'[^-+\d]', '') AS INT), 0) AS hhmm",
        """CASE
            WHEN minute > 59 OR second > 59 OR abs(hhmm) > 2359 OR abs(hhmm) % 100 > 59 THEN NULL
            WHEN clock.half = '' AND hour < 24 THEN hour
            WHEN hour BETWEEN 1 AND 12 THEN hour % 12 + if(clock.half = 'p', 12, 0)
        END * 3600 + minute * 60 + second AS seconds""",
        "if(clock.zone = '', NULL, hhmm DIV 100 * 3600 + hhmm % 100 * 60) AS utc_offset",
    )


def _extract_date_parts(df: DataFrame) -> DataFrame:
    """Parse ``year``, ``month`` and ``day`` from ``bare``, and add ``months``, the period length for dates with no day."""
    csv_line = coalesce(
        *(date_format.read(col("bare")) for date_format in DATE_FORMATS)
    )
    month_abbreviations = ", ".join(f"'{month[:3]}'" for month in MONTHS)
    should_swap = "part.swappable AND part.month > 12"
    return with_pushdown_barrier(
        df, "part", from_csv(csv_line, _DATE_PART_SCHEMA)
    ).selectExpr(
        "*",
        """coalesce(
            part.fullyear,
            part.year + CASE WHEN part.year < 70 THEN 2000 WHEN part.year < 100 THEN 1900 ELSE 0 END) AS year""",
        f"""coalesce(
            if({should_swap}, part.day, part.month),
            3 * part.quarter - 2,
            int(array_position(array({month_abbreviations}), left(part.name, 3)))) AS month""",
        f"if({should_swap}, part.month, part.day) AS day",
        "if(part.quarter IS NULL, 1, 3) AS months",
    )


def _with_date(parts_df: DataFrame) -> DataFrame:
    """Add ``date`` from the parsed parts, using a representative day if only a month or quarter is given."""
    candidate_years = "if(year IS NULL, sequence(year(anchor) - 2, year(anchor) + 2), array(nullif(year, 0)))"
    candidate_starts = f"transform({candidate_years}, y -> date(try_make_timestamp_ntz(y, month, coalesce(day, 1), 0, 0, 0)))"
    nearest_start = f"array_min(transform(array_compact({candidate_starts}), s -> struct(abs(datediff(s, anchor)), s AS start))).start"
    return with_pushdown_barrier(parts_df, "start", expr(nearest_start)).selectExpr(
        "*",
        "datediff(add_months(start, months), start) - 1 AS further_days",
        r"""date_add(start, CASE
            WHEN day IS NOT NULL THEN 0
            WHEN bare RLIKE r'\bmid(dle)?\b' THEN int(further_days DIV 2)
            WHEN bare RLIKE r'\b(late|end)\b' THEN further_days
            ELSE 0
        END) AS date""",
    )


def read_free_dates(df: DataFrame, time_zone: str) -> DataFrame:
    """Parse free-text dates, adding ``epoch_ms``, ``precision``, ``year_assumed`` and ``outcome``.

    ``df`` must have ``text``, ``anchor`` and ``local`` columns. If ``local`` is true, the text is wall-clock time in
    ``time_zone`` unless it includes an offset. Otherwise it is UTC wall-clock time, as in staging.

    ``outcome`` is 'recovered' for a complete date, 'estimated' if the year or day was inferred, 'impossible' for an
    invalid day or time, and 'no_date' if no format matches. A month or quarter resolves to its first day, or to its
    middle or last day if the text says so.
    """
    dates_df = _with_date(_extract_date_parts(_extract_time_of_day(df)))
    wall_times_df = with_pushdown_barrier(
        dates_df,
        "wall",
        expr(f"timestamp_seconds(unix_date(date) * {DAY_SECONDS}L + seconds)"),
    )
    instants_df = wall_times_df.withColumns(
        {
            "stamp": parse_digits(trim("text"), most=15),
            "instant": wall_time_to_instant("wall", time_zone),
        }
    )
    return instants_df.selectExpr(
        *df.columns,
        """1000 * CASE
            WHEN stamp IS NOT NULL THEN stamp
            WHEN NOT local THEN unix_seconds(wall)
            ELSE coalesce(unix_seconds(wall) - utc_offset, unix_seconds(instant))
        END AS epoch_ms""",
        """CASE
            WHEN epoch_ms IS NULL THEN NULL
            WHEN stamp IS NOT NULL OR has_time AND day IS NOT NULL THEN 'time'
            WHEN day IS NOT NULL THEN 'day'
            ELSE if(months = 1, 'month', 'quarter')
        END AS precision""",
        "wall IS NOT NULL AND year IS NULL AS year_assumed",
        """CASE
            WHEN epoch_ms IS NULL THEN if(part IS NULL, 'no_date', 'impossible')
            WHEN year_assumed OR precision IN ('month', 'quarter') THEN 'estimated'
            ELSE 'recovered'
        END AS outcome""",
    )
