from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from enrollsync.functions.dates import epoch_ms
from enrollsync.operators.courses import with_session
from enrollsync.operators.free_dates import read_free_dates
from enrollsync.plans import (
    localize_sessions,
    normalize_timestamps,
    parse_free_text_dates,
)
from tests.support import (
    make_course,
    evaluate_expressions,
    frame,
    generate_typos,
    records,
    rows,
)


def to_epoch_ms(*parts, zone=UTC):
    return int(datetime(*parts, tzinfo=zone).timestamp()) * 1000


def test_parses_fixed_date_formats(spark):
    expected = {
        "1660673266": 1660673266000,
        "20220816": 20220816000,
        "2022-08-16T18:07:46.987654": 1660673266000,
        "2022-08-16T18:07:46-04:00": 1660673266000,
        "16/08/2022, 18:07:46": 1660673266000,
        "05/08/2022": to_epoch_ms(2022, 5, 8),
        "12/1/2022": to_epoch_ms(2022, 12, 1),
        "August 16, 2022 6:00 PM": to_epoch_ms(2022, 8, 16, 18),
        "AUG 06, 2022, 12:05:09 am": to_epoch_ms(2022, 8, 6, 0, 5, 9),
        "  Due by 08/16/2022 at the latest ": to_epoch_ms(2022, 8, 16),
        "2022-08-16 6:00 pmish": to_epoch_ms(2022, 8, 16, 6),
        "2024-10-06 02:30": to_epoch_ms(2024, 10, 6, 2, 30),
    }
    assert (
        dict(
            zip(
                expected,
                evaluate_expressions(spark, list(expected), epoch_ms(col("text"))),
            )
        )
        == expected
    )


def test_partial_and_invalid_dates_are_null(spark):
    texts = [
        None,
        "",
        " ",
        "TBD",
        "August 16",
        "2022-08",
        "2022-8-16",
        "02/30/2024",
        "2022-08-16 25:10",
        "1" * 16,
    ]
    texts += [
        "2022-8-16 Z",
        "8/16/22",
        "Augu 16, 2022",
        "2022-08-16 2022-08-17",
        "2022-08-16 6:00 PM-04:00",
    ]
    texts += [
        "2022-08-16T18:00+99:99",
        "2022-08-16T18:00+24:00",
        "2022-08-16T18:00-04:60",
    ]
    assert evaluate_expressions(spark, texts, epoch_ms(col("text"))) == [None] * len(
        texts
    )


def sessions(spark, texts, zone):
    localized_df = with_session(
        frame(spark, "custom_field_5", [(text,) for text in texts]), zone
    )
    return {
        row.pop("custom_field_5"): tuple(row.values()) for row in records(localized_df)
    }


def test_localizes_sessions_to_eastern_time(spark):
    expected = {
        "2022-01-15 12:00:00": (1642266000000, "12:00:00 EST", True),
        "2022-08-16 18:00:00": (1660687200000, "18:00:00 EDT", True),
        "2022-03-13 02:30": (1647156600000, "02:30:00 EST", True),
        "2022-11-06 01:30": (1667716200000, "01:30:00 EST", True),
        None: (None, None, True),
        "": (None, None, False),
        "1660687200": (None, None, False),
        "2022-08-16T18:00:00-04:00": (None, None, False),
        "2022-08-16T18:00:00Z": (None, None, False),
    }
    assert sessions(spark, expected, "US/Eastern") == expected


@pytest.mark.parametrize(
    "zone", ["US/Eastern", "Europe/Berlin", "Australia/Lord_Howe", "Asia/Kolkata"]
)
def test_sessions_match_zoneinfo_for_full_year(spark, zone):
    expected = {}
    for step in range(366 * 48):
        naive_dt = datetime(2024, 1, 1) + step * timedelta(minutes=30)
        aware_dt = min(
            (naive_dt.replace(tzinfo=ZoneInfo(zone), fold=fold) for fold in (0, 1)),
            key=datetime.utcoffset,
        )
        expected[str(naive_dt)] = (
            int(aware_dt.timestamp()) * 1000,
            f"{aware_dt:%H:%M:%S %Z}",
            True,
        )
    assert sessions(spark, expected, zone) == expected


def test_malformed_date_parsing_matches_sql_definitions(spark, landing):
    texts = [
        "2024-03-10T02:30:15.5-04:00",
        "Due 12/11/2024, 11:05 pm sharp",
        "February 29, 2024 12:00 AM",
        "17300000",
    ]
    typos = generate_typos(texts, "0123456789 :/-,.TZ+apm", each=1500)
    landing.add(
        course_list=[
            make_course(n, n, custom_field_3=text, custom_field_5=text)
            for n, text in enumerate(typos)
        ]
    )
    assert rows(normalize_timestamps(spark, landing.path)) == rows(
        landing.defined("normalize_timestamps")
    )
    assert rows(localize_sessions(spark, landing.path)) == rows(
        landing.defined("localize_sessions")
    )


def parse_free_form_dates(spark, texts, local=False):
    input_df = frame(
        spark, "text anchor local", [(text, date(2024, 11, 4), local) for text in texts]
    )
    parsed_rows = records(read_free_dates(input_df, "US/Eastern"))
    return {
        row["text"]: (row["epoch_ms"], row["precision"], row["outcome"])
        for row in parsed_rows
    }


def test_parses_free_form_dates(spark):
    may_3 = (to_epoch_ms(2024, 5, 3), "day", "recovered")
    expected = {
        "3rd of May 2024": may_3,
        "Friday, the 3rd of may, 2024": may_3,
        "May 3rd '24": may_3,
        "03-MAY-24": may_3,
        "3may2024": may_3,
        "the Third of May, 2024": may_3,
        "May twenty first, 2024 at noon": (
            to_epoch_ms(2024, 5, 21, 12),
            "time",
            "recovered",
        ),
        "2024.05.03": may_3,
        "2024/5/3": may_3,
        "3.5.2024": may_3,
        "5-3-24": may_3,
        "due:2024-05-03": may_3,
        "Sept. 5, 2024": (to_epoch_ms(2024, 9, 5), "day", "recovered"),
        "25-12-2024": (to_epoch_ms(2024, 12, 25), "day", "recovered"),
        "3 May 2024 at 6pm": (to_epoch_ms(2024, 5, 3, 18), "time", "recovered"),
        "6:30 p.m. on 3 May 2024": (
            to_epoch_ms(2024, 5, 3, 18, 30),
            "time",
            "recovered",
        ),
        " 1700000000 ": (1700000000000, "time", "recovered"),
        "August 16": (to_epoch_ms(2024, 8, 16), "day", "estimated"),
        "10 Jan": (to_epoch_ms(2025, 1, 10), "day", "estimated"),
        "Feb 29": (to_epoch_ms(2024, 2, 29), "day", "estimated"),
        "2024-08": (to_epoch_ms(2024, 8, 1), "month", "estimated"),
        "end of February 2024": (to_epoch_ms(2024, 2, 29), "month", "estimated"),
        "mid Q3": (to_epoch_ms(2024, 8, 15), "quarter", "estimated"),
        "Q1 2023": (to_epoch_ms(2023, 1, 1), "quarter", "estimated"),
        "02/30/2024": (None, None, "impossible"),
        "14/13/2024": (None, None, "impossible"),
        "2024-05-06 25:10": (None, None, "impossible"),
        "3 May 2024 6:00-7:00 pm": (None, None, "no_date"),
        "TBD": (None, None, "no_date"),
        "we may decide later": (None, None, "no_date"),
        "3 May 2024 or 4 May 2024": (None, None, "no_date"),
    }
    assert parse_free_form_dates(spark, expected) == expected


def test_free_form_dates_round_trip(spark):
    formats = [
        "%d %B %Y",
        "%A %d %b %Y",
        "%Y.%m.%d",
        "%d.%m.%Y",
        "%m-%d-%y",
        "%b %d %Y",
        "%Y %B %d",
    ]
    days = [date(2023, 1, 1) + timedelta(days=step) for step in range(0, 800, 7)]
    expected = {
        day.strftime(fmt): to_epoch_ms(day.year, day.month, day.day)
        for day in days
        for fmt in formats
    }
    assert {
        text: parsed[0]
        for text, parsed in parse_free_form_dates(spark, expected).items()
    } == expected


def test_free_form_sessions_use_explicit_offset_or_default_time_zone(spark):
    expected = {
        "3rd of May 2024 6pm": to_epoch_ms(2024, 5, 3, 22),
        "3 May 2024 9:00-10:00": to_epoch_ms(2024, 5, 3, 13),
        "2024-05-03T18:00:00+05:30": to_epoch_ms(2024, 5, 3, 12, 30),
        "2024-05-03T18:00:00-03:30": to_epoch_ms(2024, 5, 3, 21, 30),
        "2024-05-03T18:00:00Z": to_epoch_ms(2024, 5, 3, 18),
    }
    assert {
        text: parsed[0]
        for text, parsed in parse_free_form_dates(spark, expected, local=True).items()
    } == expected


def test_fallback_parser_covers_exactly_the_invalid_fields(spark, sample):
    date_rows = records(sample.defined("normalize_timestamps"))
    session_rows = [
        {**row, "field": "custom_field_5"}
        for row in records(sample.defined("localize_sessions"))
    ]
    invalid_rows = [row for row in date_rows + session_rows if not row["valid"]]
    assert rows(parse_free_text_dates(spark, sample.path), "src_ord", "field") == rows(
        invalid_rows, "src_ord", "field"
    )
