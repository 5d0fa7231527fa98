"""Codes, numbers, names and JSON. The broken JSON is made up for the tests."""

import html.entities
import json

from pyspark.sql.functions import col

from enrollsync.functions import codes, numbers
from enrollsync.functions.json_text import (
    raw_element_text,
    compact_json,
    is_object,
    parse_json_strict,
)
from enrollsync.functions.text import decode_entities, email_validation_error
from tests.support import evaluate_expressions, generate_typos


def check(spark, expected, *expressions):
    assert (
        dict(zip(expected, evaluate_expressions(spark, list(expected), *expressions)))
        == expected
    )


def test_parses_course_code_parts(spark):
    expected = {
        "01LEAD-101-T": ("LEAD-101", "T", True),
        "22LEAD-101-C7": ("LEAD-101", "C7", False),
        "ABC-t": ("ABC", "t", False),
        "ABC-": ("ABC", "", False),
        "NODASH": ("", "NODASH", False),
        "123": ("", "", False),
        "7T": ("", "T", True),
        "12-34-T": ("-34", "T", True),
        None: (None, None, None),
    }
    check(
        spark,
        expected,
        codes.template_code("text"),
        codes.code_suffix("text"),
        codes.is_template("text"),
    )


def test_template_label_strips_template_marker(spark):
    expected = {
        "A (Template)": "A",
        "A (template) B (TEMPLATE)": "A B",
        "A(Template)": "A(Template)",
        "A (Tem (Template)plate)": "A (Template)",
        None: None,
    }
    check(spark, expected, codes.template_label("text"))


def test_parses_numeric_strings(spark):
    expected = {
        "007": (7, 7, 7000),
        " -7 ": (None, -7, -7000),
        "50.00": (None, 50, None),
        "33.3": (None, None, None),
        "80%": (None, None, None),
        "7\n": (None, None, None),
        "9" * 18: (10**18 - 1, None, None),
        "": (None, None, None),
    }
    text_col = col("text")
    check(
        spark,
        expected,
        numbers.parse_digits(text_col),
        numbers.parse_integer(text_col),
        numbers.epoch_seconds_to_ms(text_col),
    )


def test_html_entities_are_decoded_once(spark):
    expected = {
        "R&amp;D": "R&D",
        "&amp;amp;": "&amp;",
        "&copy 2024 &#150; &#x41;": "© 2024 – A",
        "&zzq; & more": "&zzq; & more",
        **{
            f"A&#{code_point};B": "AB"
            for code_point in ("1", "11", "x1f", "127", "xFDD0", "xFFFF", "x10FFFE")
        },
        "A\x01\uffffB&amp;": "A\x01\uffffB&",
        "&#0;&#9;&#12;&#13;&#129;&#xD800;": "\ufffd\t\f\r\x81\ufffd",
        "&#" + "0" * 5000 + "65;": "A",
        "&#" + "9" * 5000 + ";": "�",
        "plain": "plain",
        None: None,
        **{f"<&{name}>": f"<{value}>" for name, value in html.entities.html5.items()},
    }
    check(spark, expected, decode_entities(col("text")))


def test_email_validation_errors(spark):
    expected = {
        "É.x@Mail.Example": None,
        "a@b.example ": "white_space",
        "a.example": "at_sign",
        "@b.example": "at_sign",
        "a@b@c.example": "at_sign",
        "a.b@example": "domain",
        "a@b..example": "domain",
        "a@b.example.": "domain",
    }
    check(spark, expected, email_validation_error(col("text")))


def test_json_is_compact_and_preserves_nulls(spark):
    expected = {
        None: '{"text":null}',
        'é/😀"\\\t\x1f\x7f': '{"text":"é/😀\\"\\\\\\t\\u001F\x7f"}',
    }
    check(spark, expected, compact_json("text"))


def test_parses_only_well_formed_json_matching_schema(spark):
    invalid_inputs = [
        "[1",
        "[1] x",
        "[1][2]",
        "[1],",
        "['1']",
        "[NaN]",
        "[01]",
        '{"a":1}',
        '"[1]"',
        "",
        "null",
        None,
    ]
    expected = {
        ' [1, {"a": 2}, null] ': ["1", '{"a":2}', None],
        "[]": [],
        **dict.fromkeys(invalid_inputs),
    }
    check(spark, expected, parse_json_strict("text", "array<string>"))


def test_strict_parser_rejects_injection_into_json_envelope(spark):
    suffixes = [
        ',"k":1',
        ',"k":null',
        ',"closed":true} x',
        ",[2]",
        "}} x",
        '},"x":{"y":1',
        '},"sealed":{"<0":[2]',
    ]
    check(
        spark,
        dict.fromkeys(f"[1]{suffix}" for suffix in suffixes),
        parse_json_strict("text", "array<string>"),
    )
    object_cases = dict.fromkeys(f'{{"id":7}}{suffix}' for suffix in suffixes)
    check(spark, object_cases, parse_json_strict("text", "struct<id string>"))


def test_object_like_string_is_not_an_object_and_preserves_raw_text(spark):
    first_element = parse_json_strict("text", "array<string>")[0]
    expected = {
        '["{oops"]': (False, "{oops"),
        '[{"a":["{b"],"{c":1}]': (True, '{"a":["{b"],"{c":1}'),
    }
    check(spark, expected, is_object(first_element), raw_element_text(first_element))


def test_strict_parser_agrees_with_stdlib_on_corrupted_json(spark):
    def is_json_array(text):
        try:
            return isinstance(json.loads(text), list)
        except ValueError:
            return False

    bodies = generate_typos(
        ['[{"id":"1","units":[{"id":20},null],"name":"a, \\"b\\""},7]'],
        '{}[]",: 0x',
        each=5000,
    )
    check(
        spark,
        {body: is_json_array(body) for body in bodies},
        parse_json_strict("text", "array<string>").isNotNull(),
    )
