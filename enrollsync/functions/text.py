"""Normalize and validate names, email addresses and other free text."""

import html
import re
import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    translate,
    when,
)

WHITESPACE = " \t\r\n"

# Placeholder for a missing first or last name in a display name.
MISSING_NAME = "None"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that comparisons do not depend on the locale or Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase the text and strip accents from Latin letters."""
    accented = [
        chr(codepoint)
        for codepoint in range(0xC0, 0x250)
        if len(unicodedata.normalize("NFD", chr(codepoint))) > 1
    ]
    unaccented = [unicodedata.normalize("NFD", letter)[0] for letter in accented]
    return regexp_replace(
        lower(translate(text, "".join(accented), "".join(unaccented))), r"\p{Mn}", ""
    )


def decode_entities(text: Column) -> Column:
    """Decode HTML entities in a single pass, following the HTML5 rules for text.

    Spark has no built-in function for this. Only values containing an ampersand are sent to the UDF, and each
    distinct value is decoded once per Arrow batch.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    @arrow_udf("string")
    def unescape(values: pa.Array) -> pa.Array:
        # Python cannot convert thousands of digits to an int. Eight significant digits already exceed Unicode's range.
        numeric_entity = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
        encoded = values.dictionary_encode()
        decoded = [
            html.unescape(numeric_entity.sub(r"&#\1", value))
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(decoded, values.type).take(encoded.indices)

    return coalesce(unescape(when(text.contains("&"), text)), text)


def instance_name(last_name: str, first_name: str, course_name: str) -> Column:
    """Format ``<last> <first>: <course>`` from the named columns. Only the course name is HTML-decoded."""
    last, first = (
        coalesce(name, lit(MISSING_NAME)) for name in (last_name, first_name)
    )
    return concat(last, lit(" "), first, lit(": "), decode_entities(col(course_name)))


def email_validation_error(email: Column) -> Column:
    """Return the first reason a CRM would reject the email address, or null if there is none."""
    return (
        when(email.rlike(f"[{WHITESPACE}]"), "white_space")
        .when(~email.rlike(r"\A[^@]+@[^@]*\z"), "at_sign")
        .when(email.rlike(r"(?s)@(?:[^.]*\z|\.|.*\.(?:\.|\z))"), "domain")
    )
