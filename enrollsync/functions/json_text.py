"""Strict JSON parsing and compact JSON serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    contains,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}

# Parsing as array<string> strips the quotes from string elements. Strings that start with a brace are prefixed
# with this Unicode noncharacter to distinguish them from objects.
_STRING_MARKER = "\ufdd0"


def compact_json(*fields: Column | str) -> Column:
    """Serialize the fields, in order, as a JSON object. Nulls are kept because they clear a property in the CRM."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """Parse text that contains exactly one JSON value matching the schema; otherwise return null.

    On its own, ``from_json`` ignores trailing text and returns partial results for malformed documents. To detect
    both, the text is wrapped as the first entry of a two-entry map. The keys are derived from a hash of the text,
    so the text cannot inject an entry, close the map or open another one undetected.

    Declare arrays of records as ``array<string>`` and parse each element with :func:`parse_element`,
    so that one malformed element does not invalidate the whole array.
    """
    escaped = when(
        contains(text, lit('"{')),
        regexp_replace(text, r'([\[,]\s*+")\{', f"$1{_STRING_MARKER}{{"),
    )
    text_hash = xxhash64(text).cast("string")
    first_entry = [lit('"<'), text_hash, lit('":'), coalesce(escaped, text)]
    fragments = [
        lit('{"sealed":{'),
        *first_entry,
        lit(',">'),
        text_hash,
        lit('":null}}'),
    ]
    envelope = from_json(
        concat(*fragments),
        f"sealed map<string, {schema}>, damage string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"},
    )

    def extract_payload(parsed: Column) -> Column:
        keys_match = map_keys(parsed["sealed"]) == array(
            concat(lit("<"), text_hash), concat(lit(">"), text_hash)
        )
        return when(
            keys_match & parsed["damage"].isNull(), get(map_values(parsed["sealed"]), 0)
        )

    return transform(array(envelope), extract_payload)[0]


def raw_element_text(element: Column) -> Column:
    """An element of a parsed ``array<string>`` with the characters that it arrived with, for the quarantine."""
    return replace(element, lit(_STRING_MARKER + "{"), lit("{"))


def scalar_text(value: Column) -> Column:
    """Cast a scalar ``variant`` value to a string. Objects and arrays become null."""
    return when(
        ~schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), value.try_cast("string")
    )


def null_if_field_missing(parsed: Column, field: str) -> Column:
    """Return the parsed struct, or null if its ``field`` is null, without parsing the text twice."""
    return get(F.filter(array(parsed), lambda value: value[field].isNotNull()), 0)


def is_object(element: Column) -> Column:
    """Whether an element of a parsed ``array<string>`` is a JSON object."""
    return coalesce(element.startswith("{"), lit(False))


def parse_element(element: Column, schema: str) -> Column:
    """The declared fields of an element of a parsed ``array<string>``; null unless it is an object."""
    return from_json(when(is_object(element), element), schema, _STRICT_JSON_OPTIONS)
