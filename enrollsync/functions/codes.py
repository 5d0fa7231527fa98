"""Course codes such as ``24NEGO-117-C3``: leading digits, the template code, a dash and a suffix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    substring_index,
)

# The LMS marks a template course with a suffix in its code and a note in its name.
TEMPLATE_SUFFIX = "T"
TEMPLATE_NOTE = " (Template)"


def template_code(code: Column | str) -> Column:
    """Extract the text between the leading digits and the last dash, or an empty string if there is no dash."""
    return regexp_extract(code, r"(?s)\A[0-9]*+(.*)-", 1)


def code_suffix(code: Column | str) -> Column:
    """Extract the text after the last dash, or everything after the leading digits if there is no dash."""
    return substring_index(ltrim(code, lit("0123456789")), "-", -1)


def is_template(code: Column | str) -> Column:
    return code_suffix(code) == TEMPLATE_SUFFIX


def template_label(name: Column | str) -> Column:
    """Remove all template notes from the course name, ignoring case."""
    return regexp_replace(name, rf"(?i)\Q{TEMPLATE_NOTE}\E", "")
