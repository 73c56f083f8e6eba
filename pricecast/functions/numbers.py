"""Strict parsing of numbers typed into forms.

A text is a number when, after surrounding spaces and tabs are removed, it is
an optional ``-``, ASCII digits with an optional fraction (or a fraction
alone), and an optional exponent.  Leading ``+``, ``NaN``, ``Infinity``, comma
decimals and non-ASCII digits are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number syntax, checked on the trimmed text.
NUMBER_PATTERN = r"^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def trim_blanks(text: Column) -> Column:
    """``text`` without surrounding spaces and tabs."""
    return F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", "")


def is_number_text(text: Column) -> Column:
    """Whether ``text`` is a number under the strict syntax (false for null)."""
    return F.coalesce(trim_blanks(text).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(text: Column) -> Column:
    """The double value of ``text``, or null when it is not a strict number."""
    trimmed = trim_blanks(text)
    return F.when(is_number_text(text), trimmed.cast("double"))


def is_blank(text: Column) -> Column:
    """Whether ``text`` is null or empty after trimming spaces and tabs."""
    return text.isNull() | (trim_blanks(text) == "")
