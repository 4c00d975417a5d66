"""Split text into fields, tokens and words."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_delimited(text: Column, delimiter: str) -> Column:
    """Split on a delimiter, keeping leading and interior empty fields and dropping trailing ones.

    An empty string returns one empty field, a string of only delimiters an empty array, and null returns null.
    """
    if len(delimiter) != 1:
        raise ValueError(f"the delimiter must be one character, not {delimiter!r}")
    pattern = re.escape(delimiter)
    trimmed = F.rtrim(text, F.lit(delimiter))
    return (
        F.when(~text.endswith(delimiter), F.split(text, pattern))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern))
    )


def tokens(text: Column) -> Column:
    """Split on spaces using ``split_delimited``. Consecutive spaces produce empty tokens."""
    return split_delimited(text, " ")


def words(text: Column) -> Column:
    """Split on spaces and drop empty tokens, preserving case and punctuation."""
    return F.array_remove(F.split(text, " "), "")


def plain_decimal(text: Column, *, signed: bool = True) -> Column:
    """Parse ASCII digits with an optional fractional part as a double; null for any other format."""
    sign_pattern = "-?" if signed else ""
    return F.when(
        text.rlike(rf"^{sign_pattern}[0-9]+(\.[0-9]+)?\z"), text.try_cast("double")
    )


def format_count_line(label: Column, count: Column) -> Column:
    """Format a count as ``(label,count)``, without quoting or escaping."""
    return F.concat(F.lit("("), label, F.lit(","), count.cast("string"), F.lit(")"))
