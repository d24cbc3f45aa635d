"""Small text helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def is_blank(col: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return col.isNull() | col.rlike(r"^\s*$")


def nullif_empty(col: Column) -> Column:
    """The text, or NULL when it is empty."""
    return F.when(col != F.lit(""), col)


def field(parts: Column, position: int) -> Column:
    """1-based element of a split result; NULL when absent or empty."""
    return nullif_empty(F.get(parts, position - 1))


def fixed_cut(text: Column, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start+length-1`` (1-based), spaces trimmed.

    A range past the end keeps what exists, so the result may be ''.
    """
    return F.trim(F.substring(text, start, length))


def text_after_first(text: Column, key: str) -> Column:
    """Text after the first occurrence of ``key`` up to its next occurrence.

    NULL when ``key`` does not occur.  ``key`` is matched literally.
    """
    import re

    return F.get(F.split(text, re.escape(key)), 1)


def decimal_integer(text: Column) -> Column:
    """Text read as a decimal integer (bigint), NULL when it is not one."""
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), text.try_cast("bigint"))
