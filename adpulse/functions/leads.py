"""Parsers for the credit-funnel CSV export lines.

``device_id,lead_id,registered_at,credit_decision,credit_decision_at,signed_at,revenue``
with no quoting.  A field that fails to parse is NULL; the row's other fields
stay.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from adpulse.functions.text import field

# Field names of one export line, in order.
FUNNEL_FIELDS = (
    "device_id", "lead_id", "registered_at", "credit_decision",
    "credit_decision_at", "signed_at", "revenue",
)
TIME_FIELDS = ("registered_at", "credit_decision_at", "signed_at")

# yyyy-MM-dd, then 'T' or a space, then HH:mm:ss with an optional fraction.
_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?$"


def line_parts(line: Column) -> Column:
    return F.split(line, ",", -1)


def funnel_fields(line: Column) -> dict[str, Column]:
    """Raw text of every field (NULL when absent or empty), by name."""
    parts = line_parts(line)
    return {name: field(parts, i + 1) for i, name in enumerate(FUNNEL_FIELDS)}


def utc_time(text: Column) -> Column:
    """The time read as UTC (fraction kept); NULL in any other form."""
    day = F.regexp_extract(text, _TIME_PATTERN, 1)
    clock = F.regexp_extract(text, _TIME_PATTERN, 2)
    fraction = F.regexp_extract(text, _TIME_PATTERN, 3)
    iso = F.concat(day, F.lit("T"), clock, fraction, F.lit("Z"))
    return F.when(day != F.lit(""), iso.try_cast("timestamp"))


def time_text(text: Column) -> Column:
    """The time written back as yyyy-MM-dd HH:mm:ss without the fraction."""
    day = F.regexp_extract(text, _TIME_PATTERN, 1)
    clock = F.regexp_extract(text, _TIME_PATTERN, 2)
    return F.when(utc_time(text).isNotNull(), F.concat(day, F.lit(" "), clock))


def lead_id(text: Column) -> Column:
    return text.try_cast("bigint")


def revenue(text: Column) -> Column:
    return text.try_cast("decimal(15,2)")
