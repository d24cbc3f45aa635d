"""Time helpers that do not depend on the session time zone.

Event times are instants; these derive their UTC calendar day and hour from
the epoch microseconds, so results are the same on any cluster setting.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros(ts: Column) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date_text(ts: Column) -> Column:
    """UTC calendar date of an instant as yyyy-MM-dd."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def utc_month_text(ts: Column) -> Column:
    """UTC month of an instant as yyyy-MM."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    hour = F.floor(micros(ts) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hour * F.lit(MICROS_PER_HOUR))


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in fractional hours."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def seconds_between(later: Column, earlier: Column) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def week_start_text(day_text: Column) -> Column:
    """Monday on or before a yyyy-MM-dd day, as yyyy-MM-dd."""
    day = day_text.try_cast("date")
    # dayofweek: Sunday=1 .. Saturday=7; days since Monday = (dow + 5) % 7
    monday = F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))
    return F.date_format(monday, "yyyy-MM-dd")
