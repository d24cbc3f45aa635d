"""Parsers for the JSON-lines ad-cost feeds.

Each feed line is one JSON object.  Fields are read by name as raw JSON text
(``from_json`` into string fields keeps numbers as their digits), then typed
with ``try_cast`` so a bad value becomes NULL instead of failing the job,
whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# Field names of the search-ad feed, in the raw table's column order.
GOOGLE_FIELDS = (
    "ad_creative_id", "ad_creative_name", "clicks", "cost", "date",
    "google_campaign_id", "google_campaign_name", "impressions",
)
# Field names of the social-ad feed, in the raw table's column order.
FACEBOOK_FIELDS = (
    "clicks", "cost", "date", "facebook_campaign_id", "facebook_campaign_name",
    "impressions",
)

# A calendar day yyyy-MM-dd, alone or followed by 'T' or a space and a time
# of day (optionally with fraction and zone).
_DAY_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
)


def _objects(doc: Column, fields: tuple[str, ...]) -> Column:
    """The document read as the inside of a JSON array of objects.

    The parser stops at the end of a first object, whatever follows it; inside
    an array, text after the object breaks the array and a second object counts.
    """
    # A struct needs a field for the parser to look into the object.
    schema = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in fields or ("_",)]))
    return F.from_json(F.concat(F.lit("["), doc, F.lit("]")), schema)


def doc_fields(doc: Column, fields: tuple[str, ...]) -> Column:
    """Struct of the named top-level fields as raw text.

    It is NULL when the document is not exactly one JSON object; a missing
    field or JSON null gives a NULL field.
    """
    objects = _objects(doc, fields)
    return F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))


def is_json_object(doc: Column) -> Column:
    """True when the document is exactly one JSON object."""
    return doc_fields(doc, ()).isNotNull()


def json_decimal(raw: Column) -> Column:
    """Raw JSON number text as an exact decimal(38,10); NULL if not a number."""
    return raw.try_cast("decimal(38,10)")


def json_bigint(raw: Column) -> Column:
    """The number as a 64-bit integer (fractions truncated toward zero)."""
    return F.coalesce(raw.try_cast("bigint"), json_decimal(raw).try_cast("bigint"))


def json_int(raw: Column) -> Column:
    """The number truncated toward zero as int; NULL outside 32-bit range."""
    return F.coalesce(raw.try_cast("int"), json_decimal(raw).try_cast("int"))


def _written_decimal(raw: Column) -> Column:
    """The number as written, cut (not rounded) behind its 17th decimal place, so that it is rounded only once."""
    return F.regexp_replace(raw, r"^(-?[0-9]+\.[0-9]{17})[0-9]+$", "$1").try_cast("decimal(38,17)")


def whole_unit_cost(raw: Column) -> Column:
    """Cost rounded half away from zero to a whole unit, as decimal(10,0).

    NULL when the rounded value needs more than ten digits.
    """
    return F.round(_written_decimal(raw), 0).try_cast("decimal(10,0)")


def exact_cost(raw: Column, scale: int = 4, precision: int = 18) -> Column:
    """Cost rounded half away from zero to ``scale`` places."""
    return F.round(_written_decimal(raw), scale).try_cast(f"decimal({precision},{scale})")


def day_text(raw: Column) -> Column:
    """yyyy-MM-dd of a calendar-day value (optionally with a time); else NULL."""
    day = F.regexp_extract(raw, _DAY_PATTERN, 1)
    return F.when((day != F.lit("")) & day.try_cast("date").isNotNull(), day)
