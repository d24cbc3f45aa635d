"""Parsers for collector lines ``ENDPOINT | device_id: DEVICE | referer: REFERER``.

Two readings are offered.  The *fixed-width* reading cuts ids and fields at
fixed character positions, exactly as the raw pageview table has always been
built (so a six-digit creative id loses its last digit and a three-digit one
picks up the following '&c').  The *delimited* reading takes each value up to
its delimiter and is what the refined pageview table uses.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from adpulse.functions.text import decimal_integer, field, fixed_cut, nullif_empty, text_after_first

# Channel labels of a pageview.
SEARCH, SOCIAL, OTHER = "search", "social", "other"
PAID_CHANNELS = (SEARCH, SOCIAL)


def line_parts(line: Column) -> Column:
    """The line split at every '|' (empty trailing fields kept)."""
    return F.split(line, r"\|", -1)


# --- fixed-width reading -------------------------------------------------

def fixed_device(parts: Column) -> Column:
    """Characters 12..41 of field 2 (after the 'device_id:' label), trimmed."""
    return fixed_cut(field(parts, 2), 12, 30)


def fixed_referer(parts: Column) -> Column:
    """Characters 11..60 of field 3 (after the 'referer:' label), trimmed."""
    return fixed_cut(field(parts, 3), 11, 50)


def fixed_creative_id(parts: Column) -> Column:
    """Five characters after 'ad_creative_id' and its '=' in field 1, as text."""
    return fixed_cut(text_after_first(field(parts, 1), "ad_creative_id"), 2, 5)


def fixed_campaign_id(parts: Column) -> Column:
    """Six characters after 'campaign_id' and its '=' in field 1, as text."""
    return fixed_cut(text_after_first(field(parts, 1), "campaign_id"), 2, 6)


def id_as_number(id_text: Column) -> Column:
    """A fixed-width id read as a decimal integer; NULL for '201&c' and the like."""
    return decimal_integer(id_text)


# --- delimited reading -------------------------------------------------------

def _after_label(value: Column) -> Column:
    """Text after the first ':' of a field, trimmed; NULL if absent or ''."""
    return nullif_empty(F.trim(F.regexp_extract(value, r"(?s)^[^:]*:(.*)$", 1)))


def clean_device(parts: Column) -> Column:
    return _after_label(field(parts, 2))


def clean_referer(parts: Column) -> Column:
    referer = _after_label(field(parts, 3))
    return F.when(referer != F.lit("-"), referer)


def _digits_after(endpoint: Column, key: str) -> Column:
    digits = F.regexp_extract(endpoint, key + r"=([0-9]*)", 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def clean_creative_id(parts: Column) -> Column:
    """Digits directly after the first 'ad_creative_id=' as bigint."""
    return _digits_after(field(parts, 1), "ad_creative_id")


def clean_campaign_id(parts: Column) -> Column:
    """Digits directly after the first 'campaign_id=' as bigint."""
    return _digits_after(field(parts, 1), "campaign_id")


def channel(parts: Column) -> Column:
    """'search' for creative links, 'social' for campaign-only links, else 'other'."""
    endpoint = F.coalesce(field(parts, 1), F.lit(""))
    return (F.when(endpoint.contains("ad_creative_id="), F.lit(SEARCH))
            .when(endpoint.contains("campaign_id="), F.lit(SOCIAL))
            .otherwise(F.lit(OTHER)))


def landing_page(parts: Column) -> Column:
    """Path of the landing URL without query and fragment ('/' if it has none); NULL if it is no URL."""
    url = F.regexp_extract(F.trim(field(parts, 1)), r"^[^?#]*", 0)
    path = nullif_empty(F.regexp_extract(url, r"(?s)://[^/]*(/.*)$", 1))
    return F.when(url.contains("://"), F.coalesce(path, F.lit("/")))


def ad_click(parts: Column) -> Column:
    """The ad network's own id of the click that opened the page, as (network, click_id); NULL without one."""
    def click(network: str, parameter: str) -> Column:
        found = nullif_empty(F.regexp_extract(field(parts, 1), f"[?&]{parameter}=([^&# ]*)", 1))
        return F.when(found.isNotNull(), F.struct(F.lit(network).alias("network"), found.alias("click_id")))

    return F.coalesce(click(SEARCH, "gclid"), click(SOCIAL, "fbclid"))


def referer_host(referer: Column) -> Column:
    """Lower-cased host of a referer URL; the whole referer when it has no '://'."""
    after_scheme = F.regexp_extract(referer, r"(?s)://([^/?:]*)", 1)
    host = F.when(referer.contains("://"), after_scheme).otherwise(referer)
    return F.lower(host)
