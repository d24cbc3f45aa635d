"""Landing lines to typed raw tables.

One output row per landed line (repeats included), parsed with built-in
expressions only, so a line is read once, in one narrow stage, with no
shuffle.  Every row carries the run's single load time in
``integration_date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from adpulse.functions import feeds, leads, pageviews
from adpulse.functions.text import is_blank

def load_time_literal(load_time: dt.datetime | str | None) -> Column:
    """The run's load time as a timestamp literal (naive values are UTC; without one, the present time)."""
    if load_time is None:
        load_time = dt.datetime.now(dt.timezone.utc)
    if isinstance(load_time, str):
        load_time = dt.datetime.fromisoformat(load_time)
    if load_time.tzinfo is None:
        load_time = load_time.replace(tzinfo=dt.timezone.utc)
    iso = load_time.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(iso).cast("timestamp")


def _typed(j: Column, name: str, cost: str) -> Column:
    if name == "cost":
        return feeds.whole_unit_cost(j[name]) if cost == "whole" else feeds.exact_cost(j[name])
    if name == "clicks":
        return feeds.json_int(j[name])
    if name == "date":
        return feeds.day_text(j[name])
    if name.endswith("_id") or name == "impressions":
        return feeds.json_bigint(j[name])
    return j[name]


def google_cost_columns(doc: Column, cost: str = "whole") -> dict[str, Column]:
    """Typed search-feed columns from a JSON document, by name.

    ``cost='whole'`` rounds to a whole unit (raw table), ``'exact'`` keeps
    four places (current tables).
    """
    j = feeds.doc_fields(doc, feeds.GOOGLE_FIELDS)
    return {name: _typed(j, name, cost) for name in feeds.GOOGLE_FIELDS}


def facebook_cost_columns(doc: Column, cost: str = "whole") -> dict[str, Column]:
    """Typed social-feed columns from a JSON document, by name."""
    j = feeds.doc_fields(doc, feeds.FACEBOOK_FIELDS)
    return {name: _typed(j, name, cost) for name in feeds.FACEBOOK_FIELDS}


def google_cost_fields(doc: Column, cost: str = "whole") -> list[Column]:
    return [c.alias(n) for n, c in google_cost_columns(doc, cost).items()]


def facebook_cost_fields(doc: Column, cost: str = "whole") -> list[Column]:
    return [c.alias(n) for n, c in facebook_cost_columns(doc, cost).items()]


def ingest_google_ads(google_feed: DataFrame, load_time=None) -> DataFrame:
    """Search-ad feed to the raw ``google_ads`` table.

    Costs are rounded to whole units on every row (half away from zero),
    clicks narrowed to int, the day normalised to yyyy-MM-dd.
    """
    return (google_feed
            .where(~is_blank(F.col("doc")))
            .select("feed_file", "line_no", "pulled_at",
                    *google_cost_fields(F.col("doc")),
                    load_time_literal(load_time).alias("integration_date")))


def ingest_facebook_ads(facebook_feed: DataFrame, load_time=None) -> DataFrame:
    """Social-ad feed to the raw ``facebook_ads`` table (same typing rules)."""
    return (facebook_feed
            .where(~is_blank(F.col("doc")))
            .select("feed_file", "line_no", "pulled_at",
                    *facebook_cost_fields(F.col("doc")),
                    load_time_literal(load_time).alias("integration_date")))


def ingest_pageviews(pageview_log: DataFrame, load_time=None) -> DataFrame:
    """Collector lines to the raw ``pageviews`` table (fixed-width reading).

    Views without ad ids are kept; ids stay text.
    """
    parts = pageviews.line_parts(F.col("line"))
    return (pageview_log
            .where(F.col("line") != F.lit(""))
            .select("log_file", "line_no", "received_at", "logged_at",
                    pageviews.fixed_device(parts).alias("device"),
                    pageviews.fixed_referer(parts).alias("referer"),
                    pageviews.fixed_creative_id(parts).alias("ad_creative_id"),
                    pageviews.fixed_campaign_id(parts).alias("campaign_id"),
                    load_time_literal(load_time).alias("integration_date")))


def ingest_lead_funnel(lead_funnel: DataFrame, load_time=None) -> DataFrame:
    """Funnel export lines to the raw ``customer_lead_funnel`` table.

    Times are rendered back as yyyy-MM-dd HH:mm:ss text; header lines stay
    as rows whose typed fields are NULL.
    """
    f = leads.funnel_fields(F.col("line"))
    return (lead_funnel
            .where(F.col("line") != F.lit(""))
            .select("export_file", "line_no", "exported_at",
                    f["device_id"].alias("device_id"),
                    leads.lead_id(f["lead_id"]).alias("lead_id"),
                    leads.time_text(f["registered_at"]).alias("registered_at"),
                    f["credit_decision"].alias("credit_decision"),
                    leads.time_text(f["credit_decision_at"]).alias("credit_decision_at"),
                    leads.time_text(f["signed_at"]).alias("signed_at"),
                    leads.revenue(f["revenue"]).alias("revenue"),
                    load_time_literal(load_time).alias("integration_date")))
