"""Current tables: the latest state of every cost row, lead and collector line.

Feeds restate a creative's or campaign's day in later pulls, funnel exports
repeat a lead as it moves through the funnel, and landing files are
sometimes delivered twice.  These tables keep one row per business key with
the values of its latest delivery, so reports built on them count each
thing once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from adpulse.functions import leads, pageviews
from adpulse.functions.text import is_blank
from adpulse.operators.latest import latest_per_key
from adpulse.plans.ingest import facebook_cost_fields, google_cost_fields

GOOGLE_KEY = ("ad_creative_id", "date")
FACEBOOK_KEY = ("facebook_campaign_id", "date")
COST_ORDER = ("pulled_at", "feed_file", "line_no")
LEAD_ORDER = ("exported_at", "export_file", "line_no")


# --- parsed deliveries (one row per landed line, exact cost) -----------------

def parsed_google_pulls(google_feed: DataFrame) -> DataFrame:
    """Search-feed lines with exact costs (4 places); rows without key dropped."""
    return (google_feed.where(~is_blank(F.col("doc")))
            .select("feed_file", "line_no", "pulled_at", *google_cost_fields(F.col("doc"), cost="exact"))
            .where(F.col("ad_creative_id").isNotNull() & F.col("date").isNotNull()))


def parsed_facebook_pulls(facebook_feed: DataFrame) -> DataFrame:
    """Social-feed lines with exact costs (4 places); rows without key dropped."""
    return (facebook_feed.where(~is_blank(F.col("doc")))
            .select("feed_file", "line_no", "pulled_at", *facebook_cost_fields(F.col("doc"), cost="exact"))
            .where(F.col("facebook_campaign_id").isNotNull() & F.col("date").isNotNull()))


def cost_pulls(google_feed: DataFrame, facebook_feed: DataFrame) -> DataFrame:
    """Every pull of both feeds with exact cost, keyed by (channel, ad_id, date)."""
    measures = ("clicks", "cost", "impressions", "pulled_at", "feed_file", "line_no")
    search = parsed_google_pulls(google_feed).select(
        F.lit(pageviews.SEARCH).alias("channel"), F.col("ad_creative_id").alias("ad_id"), "date",
        F.col("google_campaign_id").alias("campaign_id"), *measures)
    social = parsed_facebook_pulls(facebook_feed).select(
        F.lit(pageviews.SOCIAL).alias("channel"), F.col("facebook_campaign_id").alias("ad_id"), "date",
        F.col("facebook_campaign_id").alias("campaign_id"), *measures)
    return search.unionByName(social)


def parsed_lead_exports(lead_funnel: DataFrame) -> DataFrame:
    """Funnel lines with times as UTC timestamps; header and id-less lines dropped."""
    f = leads.funnel_fields(F.col("line"))
    return (lead_funnel.where(F.col("line") != F.lit(""))
            .select("export_file", "line_no", "exported_at",
                    f["device_id"].alias("device_id"),
                    leads.lead_id(f["lead_id"]).alias("lead_id"),
                    leads.utc_time(f["registered_at"]).alias("registered_at"),
                    f["credit_decision"].alias("credit_decision"),
                    leads.utc_time(f["credit_decision_at"]).alias("credit_decision_at"),
                    leads.utc_time(f["signed_at"]).alias("signed_at"),
                    leads.revenue(f["revenue"]).alias("revenue"))
            .where(F.col("lead_id").isNotNull()))


# --- current tables ----------------------------------------------------------

GOOGLE_VALUES = ("ad_creative_name", "google_campaign_id", "google_campaign_name",
                 "clicks", "cost", "impressions")
FACEBOOK_VALUES = ("facebook_campaign_name", "clicks", "cost", "impressions")
LEAD_VALUES = ("device_id", "registered_at", "credit_decision", "credit_decision_at",
               "signed_at", "revenue")


def upsert_google_costs(google_feed: DataFrame) -> DataFrame:
    """Current search cost per (creative, day): the latest pull wins.

    Latest means greatest pulled_at, then feed_file, then line_no; a later
    pull replaces every value (NULLs included).  ``pulls`` counts the
    distinct pull times seen for the key.
    """
    merged = latest_per_key(parsed_google_pulls(google_feed), GOOGLE_KEY, COST_ORDER, GOOGLE_VALUES,
                            [F.size(F.collect_set("pulled_at")).alias("pulls")])
    return merged.select(*GOOGLE_KEY, *GOOGLE_VALUES, "pulled_at", "pulls")


def upsert_facebook_costs(facebook_feed: DataFrame) -> DataFrame:
    """Current social cost per (campaign, day): the latest pull wins."""
    merged = latest_per_key(parsed_facebook_pulls(facebook_feed), FACEBOOK_KEY, COST_ORDER,
                            FACEBOOK_VALUES, [F.size(F.collect_set("pulled_at")).alias("pulls")])
    return merged.select(*FACEBOOK_KEY, *FACEBOOK_VALUES, "pulled_at", "pulls")


def upsert_lead_states(lead_funnel: DataFrame) -> DataFrame:
    """Current state per lead: the row of its latest export.

    Latest means greatest exported_at, then export_file, then line_no.
    ``exports`` counts the distinct export files holding the lead.
    """
    merged = latest_per_key(parsed_lead_exports(lead_funnel), ("lead_id",), LEAD_ORDER, LEAD_VALUES,
                            [F.size(F.collect_set("export_file")).alias("exports")])
    return merged.select("lead_id", *LEAD_VALUES, "exported_at", "exports")


def clean_pageviews(pageview_log: DataFrame, **more: Callable[[Column], Column]) -> DataFrame:
    """Refined pageviews: one row per collector line, ids read to their delimiter.

    Copies of a redelivered file collapse on (log_file, line_no) before
    parsing: the de-duplicating aggregate then carries one string (the
    line) instead of several parsed ones, which measured faster, and each
    line is parsed once.
    """
    return refined_lines(pageview_log.where(F.col("line") != F.lit("")).dropDuplicates(["log_file", "line_no"]), **more)


def refined_lines(pageview_log: DataFrame, **more: Callable[[Column], Column]) -> DataFrame:
    """Collector lines that are not empty, refined one by one.

    Device and referer are taken in full after their labels; ``channel`` is
    'search' for creative links, 'social' for campaign-only links and 'other'
    for the rest.  ``more`` names further columns and how each is read from the
    parts of a line.
    """
    parts = pageviews.line_parts(F.col("line"))
    return pageview_log.where(F.col("line") != F.lit("")).select(
        "log_file", "line_no", "received_at", "logged_at",
        pageviews.clean_device(parts).alias("device"),
        pageviews.clean_referer(parts).alias("referer"),
        pageviews.clean_creative_id(parts).alias("creative_id"),
        pageviews.clean_campaign_id(parts).alias("campaign_id"),
        pageviews.channel(parts).alias("channel"),
        *[read(parts).alias(name) for name, read in more.items()])
