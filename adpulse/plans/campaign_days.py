"""A stored daily campaign table that follows the deliveries.

``refined/campaign_days`` has a row for each channel, campaign and day: spend, clicks
and impressions from the cost feeds, views from the log, and the leads whose last
paid touch was on that day.  After a delivery only the days that it changes are
worked out again:

1. the delivery is merged into the stored current tables (:mod:`adpulse.plans.stored`);
2. leads that it changes, and leads for whom it brings a touch in their lookback, get
   their credit anew.  Credits are stored by day of the touch, so a credit that moves
   changes both days (``current/lead_credits``);
3. the days whose files changed in any of these tables are rebuilt from them.

Each derived table notes the versions that it was built from.  A run that stops
between two steps is thus made good by the next one, and the result is the same
however deliveries are grouped or ordered.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.functions.dates import MICROS_PER_DAY, micros, utc_date, utc_date_text
from adpulse.plans.attribution import LOOKBACK_DAYS, last_touches, paid_touches
from adpulse.plans.spend import campaign_daily_performance
from adpulse.plans.stored import CurrentTables, lead_states_of
from adpulse.session import materialize
from adpulse.sources.lake import zone_path
from adpulse.sources.tables import StoredTable

KEY = ["channel", "campaign_id", "date"]
# What decides a lead's credit and its part in the daily sums.
CREDIT_FIELDS = ("lead_id", "device_id", "registered_at", "signed_at", "revenue")


class CampaignDays:
    """The daily campaign table under ``root``, with the tables that it is built from."""

    def __init__(self, spark: SparkSession, root: str, lookback_days: int = LOOKBACK_DAYS):
        self.spark, self.lookback_days = spark, lookback_days
        self.current = CurrentTables(spark, root)
        self.credits = StoredTable(spark, zone_path(root, "current", "lead_credits"), "date")
        self.days = StoredTable(spark, zone_path(root, "refined", "campaign_days"), "date")

    def take(self, google_feed: DataFrame, facebook_feed: DataFrame, pageview_log: DataFrame,
             lead_funnel: DataFrame) -> list[str]:
        """Merge landing rows of any arrival dates; return the days that changed.  Rows taken before change nothing."""
        self.current.merge_google(google_feed)
        self.current.merge_facebook(facebook_feed)
        self.current.merge_pageviews(pageview_log)
        self.current.merge_leads(lead_funnel)
        self._credit_leads()
        changed = self._rebuild_days()
        for table in (self.current.google, self.current.facebook, self.current.pageviews, self.current.leads,
                      self.credits, self.days):
            table.expire()
        return changed

    def read(self) -> DataFrame:
        return self.days.read().orderBy(*KEY)

    # --- credits ------------------------------------------------------------------

    def _credit_leads(self) -> None:
        """Bring the stored credits up to the stored leads and views."""
        built_from = self.credits.notes()
        versions = {"leads": self.current.leads.versions()[-1], "pageviews": self.current.pageviews.versions()[-1]}
        if built_from == versions:
            return
        ids = materialize(self._leads_to_credit(built_from))
        leads = materialize(lead_states_of(self.current.leads.read()).join(ids, "lead_id", "left_semi"))
        views = self.current.views(self._lookback(leads))
        touch = F.timestamp_micros("touch.t")
        credited = materialize(last_touches(views, leads, self.lookback_days).select(
            "lead_id", F.col("touch.channel").alias("channel"), F.col("touch.campaign_id").alias("campaign_id"),
            "signed", "revenue", utc_date_text(touch).alias("date")))
        stored = self.credits.read()
        touched = credited if stored is None else credited.select("date").union(
            stored.join(ids, "lead_id", "left_semi").select("date"))
        days = [row["date"] for row in touched.select("date").distinct().collect()]
        kept = self.credits.read(values=days)
        rows = credited if kept is None else kept.join(ids, "lead_id", "left_anti").unionByName(credited)
        self.credits.rewrite(days, rows, versions)

    def _leads_to_credit(self, built_from: dict) -> DataFrame:
        """Ids of leads that changed, or got a touch in their lookback, since the versions in ``built_from``."""
        leads, views = self.current.leads, self.current.pageviews
        now = leads.read()
        if (leads.version(built_from.get("leads", 0)) is None or views.version(built_from.get("pageviews", 0)) is None):
            known = self.credits.read()
            ids = now.select("lead_id")
            return ids if known is None else ids.union(known.select("lead_id")).distinct()
        parts = leads.changed_since(built_from["leads"])
        after = leads.read(values=parts).select(*CREDIT_FIELDS)
        before = leads.read(built_from["leads"], values=parts).select(*CREDIT_FIELDS)
        changed = after.subtract(before).union(before.subtract(after)).select("lead_id")
        touches = (paid_touches(views.added_since(built_from["pageviews"])).groupBy("device")
                   .agg(F.min("t").alias("first"), F.max("t").alias("last")))
        registered = micros(F.col("registered_at"))
        reached = (now.join(touches, now["device_id"] == touches["device"])
                   .where((F.col("first") <= registered)
                          & (F.col("last") >= registered - F.lit(self.lookback_days * MICROS_PER_DAY))))
        return changed.union(reached.select("lead_id")).distinct()

    def _lookback(self, leads: DataFrame) -> Iterable[str]:
        """The days, as far as views are stored for them, on which a touch could count for these leads."""
        registered = utc_date(F.col("registered_at"))
        days = leads.select(registered.alias("day")).where("day is not null").distinct().select(
            F.explode(F.sequence(F.date_sub("day", self.lookback_days), "day")).alias("day"))
        return [row[0] for row in days.select(F.date_format("day", "yyyy-MM-dd")).distinct().collect()]

    # --- days ---------------------------------------------------------------------

    def _rebuild_days(self) -> list[str]:
        """Rebuild the days whose costs, views or credits changed."""
        sources = {"google": self.current.google, "facebook": self.current.facebook,
                   "pageviews": self.current.pageviews, "credits": self.credits}
        built_from = self.days.notes()
        days = sorted({day for name, table in sources.items() for day in table.changed_since(built_from.get(name))
                       if day is not None})
        versions = {name: table.versions()[-1] for name, table in sources.items()}
        return self.days.rewrite(days, self._rows_of(days), versions)

    def _rows_of(self, days: list[str]) -> DataFrame:
        performance = campaign_daily_performance(self.current.views(days), self.current.google_costs(days),
                                                 self.current.facebook_costs(days))
        leads = self.credits.read(values=days).groupBy(*KEY).agg(
            F.count(F.lit(1)).alias("leads"), F.count_if("signed").alias("signed_leads"), F.sum("revenue").alias("revenue"))
        counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("leads", "signed_leads")]
        return performance.join(leads, KEY, "left").select(
            *performance.columns, *counts, F.coalesce("revenue", F.lit(0)).cast("decimal(25,2)").alias("revenue"))
