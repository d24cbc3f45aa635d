"""Dated versions of the stored tables, so that a report of the past can be run again.

Deliveries are taken month by month.  Each table that got landing rows in a month has a version
named after it; the newest versions and one for each calendar quarter are kept.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.functions.dates import utc_month_text
from adpulse.plans.stored import CurrentTables
from adpulse.sources.landing import ARRIVAL_COLUMN, FACEBOOK_FEED, GOOGLE_FEED, LANDING_TABLES, LEAD_FUNNEL, PAGEVIEW_LOG, Landing
from adpulse.sources.tables import StoredTable


def arrival_months(land: Landing) -> list[str]:
    """The UTC months (yyyy-MM) in which landing rows arrived, in order."""
    months = [land.table(name).select(utc_month_text(F.col(ARRIVAL_COLUMN[name])).alias("month")).distinct() for name in LANDING_TABLES]
    return sorted(r["month"] for r in reduce(DataFrame.union, months).distinct().collect())


def _quarter(month: str) -> tuple[str, int]:
    return month[:4], (int(month[5:]) - 1) // 3


class DatedTables:
    """The stored tables under ``root`` with the month up to which each version holds deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.current = spark, CurrentTables(spark, root)
        self.datasets = {"current/google_ads": self.current.google, "current/facebook_ads": self.current.facebook,
                         "current/leads": self.current.leads, "refined/pageviews": self.current.pageviews}

    def take_month(self, land: Landing, month: str) -> None:
        """Merge the landing rows of one month; taking them again adds no version."""
        first = dt.date.fromisoformat(f"{month}-01")
        following = (first + dt.timedelta(days=31)).replace(day=1)
        merges = {GOOGLE_FEED: (self.current.google, self.current.merge_google),
                  FACEBOOK_FEED: (self.current.facebook, self.current.merge_facebook),
                  LEAD_FUNNEL: (self.current.leads, self.current.merge_leads),
                  PAGEVIEW_LOG: (self.current.pageviews, self.current.merge_pageviews)}
        for name, (table, merge) in merges.items():
            rows = land.arrived(name, first.isoformat(), following.isoformat())
            if not rows.isEmpty():
                merge(rows, {"as_of": max(month, table.notes().get("as_of", month))})

    def versions(self, table: StoredTable) -> dict[str, int]:
        """Version number by month; of several versions of a month the newest."""
        return {table.version(n)["notes"]["as_of"]: n for n in table.versions()}

    def read(self, dataset: str, month: str) -> DataFrame | None:
        """A table as it was at the end of ``month``; None if that version has expired or never was."""
        dated = self.versions(self.datasets[dataset])
        known = [m for m in dated if m <= month]
        return self.datasets[dataset].read(dated[max(known)]) if known else None

    def expire(self, newest: int = 2) -> None:
        """Keep the ``newest`` versions of each table and the last one of every calendar quarter."""
        for table in self.datasets.values():
            dated = self.versions(table)
            quarters = {_quarter(month): month for month in sorted(dated)}
            table.expire([dated[month] for month in {*sorted(dated)[-newest:], *quarters.values()}])

    def summary(self) -> DataFrame:
        """Rows and amount (cost or revenue) of every version, read back from it."""
        amounts = {"current/google_ads": "cost", "current/facebook_ads": "cost", "current/leads": "revenue"}
        counts = []
        for name, table in self.datasets.items():
            amount = F.sum(amounts[name]) if name in amounts else F.lit(None)
            counts += [table.read(number).agg(F.count(F.lit(1)).alias("rows"), amount.cast("decimal(28,4)").alias("amount"))
                       .select(F.lit(name).alias("dataset"), F.lit(month).alias("as_of"), "rows", "amount")
                       for month, number in self.versions(table).items()]
        return reduce(DataFrame.unionByName, counts).orderBy("dataset", "as_of")
