"""Dated versions of the stored tables, and the repair of quarantined lines."""

import tempfile

import pytest
from pyspark.sql import functions as F

from adpulse.plans import current, history
from tests import landing


class Deliveries:
    """Landing tables made up in a test, one lead and one cost line in each month named."""

    def __init__(self, spark, months):
        self.tables = {}
        for n, month in enumerate(months):
            at = f"{month}-05T00:00:00"
            doc = f'{{"ad_creative_id":{n % 2},"date":"2024-01-01","clicks":1,"cost":{n + 1},"impressions":2,"google_campaign_id":1}}'
            new = {"google_feed": landing.feed(spark, [doc], file=month, pulled_at=at),
                   "facebook_feed": landing.feed(spark, [""], file=month, pulled_at=at),
                   "pageview_log": landing.log(spark, ["u| device_id: d| referer: r"], file=month, at=at),
                   "lead_funnel": landing.funnel(spark, [f"d,{n},,,,,1.50"], file=month, exported_at=at)}
            self.tables = {k: self.tables[k].union(v) if self.tables else v for k, v in new.items()}

    def table(self, name):
        return self.tables[name]

    def arrived(self, name, since, until):
        when = {"pageview_log": "received_at", "lead_funnel": "exported_at"}.get(name, "pulled_at")
        return self.tables[name].where(F.col(when).between(since, until) & (F.col(when) < F.lit(until).cast("timestamp")))


def test_past_months_can_be_read_again(spark):
    months = ["2023-11", "2023-12", "2024-01", "2024-02"]
    land = Deliveries(spark, months)
    tables = history.DatedTables(spark, tempfile.mkdtemp(prefix="adpulse-dated-"))
    assert history.arrival_months(land) == months
    for month in months:
        tables.take_month(land, month)
        tables.expire()
    kept = {(r["dataset"], r["as_of"]): (r["rows"], r["amount"]) for r in tables.summary().collect()}
    assert {month for _, month in kept} == {"2023-12", "2024-01", "2024-02"} and len(kept) == 12
    assert [float(kept["current/google_ads", m][1]) for m in ("2023-12", "2024-01", "2024-02")] == [3, 5, 7]
    assert kept["current/facebook_ads", "2024-02"] == (0, None) and kept["refined/pageviews", "2024-01"] == (3, None)
    until = land.table("lead_funnel").where("exported_at < '2024-02-01'")
    then = tables.read("current/leads", "2024-01").select("lead_id", "revenue", "exported_at")
    assert then.exceptAll(current.upsert_lead_states(until).select(then.columns)).count() == 0 and then.count() == 3
    assert tables.read("current/leads", "2023-11") is None
    before = {name: table.versions() for name, table in tables.datasets.items()}
    for month in ("2024-02", "2023-12"):
        tables.take_month(land, month)
    assert {name: table.versions() for name, table in tables.datasets.items()} == before
