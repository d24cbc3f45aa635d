"""Landing pages, conversions, audiences and refund claims, against plain versions of their definitions."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adpulse.functions import pageviews
from adpulse.plans import activation, current, planning, spend, traffic
from adpulse.sources.landing import Landing
from tests import brute, landing
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def views(spark, odd):
    log = Landing(spark, odd).pageview_log
    return current.clean_pageviews(log, page=pageviews.landing_page, click=pageviews.ad_click).checkpoint()


@pytest.fixture(scope="module")
def leads(spark, odd):
    return current.upsert_lead_states(Landing(spark, odd).lead_funnel).checkpoint()


@pytest.fixture(scope="module")
def costs(spark, odd):
    land = Landing(spark, odd)
    return current.upsert_google_costs(land.google_feed).checkpoint(), current.upsert_facebook_costs(land.facebook_feed).checkpoint()


def _ordered(views):
    return brute.dated(views.toPandas()).sort_values(["device", "logged_at", "log_file", "line_no"])


@pytest.mark.parametrize("url, page, click", [
    ("https://a.example/loan/?gclid=X1&campaign_id=2 ", "/loan/", ("search", "X1")),
    ("https://a.example?q=/x&fbclid=F#top", "/", ("social", "F")),
    ("https://a.example/p#s?gclid=&fbclid=f2", "/p", ("social", "f2")),
    ("https://a.example/p?GCLID=1&xgclid=2", "/p", None),
    ("/no/scheme?gclid=9 9", None, ("search", "9")), ("", None, None)])
def test_page_and_click_of_a_landing_url(spark, url, page, click):
    line = landing.log(spark, [f"{url}| device_id: d| referer: -"])
    row = current.clean_pageviews(line, page=pageviews.landing_page, click=pageviews.ad_click).first()
    assert row["page"] == page and (tuple(row["click"]) if row["click"] else None) == click


def test_leads_go_to_the_latest_session(views, leads):
    seen = _ordered(views)
    gap = seen.groupby("device").logged_at.diff()
    seen["session"] = (gap.isna() | (gap > pd.Timedelta(minutes=30))).cumsum()
    sessions = seen.groupby("session").head(1)
    pairs = brute.window_pairs(leads.toPandas(), sessions).sort_values("logged_at").groupby("lead_id").tail(1)
    keys = ["page", "channel"]
    want = sessions.groupby(keys, dropna=False).size().to_frame("sessions")
    pairs = pairs.assign(signed=pairs.signed_at.notna(), revenue=pairs.revenue.astype(float).fillna(0))
    credit = pairs.groupby(keys, dropna=False).agg(leads=("lead_id", "count"), signed_leads=("signed", "sum"), revenue=("revenue", "sum"))
    want = want.join(credit).fillna(0).reset_index()
    want["lead_rate"] = want.leads / want.sessions
    assert want.leads.sum() > 10
    assert_same_rows(traffic.landing_page_leads(views, leads), want)


def test_conversions_name_the_latest_click(views, leads):
    clicks = _ordered(views)
    clicks = clicks[clicks.click.notna()]
    pairs = brute.window_pairs(leads.where("signed_at IS NOT NULL").toPandas(), clicks, days=90)
    last = pairs.sort_values(["logged_at", "log_file", "line_no"]).groupby("lead_id").tail(1)
    want = pd.DataFrame({"lead_id": last.lead_id, "network": [c[0] for c in last.click], "click_id": [c[1] for c in last.click],
                         "clicked_at": last.logged_at, "converted_at": last.signed_at, "value": last.revenue})
    assert len(want) > 5
    assert_same_rows(activation.offline_conversions(views, leads), want)


def test_a_run_uploads_only_what_changed(spark):
    schema = "lead_id long, network string, click_id string, clicked_at timestamp, converted_at timestamp, value decimal(15,2)"
    day = landing.ts("2024-02-01T00:00:00")

    def conversions(values):
        return spark.createDataFrame([(n, "search" if n % 2 else "social", "c", day, day, v) for n, v in values.items()], schema)

    uploads = activation.ConversionUploads(spark, tempfile.mkdtemp(prefix="adpulse-uploads-"))
    first, second = {1: D(5), 2: None}, {1: D(6), 2: None, 3: D(1)}
    for state in (first, first, second, second, first | {3: D(1)}):
        uploads.send(conversions(state))
    sent = [sorted((r["lead_id"], r["value"]) for r in uploads.batch(run).collect()) for run in (1, 2, 3, 4)]
    assert sent == [[(1, D(5)), (2, None)], [(1, D(6)), (3, D(1))], [(1, D(5))], []]
    assert {r["lead_id"]: r["value"] for r in uploads.sent().collect()} == {1: D(5), 2: None, 3: D(1)}


def test_audience_is_what_its_changes_add_up_to(spark, views, leads):
    seen = _ordered(views)
    seen["day"] = seen.logged_at.dt.floor("D")
    applied = leads.toPandas().dropna(subset=["registered_at"]).groupby("device_id").registered_at.min().dt.floor("D")
    last, want = seen.day.max(), set()
    for device, days in seen.groupby("device").day:
        members = {day + pd.Timedelta(days=n) for day in set(days) for n in range(30)}
        members = {d for d in members if not (device in applied and applied[device] <= d)}
        one = pd.Timedelta(days=1)
        want |= {(d, device, "add") for d in members if d - one not in members and d <= last}
        want |= {(d + one, device, "remove") for d in members if d + one not in members and d + one <= last}
    changes = activation.retargeting_audience_changes(views, leads)
    root = tempfile.mkdtemp(prefix="adpulse-audience-")
    stored = activation.store_audience_changes(spark, changes, root)
    got = [tuple(r) for r in stored.collect()]
    assert len(got) == len(want) and set(got) == {(d.strftime("%Y-%m-%d"), device, action) for d, device, action in want}
    files = set(stored.inputFiles())
    assert set(activation.store_audience_changes(spark, changes, root).inputFiles()) == files


def test_repeats_are_priced_by_their_day(views, costs):
    visits = brute.touches(views.toPandas()).sort_values(["logged_at", "log_file", "line_no"])
    gap = visits.groupby(["device", "channel", "campaign_id"]).logged_at.diff()
    visits["repeat"] = gap <= pd.Timedelta(minutes=30)
    visits["date"] = visits.logged_at.dt.strftime("%Y-%m-%d")
    keys = ["channel", "campaign_id"]
    days = visits.groupby([*keys, "date"]).agg(visits=("repeat", "size"), repeats=("repeat", "sum")).reset_index()
    days = days.merge(spend.campaign_daily_performance(views, *costs).toPandas().drop(columns="views"), on=[*keys, "date"], how="left")
    paid, clicks = days.spend.astype(float), days.clicks.astype(float)
    days["claim"] = np.where((paid > 0) & (clicks > 0), np.minimum(days.repeats, clicks) * paid / clicks, 0.0)
    days["month"] = days.date.str[:7]
    want = days.groupby([*keys, "month"])[["visits", "repeats", "claim"]].sum().reset_index()
    got = activation.repeat_click_claims(views, *costs)
    assert got.agg(F.sum("claim")).first()[0] > 0
    assert_same_rows(got, want[want.repeats > 0])


def test_young_leads_grow_like_older_ones(spark):
    # Two leads of the same campaign sign after one week; the youngest lead has had no time yet.
    lines = {"2024-01-02": ("d1", 1, "2024-01-08"), "2024-01-09": ("d2", 2, "2024-01-16"), "2024-01-16": ("d3", 3, "2024-01-17")}
    url = "https://a.example/?campaign_id=7| device_id: {}| referer: -"
    log, funnel = None, None
    for day, (device, lead, exported) in lines.items():
        seen = landing.log(spark, [url.format(device)], file=f"{day}.log", at=f"{day}T00:00:00")
        revenue = {1: "100.0", 2: "60.0", 3: "10.0"}[lead]
        state = landing.funnel(spark, [f"{device},{lead},{day} 10:00:00,A,,{exported} 00:00:00,{revenue}"], file=f"{exported}.csv",
                               exported_at=f"{exported}T12:00:00")
        log, funnel = (seen, state) if log is None else (log.union(seen), funnel.union(state))
    none = landing.feed(spark, [""])
    rows = planning.projected_campaign_profit(
        current.clean_pageviews(log), current.upsert_lead_states(funnel), current.upsert_google_costs(none),
        current.upsert_facebook_costs(none), dt.date(2024, 1, 22)).collect()
    # No lead with age >= 1 earned anything in its first week, so nothing can be said about growth.
    assert [(r["channel"], r["campaign_id"], float(r["revenue"]), r["projected_revenue"]) for r in rows] == [("social", 7, 170.0, 170.0)]
    early = funnel.withColumn("exported_at", F.when(F.col("line").startswith("d2"), F.lit("2024-01-10 00:00:00").cast("timestamp"))
                              .otherwise(F.col("exported_at")))
    row = planning.projected_campaign_profit(
        current.clean_pageviews(log), current.upsert_lead_states(early), current.upsert_google_costs(none),
        current.upsert_facebook_costs(none), dt.date(2024, 1, 22)).first()
    # Of the two older leads 60 came in the first week and 160 by the second.
    assert np.isclose(row["projected_revenue"], 100 + 60 + 10 * 160 / 60)
