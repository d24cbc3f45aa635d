"""Audits, schema discovery and traffic reports.

Feed documents, collector lines and funnel lines below are made up for the
tests, including deliberately broken ones.
"""

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adpulse.functions.pageviews import referer_host
from adpulse.plans import current, traffic
from adpulse.sources.landing import Landing
from tests.landing import feed, funnel, log


def test_referer_host_rule(spark):
    df = spark.createDataFrame([("https://WWW.Example.com:8080/a?b",), ("example.org/x",), (None,),
                                ("http://a.b?c",)], "referer string")
    got = [r[0] for r in df.select(referer_host(F.col("referer"))).collect()]
    assert got == ["www.example.com", "example.org/x", None, "a.b"]


@pytest.fixture(scope="module")
def views(spark, odd):
    v = current.clean_pageviews(Landing(spark, odd).pageview_log)
    return v, v.toPandas()


def test_daily_active_devices(views):
    v, pv = views
    got = {r["date"]: tuple(r)[1:] for r in traffic.daily_active_devices(v).collect()}
    d = pv[pv.device.notna() & pv.logged_at.notna()].assign(date=lambda x: x.logged_at.dt.strftime("%Y-%m-%d"))
    first = d.groupby("device").date.min()
    for date, part in d.groupby("date"):
        active = part.device.nunique()
        new = int((first == date).sum())
        assert got[date] == (active, new, active - new)


def test_sessions_match_gap_rule(views):
    v, pv = views
    got = traffic.sessionize_pageviews(v).toPandas()
    d = pv[pv.device.notna() & pv.logged_at.notna()].sort_values(["device", "logged_at", "log_file", "line_no"])
    gap = d.groupby("device").logged_at.diff() > pd.Timedelta(minutes=30)
    first = d.device != d.device.shift()
    d = d.assign(session_no=(gap | first).astype(int).groupby(d.device).cumsum())
    want = d.groupby(["device", "session_no"]).agg(views=("line_no", "size"), start=("logged_at", "min"))
    assert len(got) == len(want)
    merged = got.merge(want.reset_index(), on=["device", "session_no"], suffixes=("_got", "_want"))
    assert len(merged) == len(want)
    assert (merged.views_got == merged.views_want).all()
    assert (merged.session_start == merged.start).all()


def test_top_devices_and_sketches(views):
    v, pv = views
    top = traffic.top_devices_by_views(v, v.sparkSession.createDataFrame([], "lead_id long, device_id string")
                                       ).toPandas()
    counts = pv[pv.device.notna()].groupby("device").size().reset_index(name="n")
    counts = counts.sort_values(["n", "device"], ascending=[False, True]).head(100)
    assert list(top.device) == list(counts.device) and list(top["rank"]) == list(range(1, len(counts) + 1))
    est = traffic.approx_distinct_devices_per_campaign(v).toPandas()
    paid = pv[pv.channel.isin(["search", "social"]) & pv.campaign_id.notna()]
    exact = paid.groupby(["channel", "campaign_id"]).device.nunique()
    for r in est.itertuples():
        assert abs(r.devices_estimate - exact[(r.channel, r.campaign_id)]) <= 0.05 * exact[(r.channel, r.campaign_id)]


def test_top_hosts_guarantees(views, spark):
    v, pv = views
    hosts = v.select(referer_host(F.col("referer")).alias("h")).where("h is not null").toPandas().h.value_counts()
    n = hosts.sum()
    got = {r["host"]: r["views_estimate"] for r in traffic.approx_top_referer_hosts(v).collect()}
    assert len(got) <= 20
    for host, count in hosts.items():
        if count > n / 20:
            assert host in got
        if count < n / 100:
            assert host not in got
        if host in got:
            assert abs(got[host] - count) <= n / 200


def test_stratified_sample_sizes_and_reproducibility(views):
    v, pv = views
    sample = traffic.stratified_view_sample(v, seed=7).toPandas()
    again = traffic.stratified_view_sample(v, seed=7).toPandas()
    assert sample.equals(again)
    sizes = pv.assign(c=pv.campaign_id.fillna(-1)).groupby(["channel", "c"]).size()
    got = sample.assign(c=sample.campaign_id.fillna(-1)).groupby(["channel", "c"]).size()
    for key, n in sizes.items():
        assert got.get(key, 0) == min(n, max(10, math.ceil(n / 100)))
    assert not sample.duplicated(["log_file", "line_no"]).any()
