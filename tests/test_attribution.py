"""Attribution and journey jobs against pair-by-pair references on the odd tables."""

import math

import numpy as np
import pandas as pd
import pytest

from adpulse.plans import attribution, current, funnel
from adpulse.sources.landing import Landing
from tests import brute


@pytest.fixture(scope="module")
def inputs(spark, odd):
    land = Landing(spark, odd)
    views = current.clean_pageviews(land.pageview_log)
    leads = current.upsert_lead_states(land.lead_funnel)
    return views, leads, views.toPandas(), leads.toPandas()


def _by_key(df, cols):
    return {tuple(r[:2]): tuple(r[2:]) for r in df[["channel", "campaign_id", *cols]].itertuples(index=False)}


@pytest.mark.parametrize("model", ["first", "last"])
def test_single_touch_models(inputs, model):
    views, leads, pv, pl = inputs
    job = attribution.first_touch_attribution if model == "first" else attribution.last_touch_attribution
    ref = brute.first_touch(pl, pv) if model == "first" else brute.last_touch(pl, pv)
    got = job(views, leads).toPandas()
    g = _by_key(got, ["leads", "signed_leads", "revenue"])
    w = _by_key(ref, ["leads", "signed_leads", "revenue"])
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][0] == w[k][0] and g[k][1] == w[k][1]
        assert math.isclose(float(g[k][2]), w[k][2], abs_tol=0.005)


@pytest.mark.parametrize("model", ["linear", "decay"])
def test_split_credit_models(inputs, model):
    views, leads, pv, pl = inputs
    if model == "linear":
        got = attribution.linear_attribution(views, leads, bucket=6 * 3600 * 10**6).toPandas()
        ref = brute.split_credit(pl, pv, lambda p: np.ones(len(p)))
    else:
        got = attribution.time_decay_attribution(views, leads).toPandas()
        ref = brute.split_credit(
            pl, pv, lambda p: 2.0 ** (-((p.registered_at - p.logged_at).dt.total_seconds() / 86400) / 7))
    g = _by_key(got, ["credited_leads", "credited_signed", "credited_revenue"])
    w = _by_key(ref, ["w", "ws", "wr"])
    assert g.keys() == w.keys()
    for k in w:
        for a, b in zip(g[k], w[k]):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    assert math.isclose(sum(v[0] for v in g.values()), brute.window_pairs(pl, brute.touches(pv)).lead_id.nunique())


def test_only_views_of_devices_with_leads_are_scanned(spark):
    views = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "device string, t long")
    leads = spark.createDataFrame([(1, "a"), (2, "a"), (3, "c")], "lead_id long, device string")
    assert sorted(attribution.of_lead_devices(views, leads).collect()) == [("a", 1), ("a", 2)]


def test_last_touches_parse_the_log_once(inputs):
    views, leads, *_ = inputs
    assert any("pageview_log" in file for file in views.inputFiles())
    assert not any("pageview_log" in file for file in attribution.last_touches(views, leads).inputFiles())


def test_channel_paths(inputs):
    views, leads, pv, pl = inputs
    got = {r["path"]: (r["leads"], r["signed_leads"], float(r["revenue"]))
           for r in attribution.channel_path_counts(views, leads).collect()}
    ref = brute.channel_paths(pl, pv)
    want = {r.path: (r.leads, r.signed_leads, r.revenue) for r in ref.itertuples()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2], abs_tol=0.005)


def test_markov_removal_effects(inputs):
    views, leads, pv, pl = inputs
    got = {r["channel"]: (r["removal_effect"], r["share"], r["credited_conversions"])
           for r in attribution.markov_chain_attribution(views, leads, bucket=12 * 3600 * 10**6).collect()}
    want = brute.markov(pl, pv)
    assert got.keys() == want.keys()
    for c in want:
        for a, b in zip(got[c], want[c]):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_shapley_values(inputs):
    views, leads, pv, pl = inputs
    got = {r["channel"]: r["shapley_value"] for r in attribution.shapley_channel_attribution(views, leads).collect()}
    want = brute.shapley(pl, pv)
    for c in want:
        assert math.isclose(got[c], want[c], abs_tol=1e-9)
    convert = sum(1 for ch, conv in brute.journeys(pl, pv).values() if conv)
    assert math.isclose(sum(got.values()), convert)


def test_first_view_latency(inputs):
    views, leads, pv, pl = inputs
    got = {r["channel"]: r for r in attribution.view_to_registration_latency(views, leads).collect()}
    d = brute.dated(pv).sort_values(["logged_at", "log_file", "line_no"]).groupby("device").head(1)
    pairs = brute.registered(pl).merge(d, left_on="device_id", right_on="device")
    pairs = pairs[pairs.logged_at <= pairs.registered_at]
    pairs = pairs.assign(h=(pairs.registered_at - pairs.logged_at).dt.total_seconds() / 3600)
    for channel, part in pairs.groupby("channel"):
        v = np.sort(part.h.to_numpy())
        n = v.size
        assert got[channel]["leads"] == n
        assert math.isclose(got[channel]["median_hours"], (v[(n + 1) // 2 - 1] + v[-(-(n + 1) // 2) - 1]) / 2,
                            rel_tol=1e-9)
        assert math.isclose(got[channel]["p90_hours"], v[-(-9 * n // 10) - 1], rel_tol=1e-9)


def test_creative_leads_and_funnel(inputs):
    views, leads, pv, pl = inputs
    got = {r["creative_id"]: tuple(r)[1:] for r in funnel.creative_leads(views, leads).collect()}
    pairs = pv[pv.creative_id.notna() & pv.device.notna()][["device", "creative_id"]].drop_duplicates().merge(
        pl, left_on="device", right_on="device_id")
    for cid, part in pairs.groupby("creative_id"):
        assert got[cid] == (part.lead_id.nunique(), part[part.credit_decision == "A"].lead_id.nunique(),
                            part[part.signed_at.notna()].lead_id.nunique())
    rates = {r["channel"]: r for r in funnel.funnel_conversion_by_channel(views, leads).collect()}
    chans = pv[pv.device.notna()][["device", "channel"]].drop_duplicates()
    linked = pl.merge(chans, left_on="device_id", right_on="device", how="left")
    linked["channel"] = linked.channel.fillna("none")
    for channel, part in linked.groupby("channel"):
        assert rates[channel]["leads"] == part.lead_id.nunique()
        assert rates[channel]["signed"] == part[part.signed_at.notna()].lead_id.nunique()


def test_lead_window_stats_match_brute_force(inputs):
    from pyspark.sql import functions as F

    from adpulse.functions.dates import micros
    from adpulse.streaming.view_lead import lead_window_stats

    views, leads, pv, pl = inputs
    dv = (views.where(F.col("device").isNotNull() & F.col("logged_at").isNotNull())
          .select("device", micros(F.col("logged_at")).alias("t"), "log_file", "line_no", "channel",
                  "campaign_id", "logged_at"))
    lv = (leads.where(F.col("registered_at").isNotNull() & F.col("device_id").isNotNull())
          .select("lead_id", F.col("device_id").alias("device"), micros(F.col("registered_at")).alias("t"),
                  "registered_at"))
    got = {r["lead_id"]: r for r in lead_window_stats(dv, lv).collect()}
    pairs = brute.window_pairs(pl, brute.dated(pv), days=7)
    for lead_id, part in pairs.groupby("lead_id"):
        r = got[lead_id]
        assert r["views"] == len(part)
        assert r["paid_views"] == int(part.channel.isin(["search", "social"]).sum())
        assert r["campaigns"] == part.campaign_id.dropna().nunique()
        assert r["first_view_at"] == part.logged_at.min() and r["last_view_at"] == part.logged_at.max()
    assert len(got) == pairs.lead_id.nunique()
