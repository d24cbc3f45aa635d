"""Current tables and spend reports against pandas references on the odd tables."""

import json
import math
from decimal import Decimal, ROUND_HALF_UP

import pandas as pd
import pytest

from adpulse.plans import current, spend
from adpulse.sources.landing import Landing


@pytest.fixture(scope="module")
def land(spark, odd):
    return Landing(spark, odd)


@pytest.fixture(scope="module")
def costs(land):
    g = current.upsert_google_costs(land.google_feed)
    f = current.upsert_facebook_costs(land.facebook_feed)
    return g, f, g.toPandas(), f.toPandas()


def _parse_google(pdf):
    out = []
    for r in pdf.itertuples():
        try:
            d = json.loads(r.doc)
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        date = d.get("date")
        if not isinstance(date, str) or len(date) < 10 or date[4] != "-":
            continue
        day = date[:10]
        cid = d.get("ad_creative_id")
        if cid is None:
            continue
        cost = d.get("cost")
        cost = None if cost is None else Decimal(str(cost)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        out.append((int(cid), day, r.pulled_at, r.feed_file, r.line_no, cost, d.get("ad_creative_name")))
    return pd.DataFrame(out, columns=["id", "date", "pulled_at", "feed_file", "line_no", "cost", "name"])


def test_upsert_keeps_latest_pull(costs, land):
    g, _, pg, _ = costs
    parsed = _parse_google(land.google_feed.toPandas())
    latest = parsed.sort_values(["pulled_at", "feed_file", "line_no"]).groupby(["id", "date"]).tail(1)
    pulls = parsed.groupby(["id", "date"]).pulled_at.nunique()
    got = {(r.ad_creative_id, r.date): (r.cost, r.pulls, r.ad_creative_name) for r in pg.itertuples()}
    assert len(got) == len(latest)
    for r in latest.itertuples():
        c, p, n = got[(r.id, r.date)]
        assert (c is None and r.cost is None) or Decimal(c) == r.cost
        assert p == pulls[(r.id, r.date)] and n == r.name


def test_lead_states_one_row_per_lead(spark, land):
    states = current.upsert_lead_states(land.lead_funnel).toPandas()
    assert states.lead_id.is_unique and states.lead_id.notna().all()
    assert (states.exports >= 1).all()


def test_clean_pageviews_collapse_redelivered_copies(land):
    pv = current.clean_pageviews(land.pageview_log).toPandas()
    raw = land.pageview_log.toPandas()
    assert len(pv) == raw[raw.line != ""][["log_file", "line_no"]].drop_duplicates().shape[0]
    assert set(pv.channel) <= {"search", "social", "other"}


def test_campaign_spend_and_daily(costs):
    g, f, pg, pf = costs
    rows = pd.concat([
        pg.assign(channel="search", campaign_id=pg.google_campaign_id, campaign_name=pg.google_campaign_name),
        pf.assign(channel="social", campaign_id=pf.facebook_campaign_id, campaign_name=pf.facebook_campaign_name)])
    got = spend.campaign_spend(g, f).toPandas()
    ref = rows[rows.campaign_id.notna()].groupby(["channel", "campaign_id", "campaign_name"], dropna=False)
    assert len(got) == ref.ngroups
    got_daily = {(r.channel, r.date): r.spend for r in spend.daily_spend_by_channel(g, f).toPandas().itertuples()}
    for (channel, date), part in rows.groupby(["channel", "date"]):
        want = sum((c for c in part.cost if c is not None), Decimal(0))
        assert Decimal(got_daily[(channel, date)] or 0) == want


def test_spend_rank_shares_add_up(costs):
    g, f, _, _ = costs
    ranked = spend.spend_rank_within_channel(g, f).toPandas()
    for channel, part in ranked.groupby("channel"):
        part = part.sort_values(["rank", "campaign_id"])
        assert math.isclose(part.cumulative_share.iloc[-1], 1.0, rel_tol=1e-9)
        for r in part.itertuples():
            assert r.rank == 1 + (part.spend > r.spend).sum()


def test_rolling_and_week_over_week(costs):
    g, f, _, _ = costs
    rolling = spend.rolling_7day_spend(g, f).toPandas()
    for channel, part in rolling.groupby("channel"):
        part = part.sort_values("date")
        days = pd.to_datetime(part.date)
        assert (days.diff().dropna() == pd.Timedelta(days=1)).all()
        values = [Decimal(v) for v in part.spend]
        for i, total in enumerate(part.spend_7d):
            assert Decimal(total) == sum(values[max(0, i - 6): i + 1], Decimal(0))
    wow = spend.week_over_week_spend(g, f).toPandas()
    assert (pd.to_datetime(wow.week_start).dt.dayofweek == 0).all()
    assert all(Decimal(r.change) == Decimal(r.spend) - Decimal(r.prev_spend) for r in wow.itertuples())


def test_anomalies_use_previous_four_weeks(costs):
    g, f, _, _ = costs
    out = spend.daily_spend_anomalies(g, f).toPandas()
    daily = spend.daily_spend_by_channel(g, f).toPandas()
    daily["spend"] = daily.spend.map(lambda v: float(v or 0))
    for r in out.head(20).itertuples():
        d = pd.Timestamp(r.date)
        win = daily[(daily.channel == r.channel) & (pd.to_datetime(daily.date) < d)
                    & (pd.to_datetime(daily.date) >= d - pd.Timedelta(days=28))]
        assert len(win) >= 7
        assert math.isclose(r.mean_28, win.spend.mean(), rel_tol=1e-9)
        assert math.isclose(r.std_28, win.spend.std(ddof=1), rel_tol=1e-9)


def test_normalized_names_fold_case_width_and_space(spark):
    from adpulse.functions.names import _normalize

    assert _normalize("  Ｃrédito   RÁPIDO ") == "crédito rápido"
    assert _normalize("   ") is None and _normalize(None) is None


def test_cpc_quantiles_within_rank_error(costs):
    g, f, pg, pf = costs
    got = {r["channel"]: r for r in spend.approx_cpc_quantiles(g, f).collect()}
    for channel, pdf in (("search", pg), ("social", pf)):
        rows = pdf[(pdf.clicks > 0) & pdf.cost.notna()]
        cpc = sorted(float(c) / k for c, k in zip(rows.cost, rows.clicks))
        n = len(cpc)
        assert got[channel]["rows"] == n

        def exact(p):
            return cpc[max(0, math.ceil(p * n) - 1)]

        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert exact(max(q - 0.01, 0)) <= got[channel][col] <= exact(min(q + 0.01, 1))
