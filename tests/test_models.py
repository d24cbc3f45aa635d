"""Models: the OLS fit against numpy, the CTR forecast against its formula,
and the propensity model on leads whose signing depends on their views."""

import datetime as dt
import math

import numpy as np
import pytest

from adpulse.plans import attribution, current, modeling, spend
from adpulse.sources.landing import Landing


@pytest.fixture(scope="module")
def tables(spark, odd):
    land = Landing(spark, odd)
    return (current.clean_pageviews(land.pageview_log), current.upsert_lead_states(land.lead_funnel),
            current.upsert_google_costs(land.google_feed), current.upsert_facebook_costs(land.facebook_feed))


def test_spend_response_curve_is_ols(tables):
    views, leads, g, f = tables
    got = {r["channel"]: r for r in modeling.spend_response_curve(views, leads, g, f).collect()}
    daily = spend.daily_spend_by_channel(g, f).toPandas()
    last = attribution.last_touches(views, leads).selectExpr(
        "touch.channel AS channel", "date_format(timestamp_micros(reg), 'yyyy-MM-dd') AS date").toPandas()
    credited = last.groupby(["channel", "date"]).size()
    for channel, part in daily.groupby("channel"):
        x = np.log1p(part.spend.map(lambda v: float(v or 0)).to_numpy())
        y = np.array([credited.get((channel, d), 0) for d in part.date], dtype=float)
        slope, intercept = np.polyfit(x, y, 1)
        r2 = 1 - ((y - intercept - slope * x) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert got[channel]["days"] == len(x)
        assert math.isclose(got[channel]["slope"], slope, rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(got[channel]["intercept"], intercept, rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(got[channel]["r2"], r2, rel_tol=1e-7, abs_tol=1e-9)


def test_ctr_forecast_formula(tables):
    _, _, g, _ = tables
    got = modeling.creative_ctr_forecast(g, horizon_days=3, alpha=0.5).toPandas()
    pg = g.toPandas()
    for cid, part in pg.groupby("ad_creative_id"):
        days = part.groupby("date").agg(clicks=("clicks", lambda v: v.sum(min_count=1)),
                                        impressions=("impressions", lambda v: v.sum(min_count=1)))
        last = max(days.index)
        age = np.array([(np.datetime64(last) - np.datetime64(d)).astype(int) for d in days.index])
        w = 0.5 ** age
        ok = days.clicks.notna().to_numpy()
        want = (w * days.clicks.fillna(0)).sum() / (w[ok] * days.impressions[ok]).sum()
        rows = got[got.ad_creative_id == cid]
        assert len(rows) == 3
        assert np.allclose(rows.ctr_forecast, want)


def test_propensity_finds_who_signs(spark):
    """Made-up leads: devices with three paid views sign nine times out of ten, the others once."""
    start, rng = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), np.random.default_rng(3)
    views, leads = [], []
    for n in range(600):
        registered, keen = start + dt.timedelta(hours=6 * n), n % 2 == 0
        views += [("v.log", 3 * n + k, registered - dt.timedelta(hours=k + 1), f"d{n}", "search", 7) for k in range(3 if keen else 1)]
        signs = rng.random() < (0.9 if keen else 0.1)
        leads.append((n, f"d{n}", registered, "A", registered + dt.timedelta(days=2) if signs else None))
    scored = modeling.lead_sign_propensity(
        spark.createDataFrame(views, "log_file string, line_no int, logged_at timestamp, device string, channel string, campaign_id long"),
        spark.createDataFrame(leads, "lead_id long, device_id string, registered_at timestamp, credit_decision string, signed_at timestamp")).toPandas()
    assert scored.lead_id.is_unique and len(scored) == 600 and scored.score.between(0, 1).all()
    new = scored[scored.registered_at > scored.registered_at.max() - np.timedelta64(30, "D")]
    assert not new.is_training.any() and scored.is_training.sum() > 300
    assert new[new.lead_id % 2 == 0].score.min() > 0.75 and new[new.lead_id % 2 == 1].score.max() < 0.25
