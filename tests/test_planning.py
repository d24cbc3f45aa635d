"""Budget plans, the lift of paid visits and lead scores, against plain versions of their definitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adpulse.plans import attribution, current, modeling, planning, spend
from adpulse.sources.landing import Landing


@pytest.fixture(scope="module")
def tables(spark, odd):
    land = Landing(spark, odd)
    return [t.checkpoint() for t in (
        current.clean_pageviews(land.pageview_log), current.upsert_lead_states(land.lead_funnel),
        current.upsert_google_costs(land.google_feed), current.upsert_facebook_costs(land.facebook_feed))]


def _best_split(slopes, budget):
    """Planned spend by bisection on the marginal return."""
    low, high = 0.0, max(slopes)
    for _ in range(200):
        middle = (low + high) / 2
        total = sum(max(0.0, s / middle - 1) for s in slopes if s > 0)
        low, high = (middle, high) if total > budget else (low, middle)
    return [max(0.0, s / high - 1) if s > 0 else 0.0 for s in slopes]


@pytest.mark.parametrize("slopes, spent", [
    ([0.5, 0.1, 0.1, -0.2, 0.0], [10.0, 5.0, 0.0, 7.0, 3.0]), ([2.0, 0.001], [1.0, 0.5]), ([0.3], [0.0]),
    (list(np.random.default_rng(5).normal(0.1, 0.3, 60)), list(np.random.default_rng(6).uniform(0, 90, 60)))])
def test_the_budget_goes_where_it_brings_most_leads(spark, slopes, spent):
    rows = [("search", n, 9, float(s), float(c)) for n, (s, c) in enumerate(zip(slopes, spent))]
    campaigns = spark.createDataFrame(rows, "channel string, campaign_id long, days long, slope double, current_spend double")
    plan = planning.reallocate(campaigns).orderBy("campaign_id").toPandas()
    assert np.allclose(plan.planned_spend, _best_split(slopes, sum(spent)), rtol=1e-6, atol=1e-6)
    assert abs(plan.planned_spend.sum() - sum(spent)) < 1e-6
    assert plan.lead_change.sum() >= -1e-9


def test_without_any_response_the_budget_stays(spark):
    schema = "channel string, campaign_id long, days long, slope double, current_spend double"
    plan = planning.reallocate(spark.createDataFrame([("social", 1, 3, 0.0, 4.0), ("social", 2, 3, -1.0, 5.0)], schema))
    assert [(r["planned_spend"], r["lead_change"]) for r in plan.collect()] == [(4.0, 0.0), (5.0, 0.0)]
    assert planning.reallocate(spark.createDataFrame([], schema)).count() == 0


def test_campaign_response_is_the_least_squares_slope(tables):
    got = planning.campaign_response(*tables).toPandas().set_index(["channel", "campaign_id"])
    views, leads, google, facebook = tables
    days = spend.campaign_daily_performance(*[views, google, facebook]).toPandas()
    days = days[days.spend.notna() & days.campaign_id.notna()]
    days = days[days.spend.astype(float) >= 0]
    credited = attribution.last_touches(views, leads).selectExpr(
        "touch.channel", "touch.campaign_id", "date_format(timestamp_micros(reg), 'yyyy-MM-dd') AS date").toPandas()
    leads_of = credited.groupby(["channel", "campaign_id", "date"]).size()
    groups = list(days.groupby(["channel", "campaign_id"]))
    assert len(groups) == len(got)
    for key, part in groups:
        paid = part.spend.astype(float).to_numpy()
        y = np.array([leads_of.get((*key, day), 0) for day in part.date], dtype=float)
        slope = np.polyfit(np.log1p(paid), y, 1)[0] if len(set(paid)) > 1 and len(set(y)) > 1 else 0.0
        row = got.loc[key]
        assert row.days == len(part) and np.isclose(row.current_spend, np.median(paid)) and np.isclose(row.slope, slope, atol=1e-9)


def test_lift_of_paid_visits_within_strata(tables):
    views, leads = tables[0].toPandas(), tables[1].toPandas()
    seen = views[views.device.notna() & views.logged_at.notna()].sort_values(["logged_at", "log_file", "line_no"])
    first_lead = leads[leads.registered_at.notna()].groupby("device_id").registered_at.min()
    strata = {}
    for device, own in seen.groupby("device"):
        lead = first_lead.get(device)
        for week, part in own.groupby(own.logged_at.dt.to_period("W-SUN")):
            visit = part.iloc[0]
            if lead is not None and lead <= visit.logged_at:
                continue
            earlier = ((own.logged_at < visit.logged_at) & (own.logged_at >= visit.logged_at - pd.Timedelta(days=28))).sum()
            success = lead is not None and lead <= visit.logged_at + pd.Timedelta(days=14)
            strata.setdefault((week, min(earlier, 3)), {}).setdefault(visit.channel, []).append(success)
    expected = {}
    for groups in strata.values():
        for channel in set(groups) - {"other"}:
            if "other" in groups:
                total = expected.setdefault(channel, [0, 0, 0.0])
                total[0] += len(groups[channel])
                total[1] += sum(groups[channel])
                total[2] += len(groups[channel]) * np.mean(groups["other"])
    got = {r["channel"]: r for r in planning.paid_visit_lift(*tables[:2]).collect()}
    assert got.keys() == expected.keys() and got
    for channel, (visits, registrations, chance) in expected.items():
        row = got[channel]
        assert (row["paid_visits"], row["registrations"]) == (visits, registrations)
        assert np.isclose(row["expected"], chance) and np.isclose(row["added"], registrations - chance)


def test_scores_know_nothing_from_after_the_cutoff(tables):
    views, leads = tables[:2]
    cutoff = leads.agg(F.max("registered_at") - F.expr("INTERVAL 30 DAYS")).first()[0]
    late = F.col("signed_at") > F.lit(cutoff)
    changed = leads.withColumn("signed_at", F.when(late, F.lit(None)).otherwise(F.col("signed_at"))).withColumn(
        "credit_decision", F.lit("D"))
    assert changed.exceptAll(leads).count() > 0

    def scores(states):
        return {r["lead_id"]: r["score"] for r in modeling.lead_sign_propensity(views, states).collect()}

    first, second = scores(leads), scores(changed)
    assert first.keys() == second.keys() and all(np.isclose(first[k], second[k], atol=1e-9) for k in first)
