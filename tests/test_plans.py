"""Physical plans: column pruning at the scan, no cartesian products, no Python in the hot path."""

import pytest

from adpulse.plans import attribution, current, traffic
from adpulse.plans.ingest import ingest_google_ads, ingest_lead_funnel, ingest_pageviews
from adpulse.sources.landing import Landing


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def land(spark, odd):
    return Landing(spark, odd)


@pytest.mark.parametrize("job", [attribution.first_touch_attribution, attribution.linear_attribution,
                                 attribution.channel_path_counts])
def test_attribution_has_no_pair_joins(land, job):
    views = current.clean_pageviews(land.pageview_log)
    leads = current.upsert_lead_states(land.lead_funnel)
    plan = _plan(job(views, leads))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan


def test_sessions_window_is_bucketed(land):
    plan = _plan(traffic.sessionize_pageviews(current.clean_pageviews(land.pageview_log)))
    assert "_bucket" in plan
    assert "CartesianProduct" not in plan


def test_heavy_hitters_have_no_cross_join(land):
    plan = _plan(traffic.approx_top_referer_hosts(current.clean_pageviews(land.pageview_log)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
