"""Lead features against a look at every landing row that had arrived before the lead registered."""

import numpy as np
import pandas as pd

from adpulse.plans import current, lead_features
from adpulse.sources.landing import Landing


def test_features_hold_only_what_was_known(spark, odd):
    land = Landing(spark, odd)
    got = lead_features.lead_features_at_registration(land.google_feed, land.facebook_feed, land.pageview_log, land.lead_funnel).toPandas()
    views = current.clean_pageviews(land.pageview_log).where("device IS NOT NULL AND logged_at IS NOT NULL").toPandas()
    of_device = dict(list(views.sort_values(["logged_at", "log_file", "line_no"]).groupby("device")))
    pulls = current.cost_pulls(land.google_feed, land.facebook_feed).toPandas().sort_values(["pulled_at", "feed_file", "line_no"])
    exports = current.parsed_lead_exports(land.lead_funnel).toPandas().sort_values(["exported_at", "export_file", "line_no"])
    leads = current.upsert_lead_states(land.lead_funnel).where("registered_at IS NOT NULL").toPandas().set_index("lead_id")
    assert sorted(got.lead_id) == sorted(leads.index)
    rated = 0
    for row in got.itertuples():
        lead = leads.loc[row.lead_id]
        t = lead.registered_at
        seen = of_device.get(lead.device_id, views.iloc[:0])
        seen = seen[(seen.logged_at <= t) & (seen.received_at < t)]
        assert row.views == len(seen) and row.signed == pd.notna(lead.signed_at)
        if len(seen):
            assert np.isclose(row.days_since_first, (t - seen.logged_at.min()) / pd.Timedelta(days=1))
        paid = seen[seen.channel.isin(["search", "social"]) & seen.campaign_id.notna() & (seen.logged_at >= t - pd.Timedelta(days=30))]
        states = exports[exports.exported_at < t].groupby("lead_id").tail(1)
        others = states[(states.device_id == lead.device_id) & (states.lead_id != row.lead_id)]
        assert (row.earlier_leads, row.earlier_declined) == (len(others), (others.credit_decision == "D").sum())
        if not len(paid):
            assert pd.isna(row.channel) and pd.isna(row.campaign_id) and pd.isna(row.campaign_ctr)
            continue
        touch = paid.iloc[-1]
        assert (row.channel, row.campaign_id) == (touch.channel, touch.campaign_id)
        known = pulls[pulls.pulled_at < t].groupby(["channel", "ad_id", "date"]).tail(1)
        first, last = ((t.floor("D") - pd.Timedelta(days=n)).strftime("%Y-%m-%d") for n in (28, 1))
        known = known[(known.channel == touch.channel) & (known.campaign_id == touch.campaign_id) & known.date.between(first, last)]
        clicks, impressions = known.clicks.sum(min_count=1), known.impressions.sum(min_count=1)
        if pd.isna(clicks) or pd.isna(impressions) or impressions == 0:
            assert pd.isna(row.campaign_ctr)
        else:
            assert np.isclose(row.campaign_ctr, clicks / impressions)
            rated += 1
    assert rated > 10 and got.earlier_leads.sum() > 0
