"""Entry points: every job as a function of (spark, landing folder).

Each function reads the landing tables it needs from ``folder`` and returns
the job's result as a lazy DataFrame; nothing is collected.  The folder
holds one Parquet dataset per landing table (see ``adpulse.sources.landing``).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.functions import pageviews
from adpulse.plans import (
    activation, attribution, audits, campaign_days, current, erasure, funnel, history, ingest, lead_features, modeling,
    pipeline, planning, repair, reports, spend, stored, traffic,
)
from adpulse.session import shared_folder
from adpulse.sources import lake
from adpulse.sources.landing import LANDING_TABLES, Landing


# These jobs stamp raw rows with a fixed load time, so that two runs over a folder agree.
LOAD_TIME = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def _raw(spark: SparkSession, folder: str, load_time=LOAD_TIME):
    land = Landing(spark, folder)
    return {
        "google_ads": ingest.ingest_google_ads(land.google_feed, load_time),
        "facebook_ads": ingest.ingest_facebook_ads(land.facebook_feed, load_time),
        "pageviews": ingest.ingest_pageviews(land.pageview_log, load_time),
        "customer_lead_funnel": ingest.ingest_lead_funnel(land.lead_funnel, load_time),
    }


def _scratch_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs, under the session's shared folder."""
    return os.path.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def _as_stored(spark: SparkSession, zone: str, name: str, rows: DataFrame) -> DataFrame:
    """Write a table to its zone and return it as stored."""
    path = lake.zone_path(_scratch_root(spark, "lake"), zone, name)
    lake.write_table(rows, path)
    return lake.read_table(spark, path)


# --- ingest -----------------------------------------------------------------

def ingest_google_ads(spark: SparkSession, folder: str) -> DataFrame:
    return _as_stored(spark, "raw", "google_ads", ingest.ingest_google_ads(Landing(spark, folder).google_feed, LOAD_TIME))


def ingest_facebook_ads(spark: SparkSession, folder: str) -> DataFrame:
    return _as_stored(spark, "raw", "facebook_ads", ingest.ingest_facebook_ads(Landing(spark, folder).facebook_feed, LOAD_TIME))


def ingest_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    return _as_stored(spark, "raw", "pageviews", ingest.ingest_pageviews(Landing(spark, folder).pageview_log, LOAD_TIME))


def ingest_lead_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return _as_stored(spark, "raw", "customer_lead_funnel", ingest.ingest_lead_funnel(Landing(spark, folder).lead_funnel, LOAD_TIME))


# --- ranked reports -----------------------------------------------------------

def most_expensive_campaign(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return reports.most_expensive_campaign(raw["google_ads"], raw["facebook_ads"])


def most_profitable_campaign(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return reports.most_profitable_campaign(raw["customer_lead_funnel"], raw["pageviews"],
                                            raw["google_ads"], raw["facebook_ads"])


def most_effective_clicks(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return reports.most_effective_clicks(raw["pageviews"], raw["google_ads"])


def most_effective_leads(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return reports.most_effective_leads(raw["customer_lead_funnel"], raw["pageviews"],
                                        raw["google_ads"])


# --- current tables -------------------------------------------------------------


def _google_costs(spark, folder):
    return current.upsert_google_costs(Landing(spark, folder).google_feed)


def _facebook_costs(spark, folder):
    return current.upsert_facebook_costs(Landing(spark, folder).facebook_feed)


def _lead_states(spark, folder):
    return current.upsert_lead_states(Landing(spark, folder).lead_funnel)


def _views(spark, folder):
    return current.clean_pageviews(Landing(spark, folder).pageview_log)


def upsert_google_costs(spark: SparkSession, folder: str) -> DataFrame:
    tables = stored.CurrentTables(spark, _scratch_root(spark, "current"))
    tables.merge_google(Landing(spark, folder).google_feed)
    return tables.google_costs()


def upsert_facebook_costs(spark: SparkSession, folder: str) -> DataFrame:
    tables = stored.CurrentTables(spark, _scratch_root(spark, "current"))
    tables.merge_facebook(Landing(spark, folder).facebook_feed)
    return tables.facebook_costs()


def upsert_lead_states(spark: SparkSession, folder: str) -> DataFrame:
    tables = stored.CurrentTables(spark, _scratch_root(spark, "current"))
    tables.merge_leads(Landing(spark, folder).lead_funnel)
    return tables.lead_states()


def clean_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    return _as_stored(spark, "refined", "pageviews", _views(spark, folder))


# --- spend ------------------------------------------------------------------------

def campaign_spend(spark: SparkSession, folder: str) -> DataFrame:
    return spend.campaign_spend(_google_costs(spark, folder), _facebook_costs(spark, folder))


def daily_spend_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return spend.daily_spend_by_channel(_google_costs(spark, folder), _facebook_costs(spark, folder))


def creative_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return spend.creative_clicks(_google_costs(spark, folder))


def spend_rank_within_channel(spark: SparkSession, folder: str) -> DataFrame:
    return spend.spend_rank_within_channel(_google_costs(spark, folder), _facebook_costs(spark, folder))


def rolling_7day_spend(spark: SparkSession, folder: str) -> DataFrame:
    return spend.rolling_7day_spend(_google_costs(spark, folder), _facebook_costs(spark, folder))


def week_over_week_spend(spark: SparkSession, folder: str) -> DataFrame:
    return spend.week_over_week_spend(_google_costs(spark, folder), _facebook_costs(spark, folder))


def daily_spend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return spend.daily_spend_anomalies(_google_costs(spark, folder), _facebook_costs(spark, folder))


def campaign_name_history(spark: SparkSession, folder: str) -> DataFrame:
    return spend.campaign_name_history(_google_costs(spark, folder), _facebook_costs(spark, folder))


def approx_cpc_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return spend.approx_cpc_quantiles(_google_costs(spark, folder), _facebook_costs(spark, folder))


def spend_by_normalized_creative_name(spark: SparkSession, folder: str) -> DataFrame:
    return spend.spend_by_normalized_creative_name(_google_costs(spark, folder))


def creative_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    return spend.creative_fatigue(_google_costs(spark, folder))


def monthly_spend_close(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return spend.monthly_spend_close(current.cost_pulls(land.google_feed, land.facebook_feed))


# --- audits -------------------------------------------------------------------------


def _landing4(spark, folder):
    land = Landing(spark, folder)
    return land.google_feed, land.facebook_feed, land.pageview_log, land.lead_funnel


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.screen_landing_lines(spark, Landing(spark, folder), _scratch_root(spark, "screened"), LOAD_TIME)


def missing_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return audits.missing_deliveries({name: Landing(spark, folder).table(name) for name in LANDING_TABLES})


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_deliveries(*_landing4(spark, folder))


def url_id_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return audits.url_id_anomalies(Landing(spark, folder).pageview_log)


def orphan_view_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_view_ids(_views(spark, folder), _google_costs(spark, folder),
                                  _facebook_costs(spark, folder))


def unviewed_spend(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unviewed_spend(_views(spark, folder), _google_costs(spark, folder),
                                 _facebook_costs(spark, folder))


def cross_channel_campaign_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.cross_channel_campaign_ids(_views(spark, folder), _google_costs(spark, folder),
                                             _facebook_costs(spark, folder))


def restatement_changes(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return audits.restatement_changes(land.google_feed, land.facebook_feed)


def infer_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return audits.infer_feed_schema(land.google_feed, land.facebook_feed)


# --- attribution ---------------------------------------------------------------------


def first_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.first_touch_attribution(_views(spark, folder), _lead_states(spark, folder))


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.last_touch_attribution(_views(spark, folder), _lead_states(spark, folder))


def linear_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.linear_attribution(_views(spark, folder), _lead_states(spark, folder))


def time_decay_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.time_decay_attribution(_views(spark, folder), _lead_states(spark, folder))


def view_to_registration_latency(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.view_to_registration_latency(_views(spark, folder), _lead_states(spark, folder))


def channel_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.channel_path_counts(_views(spark, folder), _lead_states(spark, folder))


def shapley_channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.shapley_channel_attribution(_views(spark, folder), _lead_states(spark, folder))


def markov_chain_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.markov_chain_attribution(_views(spark, folder), _lead_states(spark, folder))


def campaign_return_on_spend(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.campaign_return_on_spend(_views(spark, folder), _lead_states(spark, folder),
                                                _google_costs(spark, folder), _facebook_costs(spark, folder))


# --- funnel ----------------------------------------------------------------------------


def funnel_conversion_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.funnel_conversion_by_channel(_views(spark, folder), _lead_states(spark, folder))


def cost_per_lead_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.cost_per_lead_by_campaign(_views(spark, folder), _lead_states(spark, folder),
                                            _google_costs(spark, folder), _facebook_costs(spark, folder))


def campaign_profit(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.campaign_profit(_views(spark, folder), _lead_states(spark, folder),
                                  _google_costs(spark, folder), _facebook_costs(spark, folder))


def creative_leads(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.creative_leads(_views(spark, folder), _lead_states(spark, folder))


def decision_latency_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.decision_latency_by_month(_lead_states(spark, folder))


def device_cross_channel_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.device_cross_channel_overlap(_views(spark, folder), _lead_states(spark, folder))


def landing_page_leads(spark: SparkSession, folder: str) -> DataFrame:
    views = current.clean_pageviews(Landing(spark, folder).pageview_log, page=pageviews.landing_page)
    return traffic.landing_page_leads(views, _lead_states(spark, folder))


# --- back to the ad networks --------------------------------------------------------------


def offline_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Send the conversions of all leads and return them as sent."""
    land = Landing(spark, folder)
    with_click = land.pageview_log.where(F.col("line").contains("clid="))
    views = current.clean_pageviews(with_click, click=pageviews.ad_click)
    uploads = activation.ConversionUploads(spark, _scratch_root(spark, "uploads"))
    uploads.send(activation.offline_conversions(views, current.upsert_lead_states(land.lead_funnel)))
    return uploads.sent()


def retargeting_audience_changes(spark: SparkSession, folder: str) -> DataFrame:
    changes = activation.retargeting_audience_changes(_views(spark, folder), _lead_states(spark, folder))
    return activation.store_audience_changes(spark, changes, _scratch_root(spark, "uploads"))


def repeat_click_claims(spark: SparkSession, folder: str) -> DataFrame:
    return activation.repeat_click_claims(_views(spark, folder), _google_costs(spark, folder), _facebook_costs(spark, folder))


# --- traffic -----------------------------------------------------------------------------


def referer_host_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.referer_host_traffic(_views(spark, folder))


def paid_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.paid_share_by_day(_views(spark, folder))


def top_devices_by_views(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.top_devices_by_views(_views(spark, folder), _lead_states(spark, folder))


def daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.daily_active_devices(_views(spark, folder))


def sessionize_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.sessionize_pageviews(_views(spark, folder))


def session_summary_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.session_summary_by_channel(_views(spark, folder))


def approx_distinct_devices_per_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_distinct_devices_per_campaign(_views(spark, folder))


def approx_top_referer_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_top_referer_hosts(_views(spark, folder))


def stratified_view_sample(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.stratified_view_sample(_views(spark, folder))


# --- models ----------------------------------------------------------------------------


def campaign_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    return spend.campaign_daily_performance(_views(spark, folder), _google_costs(spark, folder),
                                            _facebook_costs(spark, folder))


def spend_response_curve(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.spend_response_curve(_views(spark, folder), _lead_states(spark, folder),
                                         _google_costs(spark, folder), _facebook_costs(spark, folder))


def lead_sign_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.lead_sign_propensity(_views(spark, folder), _lead_states(spark, folder))


def budget_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    return planning.budget_reallocation(_views(spark, folder), _lead_states(spark, folder),
                                        _google_costs(spark, folder), _facebook_costs(spark, folder))


def paid_visit_lift(spark: SparkSession, folder: str) -> DataFrame:
    return planning.paid_visit_lift(_views(spark, folder), _lead_states(spark, folder))


def lead_features_at_registration(spark: SparkSession, folder: str) -> DataFrame:
    return lead_features.lead_features_at_registration(*_landing4(spark, folder))


# Campaign profits are projected as of this Monday, the first after the reported half-year.
PROJECTED_AS_OF = dt.date(2024, 7, 1)


def projected_campaign_profit(spark: SparkSession, folder: str) -> DataFrame:
    land, until = Landing(spark, folder), PROJECTED_AS_OF.isoformat()
    google, facebook, log, funnel_lines = (land.arrived(name, until=until) for name in LANDING_TABLES)
    return planning.projected_campaign_profit(
        current.clean_pageviews(log), current.upsert_lead_states(funnel_lines), current.upsert_google_costs(google),
        current.upsert_facebook_costs(facebook), PROJECTED_AS_OF)


def creative_ctr_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.creative_ctr_forecast(_google_costs(spark, folder))


# --- pipeline and serving -------------------------------------------------------------


def conform_to_serving_schema(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.conformed_google_ads(Landing(spark, folder).google_feed, LOAD_TIME)


def refresh_marketing_reports(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.refresh_marketing_reports(spark, folder, _scratch_root(spark, "refresh"), LOAD_TIME)


def ingest_new_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    root = _scratch_root(spark, "incremental")
    tables = {name: land.table(name) for name in LANDING_TABLES}
    return pipeline.ingest_new_landing_files(spark, tables, root, os.path.join(root, "ledger"), LOAD_TIME)


def refresh_current_tables(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.refresh_current_tables(spark, folder, _scratch_root(spark, "current"))


# The daily campaign table is brought up to date at these times, and once more at the end.
REFRESH_TIMES = ("2024-03-01", "2024-05-01")


def refresh_campaign_days(spark: SparkSession, folder: str) -> DataFrame:
    """The daily campaign table after taking the deliveries in several runs, in order of arrival."""
    land = Landing(spark, folder)
    table = campaign_days.CampaignDays(spark, _scratch_root(spark, "campaign-days"))
    for since, until in zip((None, *REFRESH_TIMES), (*REFRESH_TIMES, None)):
        table.take(*[land.arrived(name, since, until) for name in LANDING_TABLES])
    return table.read()


def erase_device_data(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the stored tables, then erase the devices of declined applicants from them."""
    root = _scratch_root(spark, "erasure")
    pipeline.store_raw_tables(spark, Landing(spark, folder), root, LOAD_TIME)
    pipeline.refresh_current_tables(spark, folder, root)
    declined = _lead_states(spark, folder).where("credit_decision = 'D'").select("device_id")
    return erasure.erase_devices(declined, root)


def keep_table_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the landing tables month by month and list the versions that are kept."""
    tables = history.DatedTables(spark, _scratch_root(spark, "dated"))
    land = Landing(spark, folder)
    for month in history.arrival_months(land):
        tables.take_month(land, month)
        tables.expire()
    return tables.summary()


def repair_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    return repair.repair_stored_lines(spark, Landing(spark, folder), _scratch_root(spark, "repaired"))
