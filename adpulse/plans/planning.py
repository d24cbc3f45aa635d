"""Planning ad budgets: where the next unit of money brings most leads, and what paid visits add."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from adpulse.functions.dates import MICROS_PER_DAY, micros, utc_date_text, week_start_text
from adpulse.functions.pageviews import OTHER, PAID_CHANNELS
from adpulse.operators.asof import DEFAULT_BUCKET, busy_keys, range_sums
from adpulse.operators.ranking import prefix_sum
from adpulse.plans.attribution import LOOKBACK_DAYS, dated_views, last_touches
from adpulse.plans.spend import campaign_daily_performance, cost_rows
from adpulse.session import materialize

CAMPAIGN = ["channel", "campaign_id"]


def campaign_response(views: DataFrame, lead_states: DataFrame, google_costs: DataFrame,
                      facebook_costs: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """How each campaign's daily leads respond to the log of its daily spend, and its median daily spend.

    A lead counts on the UTC day on which it registered, for the campaign of its last
    paid touch.  Days without spend in the feeds are left out.
    """
    spent = (campaign_daily_performance(views, google_costs, facebook_costs)
             .where(F.col("campaign_id").isNotNull() & (F.col("spend") >= 0)))
    leads = (last_touches(views, lead_states, lookback_days)
             .groupBy(F.col("touch.channel").alias("channel"), F.col("touch.campaign_id").alias("campaign_id"),
                      utc_date_text(F.timestamp_micros("reg")).alias("date"))
             .agg(F.count(F.lit(1)).alias("leads")))
    spend = F.col("spend").cast("double")
    days = (spent.join(leads, [*CAMPAIGN, "date"], "left")
            .select(*CAMPAIGN, spend.alias("spend"), F.log1p(spend).alias("x"),
                    F.coalesce("leads", F.lit(0)).cast("double").alias("y")))
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return days.groupBy(*CAMPAIGN).agg(
        F.count(F.lit(1)).alias("days"), F.when(varied, F.regr_slope("y", "x")).otherwise(F.lit(0.0)).alias("slope"),
        F.percentile("spend", F.lit(0.5)).alias("current_spend"))


def budget_reallocation(views: DataFrame, lead_states: DataFrame, google_costs: DataFrame,
                        facebook_costs: DataFrame) -> DataFrame:
    """Split the present daily budget over campaigns so that expected leads are highest."""
    return reallocate(campaign_response(views, lead_states, google_costs, facebook_costs))


def reallocate(campaigns: DataFrame) -> DataFrame:
    """Planned spend per campaign from its ``slope`` and ``current_spend``; the total stays.

    Leads respond as slope * ln(1 + spend).  At the optimum every campaign that gets
    money has the same marginal return t, so its spend is slope / t - 1, and campaigns
    with a slope up to t get none.  If the k steepest campaigns shared the budget B,
    t would be (sum of their slopes) / (B + k).  This grows with k as long as the next
    campaign is worth funding, and falls from there on, so t is its largest value: one
    running sum over the campaigns by slope, spread over tasks.
    """
    campaigns = materialize(campaigns)
    budget = campaigns.agg(F.sum("current_spend")).first()[0]
    steep = campaigns.where(F.col("slope") > 0).select(*CAMPAIGN, "slope", F.lit(1).alias("one"))
    order = [F.desc("slope"), F.asc("channel"), F.asc("campaign_id")]
    summed = prefix_sum(prefix_sum(steep, [], order, "slope", "slopes"), [], order, "one", "k")
    marginal = summed.agg(F.max(F.col("slopes") / (F.lit(budget) + F.col("k")))).first()[0]
    if marginal is None:  # no campaign responds to spend
        planned = F.col("current_spend")
    else:
        planned = F.when(F.col("slope") > marginal, F.col("slope") / F.lit(marginal) - 1).otherwise(F.lit(0.0))
    change = F.col("slope") * (F.log1p("planned_spend") - F.log1p("current_spend"))
    return (campaigns.withColumn("planned_spend", planned).withColumn("lead_change", change)
            .select(*CAMPAIGN, "days", "slope", "current_spend", "planned_spend", "lead_change").orderBy(*CAMPAIGN))


def paid_visit_lift(views: DataFrame, lead_states: DataFrame, success_days: int = 14, history_days: int = 28,
                    busiest: int = 3, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Registrations after paid visits, against those that like devices have after other visits.

    A visit is a device's first view in a week, before it registered any lead.  Visits
    are compared within a week and a number of earlier views in ``history_days``
    (``busiest`` or more as one), so that a keen visitor is not taken for the work of
    an ad.  A visit succeeds if the device registers within ``success_days``.
    """
    seen = materialize(dated_views(views))
    week = week_start_text(utc_date_text(F.timestamp_micros("t"))).alias("week")
    first = F.min(F.struct("t", "log_file", "line_no", "channel")).alias("first")
    visits = seen.groupBy("device", week).agg(first).select("device", "week", "first.t", "first.channel")
    registered = (lead_states.where(F.col("registered_at").isNotNull() & F.col("device_id").isNotNull())
                  .groupBy(F.col("device_id").alias("device")).agg(F.min(micros(F.col("registered_at"))).alias("reg")))
    # The first registration decides: one at or before the visit rules it out, a later one is the first to succeed.
    open_visits = visits.join(registered, "device", "left").where(F.col("reg").isNull() | (F.col("reg") > F.col("t")))
    counted = range_sums(seen.select("device", "t"), open_visits, ["device"], probe_key=["device", "week"],
                         event_time=F.col("t"), low=F.col("t") - F.lit(history_days * MICROS_PER_DAY),
                         high=F.col("t") - F.lit(1), sums={"earlier": F.lit(1)}, bucket=bucket,
                         busy=busy_keys(seen, ["device"]))
    succeeds = F.col("reg") <= F.col("t") + F.lit(success_days * MICROS_PER_DAY)
    strata = (counted.groupBy("week", F.least("earlier", F.lit(busiest)).alias("earlier"), "channel")
              .agg(F.count(F.lit(1)).alias("visits"), F.count_if(succeeds).alias("registrations")))
    unpaid = (strata.where(F.col("channel") == OTHER)
              .select("week", "earlier", (F.col("registrations") / F.col("visits")).alias("rate")))
    return (strata.where(F.col("channel").isin(*PAID_CHANNELS)).join(unpaid, ["week", "earlier"])
            .groupBy("channel")
            .agg(F.sum("visits").alias("paid_visits"), F.sum("registrations").alias("registrations"),
                 F.sum(F.col("visits") * F.col("rate")).alias("expected"))
            .withColumn("added", F.col("registrations") - F.col("expected")).orderBy("channel"))


def projected_campaign_profit(views: DataFrame, lead_states: DataFrame, google_costs: DataFrame, facebook_costs: DataFrame,
                              as_of: dt.date) -> DataFrame:
    """Profit per campaign once its leads have had as long to sign as the oldest ones.

    Revenue grows with the weeks since registration.  The growth from week to week is taken
    from all leads that are old enough to show it, and is applied to the younger ones.  The tables
    must hold only what had arrived before ``as_of``, a Monday.
    """
    def week(t) -> F.Column:
        """Weeks from Monday to Sunday, numbered."""
        return F.floor((t + F.lit(3 * MICROS_PER_DAY)) / F.lit(7 * MICROS_PER_DAY)).cast("int")

    now = F.lit((as_of - dt.date(1970, 1, 1)).days * MICROS_PER_DAY)
    credited = last_touches(views, lead_states).where(F.col("reg") < now).join(lead_states.select("lead_id", "exported_at"), "lead_id")
    leads = materialize(credited.select(
        "touch.channel", "touch.campaign_id", F.coalesce("revenue", F.lit(0)).alias("revenue"), (week(now) - 1 - week(F.col("reg"))).alias("age"),
        F.greatest(F.lit(0), week(micros(F.col("exported_at"))) - week(F.col("reg"))).alias("delay")))
    # One row per pair of weeks.
    weeks = [(r["age"], r["delay"], r["revenue"]) for r in leads.groupBy("age", "delay").agg(F.sum("revenue").alias("revenue")).collect()]
    oldest = max((age for age, _, _ in weeks), default=0)
    growth = [1.0] * (oldest + 1)
    for age in range(oldest, 0, -1):
        shown = [(delay, revenue) for a, delay, revenue in weeks if a >= age]
        before = sum(revenue for delay, revenue in shown if delay <= age - 1)
        step = float(sum(revenue for delay, revenue in shown if delay <= age) / before) if before else 1.0
        growth[age - 1] = growth[age] * step
    factors = views.sparkSession.createDataFrame(list(enumerate(growth)), "age int, growth double")
    earned = (leads.join(F.broadcast(factors), "age").groupBy(*CAMPAIGN)
              .agg(F.sum("revenue").alias("revenue"), F.sum(F.col("revenue").cast("double") * F.col("growth")).alias("projected_revenue")))
    spent = (cost_rows(google_costs, facebook_costs).where(F.col("campaign_id").isNotNull())
             .groupBy(*CAMPAIGN).agg(F.sum("cost").alias("spend")))
    return (earned.join(spent, CAMPAIGN, "full")
            .select(*CAMPAIGN, F.coalesce("revenue", F.lit(0)).cast("decimal(25,2)").alias("revenue"),
                    F.coalesce("projected_revenue", F.lit(0.0)).alias("projected_revenue"),
                    F.coalesce("spend", F.lit(0)).cast("decimal(28,4)").alias("spend"))
            .withColumn("projected_profit", F.col("projected_revenue") - F.col("spend").cast("double")).orderBy(*CAMPAIGN))
