"""Lead-funnel reports that link leads to the traffic of their device.

Exposure here ignores time: a lead is linked to every campaign, creative or
channel its device ever showed.  Every lead belongs to exactly one device,
so "distinct leads linked to X" equals the sum, over the devices exposed
to X, of that device's lead counts.  The reports therefore aggregate leads
per device and exposures per (device, key) first and join the two small
results -- never forming (lead, view) pairs, which would multiply on a
shared terminal.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from adpulse.functions.dates import hours_between, utc_month_text
from adpulse.functions.pageviews import OTHER, PAID_CHANNELS
from adpulse.operators.quantiles import median_and_p90
from adpulse.plans.spend import spend_per_campaign_key


def leads_per_device(lead_states: DataFrame) -> DataFrame:
    """Per device: leads, approvals, decisions, signings and signed revenue."""
    signed = F.col("signed_at").isNotNull()
    return (lead_states.where(F.col("device_id").isNotNull())
            .groupBy(F.col("device_id").alias("device"))
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.count(F.when(F.col("credit_decision").isin("A", "D"), 1)).alias("decided"),
                 F.count(F.when(F.col("credit_decision") == F.lit("A"), 1)).alias("approved"),
                 F.count(F.when(signed, 1)).alias("signed"),
                 F.sum(F.when(signed, F.col("revenue"))).alias("revenue"),
                 F.sum(F.when(signed & F.col("revenue").isNotNull(), F.col("revenue")))
                 .alias("attributable_revenue")))


def campaign_exposures(views: DataFrame) -> DataFrame:
    """Distinct (device, channel, campaign_id) of paid views."""
    return (views.where(F.col("device").isNotNull() & F.col("channel").isin(*PAID_CHANNELS)
                        & F.col("campaign_id").isNotNull())
            .select("device", "channel", "campaign_id").distinct())


def funnel_conversion_by_channel(views: DataFrame, lead_states: DataFrame) -> DataFrame:
    """Funnel counts and rates per traffic channel a lead's device came through ('none' if none)."""
    device_channels = (views.where(F.col("device").isNotNull())
                       .select("device", "channel").distinct())
    per_device = leads_per_device(lead_states)
    exposed = per_device.join(device_channels, "device")
    unexposed = (per_device.join(device_channels.select("device").distinct(), "device", "left_anti")
                 .withColumn("channel", F.lit("none")))
    # Leads without a device id cannot have views either.
    no_device = (lead_states.where(F.col("device_id").isNull())
                 .select(F.lit(None).cast("string").alias("device"), F.lit(1).cast("bigint").alias("leads"),
                         F.when(F.col("credit_decision").isin("A", "D"), 1).otherwise(0).cast("bigint").alias("decided"),
                         F.when(F.col("credit_decision") == "A", 1).otherwise(0).cast("bigint").alias("approved"),
                         F.when(F.col("signed_at").isNotNull(), 1).otherwise(0).cast("bigint").alias("signed"),
                         F.when(F.col("signed_at").isNotNull(), F.col("revenue")).alias("revenue"),
                         F.lit(None).cast("decimal(25,2)").alias("attributable_revenue"),
                         F.lit("none").alias("channel")))
    rows = exposed.unionByName(unexposed).unionByName(no_device, allowMissingColumns=True)
    agg = (rows.groupBy("channel")
           .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("leads", "decided", "approved", "signed")],
                F.sum("revenue").cast("decimal(25,2)").alias("revenue")))
    return (agg.select("channel", "leads", "decided", "approved", "signed", "revenue",
                       F.when(F.col("decided") != 0, F.col("approved") / F.col("decided")).alias("approval_rate"),
                       F.when(F.col("approved") != 0, F.col("signed") / F.col("approved")).alias("sign_rate"))
            .orderBy("channel"))


def cost_per_lead_by_campaign(views: DataFrame, lead_states: DataFrame, google_costs: DataFrame,
                              facebook_costs: DataFrame) -> DataFrame:
    """Spend per exposed lead and per exposed signed lead for each campaign."""
    per_device = leads_per_device(lead_states)
    exposed = (campaign_exposures(views).join(per_device, "device")
               .groupBy("channel", "campaign_id")
               .agg(F.sum("leads").cast("bigint").alias("leads"),
                    F.sum("signed").cast("bigint").alias("signed_leads")))
    spend = spend_per_campaign_key(google_costs, facebook_costs)
    joined = spend.join(exposed, ["channel", "campaign_id"], "full_outer").select(
        "channel", "campaign_id",
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("leads", F.lit(0).cast("bigint")).alias("leads"),
        F.coalesce("signed_leads", F.lit(0).cast("bigint")).alias("signed_leads"))
    return (joined.select("*",
                          F.when(F.col("leads") != 0, F.col("spend") / F.col("leads")).alias("cost_per_lead"),
                          F.when(F.col("signed_leads") != 0, F.col("spend") / F.col("signed_leads"))
                          .alias("cost_per_signed"))
            .orderBy("channel", "campaign_id"))


def campaign_profit(views: DataFrame, lead_states: DataFrame, google_costs: DataFrame,
                    facebook_costs: DataFrame) -> DataFrame:
    """Signed revenue shared equally over the campaigns a lead's device saw, minus spend.

    A device's share per campaign is (its signed revenue) / (its number of
    distinct campaigns), so the split needs only per-device totals.
    """
    exposures = campaign_exposures(views)
    keys_per_device = exposures.groupBy("device").agg(F.count(F.lit(1)).alias("_keys"))
    revenue = (lead_states.where(F.col("signed_at").isNotNull() & F.col("revenue").isNotNull()
                                 & F.col("device_id").isNotNull())
               .groupBy(F.col("device_id").alias("device"))
               .agg(F.sum(F.col("revenue").cast("double")).alias("_revenue")))
    shares = (revenue.join(keys_per_device, "device")
              .select("device", (F.col("_revenue") / F.col("_keys")).alias("_share")))
    attributed = (exposures.join(shares, "device")
                  .groupBy("channel", "campaign_id").agg(F.sum("_share").alias("attributed_revenue")))
    spend = spend_per_campaign_key(google_costs, facebook_costs)
    joined = attributed.join(spend, ["channel", "campaign_id"], "full_outer").select(
        "channel", "campaign_id",
        F.coalesce("attributed_revenue", F.lit(0.0)).alias("attributed_revenue"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"))
    return (joined.withColumn("profit", F.col("attributed_revenue") - F.col("spend"))
            .orderBy(F.col("profit").desc(), "channel", "campaign_id"))


def creative_leads(views: DataFrame, lead_states: DataFrame) -> DataFrame:
    """Distinct leads, approvals and signings among devices that saw each creative."""
    seen = (views.where(F.col("creative_id").isNotNull() & F.col("device").isNotNull())
            .select("device", "creative_id").distinct())
    per_device = leads_per_device(lead_states)
    return (seen.join(per_device, "device")
            .groupBy("creative_id")
            .agg(F.sum("leads").cast("bigint").alias("leads"),
                 F.sum("approved").cast("bigint").alias("approved_leads"),
                 F.sum("signed").cast("bigint").alias("signed_leads"))
            .orderBy(F.col("leads").desc(), "creative_id"))


def decision_latency_by_month(lead_states: DataFrame) -> DataFrame:
    """Median and p90 hours from registration to credit decision per month and decision code."""
    rows = (lead_states.where(F.col("registered_at").isNotNull() & F.col("credit_decision").isNotNull()
                              & F.col("credit_decision_at").isNotNull())
            .select(utc_month_text(F.col("registered_at")).alias("month"), "credit_decision",
                    hours_between(F.col("credit_decision_at"), F.col("registered_at")).alias("hours")))
    stats = median_and_p90(rows, ["month", "credit_decision"], "hours", count_name="leads")
    return (stats.select("month", "credit_decision", "leads", F.col("median").alias("median_hours"),
                         F.col("p90").alias("p90_hours"))
            .orderBy("month", "credit_decision"))


def device_cross_channel_overlap(views: DataFrame, lead_states: DataFrame) -> DataFrame:
    """For each pair of channels: devices that each one and both reached, and the leads on them.

    Views are reduced to one row of flags per device before they meet the leads.
    """
    channels = sorted((*PAID_CHANNELS, OTHER))
    reached = (views.where(F.col("device").isNotNull()).groupBy("device")
               .agg(*[F.max(F.col("channel") == name).alias(name) for name in channels]))
    leads = (lead_states.where(F.col("device_id").isNotNull()).groupBy(F.col("device_id").alias("device"))
             .agg(F.count(F.lit(1)).alias("leads")))
    devices = reached.join(leads, "device", "left")

    def counts(name: str, among: Column) -> list[Column]:
        return [F.count(F.when(among, 1)).alias(f"devices_{name}"),
                F.coalesce(F.sum(F.when(among, F.col("leads"))), F.lit(0)).alias(f"leads_{name}")]

    pairs = list(combinations(channels, 2))
    totals = devices.agg(*[
        F.struct(F.lit(a).alias("channel_a"), F.lit(b).alias("channel_b"), *counts("a", F.col(a)), *counts("b", F.col(b)),
                 *counts("both", F.col(a) & F.col(b))).alias(f"{a}_{b}") for a, b in pairs])
    either = F.col("devices_a") + F.col("devices_b") - F.col("devices_both")
    return (totals.select(F.inline(F.array(*[f"{a}_{b}" for a, b in pairs])))
            .select("channel_a", "channel_b", "devices_a", "devices_b", "devices_both",
                    F.when(either > 0, F.col("devices_both") / either).alias("overlap_share"),
                    "leads_a", "leads_b", "leads_both"))
