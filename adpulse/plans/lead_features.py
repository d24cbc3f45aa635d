"""Features of a lead as they stood when it registered, for training models without a look ahead.

A landing row counts from the moment after it arrived.  What a later delivery restates
is turned into changes (the new state added, the earlier one taken back), so that the
state at any time is a running sum and no lead is paired with the rows it sees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from adpulse.functions.dates import MICROS_PER_DAY, micros, utc_date
from adpulse.functions.pageviews import PAID_CHANNELS
from adpulse.operators.asof import DEFAULT_BUCKET, segmented_scan
from adpulse.operators.latest import latest_per_key
from adpulse.plans import current
from adpulse.plans.attribution import LOOKBACK_DAYS, registered_leads
from adpulse.session import materialize

CTR_DAYS = 28


def _known_from(arrival: str) -> Column:
    """The first microsecond at which a row that arrived then is known."""
    return micros(F.col(arrival)) + F.lit(1)


def lead_features_at_registration(google_feed: DataFrame, facebook_feed: DataFrame, pageview_log: DataFrame,
                                  lead_funnel: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                                  bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """One row per registered lead: its device's visits, last paid touch and other leads as known at that time.

    ``signed`` is the label and comes from the latest export.
    """
    leads = materialize(registered_leads(current.upsert_lead_states(lead_funnel)).select("lead_id", "device", "reg", "signed"))
    with_device = leads.where(F.col("device").isNotNull()).drop("signed")
    visits = materialize(_visits(pageview_log, with_device, lookback_days, bucket))
    others = _other_leads(lead_funnel, with_device, bucket)
    rates = _click_rates(google_feed, facebook_feed, visits.where(F.col("touch").isNotNull()), bucket)
    none = F.lit(0).cast("bigint")
    return (leads.join(visits.drop("device", "reg"), "lead_id", "left").join(others, "lead_id", "left")
            .join(rates, "lead_id", "left")
            .select("lead_id", F.timestamp_micros("reg").alias("registered_at"), F.coalesce("views", none).alias("views"),
                    ((F.col("reg") - F.col("first")) / F.lit(float(MICROS_PER_DAY))).alias("days_since_first"),
                    "touch.channel", "touch.campaign_id", "campaign_ctr",
                    F.coalesce("earlier_leads", none).alias("earlier_leads"),
                    F.coalesce("earlier_declined", none).alias("earlier_declined"), "signed")
            .orderBy("lead_id"))


def _visits(pageview_log: DataFrame, leads: DataFrame, lookback_days: int, bucket: int) -> DataFrame:
    """Views so far, the time of the first and the last paid touch within the lookback."""
    t = micros(F.col("logged_at"))
    views = (current.clean_pageviews(pageview_log).where(F.col("device").isNotNull() & F.col("logged_at").isNotNull())
             .select("device", F.greatest(t, _known_from("received_at")).alias("known"), t.alias("t"), "log_file", "line_no",
                     "channel", "campaign_id"))
    paid = F.col("channel").isin(*PAID_CHANNELS) & F.col("campaign_id").isNotNull()
    touch = F.when(paid, F.struct("t", "log_file", "line_no", "channel", "campaign_id"))
    found = segmented_scan(materialize(views), leads, ["device"], event_time=F.col("known"), probe_time=F.col("reg"),
                           aggregates={"views": ("sum", F.lit(1)), "first": ("min", F.col("t")), "touch": ("max", touch)},
                           bucket=bucket)
    recent = F.col("touch.t") >= F.col("reg") - F.lit(lookback_days * MICROS_PER_DAY)
    return found.withColumn("touch", F.when(recent, F.col("touch")))


def _other_leads(lead_funnel: DataFrame, leads: DataFrame, bucket: int) -> DataFrame:
    """Other leads that the device held so far, and how many of them were declined."""
    exports = latest_per_key(current.parsed_lead_exports(lead_funnel), ("lead_id", "exported_at"), ("export_file", "line_no"),
                             ("device_id", "credit_decision"))
    states = materialize(exports.select(
        "lead_id", _known_from("exported_at").alias("known"), F.col("device_id").alias("device"),
        F.coalesce(F.col("credit_decision") == F.lit("D"), F.lit(False)).cast("int").alias("declined")))
    before = F.lag(F.struct("device", "declined")).over(Window.partitionBy("lead_id").orderBy("known"))
    changes = states.withColumn("before", before).select("known", F.inline(F.array(
        F.struct("device", F.lit(1).alias("held"), "declined"),
        F.struct(F.col("before.device").alias("device"), F.lit(-1).alias("held"), (-F.col("before.declined")).alias("declined")))))
    held = segmented_scan(changes.where(F.col("device").isNotNull()), leads, ["device"], event_time=F.col("known"),
                          probe_time=F.col("reg"), aggregates={"held": ("sum", F.col("held")), "declined": ("sum", F.col("declined"))},
                          bucket=bucket)
    # The lead itself can have been exported before its registration time.
    earlier = (states.join(leads.select("lead_id", "reg", F.col("device").alias("own_device")), "lead_id")
               .where(F.col("known") <= F.col("reg")))
    itself = (latest_per_key(earlier, ("lead_id",), ("known",), ("device", "declined", "own_device"))
              .where(F.col("device") == F.col("own_device")).select("lead_id", F.lit(1).alias("self"), F.col("declined").alias("self_declined")))
    return held.join(itself, "lead_id", "left").select(
        "lead_id", (F.col("held") - F.coalesce("self", F.lit(0))).alias("earlier_leads"),
        (F.col("declined") - F.coalesce("self_declined", F.lit(0))).alias("earlier_declined"))


def _click_rates(google_feed: DataFrame, facebook_feed: DataFrame, touched: DataFrame, bucket: int) -> DataFrame:
    """Click-through rate of the touched campaign over the ``CTR_DAYS`` days before the lead, by the pulls known then."""
    pulls = latest_per_key(current.cost_pulls(google_feed, facebook_feed), ("channel", "ad_id", "date", "pulled_at"),
                           ("feed_file", "line_no"), ("campaign_id", "clicks", "impressions"))
    names = ("clicks", "impressions", "click_rows", "impression_rows")
    state = F.struct("campaign_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names[:2]],
                     F.col("clicks").isNotNull().cast("int").alias(names[2]), F.col("impressions").isNotNull().cast("int").alias(names[3]))
    before = F.lag("state").over(Window.partitionBy("channel", "ad_id", "date").orderBy("pulled_at"))
    taken_back = F.struct(F.col("before.campaign_id").alias("campaign_id"), *[(-F.col(f"before.{n}")).alias(n) for n in names])
    changes = (pulls.withColumn("state", state).withColumn("before", before)
               .select("channel", "date", _known_from("pulled_at").alias("known"), F.inline(F.array("state", taken_back)))
               .where(F.col("campaign_id").isNotNull()))
    day = utc_date(F.timestamp_micros("reg"))
    dates = F.sequence(F.date_sub(day, CTR_DAYS), F.date_sub(day, 1))
    asked = (touched.select("lead_id", "reg", "touch.channel", "touch.campaign_id", F.explode(dates).alias("day"))
             .withColumn("date", F.date_format("day", "yyyy-MM-dd")).drop("day"))
    found = segmented_scan(changes, asked, ["channel", "campaign_id", "date"], event_time=F.col("known"), probe_time=F.col("reg"),
                           aggregates={n: ("sum", F.col(n)) for n in names}, bucket=bucket)
    sums = found.groupBy("lead_id").agg(*[F.sum(n).alias(n) for n in names])
    known = (F.col("click_rows") > 0) & (F.col("impression_rows") > 0) & (F.col("impressions") != 0)
    return sums.select("lead_id", F.when(known, F.col("clicks") / F.col("impressions")).alias("campaign_ctr"))
