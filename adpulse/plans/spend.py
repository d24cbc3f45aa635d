"""Spend reports over the current cost tables.

All spend here is exact (costs kept to 4 places, no per-row rounding) and
counts each (ad, day) once, with its latest restated values.  Cost tables
are small next to the pageview log, but every report still aggregates
before it joins or ranks, and windows only ever span one channel's days
or one campaign's weeks -- sizes fixed by the calendar, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from adpulse.functions.dates import utc_date, week_start_text
from adpulse.operators.latest import latest_per_key
from adpulse.operators.ranking import prefix_sum, rank_descending

SEARCH, SOCIAL = "search", "social"


def cost_rows(google_costs: DataFrame, facebook_costs: DataFrame) -> DataFrame:
    """Both current cost tables stacked as (channel, ad_id, campaign_id, campaign_name, date, ...)."""
    g = google_costs.select(
        F.lit(SEARCH).alias("channel"), F.col("ad_creative_id").alias("ad_id"),
        F.col("google_campaign_id").alias("campaign_id"),
        F.col("google_campaign_name").alias("campaign_name"),
        "date", "clicks", "cost", "impressions", "pulled_at")
    f = facebook_costs.select(
        F.lit(SOCIAL).alias("channel"), F.col("facebook_campaign_id").alias("ad_id"),
        F.col("facebook_campaign_id").alias("campaign_id"),
        F.col("facebook_campaign_name").alias("campaign_name"),
        "date", "clicks", "cost", "impressions", "pulled_at")
    return g.unionByName(f)


def campaign_spend(google_costs: DataFrame, facebook_costs: DataFrame) -> DataFrame:
    """Exact spend, clicks and impressions per channel, campaign id and name."""
    return (cost_rows(google_costs, facebook_costs)
            .where(F.col("campaign_id").isNotNull())
            .groupBy("channel", "campaign_id", "campaign_name")
            .agg(F.sum("cost").alias("spend"),
                 F.sum("clicks").cast("bigint").alias("clicks"),
                 F.sum("impressions").cast("bigint").alias("impressions"))
            .orderBy(F.col("spend").desc_nulls_last(), "channel", "campaign_id", "campaign_name"))


def spend_per_campaign_key(google_costs: DataFrame, facebook_costs: DataFrame) -> DataFrame:
    """Spend per (channel, campaign_id) over all names, NULL counted as 0, as double."""
    return (cost_rows(google_costs, facebook_costs)
            .where(F.col("campaign_id").isNotNull())
            .groupBy("channel", "campaign_id")
            .agg(F.coalesce(F.sum("cost"), F.lit(0)).cast("double").alias("spend")))


def daily_spend_by_channel(google_costs: DataFrame, facebook_costs: DataFrame) -> DataFrame:
    """Exact spend, clicks and impressions per ad network and day."""
    return (cost_rows(google_costs, facebook_costs)
            .groupBy("channel", "date")
            .agg(F.sum("cost").alias("spend"),
                 F.sum("clicks").cast("bigint").alias("clicks"),
                 F.sum("impressions").cast("bigint").alias("impressions"))
            .orderBy("channel", "date"))


def latest_name(name: Column, day_text: Column) -> Column:
    """Aggregate: the name on the row with the latest day, smallest name on ties.

    Rows without a name are skipped, so the result is NULL only when every
    name is NULL.
    """
    key = F.struct((-F.unix_date(day_text.try_cast("date"))).alias("d"), name.alias("n"))
    return F.min(F.when(name.isNotNull(), key))["n"]


def creative_clicks(google_costs: DataFrame) -> DataFrame:
    """Clicks, impressions, exact cost, click-through rate and cost per click per creative."""
    agg = (google_costs.where(F.col("ad_creative_id").isNotNull())
           .groupBy("ad_creative_id")
           .agg(latest_name(F.col("ad_creative_name"), F.col("date")).alias("ad_creative_name"),
                F.sum("clicks").cast("bigint").alias("clicks"),
                F.sum("impressions").cast("bigint").alias("impressions"),
                F.sum("cost").alias("cost")))
    return (agg.select(
                "ad_creative_id", "ad_creative_name", "clicks", "impressions", "cost",
                F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions")).alias("ctr"),
                F.when(F.col("clicks") != 0, F.col("cost").cast("double") / F.col("clicks")).alias("cpc"))
            .orderBy(F.col("clicks").desc_nulls_last(), "ad_creative_id"))


def spend_rank_within_channel(google_costs: DataFrame, facebook_costs: DataFrame) -> DataFrame:
    """Campaigns ranked by spend inside each network, with share and cumulative share.

    Ranking and running sums use distributed prefix operators, so no task
    ever holds a whole channel's campaigns.
    """
    spend = spend_per_campaign_key(google_costs, facebook_costs)
    totals = spend.groupBy("channel").agg(F.sum("spend").alias("_total"))
    with_share = (spend.join(totals, "channel")
                  .withColumn("share", F.when(F.col("_total") != 0, F.col("spend") / F.col("_total")))
                  .drop("_total"))
    ranked = rank_descending(with_share, ["channel"], "spend", "rank")
    cumulative = prefix_sum(ranked, ["channel"], [F.col("spend").desc(), F.col("campaign_id").asc()],
                                  "share", "cumulative_share")
    return (cumulative.select("channel", "campaign_id", "spend", F.col("rank").cast("int"), "share",
                              "cumulative_share")
            .orderBy("channel", "rank", "campaign_id"))


def _daily_spend_zero_filled(google_costs: DataFrame, facebook_costs: DataFrame) -> DataFrame:
    daily = (cost_rows(google_costs, facebook_costs).groupBy("channel", "date")
             .agg(F.coalesce(F.sum("cost"), F.lit(0).cast("decimal(28,4)")).alias("spend")))
    return daily.withColumn("day", F.col("date").try_cast("date"))


def rolling_7day_spend(google_costs: DataFrame, facebook_costs: DataFrame) -> DataFrame:
    """Trailing seven-day spend per network for every calendar day, gaps as zero.

    The calendar per channel is generated with ``sequence`` between its
    first and last day; the window runs over days, at most a few hundred
    rows per channel.
    """
    daily = _daily_spend_zero_filled(google_costs, facebook_costs)
    bounds = daily.groupBy("channel").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select("channel", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = (calendar.join(daily.select("channel", "day", "spend"), ["channel", "day"], "left")
              .withColumn("spend", F.coalesce("spend", F.lit(0).cast("decimal(28,4)"))))
    w = (Window.partitionBy("channel").orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return (filled.select("channel", F.date_format("day", "yyyy-MM-dd").alias("date"),
                          F.col("spend").cast("decimal(28,4)").alias("spend"),
                          F.sum("spend").over(w).cast("decimal(28,4)").alias("spend_7d"))
            .orderBy("channel", "date"))


def week_over_week_spend(google_costs: DataFrame, facebook_costs: DataFrame) -> DataFrame:
    """Weekly spend per campaign (weeks start on Monday) and change from the week before."""
    weekly = (cost_rows(google_costs, facebook_costs)
              .where(F.col("campaign_id").isNotNull())
              .withColumn("week_start", week_start_text(F.col("date")))
              .groupBy("channel", "campaign_id", "week_start")
              .agg(F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(28,4)").alias("spend")))
    previous = weekly.select(
        "channel", "campaign_id",
        F.date_format(F.date_add(F.col("week_start").cast("date"), 7), "yyyy-MM-dd").alias("week_start"),
        F.col("spend").alias("prev_spend"))
    joined = (weekly.join(previous, ["channel", "campaign_id", "week_start"], "left")
              .withColumn("prev_spend", F.coalesce("prev_spend", F.lit(0)).cast("decimal(28,4)")))
    change = (F.col("spend") - F.col("prev_spend")).cast("decimal(29,4)")
    return (joined.select("channel", "campaign_id", "week_start", "spend", "prev_spend",
                          change.alias("change"),
                          F.when(F.col("prev_spend") != 0,
                                 change.cast("double") / F.col("prev_spend").cast("double")).alias("change_pct"))
            .orderBy("channel", "campaign_id", "week_start"))


def daily_spend_anomalies(google_costs: DataFrame, facebook_costs: DataFrame,
                          window_days: int = 28, min_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Days whose network spend departs from the previous four weeks by more than 3 sigma."""
    daily = _daily_spend_zero_filled(google_costs, facebook_costs).withColumn(
        "spend", F.col("spend").cast("double"))
    w = Window.partitionBy("channel").orderBy(F.unix_date("day")).rangeBetween(-window_days, -1)
    stats = daily.select(
        "channel", "date", "spend",
        F.count("spend").over(w).alias("_n"),
        F.avg("spend").over(w).alias("mean_28"),
        F.stddev_samp("spend").over(w).alias("std_28"))
    z = F.when(F.col("std_28") != 0, (F.col("spend") - F.col("mean_28")) / F.col("std_28"))
    return (stats.where(F.col("_n") >= min_days)
            .select("channel", "date", "spend", "mean_28", "std_28", z.alias("z"))
            .withColumn("is_anomaly", F.col("z").isNotNull() & (F.abs("z") > threshold))
            .orderBy("channel", "date"))


def campaign_name_history(google_costs: DataFrame, facebook_costs: DataFrame) -> DataFrame:
    """Names carried by campaigns that were renamed, with the days each name was used."""
    rows = cost_rows(google_costs, facebook_costs).where(F.col("campaign_id").isNotNull())
    per_name = (rows.groupBy("channel", "campaign_id", "campaign_name")
                .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                     F.countDistinct("date").alias("days")))
    # NULL is a name of its own: count names with a NULL-safe marker.
    renamed = (per_name.groupBy("channel", "campaign_id").agg(F.count(F.lit(1)).alias("_names"))
               .where(F.col("_names") >= 2).drop("_names"))
    return (per_name.join(renamed, ["channel", "campaign_id"])
            .select("channel", "campaign_id", "campaign_name", "first_date", "last_date", "days")
            .orderBy("channel", "campaign_id", "first_date", "campaign_name"))


def approx_cpc_quantiles(google_costs: DataFrame, facebook_costs: DataFrame,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 cost per click per network (rank error 1/accuracy).

    ``percentile_approx`` keeps a mergeable quantile summary per partition,
    so the sketch -- not the rows -- is shuffled.
    """
    rows = (cost_rows(google_costs, facebook_costs)
            .where((F.col("clicks") > 0) & F.col("cost").isNotNull())
            .withColumn("cpc", F.col("cost").cast("double") / F.col("clicks")))
    q = F.percentile_approx("cpc", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("channel", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))
            .orderBy("channel"))


def spend_by_normalized_creative_name(google_costs: DataFrame) -> DataFrame:
    """Spend per creative name after folding case, width forms and spacing.

    The Python normaliser only sees the distinct raw names (a tiny set next
    to the cost rows); the result is joined back on the raw name.
    """
    from adpulse.functions.names import normalized_name

    names = (google_costs.select("ad_creative_name").where(F.col("ad_creative_name").isNotNull())
             .distinct()
             .withColumn("normalized_name", normalized_name(F.col("ad_creative_name"))))
    rows = google_costs.join(names, "ad_creative_name", "left")
    return (rows.groupBy("normalized_name")
            .agg(F.countDistinct("ad_creative_id").alias("creatives"),
                 F.countDistinct("ad_creative_name").alias("raw_names"),
                 F.sum("cost").cast("decimal(28,4)").alias("spend"))
            .orderBy(F.col("spend").desc_nulls_last(), "normalized_name"))


def campaign_daily_costs(google_costs: DataFrame, facebook_costs: DataFrame) -> DataFrame:
    """Spend, clicks and impressions per channel, campaign and day of the current cost rows."""
    return (cost_rows(google_costs, facebook_costs).where(F.col("campaign_id").isNotNull())
            .groupBy("channel", "campaign_id", "date")
            .agg(F.sum("cost").cast("decimal(28,4)").alias("spend"),
                 F.sum("clicks").cast("bigint").alias("clicks"),
                 F.sum("impressions").cast("bigint").alias("impressions")))


def campaign_daily_performance(views: DataFrame, google_costs: DataFrame,
                               facebook_costs: DataFrame) -> DataFrame:
    """Per campaign and day: feed spend, clicks and impressions beside the views it brought."""
    from adpulse.functions.dates import utc_date_text

    cost = campaign_daily_costs(google_costs, facebook_costs)
    seen = (views.where(F.col("channel").isin(SEARCH, SOCIAL) & F.col("campaign_id").isNotNull()
                        & F.col("logged_at").isNotNull())
            .groupBy("channel", "campaign_id", utc_date_text(F.col("logged_at")).alias("date"))
            .agg(F.count(F.lit(1)).alias("views")))
    return (cost.join(seen, ["channel", "campaign_id", "date"], "full_outer")
            .select("channel", "campaign_id", "date", "spend", "clicks", "impressions",
                    F.coalesce("views", F.lit(0).cast("bigint")).alias("views"))
            .orderBy("channel", "campaign_id", "date"))


def creative_fatigue(google_costs: DataFrame, tired_below: float = -2.0) -> DataFrame:
    """How the click-through rate of each search creative changes with the days since its first impression.

    The change per day is the slope of a least-squares line through the daily
    rates, each day weighing as much as its impressions.  It follows from five
    sums of whole numbers, which are exact.  A creative is fatigued when the slope
    lies ``tired_below`` standard errors or more under zero.
    """
    own = Window.partitionBy("ad_creative_id")
    shown = (google_costs.where(F.col("impressions") > 0).withColumn("day", F.col("date").cast("date"))
             .withColumn("age", F.datediff("day", F.min("day").over(own)).cast("long")).where(F.col("clicks").isNotNull()))
    first_week = F.col("age") <= 6
    exact = "decimal(19,0)"
    sums = (shown.groupBy("ad_creative_id")
            .agg(F.date_format(F.min(F.date_sub("day", F.col("age").cast("int"))), "yyyy-MM-dd").alias("first_date"),
                 F.count(F.lit(1)).alias("days"),
                 F.sum("impressions").cast(exact).alias("n"), F.sum("clicks").cast(exact).alias("c"),
                 F.sum(F.col("impressions") * F.col("age")).cast(exact).alias("nt"),
                 F.sum(F.col("clicks") * F.col("age")).cast(exact).alias("ct"),
                 F.sum(F.col("impressions") * F.col("age") * F.col("age")).cast(exact).alias("ntt"),
                 F.sum(F.when(first_week, F.col("clicks"))).alias("c7"),
                 F.sum(F.when(first_week, F.col("impressions"))).alias("n7")))
    spread = (F.col("n") * F.col("ntt") - F.col("nt") * F.col("nt")).cast("double")
    slope = F.when(spread > 0, (F.col("n") * F.col("ct") - F.col("c") * F.col("nt")).cast("double") / spread)
    ctr = F.col("c").cast("double") / F.col("n").cast("double")
    rated = sums.select("ad_creative_id", "first_date", "days", ctr.alias("ctr"),
                        (F.col("c7").cast("double") / F.col("n7").cast("double")).alias("first_week_ctr"),
                        slope.alias("ctr_change_per_day"), (spread / F.col("n").cast("double")).alias("v"))
    noise = F.when((F.col("ctr") > 0) & (F.col("ctr") < 1), F.sqrt(F.col("v") / (F.col("ctr") * (1 - F.col("ctr")))))
    return (rated.withColumn("z", F.col("ctr_change_per_day") * noise)
            .withColumn("is_fatigued", F.coalesce(F.col("z") < tired_below, F.lit(False)))
            .drop("v").orderBy("ad_creative_id"))


def monthly_spend_close(pulls: DataFrame, close_day: int = 3) -> DataFrame:
    """Spend per campaign as each month's close booked it; later restatements follow as adjustments.

    ``pulls`` holds every pull of both feeds (see ``current.cost_pulls``).  A month
    closes at 00:00 UTC on ``close_day`` of the next one.  Each close knows the latest pull of
    an ad and day so far: it books that cost and takes back what the close before had booked,
    also where the ad has moved to another campaign.
    """
    booked = F.date_format(F.date_sub(utc_date(F.col("pulled_at")), close_day - 1), "yyyy-MM")
    known = latest_per_key(pulls.withColumn("booked_month", booked), ("channel", "ad_id", "date", "booked_month"),
                           ("pulled_at", "feed_file", "line_no"), ("campaign_id", "cost"))
    state = F.struct("campaign_id", "cost")
    before = F.lag(state).over(Window.partitionBy("channel", "ad_id", "date").orderBy("booked_month"))
    entries = known.withColumn("before", before).select(
        "channel", F.substring("date", 1, 7).alias("spend_month"), "booked_month",
        F.inline(F.array(state, F.struct(F.col("before.campaign_id").alias("campaign_id"), (-F.col("before.cost")).alias("cost")))))
    return (entries.where(F.col("campaign_id").isNotNull())
            .groupBy("channel", "campaign_id", "spend_month", "booked_month")
            .agg(F.sum("cost").cast("decimal(28,4)").alias("amount")).where("amount <> 0")
            .withColumn("is_adjustment", F.col("booked_month") > F.col("spend_month"))
            .orderBy("channel", "campaign_id", "spend_month", "booked_month"))
