"""Models fitted on Spark: spend response, lead propensity, CTR forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adpulse.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, micros, utc_date_text
from adpulse.functions.pageviews import PAID_CHANNELS
from adpulse.operators.asof import DEFAULT_BUCKET, segmented_scan
from adpulse.plans.attribution import LOOKBACK_DAYS, dated_views, last_touches, of_lead_devices
from adpulse.plans.spend import cost_rows
from adpulse.session import materialize


def spend_response_curve(views: DataFrame, lead_states: DataFrame, google_costs: DataFrame,
                         facebook_costs: DataFrame) -> DataFrame:
    """Per network, OLS fit of daily last-touch leads on ln(1 + daily spend).

    Days are the network's days with cost rows (a calendar-bounded set), so
    the fit is a two-pass aggregate: means, then centred sums.
    """
    daily = (cost_rows(google_costs, facebook_costs).groupBy("channel", "date")
             .agg(F.coalesce(F.sum("cost"), F.lit(0)).cast("double").alias("spend")))
    credited = (last_touches(views, lead_states)
                .select(F.col("touch.channel").alias("channel"),
                        utc_date_text(F.timestamp_micros(F.col("reg"))).alias("date"))
                .groupBy("channel", "date").agg(F.count(F.lit(1)).alias("y")))
    points = materialize(daily.join(credited, ["channel", "date"], "left")
                         .select("channel", F.log1p("spend").alias("x"),
                                 F.coalesce("y", F.lit(0)).cast("double").alias("y")))
    means = points.groupBy("channel").agg(
        F.count(F.lit(1)).alias("days"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        (F.max("x") == F.min("x")).alias("flat"))
    centred = points.join(means, "channel").groupBy("channel", "days", "mx", "my", "flat").agg(
        F.sum((F.col("x") - F.col("mx")) * (F.col("y") - F.col("my"))).alias("sxy"),
        F.sum((F.col("x") - F.col("mx")) ** 2).alias("sxx"),
        F.sum((F.col("y") - F.col("my")) ** 2).alias("syy"))
    slope = F.when(~F.col("flat"), F.col("sxy") / F.col("sxx"))
    fitted = centred.withColumn("slope", slope)
    intercept = F.col("my") - F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("mx")
    residual = F.col("syy") - F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("sxy")
    return (fitted.select("channel", "days", intercept.alias("intercept"), "slope",
                          F.when(F.col("syy") != 0, F.lit(1.0) - residual / F.col("syy")).alias("r2"))
            .orderBy("channel"))


def lead_features(views: DataFrame, lead_states: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                  bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Per lead: what was known when it registered -- its device's exposure to ads and its timing.

    Exposure counts are one-sided running sums over the device timeline
    (views and paid views up to registration, and within the lookback), so
    a busy shared device does not pair every lead with every view.
    """
    lookback = lookback_days * MICROS_PER_DAY
    leads = (lead_states.where(F.col("registered_at").isNotNull() & F.col("device_id").isNotNull())
             .select("lead_id", F.col("device_id").alias("device"), "registered_at",
                     micros(F.col("registered_at")).alias("reg"), "signed_at"))
    dv = of_lead_devices(dated_views(views), leads)
    paid = F.col("channel").isin(*PAID_CHANNELS).cast("long")
    upto = segmented_scan(dv, leads, ["device"], event_time=F.col("t"), probe_time=F.col("reg"),
                          aggregates={"views_before": ("sum", F.lit(1).cast("long")),
                                      "paid_before": ("sum", paid), "last": ("max", F.struct("t"))},
                          bucket=bucket)
    older = segmented_scan(dv, leads.select("lead_id", "device", (F.col("reg") - F.lit(lookback + 1)).alias("edge")),
                           ["device"], event_time=F.col("t"), probe_time=F.col("edge"),
                           aggregates={"views_old": ("sum", F.lit(1).cast("long")),
                                       "paid_old": ("sum", paid)},
                           bucket=bucket).drop("device", "edge")
    first = dv.groupBy("device").agg(F.min("t").alias("first"))
    joined = upto.join(older, "lead_id").join(first, "device", "left")

    def log_hours(since: str):
        """Hours from a view to the registration, as a log; 0 without an earlier view."""
        hours = (F.col("reg") - F.col(since)) / F.lit(float(MICROS_PER_HOUR))
        return F.when(hours >= 0, F.log1p(hours)).otherwise(F.lit(0.0))

    day = F.floor(F.col("reg") / F.lit(MICROS_PER_DAY))
    return joined.select(
        "lead_id", "device", "registered_at", "signed_at",
        F.log1p(F.col("views_before").cast("double")).alias("log_views_before"),
        F.log1p(F.col("paid_before").cast("double")).alias("log_paid_before"),
        F.log1p((F.col("views_before") - F.col("views_old")).cast("double")).alias("log_views_window"),
        F.log1p((F.col("paid_before") - F.col("paid_old")).cast("double")).alias("log_paid_window"),
        log_hours("first").alias("log_hours_since_first_view"), log_hours("last.t").alias("log_hours_since_last_view"),
        (F.floor(F.col("reg") / F.lit(MICROS_PER_HOUR)) % F.lit(24)).cast("double").alias("registration_hour"),
        ((day + 3) % 7 >= 5).cast("double").alias("weekend"))  # day 0 was a Thursday


FEATURES = ("log_views_before", "log_paid_before", "log_views_window", "log_paid_window", "log_hours_since_first_view",
            "log_hours_since_last_view", "registration_hour", "weekend")


def lead_sign_propensity(views: DataFrame, lead_states: DataFrame, holdout_days: int = 30,
                         outcome_days: int = 30, max_iter: int = 50) -> DataFrame:
    """Each new lead's chance to sign within ``outcome_days``, from a logistic regression on past leads.

    The cutoff lies ``holdout_days`` before the last registration.  The model is trained
    on leads that had had their ``outcome_days`` by then, so it knows nothing that
    happened later, and features hold only what was known at registration.
    Output: every lead with its score, its label as far as known today, and whether the
    model was trained on it.  Without any past leads, or if all or none of them signed,
    the score is their share of signings (NULL for no leads).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    day = F.expr(f"INTERVAL {int(outcome_days)} DAYS")
    # Fitting reads the features several times, so they are written down once.
    features = materialize(lead_features(views, lead_states)
                           .withColumn("label", F.coalesce(F.col("signed_at") <= F.col("registered_at") + day,
                                                           F.lit(False)).cast("double")))
    latest = features.agg(F.max("registered_at")).first()[0]
    cutoff = F.lit(latest).cast("timestamp") - F.expr(f"INTERVAL {int(holdout_days)} DAYS")
    tagged = features.withColumn("is_training", F.col("registered_at") + day <= cutoff)
    training = tagged.where(F.col("is_training"))
    signed = training.agg(F.avg("label")).first()[0]
    if signed in (None, 0.0, 1.0):
        scored = tagged.withColumn("score", F.lit(signed).cast("double"))
    else:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01),
        ]).fit(training)
        scored = model.transform(tagged).withColumn("score", vector_to_array("probability")[1])
    return scored.select("lead_id", F.col("device").alias("device_id"), "registered_at", "label", "score",
                         "is_training").orderBy("lead_id")


def creative_ctr_forecast(google_costs: DataFrame, horizon_days: int = 7, alpha: float = 0.3) -> DataFrame:
    """Next-week daily click-through rate per search creative.

    Exponentially weighted level of clicks over impressions: each day's
    clicks and impressions weigh (1 - alpha)^(days before the feed's
    last day), so the forecast follows recent performance and ignores a
    day's noise in proportion to its volume.  One row per creative and
    future day (1 .. ``horizon_days`` after the feed's last day).
    """
    daily = (google_costs.where(F.col("ad_creative_id").isNotNull())
             .withColumn("day", F.col("date").try_cast("date"))
             .groupBy("ad_creative_id", "day")
             .agg(F.sum("clicks").cast("double").alias("clicks"),
                  F.sum("impressions").cast("double").alias("impressions")))
    last = F.broadcast(daily.agg(F.max("day").alias("last_day")))  # one row: the feed's last day
    weighted = daily.join(last).withColumn(
        "w", F.pow(F.lit(1.0 - alpha), F.datediff("last_day", "day").cast("double")))
    level = (weighted.groupBy("ad_creative_id", "last_day")
             .agg(F.sum(F.col("w") * F.coalesce("clicks", F.lit(0.0))).alias("wc"),
                  F.sum(F.when(F.col("clicks").isNotNull(), F.col("w") * F.col("impressions"))).alias("wi"),
                  F.count(F.lit(1)).alias("history_days")))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon_days")
    return (level.select("ad_creative_id", "last_day", "history_days", "wc", "wi", ahead)
            .select("ad_creative_id",
                    F.date_format(F.date_add("last_day", F.col("horizon_days")), "yyyy-MM-dd").alias("forecast_date"),
                    "horizon_days", "history_days",
                    F.when(F.col("wi") > 0, F.col("wc") / F.col("wi")).alias("ctr_forecast"))
            .orderBy("ad_creative_id", "forecast_date"))
