"""Traffic reports over the refined pageview table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from adpulse.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND, micros, utc_date_text
from adpulse.functions.pageviews import OTHER, PAID_CHANNELS, SEARCH, SOCIAL, referer_host
from adpulse.operators.asof import DEFAULT_BUCKET, busy_keys, is_busy, segmented_scan
from adpulse.operators.quantiles import smallest_k
from adpulse.operators.sessions import BUCKET, assign_sessions
from adpulse.plans.attribution import of_lead_devices, registered_leads
from adpulse.session import materialize

SESSION_GAP_MINUTES = 30


def referer_host_traffic(views: DataFrame) -> DataFrame:
    """Views, distinct devices and paid views per referring host (NULL host included)."""
    return (views.withColumn("host", referer_host(F.col("referer")))
            .groupBy("host")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.countDistinct("device").alias("devices"),
                 F.count(F.when(F.col("channel").isin(*PAID_CHANNELS), 1)).alias("paid_views"))
            .orderBy(F.col("views").desc(), "host"))


def paid_share_by_day(views: DataFrame) -> DataFrame:
    """Views per UTC day and channel, and the paid share."""
    return (views.where(F.col("logged_at").isNotNull())
            .groupBy(utc_date_text(F.col("logged_at")).alias("date"))
            .agg(F.count(F.lit(1)).alias("views"),
                 F.count(F.when(F.col("channel") == SEARCH, 1)).alias("search_views"),
                 F.count(F.when(F.col("channel") == SOCIAL, 1)).alias("social_views"),
                 F.count(F.when(F.col("channel") == OTHER, 1)).alias("other_views"))
            .withColumn("paid_share", (F.col("search_views") + F.col("social_views")) / F.col("views"))
            .orderBy("date"))


def top_devices_by_views(views: DataFrame, lead_states: DataFrame, top: int = 100) -> DataFrame:
    """The busiest devices by views, with first/last hit, campaigns and leads.

    Views are counted per device (a partial aggregate), the top ``top`` kept
    with a bounded top-k, and only those devices' views are revisited for
    the remaining statistics -- the device list is at most ``top`` rows, so
    broadcasting it is safe.
    """
    counts = (views.where(F.col("device").isNotNull())
              .groupBy("device").agg(F.count(F.lit(1)).alias("views")))
    best = counts.orderBy(F.col("views").desc(), F.col("device").asc()).limit(top)
    ranked = best.select("device", "views",
                         F.row_number().over(Window.orderBy(F.col("views").desc(), F.col("device").asc()))
                         .cast("int").alias("rank"))
    chosen = F.broadcast(ranked.select("device"))
    details = (views.join(chosen, "device")
               .groupBy("device")
               .agg(F.min("logged_at").alias("first_seen"), F.max("logged_at").alias("last_seen"),
                    F.countDistinct("campaign_id").alias("campaigns")))
    leads = (lead_states.join(chosen, lead_states["device_id"] == chosen["device"])
             .groupBy("device").agg(F.countDistinct("lead_id").alias("leads")))
    return (ranked.join(details, "device").join(leads, "device", "left")
            .select("rank", "device", "views", "first_seen", "last_seen", "campaigns",
                    F.coalesce("leads", F.lit(0).cast("bigint")).alias("leads"))
            .orderBy("rank"))


def daily_active_devices(views: DataFrame) -> DataFrame:
    """Active, new and returning devices per UTC day."""
    active = (views.where(F.col("device").isNotNull() & F.col("logged_at").isNotNull())
              .select("device", utc_date_text(F.col("logged_at")).alias("date")).distinct())
    first_day = active.groupBy("device").agg(F.min("date").alias("date"))
    new = first_day.groupBy("date").agg(F.count(F.lit(1)).alias("new_devices"))
    per_day = active.groupBy("date").agg(F.count(F.lit(1)).alias("active_devices"))
    return (per_day.join(new, "date", "left")
            .select("date", "active_devices",
                    F.coalesce("new_devices", F.lit(0).cast("bigint")).alias("new_devices"))
            .withColumn("returning_devices", F.col("active_devices") - F.col("new_devices"))
            .orderBy("date"))


def sessionize_pageviews(views: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES,
                         bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Sessions per device, in order: views separated by more than ``gap_minutes`` of silence split."""
    return _sessions(views, gap_minutes, bucket).orderBy("device", "session_no")


def _sessions(views: DataFrame, gap_minutes: int, bucket: int, entry_columns: Sequence[str] = ()) -> DataFrame:
    """One row per session; ``entry_columns`` of its first view are added as ``entry_<name>``."""
    first = ["channel", "campaign_id", *entry_columns]
    gap = gap_minutes * 60 * MICROS_PER_SECOND
    dated = materialize(views.where(F.col("device").isNotNull() & F.col("logged_at").isNotNull())
                        .select("device", micros(F.col("logged_at")).alias("t"), "log_file", "line_no", *first))
    busy = busy_keys(dated, ["device"])
    numbered = assign_sessions(dated, ["device"], "t", ["log_file", "line_no"], gap, "session_no", bucket, busy)
    # Most sessions lie in one bucket and are complete here; only those of busy devices can span several.
    parts = numbered.groupBy("device", BUCKET, "session_no").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("views"),
        F.min(F.struct("t", "log_file", "line_no", *first)).alias("_entry")).drop(BUCKET)
    cut = is_busy(["device"], busy)
    joined = parts.where(cut).groupBy("device", "session_no").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("views").alias("views"), F.min("_entry").alias("_entry"))
    return (parts.where(~cut).unionByName(joined)
            .select("device", "session_no", F.timestamp_micros("start").alias("session_start"),
                    F.timestamp_micros("end").alias("session_end"), "views",
                    *[F.col(f"_entry.{name}").alias(f"entry_{name}") for name in first]))


def session_summary_by_channel(views: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES,
                               bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Sessions, mean depth, bounce rate and mean duration per entry channel."""
    sessions = _sessions(views, gap_minutes, bucket)
    duration = (micros(F.col("session_end")) - micros(F.col("session_start"))) / F.lit(float(MICROS_PER_SECOND))
    return (sessions.groupBy("entry_channel")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.avg("views").alias("avg_views"),
                 F.avg(F.when(F.col("views") == 1, 1.0).otherwise(0.0)).alias("bounce_rate"),
                 F.avg(duration).alias("avg_duration_seconds"))
            .orderBy("entry_channel"))


def landing_page_leads(views: DataFrame, lead_states: DataFrame, window_days: int = 30,
                       gap_minutes: int = SESSION_GAP_MINUTES, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Sessions, leads and revenue per landing page and entry channel.

    ``views`` carry the ``page`` that they opened.  A lead is credited to the latest session
    that its device began within ``window_days`` before it registered.
    """
    sessions = materialize(_sessions(views, gap_minutes, bucket, ["page"]).select(
        "device", micros(F.col("session_start")).alias("t"), F.col("entry_page").alias("page"),
        F.col("entry_channel").alias("channel")))
    leads = registered_leads(lead_states).where(F.col("device").isNotNull())
    found = segmented_scan(of_lead_devices(sessions, leads), leads, ["device"],
                           event_time=F.col("t"), probe_time=F.col("reg"),
                           aggregates={"session": ("max", F.struct("t", "page", "channel"))}, bucket=bucket)
    credited = found.where(F.col("session.t") >= F.col("reg") - F.lit(window_days * MICROS_PER_DAY))
    # Pages can be NULL, so sessions and leads are added up in one grouping instead of a join.
    both = sessions.select("page", "channel", F.lit(1).alias("session")).unionByName(
        credited.select("session.page", "session.channel", F.lit(1).alias("lead"), F.col("signed").cast("int").alias("signed"),
                        "revenue"), allowMissingColumns=True)
    return (both.groupBy("page", "channel")
            .agg(F.count("session").alias("sessions"), F.count("lead").alias("leads"),
                 F.coalesce(F.sum("signed"), F.lit(0)).cast("bigint").alias("signed_leads"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(25,2)").alias("revenue"))
            .withColumn("lead_rate", F.col("leads") / F.col("sessions"))
            .orderBy("page", "channel"))


def approx_distinct_devices_per_campaign(views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact views and HyperLogLog++ distinct-device estimates per paid campaign."""
    return (views.where(F.col("channel").isin(*PAID_CHANNELS) & F.col("campaign_id").isNotNull())
            .groupBy("channel", "campaign_id")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.approx_count_distinct("device", rsd).cast("double").alias("devices_estimate"))
            .orderBy("channel", "campaign_id"))


def approx_top_referer_hosts(views: DataFrame, tracked: int = 10_000, top: int = 20) -> DataFrame:
    """Heavy referring hosts from one pass with a frequent-items sketch of ``tracked`` hosts.

    A sketch counts any host within 3.5 / ``tracked`` of all views.  Hosts whose
    estimate reaches a 50th of the views are reported: every host above a 20th
    is among them, and none below a 100th.
    """
    host = referer_host(F.col("referer"))
    sketch = (views.select(host.alias("host")).where(F.col("host").isNotNull())
              .agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(host, {int(top)}, {int(tracked)})").alias("heavy")))
    best = Window.orderBy(F.desc("views_estimate"), "host")  # over ``top`` rows
    return (sketch.select("n", F.inline("heavy")).where(F.col("count") * 50 >= F.col("n"))
            .select(F.col("item").alias("host"), F.col("count").alias("views_estimate"))
            .withColumn("rank", F.row_number().over(best)))


def stratified_view_sample(views: DataFrame, fraction: float = 0.01, minimum: int = 10,
                           seed: int = 42) -> DataFrame:
    """A reproducible random sample of each (channel, campaign) stratum.

    Exactly min(n, max(minimum, ceil(n * fraction))) rows per stratum, each
    row equally likely: every row gets a seeded 64-bit hash of its line key
    and the rows with the smallest hashes are kept.  They are found with
    counts per hash bucket (the top bits of the hash), so only one bucket
    per stratum is ever ranked -- never a whole stratum in one task.
    """
    score = F.xxhash64(F.lit(seed), "log_file", "line_no").bitwiseXOR(F.lit(-(2 ** 63)))
    scored = views.select("log_file", "line_no", "channel", "campaign_id", "device", "logged_at",
                          score.alias("_score"))
    scored = scored.withColumn("_bin", F.shiftright("_score", 54))
    # NULL campaign ids form one stratum per channel.
    scored = scored.withColumn("_campaign", F.coalesce(F.col("campaign_id").cast("string"), F.lit("none")))
    strata = ["channel", "_campaign"]
    counts = scored.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
    share = F.ceil(F.col("_n") * F.lit(fraction)).cast("bigint")
    wanted = counts.select(*strata, F.least(F.col("_n"), F.greatest(F.lit(minimum).cast("bigint"), share))
                           .alias("k"))
    sample = smallest_k(scored, strata, "_bin", ["_score", "log_file", "line_no"], wanted)
    return (sample.select("log_file", "line_no", "channel", "campaign_id", "device", "logged_at")
            .orderBy("log_file", "line_no"))
