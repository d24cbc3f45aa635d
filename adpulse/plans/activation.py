"""What goes back to the ad networks: signed loans, retargeting lists and refund claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from adpulse.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND, micros, utc_date, utc_date_text
from adpulse.operators.asof import DEFAULT_BUCKET, next_in_order, segmented_scan
from adpulse.operators.latest import latest_per_key
from adpulse.plans.attribution import paid_touches
from adpulse.plans.spend import campaign_daily_costs
from adpulse.session import materialize
from adpulse.sources.lake import zone_path
from adpulse.sources.tables import StoredTable

CONVERSION = ("lead_id", "network", "click_id", "clicked_at", "converted_at", "value")


# --- conversions ----------------------------------------------------------------

def offline_conversions(views: DataFrame, lead_states: DataFrame, window_days: int = 90,
                        bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Signed leads with the latest ad click of their device in the ``window_days`` before they registered.

    ``views`` carry the ``click`` that opened them (``pageviews.ad_click``).
    """
    clicks = (views.where(F.col("click").isNotNull() & F.col("device").isNotNull() & F.col("logged_at").isNotNull())
              .select("device", micros(F.col("logged_at")).alias("t"), "log_file", "line_no", "click"))
    signed = (lead_states.where("registered_at IS NOT NULL AND signed_at IS NOT NULL AND device_id IS NOT NULL")
              .select("lead_id", F.col("device_id").alias("device"), micros(F.col("registered_at")).alias("reg"),
                      "signed_at", "revenue"))
    found = segmented_scan(clicks, signed, ["device"], event_time=F.col("t"), probe_time=F.col("reg"),
                           aggregates={"last": ("max", F.struct("t", "log_file", "line_no", "click"))}, bucket=bucket)
    return (found.where(F.col("last.t") >= F.col("reg") - F.lit(window_days * MICROS_PER_DAY))
            .select("lead_id", "last.click.network", "last.click.click_id", F.timestamp_micros("last.t").alias("clicked_at"),
                    F.col("signed_at").alias("converted_at"), F.col("revenue").alias("value")))


class ConversionUploads:
    """The conversions sent to the networks so far: every run adds one batch of files per network.

    A run sends the leads that are new or differ from what was sent last.  A batch counts as
    sent once its version is committed, so a run repeated after a stop sends nothing twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(spark, zone_path(root, "uploads", "conversions"), "network")

    def send(self, conversions: DataFrame) -> None:
        newest = self.table.version()
        rows = conversions.select(*CONVERSION)
        if newest:
            # NULL values must compare as equal, which exceptAll does.
            rows = rows.exceptAll(self.sent())
        run = (newest["notes"]["run"] if newest else 0) + 1
        batch = materialize(rows.withColumn("run", F.lit(run)))
        if not batch.isEmpty() or not newest:
            self.table.append_new(batch, ["lead_id", "run", "network"], {"run": run})

    def batch(self, run: int) -> DataFrame:
        """What one run sent."""
        return self.table.read().where(F.col("run") == run).select(*CONVERSION)

    def sent(self) -> DataFrame:
        """Every lead as it was sent last."""
        return latest_per_key(self.table.read(), ("lead_id",), ("run",), CONVERSION[1:]).select(*CONVERSION)


# --- retargeting ------------------------------------------------------------------

def retargeting_audience_changes(views: DataFrame, lead_states: DataFrame, days: int = 30) -> DataFrame:
    """Devices that enter or leave the retargeting audience on each UTC day.

    A device belongs to it on the day of a view and the ``days`` - 1 days after, until it registers
    a lead.  Only the distinct days of a device are ordered, so the calendar bounds what
    a shared terminal brings to one task.
    """
    seen = materialize(views.where(F.col("device").isNotNull() & F.col("logged_at").isNotNull())
                       .select("device", utc_date(F.col("logged_at")).alias("day")).distinct())
    last_day = seen.agg(F.max("day").alias("last_day"))
    registered = (lead_states.where("registered_at IS NOT NULL AND device_id IS NOT NULL")
                  .groupBy(F.col("device_id").alias("device")).agg(F.min(utc_date(F.col("registered_at"))).alias("applied")))
    open_days = seen.join(registered, "device", "left").where(F.col("applied").isNull() | (F.col("day") < F.col("applied")))
    own = Window.partitionBy("device").orderBy("day")
    gone = F.date_add("day", days)
    visits = open_days.select("device", "day", "applied", F.lag(gone).over(own).alias("left"), F.lead("day").over(own).alias("next"))
    enters = F.when(F.col("left").isNull() | (F.col("day") > F.col("left")), F.col("day"))
    leaves = F.when(F.col("next").isNull() | (F.col("next") > gone), F.least(gone, "applied"))
    changes = visits.select("device", F.inline(F.array(
        F.struct(enters.alias("day"), F.lit("add").alias("action")), F.struct(leaves.alias("day"), F.lit("remove").alias("action")))))
    return (changes.join(F.broadcast(last_day), F.col("day") <= F.col("last_day"))  # one row
            .select(F.date_format("day", "yyyy-MM-dd").alias("date"), "device", "action"))


def store_audience_changes(spark: SparkSession, changes: DataFrame, root: str) -> DataFrame:
    """Write one change list per date; lists that stay the same keep their files."""
    table = StoredTable(spark, zone_path(root, "uploads", "audience_changes"), "date")
    changes = materialize(changes)
    dates = {r["date"] for r in changes.select("date").distinct().collect()}  # at most one per calendar day
    table.rewrite(dates | set(table.changed_since(None)), changes)
    return table.read().select("date", "device", "action")


# --- refund claims ------------------------------------------------------------------

def repeat_click_claims(views: DataFrame, google_costs: DataFrame, facebook_costs: DataFrame, gap_minutes: int = 30,
                        bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Paid visits that follow the same device's visit for the same campaign within ``gap_minutes``, and their price.

    A repeat costs what a click of its campaign cost on that day; no more repeats are claimed
    than the network charged clicks.
    """
    campaign, gap = ["channel", "campaign_id"], F.lit(gap_minutes * 60 * MICROS_PER_SECOND)
    visits = next_in_order(materialize(paid_touches(views)), ["device", *campaign], "t", ["log_file", "line_no"], [],
                           "following", bucket)

    def day(t) -> F.Column:
        return utc_date_text(F.timestamp_micros(t))

    repeated = F.col("following.t") - F.col("t") <= gap
    counted = visits.select(*campaign, F.inline(F.array(
        F.struct(day("t").alias("date"), F.lit(1).alias("visit"), F.lit(0).alias("repeat")),
        F.struct(F.when(repeated, day("following.t")).alias("date"), F.lit(0).alias("visit"), F.lit(1).alias("repeat")))))
    days = (counted.where(F.col("date").isNotNull()).groupBy(*campaign, "date")
            .agg(F.sum("visit").alias("visits"), F.sum("repeat").alias("repeats"))
            .join(campaign_daily_costs(google_costs, facebook_costs), [*campaign, "date"], "left"))
    price = F.when((F.col("spend") > 0) & (F.col("clicks") > 0), F.col("spend").cast("double") / F.col("clicks"))
    claim = F.coalesce(F.least("repeats", "clicks") * price, F.lit(0.0))
    return (days.groupBy(*campaign, F.substring("date", 1, 7).alias("month"))
            .agg(F.sum("visits").alias("visits"), F.sum("repeats").alias("repeats"), F.sum(claim).alias("claim"))
            .where("repeats > 0").orderBy(*campaign, "month"))
