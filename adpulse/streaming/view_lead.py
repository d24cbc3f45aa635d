"""Live join of pageviews and leads without forming (view, lead) pairs.

For every lead, the job keeps the visits its device made in the week before
registering: number of views, paid views, distinct campaigns, first and
last visit.  No row is dropped for coming late, in whatever order files land:
the stores on disk, not a watermark, tell which rows are new.  Each micro-batch

1. appends the views that it brings for the first time to a view store
   partitioned by UTC day, and the leads whose first export row it brings to a lead
   store (an earlier row that comes later takes over);
2. finds the affected leads: those of the batch, plus stored leads on
   devices that got views whose week-window they fall in;
3. recomputes those leads' statistics with the bucketed range scans of
   :mod:`adpulse.operators.asof`, reading only their devices' views on the days
   their windows touch -- so the work is bounded by event time, and a busy shared
   device never pairs every lead with every view or campaign;
4. appends the recomputed rows, tagged with the batch id, and finally writes
   a commit marker.

Readers take, per lead, the row of the newest committed batch.  A replayed
batch rewrites exactly its own directories, so results do not depend on
how often a batch ran.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.dates import MICROS_PER_DAY, micros, utc_date_text
from adpulse.operators.asof import next_in_order, segmented_scan
from adpulse.operators.latest import earliest_per_key, latest_per_key
from adpulse.plans import current
from adpulse.streaming.state import _mark, _versions

SEARCH, SOCIAL = "search", "social"
WINDOW_DAYS = 7

LEAD_ORDER = ("exported_at", "export_file", "export_line")


def view_lead_stream(log_stream: DataFrame, funnel_stream: DataFrame) -> DataFrame:
    """One stream of dated views and lead export rows, tagged by ``kind``."""
    views = (current.refined_lines(log_stream.where(F.col("logged_at").isNotNull()))
             .where(F.col("device").isNotNull())
             .select(F.lit("view").alias("kind"), "device", micros(F.col("logged_at")).alias("t"),
                     "log_file", "line_no", "channel", "campaign_id", "logged_at"))
    leads = (current.parsed_lead_exports(funnel_stream).where(F.col("registered_at").isNotNull())
             .select(F.lit("lead").alias("kind"), F.col("device_id").alias("device"),
                     micros(F.col("registered_at")).alias("t"), "lead_id", "registered_at",
                     "exported_at", "export_file", F.col("line_no").alias("export_line")))
    return views.unionByName(leads, allowMissingColumns=True)


def _committed(spark: SparkSession, root: str, before: int | None = None) -> list[int]:
    return [b for b in _versions(spark, os.path.join(root, "commits")) if before is None or b < before]


def _read(spark: SparkSession, path: str, schema: str, batches: list[int]) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema + ", batch int").option("basePath", path).parquet(path)
    return df.where(F.col("batch").isin(*batches)).drop("batch")


VIEW_SCHEMA = ("device string, t long, log_file string, line_no int, channel string, campaign_id bigint, "
               "logged_at timestamp, date string")
LEAD_SCHEMA = ("lead_id bigint, device string, t long, registered_at timestamp, exported_at timestamp, "
               "export_file string, export_line int")
STATS_SCHEMA = ("lead_id bigint, device_id string, registered_at timestamp, views bigint, paid_views bigint, "
                "campaigns bigint, first_view_at timestamp, last_view_at timestamp")


def lead_window_stats(views: DataFrame, leads: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per lead: visits of its device in [registered_at - window, registered_at].

    ``views``: (device, t, log_file, line_no, channel, campaign_id, logged_at);
    ``leads``: (lead_id, device, t, registered_at).  Leads without a visit
    are absent.
    """
    window = window_days * MICROS_PER_DAY
    probes = leads.select("lead_id", "device", "t", "registered_at")
    paid = F.col("channel").isin(SEARCH, SOCIAL).cast("long")
    # One forward scan from two edges per lead: from the window start (counts
    # and first visit) and from just after registration (counts to subtract).
    edges = probes.select("*", F.inline(F.array(
        F.struct(F.lit(1).alias("_sign"), (F.col("t") - F.lit(window)).alias("_at")),
        F.struct(F.lit(-1).alias("_sign"), (F.col("t") + F.lit(1)).alias("_at")))))
    forward = segmented_scan(views, edges, ["device"], event_time=F.col("t"), probe_time=F.col("_at"),
                             aggregates={"n": ("sum", F.lit(1).cast("long")), "paid": ("sum", paid),
                                         "first": ("min", F.struct("t", "logged_at"))},
                             direction="forward")
    counts = (forward.groupBy("lead_id", "device", "t", "registered_at")
              .agg(F.sum(F.col("_sign") * F.col("n")).alias("views"),
                   F.sum(F.col("_sign") * F.col("paid")).alias("paid_views"),
                   F.max(F.when(F.col("_sign") == 1, F.col("first"))).alias("first")))
    lasts = segmented_scan(views, probes, ["device"], event_time=F.col("t"), probe_time=F.col("t"),
                           aggregates={"last": ("max", F.struct("t", "logged_at"))}, direction="backward")
    # A campaign counts by its last view in the window.  That view is the last one for leads that register
    # from its own time until the campaign's next view, or until the window has passed.
    seen = next_in_order(views.where(F.col("campaign_id").isNotNull()), ["device", "campaign_id"], "t",
                         ["log_file", "line_no"], [], "following")
    ends = F.least(F.col("t") + F.lit(window + 1), F.col("following.t"))
    steps = seen.select("device", F.inline(F.array(
        F.struct(F.col("t").alias("at"), F.lit(1).alias("step")), F.struct(ends.alias("at"), F.lit(-1).alias("step")))))
    campaigns = segmented_scan(steps, probes, ["device"], event_time=F.col("at"), probe_time=F.col("t"),
                               aggregates={"campaigns": ("sum", F.col("step").cast("long"))},
                               direction="backward").select("lead_id", "campaigns")
    return (counts.where(F.col("views") > 0)
            .join(lasts.select("lead_id", "last"), "lead_id")
            .join(campaigns, "lead_id", "left")
            .select("lead_id", F.col("device").alias("device_id"), "registered_at",
                    F.col("views").cast("bigint").alias("views"),
                    F.col("paid_views").cast("bigint").alias("paid_views"),
                    F.coalesce("campaigns", F.lit(0)).cast("bigint").alias("campaigns"),
                    F.col("first.logged_at").alias("first_view_at"),
                    F.col("last.logged_at").alias("last_view_at")))


def process_batch(root: str, window_days: int = WINDOW_DAYS):
    """The ``foreachBatch`` function keeping the view store, lead store and statistics."""
    window = window_days * MICROS_PER_DAY

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = _committed(spark, root, before=batch_id)
        views_path, leads_path, stats_path = (os.path.join(root, n) for n in ("views", "leads", "stats"))
        rows = batch.persist()

        def put(df: DataFrame, name: str) -> DataFrame:
            """Write a working set of this batch, in as few files as its size asks for, and read it back."""
            path = os.path.join(root, "work", f"batch={batch_id}", name)
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        try:
            date = utc_date_text(F.col("logged_at")).alias("date")
            new_views = (rows.where(F.col("kind") == "view").dropDuplicates(["log_file", "line_no"])
                         .select("device", "t", "log_file", "line_no", "channel", "campaign_id", "logged_at", date))
            # Copies of a line carry the same hit time, so they can only be stored under the same days.
            days = [row["date"] for row in new_views.select("date").distinct().collect()]
            known_views = _read(spark, views_path, VIEW_SCHEMA, done).where(F.col("date").isin(days))
            # Without rebalancing, every task would write a small file for every day.
            (new_views.join(known_views, ["log_file", "line_no"], "left_anti").hint("rebalance", F.col("date"))
             .write.mode("overwrite").partitionBy("date").parquet(os.path.join(views_path, f"batch={batch_id}")))
            lead_values = ("device", "t", "registered_at")
            (earliest_per_key(rows.where(F.col("kind") == "lead"), ["lead_id"], LEAD_ORDER, lead_values)
             .select(*[c.split(" ")[0] for c in LEAD_SCHEMA.split(", ")])
             .write.mode("overwrite").parquet(os.path.join(leads_path, f"batch={batch_id}")))
            all_batches = done + [batch_id]
            new_views = _read(spark, views_path, VIEW_SCHEMA, [batch_id])
            new_leads = _read(spark, leads_path, LEAD_SCHEMA, [batch_id])
            stored_views = _read(spark, views_path, VIEW_SCHEMA, all_batches)
            stored_leads = _read(spark, leads_path, LEAD_SCHEMA, all_batches)
            # Leads whose window holds a new view: same device, t <= reg <= t + window.
            touched = (new_views.groupBy("device")
                       .agg(F.min("t").alias("_lo"), F.max("t").alias("_hi")))
            hit = (stored_leads.join(touched, "device")
                   .where((F.col("t") >= F.col("_lo")) & (F.col("t") <= F.col("_hi") + F.lit(window)))
                   .select("lead_id"))
            # The affected leads and the views their windows touch are a
            # micro-batch's working set (bounded by event time); they are
            # read by several scans, so they are written once.
            ids = hit.unionByName(new_leads.select("lead_id")).distinct()
            affected = put(earliest_per_key(stored_leads.join(ids, "lead_id", "left_semi"), ["lead_id"], LEAD_ORDER,
                                            lead_values).select("lead_id", *lead_values), "leads")
            bounds = affected.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
            if bounds["lo"] is not None:
                lo_day = utc_date_text(F.timestamp_micros(F.lit(int(bounds["lo"]) - window)))
                hi_day = utc_date_text(F.timestamp_micros(F.lit(int(bounds["hi"]))))
                in_range = put(stored_views.where((F.col("date") >= lo_day) & (F.col("date") <= hi_day))
                               .join(affected.select("device").distinct(), "device", "left_semi").drop("date"), "views")
                stats = put(lead_window_stats(in_range, affected.where(F.col("device").isNotNull()), window_days), "stats")
            else:
                stats = spark.createDataFrame([], STATS_SCHEMA)
            # Affected leads without any visit get an empty row so an older result is replaced.
            cleared = (affected.join(stats.select("lead_id"), "lead_id", "left_anti")
                       .select("lead_id", F.col("device").alias("device_id"), "registered_at",
                               F.lit(0).cast("bigint").alias("views"), F.lit(0).cast("bigint").alias("paid_views"),
                               F.lit(0).cast("bigint").alias("campaigns"),
                               F.lit(None).cast("timestamp").alias("first_view_at"),
                               F.lit(None).cast("timestamp").alias("last_view_at")))
            stats.unionByName(cleared).write.mode("overwrite").parquet(
                os.path.join(stats_path, f"batch={batch_id}"))
            target = os.path.join(root, "commits", f"batch={batch_id}")
            spark.createDataFrame([(batch_id,)], "batch int").write.mode("overwrite").parquet(target)
            _mark(spark, target)
        finally:
            rows.unpersist()

    return apply


def start_view_lead_join(log_stream: DataFrame, funnel_stream: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    writer = (view_lead_stream(log_stream, funnel_stream).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(process_batch(root)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_view_lead_stats(spark: SparkSession, root: str) -> DataFrame:
    """Current per-lead statistics: each lead's row from its newest committed batch."""
    done = _committed(spark, root)
    if not done:
        return spark.createDataFrame([], STATS_SCHEMA)
    path = os.path.join(root, "stats")
    tagged = (spark.read.schema(STATS_SCHEMA + ", batch int").option("basePath", path).parquet(path)
              .where(F.col("batch").isin(*done)))
    latest = latest_per_key(tagged, ["lead_id"], ["batch"],
                            ["device_id", "registered_at", "views", "paid_views", "campaigns",
                             "first_view_at", "last_view_at"])
    return latest.where(F.col("views") > 0).select(*[c.split(" ")[0] for c in STATS_SCHEMA.split(", ")])
