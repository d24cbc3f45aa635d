"""The live view/lead join with one delivered file per micro-batch, in an order that puts late files last."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from adpulse.plans import current
from adpulse.sources.landing import Landing
from adpulse.streaming import view_lead


def test_no_lead_or_view_is_lost_when_files_come_late(spark, odd):
    land, root = Landing(spark, odd), tempfile.mkdtemp(prefix="adpulse-live-")
    # Three files of each kind; the oldest comes last, and one is delivered twice.
    batches = []
    for rows, arrival in ((land.pageview_log, "received_at"), (land.lead_funnel, "exported_at")):
        part = F.least(F.floor(F.datediff(arrival, F.lit("2024-01-01")) / 60), F.lit(2))
        batches.append([rows.where(part == i) for i in (1, 2, 1, 0)])
    apply = view_lead.process_batch(root)
    for number, (log, funnel) in enumerate(zip(*batches, strict=True)):
        apply(view_lead.view_lead_stream(log, funnel), number)
    got = {r["lead_id"]: tuple(r)[1:] for r in view_lead.read_view_lead_stats(spark, root).collect()}

    leads = (current.parsed_lead_exports(land.lead_funnel).where("registered_at is not null").toPandas()
             .sort_values(["exported_at", "export_file", "line_no"]).drop_duplicates("lead_id"))
    views = current.clean_pageviews(land.pageview_log).where("device is not null and logged_at is not null").toPandas()
    by_device, want = dict(list(views.groupby("device"))), {}
    for lead in leads.itertuples():
        seen = by_device.get(lead.device_id, views[:0])
        seen = seen[(seen.logged_at <= lead.registered_at) & (seen.logged_at >= lead.registered_at - pd.Timedelta(days=7))]
        if len(seen):
            want[lead.lead_id] = (lead.device_id, lead.registered_at, len(seen), int(seen.channel.isin(["search", "social"]).sum()),
                                  seen.campaign_id.dropna().nunique(), seen.logged_at.min(), seen.logged_at.max())
    assert len(want) > 50 and got == want
    assert os.path.isdir(os.path.join(root, "commits"))


def test_a_batch_writes_few_files_for_a_day(spark, tmp_path):
    lines = spark.range(400).repartition(8).selectExpr(
        "'collector-000/a.log' as log_file", "cast(id as int) as line_no",
        "timestamp '2024-03-01 10:00:00' + make_interval(0, 0, 0, cast(id % 3 as int)) as received_at",
        "timestamp '2024-03-01 09:59:00' + make_interval(0, 0, 0, cast(id % 3 as int)) as logged_at",
        "'https://lendhome.example/ | device_id: abcdefghij | referer: https://forum.example/' as line")
    funnel = spark.createDataFrame([], "export_file string, line_no int, exported_at timestamp, line string")
    view_lead.process_batch(str(tmp_path))(view_lead.view_lead_stream(lines, funnel), 0)
    files = [f.parent.name for f in (tmp_path / "views").rglob("*.parquet")]
    assert sorted(files) == ["date=2024-03-01", "date=2024-03-02", "date=2024-03-03"]
