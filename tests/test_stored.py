"""Stored tables and what keeps them current: merges, daily campaigns, erasure and streams.  All input is made up."""

import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from adpulse.plans import attribution, current, erasure, spend
from adpulse.plans.campaign_days import CampaignDays
from adpulse.sources import lake
from adpulse.sources.landing import LANDING_TABLES
from adpulse.sources.tables import StoredTable
from tests.landing import feed, funnel, log

SCHEMA = "id long, v int, date string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _largest(rows):
    return rows.groupBy("id", "date").agg(F.max("v").alias("v")).select("id", "v", "date")


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="adpulse-stored-")


def test_a_merge_rewrites_only_the_partitions_that_change(spark, root):
    table = StoredTable(spark, f"{root}/t", "date")
    assert table.read() is None
    table.merge(spark.createDataFrame([(1, 1, "2024-01-01"), (2, 2, "2024-01-02"), (3, 3, None)], SCHEMA), _largest)
    files = table.version()["parts"]
    batch = spark.createDataFrame([(1, 0, "2024-01-01"), (2, 5, "2024-01-02")], SCHEMA)
    assert table.merge(batch, _largest) == ["2024-01-02"]
    now = table.version()["parts"]
    assert {name for name in now if now[name] != files[name]} == {"date=2024-01-02"}
    assert table.merge(batch, _largest) == [] and table.versions() == [1, 2]
    assert _rows(table.read(1)) == [(1, 1, "2024-01-01"), (2, 2, "2024-01-02"), (3, 3, None)]
    assert table.changed_since(1) == ["2024-01-02"] and _rows(table.added_since(1)) == [(2, 5, "2024-01-02")]
    table.expire()
    assert table.versions() == [2] and table.leftovers() == [] and table.read(1) is None
    assert _rows(table.read()) == [(1, 1, "2024-01-01"), (2, 5, "2024-01-02"), (3, 3, None)]


def test_a_write_that_stops_midway_leaves_the_old_table(spark, root):
    lake.write_table(spark.range(5), root)
    broken = spark.range(2000).select(F.when(F.col("id") < 1900, F.col("id")).otherwise(
        F.raise_error(F.lit("stop"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        lake.write_table(broken, root)
    assert lake.read_table(spark, root).count() == 5
    assert len(StoredTable(spark, root).leftovers()) == 1
    lake.write_table(spark.range(7), root)
    assert lake.read_table(spark, root).count() == 7


def test_stored_reports_can_be_queried_by_name(spark, root):
    lake.write_table(spark.range(5), lake.zone_path(root, "refined", "made up report"))
    lake.register_views(spark, root, "refined", ["made up report"])
    assert spark.sql("SELECT sum(id) FROM made_up_report").first()[0] == 10


# --- daily campaigns ----------------------------------------------------------------

def _cost(day, ad, cost):
    return f'{{"date":"{day}","google_campaign_id":7,"ad_creative_id":{ad},"clicks":1,"cost":{cost},"impressions":10}}'


def _visit(device, campaign=7):
    return f"http://x/?ad_creative_id=1&campaign_id={campaign} | device_id: {device} | referer: r"


def _deliveries(spark):
    """Three deliveries: the second moves a lead's credit by a late view, the third by a new registration time."""
    late = log(spark, [_visit("devA", 8)], "late.log", "2024-01-05T09:00:00").withColumn(
        "logged_at", F.lit("2024-01-03T08:00:00Z").cast("timestamp"))
    social = feed(spark, ['{"date":"2024-01-02","facebook_campaign_id":7,"cost":2,"clicks":1,"impressions":5}'])
    return [
        (feed(spark, [_cost("2024-01-02", 1, 5), _cost("2024-01-03", 1, 6)]), social,
         log(spark, [_visit("devA"), _visit("devB"), _visit("devB")], at="2024-01-02T10:00:00"),
         funnel(spark, ["devA,1,2024-01-04 10:00:00,A,,,", "devB,2,2024-01-04 10:00:00,A,,2024-01-06 10:00:00,10.50"])),
        (feed(spark, [_cost("2024-01-02", 1, 9)], "again.jsonl", "2024-01-09T06:00:00"), social, late,
         funnel(spark, [])),
        (feed(spark, []), feed(spark, []), log(spark, [""], "empty.log"),
         funnel(spark, ["devA,1,2024-01-02 11:00:00,A,,2024-01-08 10:00:00,7.00"], "later.csv", "2024-01-12T23:30:00")),
    ]


def test_daily_campaigns_do_not_depend_on_the_order_of_deliveries(spark, root):
    deliveries = _deliveries(spark)
    whole = [part[0].unionByName(part[1]).unionByName(part[2]) for part in zip(*deliveries)]
    google, facebook, views, leads = whole
    views, leads = current.clean_pageviews(views), current.upsert_lead_states(leads)
    daily = spend.campaign_daily_performance(views, current.upsert_google_costs(google), current.upsert_facebook_costs(facebook))
    credited = attribution.last_touches(views, leads).selectExpr(
        "touch.channel", "touch.campaign_id", "date_format(timestamp_micros(touch.t), 'yyyy-MM-dd') AS date", "signed", "revenue")
    expected = _rows(daily.join(credited, ["channel", "campaign_id", "date"], "left").groupBy(*daily.columns).agg(
        F.count("signed"), F.count_if("signed"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(25,2)")))

    in_order = CampaignDays(spark, f"{root}/a")
    assert in_order.take(*deliveries[0]) == ["2024-01-02", "2024-01-03"]
    assert {r["date"]: r["leads"] for r in in_order.read().where("channel = 'search'").collect()} == {"2024-01-02": 2, "2024-01-03": 0}
    in_order.take(*deliveries[1])
    assert {(r["campaign_id"], r["date"]): r["leads"] for r in in_order.read().where("channel = 'search'").collect()} == {
        (7, "2024-01-02"): 1, (7, "2024-01-03"): 0, (8, "2024-01-03"): 1}
    files = in_order.days.version()["parts"]
    in_order.take(*deliveries[2])
    assert _rows(in_order.read()) == expected
    versions = in_order.days.versions()
    assert in_order.take(*deliveries[1]) == [] and in_order.days.versions() == versions
    assert files.keys() == in_order.days.version()["parts"].keys()

    backwards = CampaignDays(spark, f"{root}/b")
    backwards.take(*[late.unionByName(middle) for late, middle in zip(deliveries[2], deliveries[1])])
    backwards.take(*deliveries[0])
    assert _rows(backwards.read()) == expected


# --- erasure ------------------------------------------------------------------------

class _Delivered:
    """Landing rows under the names of their tables."""

    def __init__(self, *tables):
        self.tables = dict(zip(LANDING_TABLES, tables))

    def table(self, name):
        return self.tables[name]


# --- streams ------------------------------------------------------------------------

def _log_files(spark, folder):
    """Files of six days: day 2 is delivered twice, one hit is dated years ahead, one has no time and two come late."""
    for day, hour in itertools.product((1, 2, 3, 4, 5, 6), (0, 1)):
        at = f"2024-01-0{day}T0{hour}:30:00"
        rows = log(spark, [_visit("devA"), _visit("devB"), "http://x/ | device_id: devC | referer: r"], f"{day}-{hour}.log", at)
        if (day, hour) == (1, 1):
            wrong = F.lit("2031-05-05T05:05:00Z").cast("timestamp")
            rows = rows.withColumn("logged_at", F.when(F.col("line_no") == 1, wrong).otherwise(F.col("logged_at")))
        if (day, hour) == (3, 0):
            rows = rows.withColumn("logged_at", F.when(F.col("line_no") > 1, F.col("logged_at") - F.expr("INTERVAL 90 MINUTES")))
        for copy in range(1 + (day == 2)):
            rows.coalesce(1).write.parquet(f"{folder}/{day}-{hour}-{copy}")
    return spark.read.option("recursiveFileLookup", "true").parquet(folder)
