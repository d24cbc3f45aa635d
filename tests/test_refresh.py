"""Stored positions, delivered text files, quarantine, and the jobs on spend over time.  All input is made up for the tests."""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from adpulse.plans import current, spend
from adpulse.sources import lake
from tests.landing import feed, log


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as out:
        out.write("".join(line + "\n" for line in lines))


def test_positions_of_a_large_report_do_not_depend_on_its_partitions(spark):
    report = spark.range(300_000).select(F.pmod(F.xxhash64("id"), F.lit(1000)).alias("cost"), "id")
    folder = tempfile.mkdtemp(prefix="adpulse-ranked-")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("8", "3"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            lake.write_ranked(report.orderBy(F.desc("cost"), "id"), f"{folder}/{parts}")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    first, second = (lake.read_table(spark, f"{folder}/{parts}") for parts in ("8", "3"))
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0
    ends = first.agg(F.min("ranking"), F.max("ranking"), F.countDistinct("ranking")).first()
    assert tuple(ends) == (1, 300_000, 300_000)


def test_a_restatement_after_the_close_is_an_adjustment(spark):
    def pull(cost, campaign, at):
        return feed(spark, [f'{{"date":"2024-01-31","google_campaign_id":{campaign},"ad_creative_id":1,"cost":{cost}}}'], f"{at}.jsonl", at)

    # The pull of 2 February still belongs to January's close; that of 3 February does not.
    google = pull(5, 10, "2024-02-01T06:00:00").union(pull(7, 10, "2024-02-02T23:59:59")).union(pull(4, 11, "2024-02-03T00:00:00"))
    booked = spend.monthly_spend_close(current.cost_pulls(google, feed(spark, [""]))).drop("channel", "spend_month").collect()
    assert [tuple(r) for r in booked] == [
        (10, "2024-01", Decimal("7.0000"), False), (10, "2024-02", Decimal("-7.0000"), True), (11, "2024-02", Decimal("4.0000"), True)]


def test_a_creative_with_falling_clicks_is_fatigued(spark):
    docs = [f'{{"date":"2024-01-{day:02}","ad_creative_id":{ad},"clicks":{clicks},"cost":1,"impressions":10000}}'
            for day in range(1, 11) for ad, clicks in ((1, 1000 - 50 * day), (2, 500))]
    rows = {r["ad_creative_id"]: r for r in spend.creative_fatigue(current.upsert_google_costs(feed(spark, docs))).collect()}
    assert rows[1]["is_fatigued"] and abs(rows[1]["ctr_change_per_day"] + 0.005) < 1e-12
    assert not rows[2]["is_fatigued"] and rows[2]["z"] == 0
