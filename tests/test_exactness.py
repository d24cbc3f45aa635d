"""Cases in which small inaccuracies used to add up: rounding, range bounds, extreme times, late files."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adpulse.functions import feeds
from adpulse.operators.ranking import prefix_sum
from adpulse.plans.attribution import time_decay_attribution


@pytest.mark.parametrize("doc, is_object", [
    ('{"cost": 1}', True), (' {"cost": "}"} ', True), ('{"cost": 1} junk', False), ('{"cost": 1}{"cost": 2}', False),
    ('{"cost": 1},{"cost": 2}', False), ('{"cost": 1', False), ("", False), ("null", False), ("[1]", False), ("3", False)])
def test_a_document_is_exactly_one_object(spark, doc, is_object):
    row = spark.createDataFrame([(doc,)], "doc string").select(
        feeds.is_json_object(F.col("doc")), feeds.doc_fields(F.col("doc"), ("cost",))["cost"]).first()
    assert row[0] is is_object and (row[1] is not None) is is_object


@pytest.mark.parametrize("written, whole", [("0.49999999999", 0), ("10.499999999999998", 10), ("0.5", 1), ("-2.5", -3), ("1e2", 100),
                                            ("0.4999999999999999999999999999", 0), ("12345678901", None), ("x", None)])
def test_cost_is_rounded_once(spark, written, whole):
    row = spark.createDataFrame([(written,)], "raw string").select(feeds.whole_unit_cost(F.col("raw"))).first()
    assert row[0] == (None if whole is None else Decimal(whole))


def test_running_sum_over_many_rows_and_columns(spark):
    rows = spark.range(300_000).select(
        (F.col("id") % 2).alias("g"), "id", F.expr("cast(pmod(xxhash64(id), 1000) as long)").alias("v"), F.expr("repeat('x', 20)").alias("extra"))
    got = prefix_sum(rows, ["g"], [F.col("v").desc(), F.col("id")], "v", "upto").toPandas()
    got = got.sort_values(["g", "v", "id"], ascending=[True, False, True])
    assert (got.groupby("g").v.cumsum() == got.upto).all()


def _at(day):
    return dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def test_an_ancient_view_changes_no_other_credit(spark):
    def view(device, at, campaign, line):
        return ("f", line, at, at, device, None, None, campaign, "social")

    columns = ("log_file string, line_no int, received_at timestamp, logged_at timestamp, device string, referer string, "
               "creative_id long, campaign_id long, channel string")
    views = [view("a", _at(0), 1, 1), view("a", _at(7), 2, 2)]
    ancient = view("b", dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc), 3, 3)
    leads = spark.createDataFrame([(1, "a", _at(7), None, None, None, None, _at(8), 1)], (
        "lead_id long, device_id string, registered_at timestamp, credit_decision string, credit_decision_at timestamp, "
        "signed_at timestamp, revenue decimal(12,2), exported_at timestamp, exports long"))
    for given in (views, [*views, ancient]):
        rows = time_decay_attribution(spark.createDataFrame(given, columns), leads).collect()
        credit = {r["campaign_id"]: r["credited_leads"] for r in rows}
        assert credit == pytest.approx({1: 1 / 3, 2: 2 / 3})
