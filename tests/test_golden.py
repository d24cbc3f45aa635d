"""A hand-computed end-to-end fixture: landing lines to the four ranked reports.

All rows are made up for the test.  They cover per-row cost rounding, two
creatives sharing a name, a campaign id used by both networks, an unseen
creative, repeated views, two leads on one device, organic traffic, ids of
the wrong width and a broken line.
"""

from decimal import Decimal

import pytest

from adpulse.plans import ingest
from tests.landing import feed, funnel, log

GOOGLE = [
    '{"date":"2024-01-01","google_campaign_id":1001,"google_campaign_name":"search","ad_creative_id":20001,"ad_creative_name":"banner","clicks":10,"cost":10.50,"impressions":100}',
    '{"date":"2024-01-02","google_campaign_id":1001,"google_campaign_name":"search","ad_creative_id":20001,"ad_creative_name":"banner","clicks":20,"cost":20.49,"impressions":200}',
    '{"date":"2024-01-01","google_campaign_id":1001,"google_campaign_name":"search","ad_creative_id":20002,"ad_creative_name":"video","clicks":5,"cost":40.00,"impressions":50}',
    '{"date":"2024-01-01","google_campaign_id":1002,"google_campaign_name":"display","ad_creative_id":20003,"ad_creative_name":"banner","clicks":1,"cost":2.50,"impressions":1000}',
    '{"date":"2024-01-01","google_campaign_id":1002,"google_campaign_name":"display","ad_creative_id":20004,"ad_creative_name":"text","clicks":0,"cost":0.40,"impressions":7}',
]
FACEBOOK = [
    '{"date":"2024-01-01","facebook_campaign_id":3001,"facebook_campaign_name":"social","clicks":8,"cost":30.25,"impressions":400}',
    '{"date":"2024-01-02T09:30:00","facebook_campaign_id":3001,"facebook_campaign_name":"social","clicks":2,"cost":15.25,"impressions":100}',
    '{"date":"2024-01-01","facebook_campaign_id":1002,"facebook_campaign_name":"clash","clicks":1,"cost":5.00,"impressions":9}',
]
LOG = [
    "http://shop.example/?ad_creative_id=20001&campaign_id=1001 | device_id: devA | referer: http://g.example",
    "http://shop.example/?ad_creative_id=20001&campaign_id=1001 | device_id: devA | referer: http://g.example",
    "http://shop.example/?ad_creative_id=20002&campaign_id=1001 | device_id: devB | referer: http://g.example",
    "http://shop.example/?campaign_id=3001 | device_id: devA | referer: http://f.example",
    "http://shop.example/?ad_creative_id=20003&campaign_id=1002 | device_id: devC | referer: http://g.example",
    "http://shop.example/about | device_id: devD | referer: http://blog.example",
    "http://shop.example/?ad_creative_id=20001&campaign_id=1001 | device_id: devZ | referer: http://g.example",
    "http://shop.example/?ad_creative_id=201&campaign_id=1001 | device_id: devB | referer: http://g.example",
    "http://shop.example/?ad_creative_id=200019&campaign_id=1001&x=1 | device_id: devZ | referer: http://g.example",
    "broken line",
]
FUNNEL = [
    "devA,1,2024-01-03 10:00:00.250,A,2024-01-04 10:00:00,2024-01-05 10:00:00,500.00",
    "devB,2,2024-01-03 11:00:00,A,2024-01-04 11:00:00,,",
    "devC,3,2024-01-03 12:00:00,A,2024-01-04 12:00:00,2024-01-06 12:00:00,80.00",
    "devD,4,2024-01-03 13:00:00,D,2024-01-04 13:00:00,,",
    "devE,5,2024-01-03 14:00:00,,,,",
    "devB,6,2024-01-07 09:00:00,A,2024-01-08 09:00:00,,",
]


@pytest.fixture(scope="module")
def raw(spark):
    return {
        "google": ingest.ingest_google_ads(feed(spark, GOOGLE)),
        "facebook": ingest.ingest_facebook_ads(feed(spark, FACEBOOK)),
        "views": ingest.ingest_pageviews(log(spark, LOG)),
        "leads": ingest.ingest_lead_funnel(funnel(spark, FUNNEL)),
    }


def test_pageviews_cut_at_fixed_width(raw):
    rows = [tuple(r) for r in raw["views"].orderBy("line_no")
            .select("device", "referer", "ad_creative_id", "campaign_id").collect()]
    assert rows == [
        ("devA", "http://g.example", "20001", "1001"),
        ("devA", "http://g.example", "20001", "1001"),
        ("devB", "http://g.example", "20002", "1001"),
        ("devA", "http://f.example", None, "3001"),
        ("devC", "http://g.example", "20003", "1002"),
        ("devD", "http://blog.example", None, None),
        ("devZ", "http://g.example", "20001", "1001"),
        ("devB", "http://g.example", "201&c", "1001"),
        ("devZ", "http://g.example", "20001", "1001&x"),
        (None, None, None, None),
    ]


def test_funnel_times_lose_their_fraction(raw):
    first = raw["leads"].orderBy("line_no").first()
    assert first["registered_at"] == "2024-01-03 10:00:00"
    assert first["revenue"] == Decimal("500.00")
