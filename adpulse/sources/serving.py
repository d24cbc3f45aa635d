"""Serving copy for reporting tools: raw tables conformed and written over JDBC.

Each serving table has a declared set of columns and types.  Values that do
not fit a declared integer become NULL instead of failing the load, names
are cut to the declared width, and days become timestamps at UTC midnight.
Connection details always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

NAME_WIDTH = 255

# Serving table of each raw table.
SERVING_TABLES = {
    "google_ads": "google_ads",
    "facebook_ads": "facebook_ads",
    "pageviews": "pageviews",
    "customer_lead_funnel": "customer_lead_funnel",
}


def _name(col: str) -> Column:
    return F.substring(F.col(col), 1, NAME_WIDTH).alias(col)


def _int(col: str) -> Column:
    return F.col(col).try_cast("int").alias(col)


def _day(col: str) -> Column:
    return F.concat(F.col(col), F.lit("T00:00:00Z")).try_cast("timestamp").alias(col)


def _utc_text_time(col: str) -> Column:
    return F.concat(F.regexp_replace(F.col(col), " ", "T"), F.lit("Z")).try_cast("timestamp").alias(col)


def conform_google_ads(raw: DataFrame) -> DataFrame:
    return raw.select(_int("ad_creative_id"), _name("ad_creative_name"), _int("clicks"),
                      F.col("cost").cast("decimal(15,5)").alias("cost"), _day("date"),
                      _int("google_campaign_id"), _name("google_campaign_name"), _int("impressions"),
                      "integration_date")


def conform_facebook_ads(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("clicks").cast("decimal(15,5)").alias("clicks"),
                      F.col("cost").cast("decimal(15,5)").alias("cost"), _day("date"),
                      _int("facebook_campaign_id"), _name("facebook_campaign_name"), _int("impressions"),
                      "integration_date")


def conform_pageviews(raw: DataFrame) -> DataFrame:
    return raw.select(_name("device"), _name("referer"), _name("ad_creative_id"), "campaign_id",
                      "integration_date")


def conform_lead_funnel(raw: DataFrame) -> DataFrame:
    return raw.select(_name("device_id"), _int("lead_id"), _utc_text_time("registered_at"),
                      _name("credit_decision"), _utc_text_time("credit_decision_at"),
                      _utc_text_time("signed_at"), F.col("revenue").cast("decimal(15,2)").alias("revenue"),
                      "integration_date")


CONFORMERS = {
    "google_ads": conform_google_ads,
    "facebook_ads": conform_facebook_ads,
    "pageviews": conform_pageviews,
    "customer_lead_funnel": conform_lead_funnel,
}


def conform_to_serving_schema(raw: DataFrame, table: str = "google_ads") -> DataFrame:
    """Cast a raw table to its serving declaration (landing columns dropped)."""
    return CONFORMERS[table](raw)


def load_serving_tables(spark: SparkSession, raw_tables: dict[str, DataFrame], url: str,
                        properties: dict[str, str], truncate: bool = True) -> DataFrame:
    """Replace the four serving tables over JDBC and read back their row counts.

    With ``truncate`` the existing tables are emptied and refilled (their
    definitions stay); otherwise they are dropped and recreated.
    """
    counts = []
    for name, raw in raw_tables.items():
        table = SERVING_TABLES[name]
        conformed = conform_to_serving_schema(raw, name)
        (conformed.write.mode("overwrite").option("truncate", str(truncate).lower())
         .jdbc(url, table, properties=properties))
        back = spark.read.jdbc(url, table, properties=properties).count()
        counts.append((table, back))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
