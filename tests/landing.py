"""Builders for small landing tables made up inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc
FEED_SCHEMA = "feed_file string, line_no int, pulled_at timestamp, doc string"
LOG_SCHEMA = "log_file string, line_no int, received_at timestamp, logged_at timestamp, line string"
FUNNEL_SCHEMA = "export_file string, line_no int, exported_at timestamp, line string"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def feed(spark: SparkSession, docs: list[str], file: str = "feed.jsonl",
         pulled_at: str = "2024-01-03T06:00:00") -> DataFrame:
    return spark.createDataFrame([(file, i + 1, ts(pulled_at), d) for i, d in enumerate(docs)], FEED_SCHEMA)


def log(spark: SparkSession, lines: list[str], file: str = "collector.log",
        at: str = "2024-01-02T10:00:00") -> DataFrame:
    t = ts(at)
    return spark.createDataFrame([(file, i + 1, t, t, line) for i, line in enumerate(lines)], LOG_SCHEMA)


def funnel(spark: SparkSession, lines: list[str], file: str = "leads.csv",
           exported_at: str = "2024-01-09T23:30:00") -> DataFrame:
    return spark.createDataFrame([(file, i + 1, ts(exported_at), line) for i, line in enumerate(lines)],
                                 FUNNEL_SCHEMA)
