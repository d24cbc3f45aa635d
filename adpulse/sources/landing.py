"""Landing tables as delivered: one Parquet dataset per table in a folder.

Each landing row is one line as it arrived, with the file it came in:

* ``google_feed``   (feed_file, line_no, pulled_at, doc)      search-ad cost JSON lines
* ``facebook_feed`` (feed_file, line_no, pulled_at, doc)      social-ad cost JSON lines
* ``pageview_log``  (log_file, line_no, received_at, logged_at, line)  collector lines
* ``lead_funnel``   (export_file, line_no, exported_at, line) funnel CSV export lines
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

GOOGLE_FEED = "google_feed"
FACEBOOK_FEED = "facebook_feed"
PAGEVIEW_LOG = "pageview_log"
LEAD_FUNNEL = "lead_funnel"
LANDING_TABLES = (GOOGLE_FEED, FACEBOOK_FEED, PAGEVIEW_LOG, LEAD_FUNNEL)

# File-name column of each landing table.
FILE_COLUMN = {
    GOOGLE_FEED: "feed_file",
    FACEBOOK_FEED: "feed_file",
    PAGEVIEW_LOG: "log_file",
    LEAD_FUNNEL: "export_file",
}
# Content column of each landing table.
CONTENT_COLUMN = {
    GOOGLE_FEED: "doc",
    FACEBOOK_FEED: "doc",
    PAGEVIEW_LOG: "line",
    LEAD_FUNNEL: "line",
}
# Arrival-time column of each landing table.
ARRIVAL_COLUMN = {
    GOOGLE_FEED: "pulled_at",
    FACEBOOK_FEED: "pulled_at",
    PAGEVIEW_LOG: "received_at",
    LEAD_FUNNEL: "exported_at",
}


def landing_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landing table from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(landing_path(folder, name))


@dataclass(frozen=True)
class Landing:
    """The four landing tables of one delivery folder, read lazily."""

    spark: SparkSession
    folder: str

    @property
    def google_feed(self) -> DataFrame:
        return read_landing(self.spark, self.folder, GOOGLE_FEED)

    @property
    def facebook_feed(self) -> DataFrame:
        return read_landing(self.spark, self.folder, FACEBOOK_FEED)

    @property
    def pageview_log(self) -> DataFrame:
        return read_landing(self.spark, self.folder, PAGEVIEW_LOG)

    @property
    def lead_funnel(self) -> DataFrame:
        return read_landing(self.spark, self.folder, LEAD_FUNNEL)

    def table(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.folder, name)

    def arrived(self, name: str, since: str | None = None, until: str | None = None) -> DataFrame:
        """Rows of a table that arrived from ``since`` on and before ``until`` (UTC days, yyyy-MM-dd)."""
        arrival, rows = F.col(ARRIVAL_COLUMN[name]), self.table(name)
        rows = rows if since is None else rows.where(arrival >= F.lit(f"{since}T00:00:00Z").cast("timestamp"))
        return rows if until is None else rows.where(arrival < F.lit(f"{until}T00:00:00Z").cast("timestamp"))
