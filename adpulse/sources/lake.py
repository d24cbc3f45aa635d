"""Raw and refined zones: datasets replaced on every run, once the new one is complete.

Each dataset is a :class:`~adpulse.sources.tables.StoredTable`, so a run that stops
midway leaves the earlier data readable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from adpulse.session import materialize
from adpulse.sources.tables import StoredTable

# Column that stores a report's ranking so readers can restore the order.
RANKING_COLUMN = "ranking"
# monotonically_increasing_id keeps the partition above this bit and the row's place below it.
PARTITION_SHIFT = 33

# Directory names of the four ranked reports in the refined zone.
REPORT_DATASETS = {
    "most_expensive_campaign": "most expensive campaign",
    "most_profitable_campaign": "most profitable campaign",
    "most_effective_clicks": "most effective_clicks",
    "most_effective_leads": "most effective_leads",
}


def zone_path(root: str, zone: str, name: str) -> str:
    return f"{root.rstrip('/')}/{zone}/{name}"


def write_table(df: DataFrame, path: str) -> None:
    """Replace the dataset at ``path`` with ``df``; the version before it stays readable."""
    table = StoredTable(df.sparkSession, path)
    before = table.versions()[-1:]
    table.replace(df)
    table.expire(keep=before)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The dataset's newest complete state."""
    rows = StoredTable(spark, path).read()
    if rows is None:
        raise FileNotFoundError(f"no complete dataset at {path}")
    return rows


def register_views(spark: SparkSession, root: str, zone: str, names: Iterable[str]) -> None:
    """Name stored datasets as session views, blanks as underscores, so that SQL can query them."""
    for name in names:
        read_table(spark, zone_path(root, zone, name)).createOrReplaceTempView(name.replace(" ", "_"))


def with_ranking(ordered: DataFrame) -> DataFrame:
    """Add each row's position in the frame's sort order, 1 to n, as ``ranking``.

    A position is the number of rows in the partitions before, plus the place in the row's own
    one, so no task sees all rows.  It depends on the order alone, and a repeated run
    stores the same.  A sort may cut its partitions anew whenever it runs, so it runs once.
    """
    rows = materialize(ordered.withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", PARTITION_SHIFT)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    place = F.col("_id") - F.shiftleft("_part", PARTITION_SHIFT)
    return (rows.join(F.broadcast(starts), part == F.col("_part"))  # one row per partition
            .withColumn(RANKING_COLUMN, F.col("_before") + place + 1).select(*ordered.columns, RANKING_COLUMN))


def write_ranked(ordered: DataFrame, path: str) -> None:
    """Write a sorted report with its ranking stored alongside."""
    write_table(with_ranking(ordered), path)


def read_ranked(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranked report back in its stored order."""
    return read_table(spark, path).orderBy(F.col(RANKING_COLUMN)).drop(RANKING_COLUMN)

