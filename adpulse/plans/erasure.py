"""Erasing devices from the stored tables, and keeping them out afterwards.

An applicant may ask for deletion.  The job then removes every row of the
applicant's devices from the raw, refined and current tables, and closes the
older versions that still hold them.  Requested devices are remembered only as
SHA-256 digests; every later load leaves their rows out, so delivering an old
landing file again does not bring them back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.session import materialize
from adpulse.sources.lake import zone_path
from adpulse.sources.tables import StoredTable

# Stored tables with devices: their device column, and the column that they are partitioned by.
DEVICE_TABLES = {
    "raw/pageviews": ("device", None),
    "raw/customer_lead_funnel": ("device_id", None),
    "refined/pageviews": ("device", "date"),
    "current/leads": ("device_id", "part"),
}


def _erased(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, zone_path(root, "erased", "devices"))


def _digest(column: str):
    return F.sha2(F.col(column), 256)


def without_erased(rows: DataFrame, device: str, root: str) -> DataFrame:
    """``rows`` without those of devices erased from the tables under ``root``; a NULL device stays."""
    erased = _erased(rows.sparkSession, root).read()
    if erased is None:
        return rows
    return rows.join(erased, _digest(device) == F.col("digest"), "left_anti")


def erase_devices(devices: DataFrame, root: str) -> DataFrame:
    """Remove the rows of ``devices`` (one column, exact case) from all stored tables under ``root``.

    Returns per table: dataset, rows_before, rows_erased, rows_left.  Tables that
    are not stored are left out.  The digests are stored first, so that a run that
    stops midway can be repeated and no load in between brings a device back.
    No version but the new one stays readable; files that an earlier process
    wrote are listed by ``StoredTable.leftovers`` and go with the clean-up rule of
    the storage.
    """
    spark = devices.sparkSession
    requested = materialize(devices.toDF("requested").where("requested is not null").distinct())
    digests = requested.select(_digest("requested").alias("digest"))
    known = _erased(spark, root).read()
    _erased(spark, root).replace(digests if known is None else known.union(digests).distinct())
    counts = [_erase(StoredTable(spark, f"{root.rstrip('/')}/{name}", partition), column, requested, name)
              for name, (column, partition) in DEVICE_TABLES.items()]
    found = [c for c in counts if c is not None]
    empty = spark.createDataFrame([], "dataset string, rows_before bigint, rows_erased bigint, rows_left bigint")
    return reduce(DataFrame.unionByName, found, empty)


def _erase(table: StoredTable, column: str, requested: DataFrame, name: str) -> DataFrame | None:
    rows = table.read()
    if rows is None:
        return None
    matches = F.col(column) == F.col("requested")
    part = F.col(table.partition) if table.partition else F.lit(None).cast("string")
    hits = rows.join(requested, matches, "left_semi").groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows")).collect()
    before = rows.count()
    if hits:  # one row for each partition that holds a requested device
        values = [hit["part"] for hit in hits]
        table.rewrite(values, table.read(values=values).join(requested, matches, "left_anti"))
    table.expire()
    left = table.read().count()
    return table.spark.createDataFrame([(name, before, sum(hit["rows"] for hit in hits), left)],
                                       "dataset string, rows_before bigint, rows_erased bigint, rows_left bigint")
