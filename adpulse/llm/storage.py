"""Intermediate tables in the cluster's shared folder, and joins that broadcast only what was measured."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import shared_folder

# A side of a join is broadcast only up to this many rows of a few numbers each.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and read it back.

    Cuts the lineage: later passes and retried tasks read the files instead of
    repeating the work.  The files stay until the folder is cleaned.
    """
    spark = df.sparkSession
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def stored_by(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """Like ``stored``, with the rows in buckets by a hash of ``column``.

    A join with a side that is partitioned by that column into as many parts
    does not shuffle these rows again.  The name that Spark needs for such a table
    is dropped at once; the files stay as those of ``stored`` do.
    """
    spark, name = df.sparkSession, f"corpus_{uuid.uuid4().hex}"
    (df.write.option("compression", "zstd").option("path", f"{shared_folder(spark)}/{name}")
     .bucketBy(buckets, column).format("parquet").saveAsTable(name))
    table = spark.table(name)
    table.schema  # resolve the table before its name goes
    spark.sql(f"drop table {name}")
    return table


def measured(small: DataFrame) -> DataFrame:
    """Mark a stored narrow table for broadcast if it has at most BROADCAST_ROWS rows.

    A larger one is returned unmarked, and Spark shuffles both sides.
    """
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small
