"""Distributed ranks and running sums.

A window ``partitionBy(group).orderBy(...)`` moves a whole group into one
task; when a group can be as large as the data (all campaigns of one
network, all views of one day) that task becomes the job.  These operators
instead range-partition the rows on (group, order), compute the running
sum inside each range partition, and add an offset: the totals of the
earlier partitions of the same group, taken from a per-partition summary
that has one row per (partition, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from adpulse.session import materialize

_PID = "_range_part"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def prefix_sum(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
               value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Inclusive running sum of ``value`` per group in the total order ``order``.

    ``order`` must make rows unique within a group (add a key as the last
    tie-breaker) for the running sum to be deterministic.
    """
    n = partitions or _partitions(df)
    group = [F.col(c) for c in group_cols]
    # Range bounds come from a sample and differ between evaluations, so the parts are
    # written down once: running sums and offsets must refer to the same ones.
    ranged = materialize(df.repartitionByRange(n, *group, *order).withColumn(_PID, F.spark_partition_id()))
    local_w = (Window.partitionBy(_PID, *group_cols).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.sum(value).over(local_w))
    totals = ranged.groupBy(_PID, *group_cols).agg(F.sum(value).alias("_part"))
    before_w = (Window.partitionBy(*group_cols).orderBy(_PID)
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(_PID, *group_cols,
                            F.coalesce(F.sum("_part").over(before_w), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [_PID, *group_cols])
    return joined.withColumn(out, F.col("_local") + F.col("_offset")).drop(_PID, "_local", "_offset")


def rank_descending(df: DataFrame, group_cols: Sequence[str], value: str, out: str) -> DataFrame:
    """SQL ``rank()`` by ``value`` descending: 1 + rows of the group with a greater value.

    Ties are collapsed first (one row per distinct value with its count),
    so the prefix runs over distinct values and equal values share a rank.
    """
    distinct = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_ties"))
    running = prefix_sum(distinct, group_cols, [F.col(value).desc()], "_ties", "_through")
    ranks = running.select(*group_cols, value, (F.col("_through") - F.col("_ties") + 1).alias(out))
    return df.join(ranks, [*group_cols, value])
