"""Gap-based sessionisation that splits busy keys by time bucket.

The textbook plan -- ``lag`` over a window partitioned by device -- puts a
device's whole history in one task.  Here the window runs per (key,
bucket): inside a bucket, a row starts a local session when the gap to the
previous row exceeds ``gap``.  A per-bucket summary (first and last time,
local session count) is then scanned per key across buckets to decide
whether a bucket's first local session continues the previous bucket's
last one, and to number sessions globally.  Rows never leave their (key,
bucket) partition until the final per-session aggregate, which Spark
reduces map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from adpulse.operators.asof import DEFAULT_BUCKET, bucket_of, is_busy

# Rows of a key that are equal in this column are in one task.
BUCKET = _B = "_bucket"


def assign_sessions(df: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[str],
                    gap: int, out: str = "session_no", bucket: int = DEFAULT_BUCKET,
                    busy: Sequence[int] | None = None) -> DataFrame:
    """Rows of ``df`` with ``out``, the 1-based session number within the key, and their ``BUCKET``.

    ``time_col`` is epoch microseconds; ``order`` breaks ties in time.  A
    row starts a session when it is the key's first or comes more than
    ``gap`` microseconds after the previous row.  ``busy`` names the keys to cut
    into buckets (:func:`adpulse.operators.asof.busy_keys`); without it all are.
    """
    tagged = df.withColumn(_B, bucket_of(F.col(time_col), keys, busy, bucket))
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(c) for c in [time_col, *order]])
    prev = F.lag(time_col).over(w)
    starts = tagged.withColumn(
        "_start", F.when(prev.isNull() | (F.col(time_col) - prev > F.lit(gap)), 1).otherwise(0))
    local = starts.withColumn(
        "_local_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = local.where(is_busy(keys, busy)).groupBy(*keys, _B).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"),
        F.max("_local_no").alias("_local_sessions"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    previous_last = F.max("_last").over(before)
    carry = summary.select(
        *keys, _B, "_local_sessions",
        (previous_last.isNotNull() & (F.col("_first") - previous_last <= F.lit(gap))).alias("_continues"))
    effective = F.col("_local_sessions") - F.col("_continues").cast("int")
    numbered = carry.select(
        *keys, _B, "_continues",
        F.coalesce(F.sum(effective).over(before), F.lit(0)).alias("_offset"))
    joined = local.join(numbered, [*keys, _B], "left")
    session_no = (F.coalesce("_offset", F.lit(0)) + F.col("_local_no")
                  - F.coalesce(F.col("_continues").cast("int"), F.lit(0)))
    return joined.withColumn(out, session_no.cast("int")).drop("_start", "_local_no", "_continues", "_offset")
