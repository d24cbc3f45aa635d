"""As-of lookups and range sums over per-key timelines, split by time bucket.

Attribution asks, for every lead, about the touches its device made in a
time range before registering: the latest one, the earliest one, how many,
or a weighted sum.  A plain range join emits every (lead, touch) pair, and a
window partitioned by device sends all of one device's rows to one task --
both break on a shared terminal that carries a large share of all traffic.

These operators answer such questions with a *segmented scan*:

1. Events and probes are tagged with a time bucket (default one hour) and
   unioned.  A window partitioned by (key, bucket) and ordered by time
   computes the running aggregate inside the bucket, so even the busiest
   key is spread over one task per bucket.
2. A summary with one row per (key, bucket) holds each bucket's total.  A
   window over the summary, partitioned by key and ordered by bucket, gives
   the carry from all earlier (or later) buckets.  Its size per key is the
   number of buckets, which the calendar bounds.
3. A probe's answer combines its in-bucket running value with its bucket's
   carry.

Most keys have few rows, and for them the second step only costs shuffles.  Where
the events are stored, ``busy_keys`` finds the few large ones, and only those are
cut into buckets.

All aggregates are max/min (of structs for "latest/earliest event") or sums
(for counts and weights), so the answers are exact.  Times are epoch
microseconds (``bigint``).  Rows whose key is NULL never match; callers
drop them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

HOUR_MICROS = 3_600_000_000
DEFAULT_BUCKET = HOUR_MICROS

# A key is busy if it has more than one in so many of all rows.
BUSY_SHARE = 1000

_B, _T, _P, _PROBE = "_bucket", "_time", "_is_probe", "_probe"


def busy_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Hashes of the keys with more than one in ``BUSY_SHARE`` of ``rows``, a stored table.

    They come from a sketch of bounded size.  It decides how the work is divided,
    never what a scan finds.
    """
    found = (rows.select(F.xxhash64(*keys).alias("key"))
             .agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(key, {BUSY_SHARE}, {10 * BUSY_SHARE})").alias("top")).first())
    return [item["item"] for item in found["top"] or [] if item["count"] * BUSY_SHARE > found["n"]]


def is_busy(keys: Sequence[str], busy: Sequence[int] | None) -> Column:
    """Whether a row's key is cut into buckets: all are if ``busy`` is None."""
    return F.lit(True) if busy is None else F.xxhash64(*keys).isin(*busy) if busy else F.lit(False)


def bucket_of(time: Column, keys: Sequence[str], busy: Sequence[int] | None, bucket: int) -> Column:
    """The time bucket of a row; all rows of a key that is not busy are in one."""
    return F.when(is_busy(keys, busy), F.floor(time / F.lit(bucket))).otherwise(F.lit(0))


def _union(events: DataFrame, probes: DataFrame, keys: Sequence[str], event_time: Column,
           probe_time: Column, event_values: dict[str, Column], bucket: int,
           busy: Sequence[int] | None) -> DataFrame:
    """Union of tagged events and probes with one value column per aggregate."""
    probe_struct = F.struct(F.lit(1).alias(_P), *[F.col(c) for c in probes.columns if c not in keys])
    ev = events.select(
        *[F.col(k) for k in keys], event_time.alias(_T), F.lit(0).alias(_P),
        *[expr.alias(name) for name, expr in event_values.items()],
        F.lit(None).cast(probes.select(probe_struct.alias("s")).schema["s"].dataType).alias(_PROBE))
    value_types = {f.name: f.dataType for f in ev.schema.fields if f.name in event_values}
    pr = probes.select(
        *[F.col(k) for k in keys], probe_time.alias(_T), F.lit(1).alias(_P),
        *[F.lit(None).cast(value_types[name]).alias(name) for name in event_values],
        probe_struct.alias(_PROBE))
    both = ev.unionByName(pr)
    return both.withColumn(_B, bucket_of(F.col(_T), keys, busy, bucket))


def segmented_scan(events: DataFrame, probes: DataFrame, keys: Sequence[str], *,
                   event_time: Column, probe_time: Column,
                   aggregates: dict[str, tuple[str, Column]],
                   direction: str = "backward", bucket: int = DEFAULT_BUCKET,
                   busy: Sequence[int] | None = None) -> DataFrame:
    """For every probe, aggregates over the events of its key on one side of its time.

    ``direction='backward'`` covers events with time <= probe time;
    ``'forward'`` covers events with time >= probe time.  ``aggregates`` maps
    an output name to ``(kind, event expression)`` with kind ``'max'``,
    ``'min'`` or ``'sum'``.  Sums over no events are 0; max/min are NULL.
    ``busy`` names the keys to cut into buckets (:func:`busy_keys`); without it all are.

    Returns the probe rows (all their columns) plus one column per aggregate.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    values = {name: expr for name, (_, expr) in aggregates.items()}
    both = _union(events, probes, keys, event_time, probe_time, values, bucket, busy)

    fns = {"max": F.max, "min": F.min, "sum": F.sum}
    time_order = F.col(_T).asc() if direction == "backward" else F.col(_T).desc()
    # Events at the probe's own time are included: they sort before it.
    local_w = (Window.partitionBy(*keys, _B).orderBy(time_order, F.col(_P).asc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = both.select(
        *keys, _B, _P, _PROBE,
        *[fns[kind](F.col(name)).over(local_w).alias(name) for name, (kind, _) in aggregates.items()])

    summary = both.where(is_busy(keys, busy)).groupBy(*keys, _B).agg(
        F.max(_P).alias(_P),
        *[fns[kind](F.col(name)).alias(name) for name, (kind, _) in aggregates.items()])
    bucket_order = F.col(_B).asc() if direction == "backward" else F.col(_B).desc()
    carry_w = (Window.partitionBy(*keys).orderBy(bucket_order)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(
        *keys, _B, _P,
        *[fns[kind](F.col(name)).over(carry_w).alias("_c_" + name)
          for name, (kind, _) in aggregates.items()]).where(F.col(_P) == 1).drop(_P)

    probes_local = local.where(F.col(_P) == 1)
    joined = probes_local.join(carry, [*keys, _B], "left")
    combined = []
    for name, (kind, _) in aggregates.items():
        here, before = F.col(name), F.col("_c_" + name)
        if kind == "sum":
            combined.append((F.coalesce(here, F.lit(0)) + F.coalesce(before, F.lit(0))).alias(name))
        else:
            combined.append((F.greatest if kind == "max" else F.least)(here, before).alias(name))
    probe_cols = [F.col(c) if c in keys else F.col(f"{_PROBE}.{c}").alias(c) for c in probes.columns]
    return joined.select(*probe_cols, *combined)


def range_sums(events: DataFrame, probes: DataFrame, keys: Sequence[str], *,
               probe_key: Sequence[str], event_time: Column, low: Column, high: Column,
               sums: dict[str, Column], bucket: int = DEFAULT_BUCKET,
               direction: str = "backward", busy: Sequence[int] | None = None) -> DataFrame:
    """For every probe, sums over its key's events with ``low <= time <= high``.

    ``probe_key`` must identify a probe row; the other probe columns are
    carried along.  An empty range (``low > high``) sums to 0.

    Computed as the difference of two one-sided scans, so no (probe, event)
    pair is ever formed.  ``direction`` picks which side the running sums
    accumulate from; choose the one where the summed terms shrink, so the
    difference loses no precision (e.g. 'forward' for weights that decrease
    with time).
    """
    probe_cols = probes.columns
    tagged = probes.withColumn("_edge", F.array(
        F.struct(F.lit(0).alias("_side"), (high if direction == "backward" else low).alias("_at")),
        F.struct(F.lit(1).alias("_side"),
                 ((low - F.lit(1)) if direction == "backward" else (high + F.lit(1))).alias("_at"))))
    edges = tagged.select(*probe_cols, F.inline("_edge"))
    scanned = segmented_scan(events, edges, keys, event_time=event_time, probe_time=F.col("_at"),
                             aggregates={n: ("sum", e) for n, e in sums.items()},
                             direction=direction, bucket=bucket, busy=busy)
    # Two edge rows per probe: inner edge minus outer edge.
    sign = F.when(F.col("_side") == 0, F.lit(1)).otherwise(F.lit(-1))
    others = [c for c in probe_cols if c not in probe_key]
    totals = (scanned.groupBy(*probe_key)
              .agg(*[F.first(c).alias(c) for c in others],
                   *[F.sum(sign * F.col(n)).alias(n) for n in sums]))
    # Integer sums are exact; floating sums of an empty range may differ
    # from 0 by rounding, so callers test emptiness with an integer count.
    return totals.select(*probe_cols, *[F.col(n) for n in sums])


def next_in_order(df: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[str],
                  payload: Sequence[str], out: str, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Each row plus ``out``: the next row of its key in (time, *order) order.

    ``out`` is a struct of (time, *order, *payload), NULL for a key's last
    row.  Inside a bucket this is a ``lead`` over a (key, bucket) window; the
    last row of a bucket takes the first row of the key's next non-empty
    bucket from a per-bucket summary.
    """
    fields = [time_col, *order, *[p for p in payload if p not in order and p != time_col]]
    row = F.struct(*[F.col(c) for c in fields])
    tagged = df.withColumn(_B, F.floor(F.col(time_col) / F.lit(bucket)))
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(c) for c in [time_col, *order]])
    local = tagged.withColumn(out, F.lead(row).over(w))
    firsts = tagged.groupBy(*keys, _B).agg(F.min(row).alias("_first"))
    later_w = (Window.partitionBy(*keys).orderBy(F.col(_B).desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = firsts.select(*keys, _B, F.min("_first").over(later_w).alias("_next_bucket_first"))
    joined = local.join(carry, [*keys, _B])
    return (joined.withColumn(out, F.coalesce(F.col(out), F.col("_next_bucket_first")))
            .drop(_B, "_next_bucket_first"))
