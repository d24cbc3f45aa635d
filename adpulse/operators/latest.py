"""Latest row per key: the merge rule of the current tables.

A key keeps the values of its row with the greatest ordering tuple (for
example pulled_at, then file, then line number).  The reduction is a
``max`` over a struct whose leading fields are the ordering tuple, so Spark
runs it as a partial (map-side) aggregate followed by one shuffle on the
key; it never sorts or collects a key's rows.  Because ``max`` is
associative, commutative and idempotent, merging batches in any order or
grouping -- or re-applying one -- gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

_WINNER = "_winner"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: ``values`` (and ``order``) of the greatest ``order`` tuple.

    ``extra_aggs`` are further aggregate columns computed over all rows of
    the key (e.g. how many distinct pulls it had).
    """
    payload = list(order) + [v for v in values if v not in order]
    winner = F.max(F.struct(*[F.col(c) for c in payload])).alias(_WINNER)
    reduced = df.groupBy(*keys).agg(winner, *extra_aggs)
    extra_names = [c for c in reduced.columns if c not in (*keys, _WINNER)]
    return reduced.select(*keys, *[F.col(f"{_WINNER}.{c}").alias(c) for c in payload], *extra_names)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    payload = list(order) + [v for v in values if v not in order]
    loser = F.min(F.struct(*[F.col(c) for c in payload])).alias(_WINNER)
    reduced = df.groupBy(*keys).agg(loser)
    return reduced.select(*keys, *[F.col(f"{_WINNER}.{c}").alias(c) for c in payload])
