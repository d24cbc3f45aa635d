"""Mix sources to target weights by thresholds on a hash of each document.

Every source gets a budget of words.  Its documents are ordered by a hash that
nobody has to sort: word counts by hash bucket tell in which bucket the budget
ends, and only that bucket is counted again in finer buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from adpulse.llm.storage import stored

BITS, LEVELS = 10, 6
WORDS = r"[^\x20\x09-\x0D]+"


def budgets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Share the sum of ``sizes`` by weight, giving no source over ``most`` times its size.

    What a source cannot take goes to the others by their weights, until none is above its limit.
    """
    left, open_ = float(sum(sizes)), {i for i, size in enumerate(sizes) if size and weights[i] > 0}
    target = [0.0] * len(sizes)
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= most * sizes[i]}
        if not full:
            for i in open_:
                target[i] = left * weights[i] / total
            break
        for i in full:
            target[i] = most * sizes[i]
        left -= sum(target[i] for i in full)
        open_ -= full
    return target


def in_turn(*weights: float) -> Callable[[list], list[float]]:
    """Weights that repeat over the sources in code point order, null last."""
    return lambda sources: [weights[i % len(weights)] for i in range(len(sources))]


def _key() -> F.Column:
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))).bitwiseAND((1 << BITS * LEVELS) - 1)


def mixing_plan(rows: DataFrame, weigh: Callable[[list], list[float]], most: float) -> DataFrame:
    """For each source of ``rows`` (source, size, key): its size, its target, and how documents are taken.

    All documents are taken ``whole`` times, and once more if their key is below ``limit``.
    """
    totals = sorted((tuple(r) for r in rows.groupBy("source").agg(F.sum("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    targets = budgets([n for _, n in totals], weigh([source for source, _ in totals]), most)
    plan = [(source, n, target, int(target // n) if n else 0) for (source, n), target in zip(totals, targets, strict=True)]
    limits = _limits(rows, {source: target - whole * n for source, n, target, whole in plan})
    schema = StructType([StructField("of", StringType()), StructField("source_size", LongType()), StructField("target", DoubleType()),
                         StructField("whole", LongType()), StructField("limit", LongType())])
    return rows.sparkSession.createDataFrame([(*row, limits[row[0]]) for row in plan], schema)


def mixed_sources(documents: DataFrame, weigh: Callable[[list], list[float]], most: float = 3.0) -> DataFrame:
    """Decide how often each document enters the mix.

    Reads doc_id, text and source; ``weigh`` gives a weight for each source in
    code point order, null last.  Returns for every row doc_id, source, size
    (words), source_size, target (words wanted from its source) and copies.
    A source wanted more than once gives all its documents the whole number of
    times, and the rest of its budget to those with the lowest hashes, so a
    larger budget keeps all that a smaller one takes.

    A null or blank text has size 0 and takes no budget.  Rows with the same
    doc_id share a hash and are taken together; null is an id like others.  The
    totals of the sources, as many as there are weights, are read by the driver.
    """
    rows = stored(documents.select("doc_id", F.col("source").cast("string").alias("source"), _size().alias("size"), _key().alias("key")))
    return _with_copies(rows, mixing_plan(rows, weigh, most)).select("doc_id", "source", "size", "source_size", "target", "copies")


def mixture(documents: DataFrame, weigh: Callable[[list], list[float]], most: float = 3.0) -> DataFrame:
    """The mix itself: every row of ``documents`` as often as ``mixed_sources`` decides, with the same columns."""
    rows = stored(documents.select(F.col("source").cast("string").alias("source"), _size().alias("size"), _key().alias("key")))
    plan = mixing_plan(rows, weigh, most)
    keyed = documents.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"), _key().alias("key"))
    return _with_copies(keyed, plan).select("row", F.explode(F.expr("array_repeat(0, cast(copies as int))"))).select("row.*")


def _size() -> F.Column:
    return F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORDS)), F.lit(0)).cast("long")


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    taken = F.col("whole") + (F.col("key") < F.col("limit")).cast("long")
    return rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", taken)


def _limits(rows: DataFrame, budget: dict[str | None, float]) -> dict[str | None, int]:
    """For every source, the key below which its documents' sizes sum to its budget, as near as whole documents can."""
    limit, left = dict.fromkeys(budget, 0), dict(budget)
    schema = StructType([StructField("of", rows.schema["source"].dataType), StructField("prefix", LongType()), StructField("left", DoubleType())])
    active = set(budget)
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        known = [(s, limit[s] >> shift + BITS, left[s]) for s in active]
        if not known:
            break
        bounds = F.broadcast(rows.sparkSession.createDataFrame(known, schema))
        inside = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("key", shift + BITS) == F.col("prefix"))
        counts = (rows.where("size > 0").join(bounds, inside).groupBy("of", "left", F.shiftright("key", shift).alias("bucket"))
                  .agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high")))
        upto = F.sum("size").over(Window.partitionBy("of").orderBy("bucket"))
        ends = counts.withColumn("upto", upto).where("upto > left").groupBy("of").agg(F.min(F.struct("bucket", "upto", "size", "left", "low", "high")).alias("end"))
        found = {r["of"]: r["end"] for r in ends.collect()}
        for s in list(active):
            end = found.get(s)
            if end is None:  # the budget covers all that is left
                limit[s] = (limit[s] >> shift + BITS) + 1 << shift + BITS
                active.discard(s)
                continue
            left[s] = end["left"] - (end["upto"] - end["size"])
            limit[s] = end["bucket"] << shift
            if end["low"] == end["high"]:  # one document: take it if that comes nearer
                limit[s] = end["low"] + (2 * left[s] > end["size"])
                active.discard(s)
    return limit
