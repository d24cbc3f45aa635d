"""Balanced shards by label propagation: linked rows move together while every shard keeps its quota."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import measured, stored

# Rows that one task numbers at a time.
NUMBERED_ROWS = 4096


def numbered(df: DataFrame, rows: int, group: str, number: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, by counting hash buckets first.

    ``df`` is a stored table with columns id and unit; ``rows`` is about its row count.
    Rows of one unit get numbers next to each other.
    """
    salted = df.withColumn("salt", F.expr(f"pmod(unit, {rows // NUMBERED_ROWS + 1})"))
    counts = salted.groupBy(group, "salt").count()
    before = Window.partitionBy(group).orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(counts.select(group, "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy(group, "salt").orderBy("unit", "id"))
    return (salted.withColumn(number, within - 1).join(measured(offsets), [group, "salt"])
            .withColumn(number, F.col(number) + F.col("offset")).drop("salt", "offset"))


def granted(wishes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The share of the moves from shard i to shard j that may happen so that no shard grows beyond its room."""
    moves = wishes.astype(float)
    for _ in range(100):
        over = moves.sum(0) - moves.sum(1) - room
        if (over <= 0.5).all():
            break
        inflow = moves.sum(0)
        moves *= np.where(over > 0, np.maximum(0, 1 - over / np.maximum(inflow, 1)), 1)
    return moves / np.maximum(wishes, 1)


def balanced_shards(rows: DataFrame, shards: int = 16, rounds: int = 8) -> DataFrame:
    """Deal rows (id, link, about) to shards whose row counts differ by one at most.

    Rows with the same non-null link are linked.  Each round counts where the
    members of a link are and moves them towards the shard that holds most of
    them and has room; moves that would break a quota are thinned out.  At the
    end every link gathers in one shard; whole links beyond a quota and rows without
    a partner fill the gaps exactly.

    Returns the columns with shard and slot, a number from 0 without gaps in each shard.
    ``about`` is whatever should travel with a row.
    A link with more rows than an eighth of a shard moves row by row and may be spread
    over several shards.  Of the others, at most one is cut at the end of each shard.
    Repeated and null ids each get a place; an empty table gives an empty result.
    """
    rows = stored(rows.select("id", "link", "about"))
    total = rows.count()
    quota = np.array([total // shards + (s < total % shards) for s in range(shards)])
    links = stored(rows.where("link is not null").groupBy("link").agg(F.count("*").alias("members")).where("members > 1"))
    whole = F.col("members") <= max(total // shards // 8, 2)
    start = F.expr(f"cast(pmod(xxhash64(id, 1), {shards}) as int)")
    unit = F.when(whole, F.xxhash64("link", F.lit(0))).otherwise(F.xxhash64("id"))
    kept = ["id", "link", "about", "members", "unit"]
    state = stored(rows.join(measured(links), "link").withColumn("unit", unit).select(*kept, start.alias("shard")))
    for turn in range(rounds):
        wanted = stored(state.join(_wishes(state, quota), "link"))
        wishes = np.zeros((shards, shards))
        for a, b, n in wanted.where("shard <> to").groupBy("shard", "to").count().collect():
            wishes[a, b] = n
        if not wishes.any():
            break
        share = granted(wishes, quota - _used(state, shards))
        limit = F.element_at(F.lit([float(x) for x in share.ravel()]), F.col("shard") * shards + F.col("to") + 1)
        draw = F.expr(f"pmod(xxhash64(unit, {turn + 2}), 1000003) / 1000003")
        state = stored(wanted.select(*kept, F.when(draw < limit, F.col("to")).otherwise(F.col("shard")).alias("shard")))
    state = stored(state.join(_wishes(state, quota), "link").select(*kept, F.when(whole, F.col("to")).otherwise(F.col("shard")).alias("shard")))

    room = F.element_at(F.lit([int(q) for q in quota]), F.col("shard") + 1)
    placed = stored(numbered(state, total, "shard", "slot").withColumn("fits", F.col("slot") < room))
    # The unit on both sides of a shard's end leaves as a whole.
    ends = placed.where((F.col("slot") == room - 1) | (F.col("slot") == room)).groupBy("shard", "unit").count().where("count > 1")
    cut = [row.unit for row in ends.collect()]
    placed = placed.withColumn("fits", F.col("fits") & ~F.col("unit").isin(cut))
    single = rows.join(measured(links), "link", "left_anti").select("id", "link", "about", F.xxhash64("id").alias("unit"), F.lit(1).alias("all"))
    free = stored(single.union(placed.where("not fits").select("id", "link", "about", "unit", F.lit(0))))
    used = _used(placed.where("fits"), shards)
    moved = free.where("all = 0").count()
    ends = np.cumsum(quota - used)
    place = F.col("place") + F.col("all") * moved
    into = F.lit(shards - 1)
    for s in reversed(range(shards - 1)):
        into = F.when(place < int(ends[s]), s).otherwise(into)
    first = F.element_at(F.lit([int(x) for x in used - ends + (quota - used)]), F.col("shard") + 1)
    filled = (numbered(free, total, "all", "place").withColumn("shard", into)
              .select("id", "link", "about", "shard", (place + first).alias("slot")))
    return placed.where("fits").select("id", "link", "about", "shard", "slot").union(filled)


def _used(state: DataFrame, shards: int) -> np.ndarray:
    """The number of rows in each shard."""
    used = np.zeros(shards, int)
    for shard, n in state.groupBy("shard").count().collect():
        used[shard] = n
    return used


def _wishes(state: DataFrame, quota: np.ndarray) -> DataFrame:
    """For each link, the shard that holds most of it.  Full shards keep what they have but attract no more."""
    room = F.lit([bool(x) for x in quota > _used(state, len(quota))])
    most = F.max(F.struct(F.element_at(room, F.col("shard") + 1).alias("open"), "count", F.xxhash64("link", "shard"), F.col("shard").alias("to")))
    return stored(state.groupBy("link", "shard").count().groupBy("link").agg(most.alias("most")).select("link", "most.to"))
