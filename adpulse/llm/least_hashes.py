"""Exact search for links between sets that a MinHash index has overlooked.

Order the hashes of all shingles in one way.  Two sets of which a share of
``percent`` overlaps then have a hash in common among the first of each, namely
the first n - ceil(n * percent / 100) + 1 of a set of n.  So an index of these
least hashes finds every link.  Any order will do; here hashes that are
frequent in a sample come last, so that common phrases make few candidates.
The sample decides how long the search takes and never what it finds.

Candidates that are already in one component are passed over.  The others are
compared by one bit for each range of hashes, the parity of the hashes in it: sets
differ in at least as many members as their parities differ in bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import components
from adpulse.llm.shingles import U64
from adpulse.llm.similarity import KEY_ROWS, _bounds, _in_blocks, confirmed, fetched, shared_keys, tree_links, whole_groups
from adpulse.llm.storage import measured, stored

Shingles = Callable[[pa.Array], Iterator[np.ndarray]]
# Texts in the sample, how many of them make a hash frequent, and how many such hashes are used.
SAMPLE, FREQUENT, MOST = 5000, 5, 100_000


def least_hashes(hashes: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The first hashes of a set (sorted), one of which every linked set shares; ``frequent`` ones come last."""
    count = len(hashes) - -(-len(hashes) * percent // 100) + 1
    if len(frequent):
        late = frequent[np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)] == hashes
        hashes = np.concatenate([hashes[~late], hashes[late]])
    return hashes[:count]


def parities(hashes: np.ndarray) -> np.ndarray:
    """Parity of the hashes in each of 1024 or more ranges, 64 to a number; larger sets have more ranges."""
    ranges = 1024
    while 2 * ranges < 3 * len(hashes):
        ranges *= 2
    odd = np.bincount((hashes & U64(ranges - 1)).astype(np.int64), minlength=ranges) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def may_link(sizes: np.ndarray, bits: list[np.ndarray], i: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``others`` can overlap with set i by ``percent``: all that do, and few that do not."""
    a, b = sizes[i], sizes[others]
    hit = 100 * np.minimum(a, b) >= percent * np.maximum(a, b)
    widths = np.array([len(bits[j]) if near else 0 for j, near in zip(others, hit, strict=True)])
    for width in np.unique(widths[hit]):
        at = np.flatnonzero(widths == width)
        least = min(width, len(bits[i]))
        # Ranges are joined until both sets have as many.
        theirs = np.bitwise_xor.reduce(np.stack([bits[j] for j in others[at]]).reshape(len(at), -1, least), axis=1)
        differ = np.bitwise_count(theirs ^ np.bitwise_xor.reduce(bits[i].reshape(-1, least), axis=0)).sum(1, dtype=np.int64)
        hit[at] = (100 + percent) * differ <= (100 - percent) * (a + b[at])
    return hit


def _frequent(texts: DataFrame, count: int, shingles: Shingles) -> np.ndarray:
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in shingles(batch["text"]):
                yield pa.RecordBatch.from_arrays([pa.array(some.view(np.int64))], ["hash"])

    sample = texts.where(F.expr(f"pmod(xxhash64(id), {count // SAMPLE + 1}) = 0"))
    often = (sample.mapInArrow(hashes, "hash long").groupBy("hash").count().where(F.col("count") >= FREQUENT)
             .orderBy(F.desc("count"), "hash").limit(MOST))
    return np.sort(np.array([row["hash"] for row in often.collect()], np.int64).view(np.uint64))


def overlooked(members: DataFrame, texts: DataFrame, shingles: Shingles, percent: int) -> DataFrame:
    """Exact links between components, as components of their own: (id, component), without the least of each.

    ``members`` (id, size, component) is a stored table of sets and the components known
    so far; ``texts`` (id, text) has their texts, and may have others.
    """
    count, total = members.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    own = fetched(members.select("id"), texts, "id")
    frequent = _frequent(own, count, shingles)

    def keyed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys = [least_hashes(some, frequent, percent) if len(some) else some for some in shingles(batch["text"])]
        return np.repeat(batch["id"].to_numpy(), [len(k) for k in keys]), np.concatenate(keys)

    shared = (shared_keys(own, keyed, total * (100 - percent) // 100 + count)
              .join(members.select("id", "component"), "id"))
    across = shared.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("key")
    shared = stored(shared.join(across, "key"))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingles(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([parities(s).tobytes() for s in sets], pa.binary())],
                ["id", "size", "bits"])

    wanted = stored(shared.select("id").distinct())
    bits = stored(fetched(wanted, texts, "id").select("id", "text").mapInArrow(signed, "id long, size long, bits binary"))
    rows = _in_blocks(shared.join(bits, "id"), f"ceil(n / {KEY_ROWS})")
    group = ["key", "lo", "hi"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, group):
            ids, component, sizes = (part[c].to_numpy() for c in ("id", "component", "size"))
            bits, bounds, found = [np.frombuffer(b, np.uint64) for b in part["bits"]], _bounds(part, group), set()
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                def alike(i: int, others: np.ndarray, a: int = a) -> np.ndarray:
                    hit = component[a + others] != component[a + i]
                    hit[hit] = may_link(sizes, bits, a + i, a + others[hit], percent)
                    return hit
                found.update((int(ids[a + i]), int(ids[a + j])) for i, j in tree_links(b - a, alike))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])

    family = components(rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(links, "a long, b long"))
    family = stored(family.union(family.select("component", "component").distinct())).toDF("id", "family")
    return confirmed(family.join(measured(members.select("id", "size")), "id"), lambda ids: fetched(ids, texts, "id"), shingles, percent)
