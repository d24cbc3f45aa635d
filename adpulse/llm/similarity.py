"""Groups of similar texts: candidates from MinHash signatures, links confirmed on full shingle sets.

Texts are first gathered into families, the components of "shares an index key
and has a similar signature".  A family holds every confirmed link of its
members that the index can find, so exact comparison happens inside families
only.  Both steps grow trees instead of listing pairs: a text that has been
reached is not compared again, so a family of n near copies costs about n
comparisons with few rows each, and n - 1 links at most leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import components
from adpulse.llm.shingles import U64, mixed
from adpulse.llm.storage import measured, stored

# Rows of a key, and shingles of a family, that one task holds at once; larger groups are split into
# blocks, and every pair of blocks is compared.
KEY_ROWS = 4096
FAMILY_SHINGLES = 4_000_000
# Index keys of an item, and keys that one task sorts at once.
KEYS, BUCKET_KEYS = 32, 1_000_000
# Families of two that are compared at once.
PAIRS = 1000
_EDGES = "a long, b long"


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches again so that no group of equal ``keys`` spans two of them."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        part = batch.to_pandas()
        if part.empty:
            continue
        last = np.ones(len(part), bool)
        for key in keys:
            last &= (part[key] == part[key].iloc[-1]).to_numpy()
        same = rest and all(rest[-1][key].iloc[-1] == part[key].iloc[-1] for key in keys)
        if last.all() and (same or not rest):
            rest.append(part)
            continue
        yield pd.concat([*rest, part[~last]], ignore_index=True)
        rest = [part[last]]
    if rest:
        yield pd.concat(rest, ignore_index=True)


def _bounds(group: pd.DataFrame, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(group), bool)
    new[:1] = True
    for key in keys:
        values = group[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), len(group))


def tree_links(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join 0..n-1 into the components of ``alike``.

    ``alike(i, others)`` says which of ``others`` are linked with i.  Each item
    is compared only with those that no earlier comparison has reached.
    """
    left = np.arange(n)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = alike(i, left)
            for j in left[hit].tolist():
                yield i, j
                queue.append(j)
            left = left[~hit]


def _in_blocks(df: DataFrame, blocks: str) -> DataFrame:
    """Deal each group over ``blocks`` blocks; each row goes to all pairs of blocks that its own is in."""
    return (df.withColumn("own", F.expr(f"pmod(xxhash64(id), {blocks})"))
            .withColumn("other", F.explode(F.expr(f"sequence(0L, {blocks} - 1)")))
            .withColumn("lo", F.least("own", "other")).withColumn("hi", F.greatest("own", "other"))
            .drop("own", "other"))


def shared_keys(items: DataFrame, keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], total: int) -> DataFrame:
    """Groups of different items that share an index key: key, n (items in the group) and id.

    ``keys`` gives the items and index keys of a batch, ``total`` says about how many
    there are in all.  They travel packed, some thousand in a row, to the bucket
    that their key belongs to.  Keys that are shared by the same items make one group.
    """
    buckets = total // BUCKET_KEYS + 8

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, key = keys(batch)
            key = mixed(key)
            bucket = (key >> U64(40)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            used = np.flatnonzero(np.diff(cuts))
            # Within a bucket, the lower 40 bits of a key tell it apart.
            parts = [_binary(rows, cuts) for rows in (ids[order].view(np.uint8).reshape(-1, 8), key[order].view(np.uint8).reshape(-1, 8)[:, :5])]
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *[part.take(pa.array(used)) for part in parts]], ["bucket", "ids", "keys"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys = [], []
        for batch in batches:
            ids += batch["ids"].to_pylist()
            keys += batch["keys"].to_pylist()
        key = np.zeros((len(b"".join(keys)) // 5, 8), np.uint8)
        key[:, :5] = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, 5)
        groups = _groups(np.frombuffer(b"".join(ids), np.int64), key.view(np.int64).ravel())
        for at in range(0, len(groups[0]), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[at:at + 100_000]) for x in groups], ["key", "n", "id"])

    return stored(items.mapInArrow(dealt, "bucket int, ids binary, keys binary").repartitionById(buckets, F.col("bucket"))
                  .mapInArrow(shared, "key long, n long, id long").distinct())


def _binary(rows: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for the bytes of the rows between two cuts."""
    offsets = pa.array(cuts * rows.shape[1], pa.int64())
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, offsets.buffers()[1], pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def _groups(ids: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of two and more different ids with one key; a group is named by its ids."""
    order = np.argsort(key)
    ids, key = ids[order], key[order]
    same = key[1:] == key[:-1]
    pick = np.flatnonzero(np.append(False, same) | np.append(same, False))
    pick = pick[np.lexsort((ids[pick], key[pick]))]
    ids, key = ids[pick], key[pick]
    new = np.append(True, (key[1:] != key[:-1]) | (ids[1:] != ids[:-1]))[:len(ids)]
    ids, key = ids[new], key[new]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(ids)])
    n = np.diff(np.append(starts, len(ids)))
    names = mixed(np.add.reduceat(mixed(ids.view(np.uint64)), starts)) if len(ids) else ids.view(np.uint64)
    names, n = np.repeat(names.view(np.int64), n), np.repeat(n, n)
    return names[n > 1], n[n > 1], ids[n > 1]


def families(items: DataFrame, keys: Callable[[np.ndarray], np.ndarray], at_least: int) -> DataFrame:
    """Gather items that may be similar: (id, family) for each item that is not alone.

    ``items`` (id, signature) is a stored table, in which equal items may repeat; a
    signature is an array of longs, each with four 16-bit symbols.  ``keys`` makes the
    index keys, one row for each item, of the symbols of many items.
    Items are joined if they share a key and agree in ``at_least`` symbols.
    """
    def keyed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, first = np.unique(batch["id"].to_numpy(), return_index=True)
        key = keys(batch["signature"].flatten().to_numpy().view(np.uint16).reshape(len(batch), -1)[first])
        return np.repeat(ids, key.shape[1]), key.ravel()

    shared = shared_keys(items, keyed, KEYS * items.count())
    wanted = stored(shared.select("id").distinct())
    signatures = items.join(measured(wanted), "id", "left_semi").dropDuplicates(["id"])
    rows = _in_blocks(shared.join(signatures, "id"), f"ceil(n / {KEY_ROWS})").select("key", "lo", "hi", "id", "signature")
    group = ["key", "lo", "hi"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, group):
            symbols = np.stack(part["signature"].to_numpy()).astype(np.int64).view(np.uint16)
            ids, bounds = part["id"].to_numpy(), _bounds(part, group)
            sizes = np.diff(bounds)
            pairs = bounds[:-1][sizes == 2]
            near = pairs[(symbols[pairs] == symbols[pairs + 1]).sum(1) >= at_least]
            found = [np.stack([ids[near], ids[near + 1]])]
            for a, b in zip(bounds[:-1][sizes > 2], bounds[1:][sizes > 2], strict=True):
                own = symbols[a:b]
                tree = list(tree_links(b - a, lambda i, others, own=own: (own[others] == own[i]).sum(1) >= at_least))
                if tree:
                    found.append(ids[a:b][np.array(tree).T])
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    found = rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(links, _EDGES)
    family = components(found)
    return stored(family.union(family.select("component", "component").distinct())).toDF("id", "family")


def confirmed(members: DataFrame, texts: Callable[[DataFrame], DataFrame],
              shingles: Callable[[pa.Array], Iterator[np.ndarray]], percent: int) -> DataFrame:
    """Components of the exact links inside families: (id, component), without the least of each.

    ``members`` (id, family, size) is a stored table, ``texts`` adds their column text to it.
    Two texts are linked if their shingle sets have 100 * intersection >= ``percent`` * union.
    """
    weight = members.groupBy("family").agg(F.sum("size").alias("weight"))
    blocks = stored(members.join(weight, "family").withColumn("blocks", F.expr(f"ceil((weight + 1) / {FAMILY_SHINGLES})")))
    rows = _in_blocks(texts(blocks), "blocks").select("family", "lo", "hi", "id", "text")
    group = ["family", "lo", "hi"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, group):
            ids, bounds = part["id"].to_numpy(), _bounds(part, group)
            sets = shingles(pa.array(part["text"], pa.large_string()))
            found, pairs = [], []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                members = list(islice(sets, b - a))
                if b - a == 2:
                    pairs.append((a, members))
                elif b - a > 2:
                    found += [(a + i, a + j) for i, j in _exact_tree(members, percent)]
                if len(pairs) == PAIRS or b == bounds[-1]:
                    found += [(i, i + 1) for i in _linked_pairs(pairs, percent)]
                    pairs = []
            if found:
                a, b = ids[np.array(found).T]
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return components(rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(links, _EDGES))


def _linked_pairs(pairs: list[tuple[int, list[np.ndarray]]], percent: int) -> list[int]:
    """The names of the pairs of sets that are linked."""
    if not pairs:
        return []
    sizes = np.array([len(a) + len(b) for _, (a, b) in pairs])
    pair = np.repeat(np.arange(len(pairs)), sizes)
    # A number of its own for each pair and shingle: one that occurs twice is in both sets.
    values = mixed(np.concatenate([s for _, both in pairs for s in both]).view(np.uint64) + mixed(pair.astype(np.uint64) + U64(1)))
    order = np.argsort(values)
    twice = values[order[1:]] == values[order[:-1]]
    both = np.bincount(pair[order[1:][twice]], minlength=len(pairs))
    return [pairs[k][0] for k in np.flatnonzero((both > 0) & (100 * both >= percent * (sizes - both)))]


def _exact_tree(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join several sets into their components, found through the sets that each shingle is in."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    index = {"in": np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")],
             "at": np.concatenate([[0], np.cumsum(np.bincount(codes))]), "n": len(sets)}

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) < index["n"]:
            # Many sets have been reached since the index was made; they are not looked up again.
            left = np.isin(index["in"], others)
            index.update({"in": index["in"][left], "at": np.concatenate([[0], np.cumsum(left)])[index["at"]], "n": len(others)})
        own = codes[starts[i]:starts[i + 1]]
        first, many = index["at"][own], index["at"][own + 1] - index["at"][own]
        ends = np.cumsum(many)
        places = np.repeat(first - (ends - many), many) + np.arange(ends[-1] if len(ends) else 0)
        both = np.bincount(index["in"][places], minlength=len(sets))[others]
        return (both > 0) & (100 * both >= percent * (sizes[i] + sizes[others] - both))

    yield from tree_links(len(sets), alike)


def fetched(narrow: DataFrame, wide: DataFrame, on: str) -> DataFrame:
    """Join rows of a stored narrow table with their texts, moving only the texts that are asked for where it can."""
    return wide.join(measured(narrow), on)
