"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Two lines are similar if they share 55 percent of their runs of five
characters, as a line of 40 characters does with its copy in which one word of
six letters is changed.  Such pairs are looked for by MinHash signatures of
longer runs, which unlike lines rarely share: 32 symbols, of which each index
key takes three.  Similar signatures only suggest a pair; it counts if the exact
similarity is high enough.  Union-find then joins the pairs, and each component
keeps its first line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adpulse.llm.shingles import (
    U64, _powers, character_runs, code_points, mixed, multipliers, slices, utf8,
)
from adpulse.llm.similarity import confirmed, families
from adpulse.llm.storage import measured, stored

# Runs that decide, and runs that the index is made of.
WIDTH, INDEX_WIDTH = 5, 7
# A signature's longs, each with four symbols, and how many symbols two lines must have in common to be compared.
LONGS, AGREE = 8, 9
# Shorter lines are compared for equality only; those without any letter (list marks, closing brackets) repeat by nature and are kept.
SHORTEST = 20
_BLANKS = " \t\n\x0b\x0c\r"
_LINE = "doc_id long, text_key long, position int, id long, size int, signature array<long>"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _lines(points: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, position in the text, start and end (without outer blanks) of every line with ink."""
    breaks = np.flatnonzero(points == 10)
    starts = np.concatenate([texts[:-1], breaks + 1])
    ends = np.concatenate([texts[1:], breaks])
    starts.sort(kind="stable")
    ends.sort(kind="stable")
    text = np.searchsorted(texts, starts, "right") - 1
    # A break that ends a text is followed by an empty line of that text, not of the next one.
    text = np.minimum(text, np.searchsorted(texts[1:], ends, "left"))
    position = np.arange(len(starts)) - np.searchsorted(text, text)
    ink = np.flatnonzero((points != 32) & ((points < 9) | (points > 13)))
    first, last = np.searchsorted(ink, starts), np.searchsorted(ink, ends)
    full = np.flatnonzero(last > first)
    return text[full], position[full], ink[first[full]], ink[last[full] - 1] + 1


def _signed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by = multipliers(4 * LONGS)
    for batch in batches:
        data, offsets = utf8(batch["text"])
        for a, b in slices(offsets, 1 << 18):
            part = data[offsets[a]:offsets[b]]
            points = code_points(part.tobytes().decode("utf-8", "replace"))
            before = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
            text, position, start, end = _lines(points, before[offsets[a:b + 1] - offsets[a]])
            letters = np.concatenate([[0], np.cumsum(_letters()[points])])
            used = (end - start >= SHORTEST) | (letters[end] > letters[start])
            text, position, start, end = text[used], position[used], start[used], end[used]
            if not len(text):
                continue
            up, down = _powers.upto(len(points) + 1)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(points + U64(1)) * up[:-1])])
            ids = mixed((sums[end] - sums[start]) * down[start]).view(np.int64)
            runs = np.append((character_runs(points, INDEX_WIDTH) >> U64(32)).astype(np.uint32), np.uint32(0xFFFFFFFF))
            long = end - start >= SHORTEST
            edges = np.stack([start[long], end[long] - INDEX_WIDTH + 1], axis=1).ravel()
            symbols = np.zeros((long.sum(), 4 * LONGS), np.uint16)
            for k, multiplier in enumerate(by):
                if len(edges):
                    symbols[:, k] = np.minimum.reduceat(runs * multiplier, edges)[::2].astype(np.uint16)
            rows = pa.array(text + a)
            # A short line has an empty signature.
            bounds = np.concatenate([[0], np.cumsum(long)]).astype(np.int32) * np.int32(LONGS)
            signature = pa.ListArray.from_arrays(pa.array(bounds), pa.array(symbols.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(rows), batch["text_key"].take(rows), pa.array(position.astype(np.int32)),
                 pa.array(ids), pa.array((end - start).astype(np.int32)), signature],
                ["doc_id", "text_key", "position", "id", "size", "signature"])


def _index_keys(symbols: np.ndarray) -> np.ndarray:
    """Keys of three symbols from different places of different longs; the free place holds the key's number."""
    numbers = [(free, first) for free in range(4) for first in range(LONGS)]
    taken = [[4 * ((first + place * (2 * free + 1)) % LONGS) + place for place in range(4)] for free, first in numbers]
    keys = np.take(symbols, np.array(taken), axis=1)
    for k, (free, first) in enumerate(numbers):
        keys[:, k, free] = first
    return keys.view(np.uint64)[:, :, 0]


def _character_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    for at in range(0, len(texts), 1000):
        lines = [line.strip(_BLANKS) for line in texts[at:at + 1000].to_pylist()]
        runs = character_runs(code_points("".join(lines)), WIDTH)
        ends = np.cumsum([len(line) for line in lines])
        for line, end in zip(lines, ends, strict=True):
            yield np.unique(runs[end - len(line):max(end - len(line), end - WIDTH + 1)])


@F.pandas_udf(StringType())
def _without(texts: pd.Series, positions: pd.Series) -> pd.Series:
    def rest(text, gone):
        if gone is None:
            return text
        gone = set(gone.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([rest(text, gone) for text, gone in zip(texts, positions, strict=True)], dtype=object)


def without_repeated_lines(documents: DataFrame, percent: int = 55) -> DataFrame:
    """Keep one line of every group of equal or similar lines, and drop the others from the texts.

    Returns the rows and columns of ``documents`` with text shortened, and
    removed_lines (int): how many lines the text lost.  Lines are compared
    without their outer blanks; those under 20 characters must be equal, and stay
    if they have no letter.  The line that stays is the first by doc_id, then by
    place in the text.

    A null text stays null and an empty one empty; a text that only repeats
    others becomes empty.  Equal rows are treated alike, so a repeated row keeps
    the lines that its twin keeps.  Rows without a doc_id come first in the order.
    A column removed_lines of the input is replaced.
    """
    key = F.xxhash64("doc_id", "text")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("text_key"), "text")
    lines = stored(docs.where("text is not null").mapInArrow(_signed_lines, _LINE))
    signed = lines.where("size(signature) > 0").select("id", "signature")
    family = families(signed, _index_keys, AGREE)

    place = F.min(F.struct("doc_id", "text_key", "position"))
    known = stored(lines.join(measured(family), "id").groupBy("id", "family", "size").agg(place.alias("at"))
                   .select("id", "family", "size", "at.text_key", "at.position"))

    def texts(members: DataFrame) -> DataFrame:
        every = docs.select("text_key", F.posexplode(F.split("text", "\n")).alias("position", "text"))
        return every.join(measured(members), ["text_key", "position"]).dropDuplicates(["id"])

    found = confirmed(known, texts, _character_shingles, percent)
    groups = lines.select("doc_id", "text_key", "position", "id").join(measured(stored(found)), "id", "left")
    groups = groups.select("doc_id", "text_key", "position", F.coalesce("component", "id").alias("group"))
    kept = groups.groupBy("group").agg(place.alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    gone = (groups.join(kept, "group").where("not (struct(doc_id, text_key, position) <=> first)")
            .groupBy("text_key").agg(F.collect_set("position").alias("positions")))
    # The input's columns travel in one struct, so none can clash with those of the join.
    rows = documents.select(F.struct("*").alias("row"), key.alias("text_key")).join(measured(stored(gone)), "text_key", "left")
    return rows.select(
        *[_without("row.text", "positions").alias(c) if c == "text" else F.col("row")[c].alias(c)
          for c in documents.columns if c != "removed_lines"],
        F.when(F.col("positions").isNull(), 0).otherwise(F.size("positions")).alias("removed_lines"))
