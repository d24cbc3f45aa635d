"""I-Match fingerprints: what remains of a text when only terms of middling rarity count.

Terms in very many documents say nothing about a text, and terms in very few
change with every typing error.  The lexicon keeps the terms between two
document frequencies.  A fingerprint hashes the text's distinct lexicon terms
several times, each time only those in one random part of the lexicon.  A part
keeps its hash while an edit leaves its terms alone, so the share of equal
hashes tells how alike two texts are.  Small parts serve long texts, large
parts short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from adpulse.llm.shingles import U64, mixed, slices, utf8, words
from adpulse.llm.storage import measured, stored

# Of how many equal parts of the lexicon how many are used, from coarse to fine.  A level serves texts
# with about as many terms as it has parts; the finest are for texts of thousands of terms.
LEVELS = ((8, 8), (64, 16), (512, 32), (4096, 64), (32768, 64))
PARTS = sum(used for _, used in LEVELS)
_ONE = "-"
# Terms that a task holds before it passes their counts on.
HELD_TERMS = 500_000
# Rows whose fingerprints a task holds before it passes them on.
PASSED_ROWS = 500


def lexicon(documents: DataFrame, least: float = 0.001, most: float = 0.1) -> np.ndarray:
    """Sorted hashes of the terms that between ``least`` and ``most`` of all different texts hold.

    Copies of a text count once, so that a text does not lose its terms by being copied often.

    These bounds are inverse document frequencies of log(1 / most) to log(1 / least).
    There are at most (mean distinct terms of a text) / ``least`` such terms,
    however large the corpus is, so the lexicon may be read by the driver.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares, seen, first = batch["share"].to_numpy(), [], 0
            for h, bounds in _terms(batch["text"]):
                seen += [np.unique(h[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                if sum(map(len, seen)) > HELD_TERMS:
                    yield _summed(seen, shares[first:first + len(seen)])
                    seen, first = [], first + len(seen)
            yield _summed(seen, shares[first:])

    # Each of n copies counts as 1 / n, so no text has to be moved to be counted once.
    texts = documents.select("text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    copies = stored(texts.groupBy("text_key").agg(F.count("*").alias("n")))
    total = copies.count()
    shared = texts.join(measured(stored(copies.where("n > 1"))), "text_key", "left").select("text", F.coalesce(1 / F.col("n"), F.lit(1.0)).alias("share"))
    counts = shared.mapInArrow(counted, "term long, n double").groupBy("term").agg(F.round(F.sum("n")).alias("n"))
    kept = counts.where((F.col("n") >= max(2, least * total)) & (F.col("n") <= most * total)).select("term").toArrow()
    return np.sort(kept["term"].to_numpy().view(np.uint64))


def _summed(seen: list[np.ndarray], shares: np.ndarray) -> pa.RecordBatch:
    """Each term of some texts, with the sum of the texts' shares."""
    terms, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *seen]), return_inverse=True)
    n = np.bincount(at, np.repeat(shares, [len(s) for s in seen]), len(terms)).astype(float)  # whole numbers without any terms
    return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = utf8(texts)
    for a, b in slices(offsets):
        yield words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], lower=True)


class Fingerprinter:
    """Makes fingerprints by one lexicon, which goes to every executor once."""

    def __init__(self, documents: DataFrame, least: float = 0.001, most: float = 0.1) -> None:
        self._lexicon = documents.sparkSession.sparkContext.broadcast(lexicon(documents, least, most))

    def __call__(self, text: Column) -> Column:
        """The fingerprint of a text: eight hex digits for each part of the lexicon, zeros where the text has no term.

        A text without any lexicon term gets "-" and a hash of all its words; null counts as empty.
        """
        shared = self._lexicon

        @F.pandas_udf(StringType())
        def fingerprint(texts: pd.Series) -> pd.Series:
            return pd.Series(list(_fingerprints(pa.array(texts, pa.large_string(), from_pandas=True), shared.value)), dtype=object)

        return fingerprint(text)

    def of_columns(self, df: DataFrame, texts: dict[str, str], alike: dict[str, tuple[str, str]]) -> DataFrame:
        """``df`` with the text columns ``texts`` replaced by their fingerprints, under the names given there.

        ``alike`` names columns to add with the likeness of two of these fingerprints.  All are made
        in one pass over a few rows at a time, which takes less memory than one call for each column.
        """
        shared, kept = self._lexicon, [f for f in df.schema if f.name not in texts]

        def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, len(batch), PASSED_ROWS):
                    rows = batch.slice(first, PASSED_ROWS)
                    made = {name: list(_fingerprints(rows[column], shared.value)) for column, name in texts.items()}
                    near = [pa.array([_likeness(x, y) for x, y in zip(made[a], made[b], strict=True)], pa.float64()) for a, b in alike.values()]
                    yield pa.RecordBatch.from_arrays(
                        [*(rows[f.name] for f in kept), *(pa.array(m, pa.string()) for m in made.values()), *near],
                        [*(f.name for f in kept), *made, *alike])

        added = [*(StructField(name, StringType()) for name in texts.values()), *(StructField(name, DoubleType()) for name in alike)]
        return df.mapInArrow(prints, StructType([*kept, *added]))


def _fingerprints(texts: pa.Array, terms: np.ndarray) -> Iterator[str]:
    # A small table of leading bits turns most other words away before the search.
    maybe = np.zeros(1 << 22, bool)
    maybe[terms >> U64(42)] = True
    for h, bounds in _terms(texts):
        n = len(bounds) - 1
        place = np.flatnonzero(maybe[h >> U64(42)])
        found = h[place]
        if len(terms):
            at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
            place = place[terms[at] == found]
        text, found = np.searchsorted(bounds, place, "right") - 1, h[place]
        order = np.lexsort((found, text))
        text, found = text[order], found[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
        text, found = text[new], mixed(found[new] + U64(1))
        sums, first = np.zeros((n, PARTS), np.uint64), 0
        for level, (parts, used) in enumerate(LEVELS):
            part = (found >> U64(12 * level)) % U64(parts)
            own = part < used
            np.add.at(sums, (text[own], first + part[own].astype(np.int64)), mixed(found[own]))
            first += used
        hashes = np.where(sums > 0, (mixed(sums) >> U64(32)) | U64(1), U64(0)).astype(">u4")
        for i in range(n):
            if hashes[i].any():
                yield hashes[i].tobytes().hex()
            else:
                a, b = bounds[i], bounds[i + 1]
                yield f"{_ONE}{int(mixed(np.add.reduce(mixed(h[a:b] + np.arange(b - a, dtype=np.uint64)), keepdims=True))[0]):016x}"


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes at the level that shows it best.

    Only parts in which either text has a term count.  A finer level says too little
    with fewer than four such parts, or an eighth of its own.
    """
    return pd.Series([_likeness(x, y) for x, y in zip(a, b, strict=True)], dtype=float)


def _likeness(x: str | None, y: str | None) -> float:
    if x is None or y is None or x == y or x[0] == _ONE or y[0] == _ONE:
        return float(x == y and x is not None)
    u, v = (np.frombuffer(bytes.fromhex(z), ">u4") for z in (x, y))
    best, first = 0.0, 0
    for _, used in LEVELS:
        p, q = u[first:first + used], v[first:first + used]
        full = (p | q) > 0
        if full.sum() >= (max(4, used // 8) if first else 1):
            best = max(best, float((p == q)[full].mean()))
        first += used
    return best
