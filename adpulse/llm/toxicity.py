"""Score texts for toxicity after restoring disguised words.

Insults are few words in a long text, so the score looks for the strongest evidence and
not at the average.  Evidence is a run of five characters within a word, or at its edge,
that toxic texts hold far more often than others: this also finds inflected and compound words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.disguises import Restorer, character_model
from adpulse.llm.shingles import U64, code_points, mixed
from adpulse.llm.storage import stored

RUN = 5
# A run is evidence if this share of the toxic texts, and at least LEAST of them, hold it ...
SHARE, LEAST = 0.002, 3
# ... and its excess over other texts lies this many standard errors above nothing.
SURE = 4.0
_BLANK = U64(0)


class ToxicityModel:
    """A character model of ``documents`` and a classifier trained on ``labelled`` texts.

    ``labelled`` has text and toxic (0 or 1; rows with another or no label are left out).  About
    ``most_rows`` of its rows are used, drawn by a hash of the text: two thirds to find evidence, the
    others to weigh it.  Without both kinds of labels every score is the share of toxic texts
    (0 for no labels).
    """

    def __init__(self, documents: DataFrame, labelled: DataFrame, most_rows: int = 30_000) -> None:
        context = documents.sparkSession.sparkContext
        self._model = context.broadcast(character_model(documents))  # PLACES numbers
        labelled = labelled.where(F.col("toxic").isin(0, 1)).select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
        part = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
        rows = labelled.count()
        sample = stored(labelled.withColumn("part", part * max(1.0, rows / most_rows)).where("part < 1")
                        .withColumn("text", self.restored("text")))
        runs, weights = self._evidence(sample.where("part < 0.666667"))
        self._runs = context.broadcast((runs, weights))
        self._fit(sample.where("part >= 0.666667"), sample)

    def restored(self, text: str) -> Column:
        """The text in lower case without disguises; null gives ''."""
        model = self._model

        @F.pandas_udf("string")
        def restore(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            restorer = Restorer(model.value)
            for texts in batches:
                yield texts.fillna("").map(restorer.text)

        return restore(text)

    def score(self, text: str) -> Column:
        """The chance that a text is toxic, from 0 to 1; null counts as an empty text."""
        model, evidence, weigh = self._model, self._runs, self._weigh

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            restorer = Restorer(model.value)
            for texts in batches:
                yield pd.Series([weigh(*_strength(restorer.text(t or ""), *evidence.value)) for t in texts], dtype=float)

        return scored(text)

    @staticmethod
    def _evidence(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of telling runs, and the log odds of each.

        As each is in at least SHARE of the toxic texts, there are at most 1 / SHARE times as
        many as a toxic text has different runs.
        """
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for toxic in (0, 1):
                    seen = [np.unique(_runs(t.as_py())) for t, own in zip(batch["text"], batch["toxic"], strict=True) if own.as_py() == toxic]
                    runs, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *seen]), return_counts=True)
                    none = np.zeros(len(runs), np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(n if toxic else none), pa.array(none if toxic else n)],
                                                     ["run", "toxic", "clean"])

        totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
        bad, good = totals.get(1, 0), totals.get(0, 0)
        if not bad or not good:
            return np.zeros(0, np.uint64), np.zeros(0)
        spread = F.sqrt((F.col("toxic") + F.col("clean")) / F.lit((bad + good) * bad))
        excess = F.col("toxic") / bad - F.col("clean") / good
        told = (labelled.select("text", "toxic").mapInArrow(counted, "run long, toxic long, clean long")
                .groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                .where((F.col("toxic") >= max(LEAST, SHARE * bad)) & (excess > SURE * spread))
                .withColumn("odds", F.log((F.col("toxic") + 0.1) / (bad + 0.2)) - F.log((F.col("clean") + 0.5) / (good + 1)))
                .where("odds > 1").select("run", "odds").toArrow())
        runs = told["run"].to_numpy().view(np.uint64)
        order = np.argsort(runs)
        return runs[order], told["odds"].to_numpy()[order]

    def _fit(self, labelled: DataFrame, sample: DataFrame) -> None:
        """Weigh the strongest evidence and its amount by logistic regression."""
        evidence = self._runs

        @F.pandas_udf("array<double>")
        def strength(texts: pd.Series) -> pd.Series:
            return pd.Series([list(_strength(t, *evidence.value)) for t in texts])

        if labelled.select("toxic").distinct().count() == 2 and len(evidence.value[0]):
            rows = stored(labelled.select(strength("text").alias("strength"), F.col("toxic").cast("double").alias("label")))
            fitted = LogisticRegression(regParam=0.001).fit(rows.select(array_to_vector("strength").alias("features"), "label"))
            slopes, start = [float(c) for c in fitted.coefficients], float(fitted.intercept)
            self._weigh = lambda best, amount: float(1 / (1 + np.exp(-(start + slopes[0] * best + slopes[1] * amount))))
        else:
            share = float(sample.agg(F.avg("toxic")).first()[0] or 0.0)
            self._weigh = lambda best, amount: share


def _letters() -> np.ndarray:
    return np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)


_is_letter: list[np.ndarray] = []


def _runs(text: str) -> np.ndarray:
    """Hashes of all runs of RUN characters inside words; a blank marks a word's edge."""
    if not _is_letter:
        _is_letter.append(_letters())
    points = code_points(f" {text} ").astype(np.uint64)
    letter = _is_letter[0][points]
    n = len(points) - RUN + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    points = np.where(letter, points, _BLANK)
    inside = letter[1:n + 1].copy()
    h = points[:n].copy()
    for k in range(1, RUN):
        h = h * U64(0x9E3779B97F4A7C15) + points[k:n + k]
        if 1 < k < RUN - 1:
            inside &= letter[k:n + k]
    return mixed(h[inside])


def _strength(text: str, runs: np.ndarray, odds: np.ndarray) -> tuple[float, float]:
    """The strongest evidence in a text, and the log of how many telling runs it has."""
    if not len(runs):
        return 0.0, 0.0
    own = _runs(text)
    at = np.minimum(np.searchsorted(runs, own), len(runs) - 1)
    found = odds[np.unique(at[runs[at] == own])]
    return (float(found.max()), float(np.log1p(len(found)))) if len(found) else (0.0, 0.0)
