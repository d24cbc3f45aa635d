"""Restore words written in disguise: digits and signs for letters, letters spread out or repeated.

A disguised word is taken as a message that went through a noisy channel.  Each character
could stand for itself or for a letter that it resembles, a blank between single letters
could be none, and a letter in a long run could be one too many.  Of all readings, the
Viterbi search finds the likeliest one: the cost of the changes plus the cost of the
letters under a character model of the corpus itself.  Plain words have one reading only and
are left as they are, so only the disguised ones are searched.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.shingles import U64, code_points, slices, utf8

ORDER = 4
# Run counts are kept in a table of this many places, whatever the size of the corpus.
PLACES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

# Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "|": "il", "!": "i", "+": "t", "€": "e"}
# Costs, as negative logs of how rarely a writer does this.
SWAPPED, JOINED, SHORTENED = 2.0, 0.3, 0.5

_SIGNS = re.escape("".join(LOOKALIKES))
_LETTER = r"[^\W\d_]"
# Where a token looks disguised: a sign before a letter, or at the end of a word ...
_MARK = re.compile(rf"[{_SIGNS}](?={_LETTER})|[013457@$](?<={_LETTER}.)(?!\S)")
# ... or a letter three times.
_LONG = re.compile(rf"({_LETTER})\1\1")
# Four or more single characters with one separator between them.
_SPREAD = re.compile(rf"(?<!\S)[^\W_](?:[ .\-_*](?:[^\W_]|[{_SIGNS}])){{3,}}(?!\S)")
# Signs repeated three times or more are ornament.
_ORNAMENT = re.compile(r"([^\w\s])\1{2,}")


def character_model(documents: DataFrame) -> np.ndarray:
    """How often runs of 1 to ORDER characters occur in all texts, by a hash of the run.

    Every text counts, in lower case.  Different runs may share a place; with PLACES places
    this is rare enough not to change a reading.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(PLACES, np.int64)
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in slices(offsets):
                points = code_points(" ".join(data[offsets[a]:offsets[b]].tobytes().decode("utf-8", "replace").lower().split()))
                h = np.zeros(len(points), np.uint64)
                for n in range(min(ORDER, len(points))):
                    h = h[:len(points) - n] * U64(_MULTIPLIER) + points[n:] + U64(1)
                    table += np.bincount((h * U64(_MULTIPLIER) >> U64(44)).astype(np.int64), minlength=PLACES)
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(table[used])], ["place", "n"])

    counts = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    rows, table = counts.toArrow(), np.zeros(PLACES, np.int64)  # at most PLACES rows
    table[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return table


class Restorer:
    """Finds the likeliest reading of disguised words under a character model."""

    def __init__(self, model: np.ndarray) -> None:
        self._model, self._total = model, max(1, int(model.sum()) // ORDER)
        self.token = lru_cache(1 << 16)(self._read)
        self._cost = lru_cache(1 << 18)(self._letter_cost)

    def text(self, text: str) -> str:
        """``text`` in lower case with its disguised words restored."""
        text = _ORNAMENT.sub(" ", text.lower())
        text = _SPREAD.sub(lambda found: self.token(found.group()), text)
        points = code_points(text)
        same = points[1:] == points[:-1]
        long = bool((same[1:] & same[:-1]).any())  # much faster than the pattern, which few texts then need
        if not long and not _MARK.search(text):
            return text
        return "".join(self.token(t) if _MARK.search(t) or long and _LONG.search(t) else t for t in re.split(r"(\s+)", text))

    def _times(self, run: str) -> int:
        h = 0
        for c in run:
            h = (h * _MULTIPLIER + ord(c) + 1) & _MASK
        return int(self._model[(h * _MULTIPLIER & _MASK) >> 44])

    def _letter_cost(self, before: str, letter: str) -> float:
        """Negative log of the chance of ``letter`` after ``before``, mixing long and short contexts."""
        chance = 1e-6 + 0.05 * self._times(letter) / self._total
        for n, weight in ((1, 0.15), (2, 0.3), (3, 0.5)):
            context = before[-n:]
            seen = self._times(context)
            if seen:
                chance += weight * min(1.0, self._times(context + letter) / seen)
        return -math.log(chance)

    def _read(self, token: str) -> str:
        """The likeliest reading; equally likely ones go by code points."""
        spread, end = _SPREAD.fullmatch(token) is not None, len(token.rstrip("!"))
        best = {"   ": (0.0, None)}  # the last letters read: the cost so far, and the reading as a linked list
        for i, c in enumerate(token):
            options = [(c, 0.0), *((letter, SWAPPED) for letter in LOOKALIKES.get(c, "") if i < end)]
            if spread and i % 2:
                options = [(" ", 0.0), ("", JOINED)]
            elif i and token[i - 1] == c and (token[i + 1:i + 2] == c or token[max(0, i - 2):i] == c + c):
                options.append(("", SHORTENED))
            following: dict[str, tuple] = {}
            for before, (cost, read) in best.items():
                for letter, change in options:
                    if letter:
                        state, total, path = before[1:] + letter, cost + change + self._cost(before, letter), (letter, read)
                    else:
                        state, total, path = before, cost + change, read
                    if state not in following or total < following[state][0]:
                        following[state] = (total, path)
            best = following
        ended = min((cost + self._cost(before, " "), before) for before, (cost, _) in best.items())[1]
        letters, read = [], best[ended][1]
        while read:
            letters.append(read[0])
            read = read[1]
        return "".join(reversed(letters))
