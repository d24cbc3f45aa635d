"""Hard negatives: rows of another label that are almost as close to an anchor as its positives.

Every anchor is compared with all rows, in blocks, but few pairs are scored in full.  A vector
is cut into segments, and for each one its mean and deviation are stored.  For two vectors
the product of the means, plus or minus the product of the deviations, bounds the inner
product of a segment, and the sum over segments that of the whole.  Rows that cannot reach the
best ones by coarse segments are left out, the others go on to finer segments, and what is
left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import stored

# Segments of a vector, from coarse to fine.
LEVELS = (4, 16)
# Anchors go to all tasks at once up to this size; more of them are shuffled.
BROADCAST_BYTES = 64 << 20
_ANY = (-np.inf, np.inf)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, scale: float = 256.0, block: int = 8192) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels within a band.

    Reads id, label and vector; ``is_anchor`` is a condition on id and label.  Components are
    compared as whole numbers, floor(``scale`` * x), and a score is an inner product, exact up to
    2^53 / 100.  An anchor's positives are the ``positives`` other rows of its label with the highest scores.
    A negative's score lies between ``least`` and ``most`` percent of the positive's.  Ties go to the
    smaller id.  Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows with a null id, label, vector or component, or one that is not finite, take no part.
    Of rows with the same id, the one with the smallest label and vector counts.
    Shorter vectors are filled up with zeros.  An anchor without positives, or without negatives in the
    band, has no rows; an empty table gives none.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = (rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
              .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
              .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    width = max(1, usable.agg(F.max(F.size("vector"))).first()[0] or 0)
    table = stored(usable.mapInArrow(_summaries(width, scale), "id long, label long, vector array<double>, summary array<double>"))
    anchors = stored(table.where(is_anchor))
    count = anchors.count()
    if not count:
        return _ranked(rows.sparkSession.createDataFrame([], _FOUND), negatives)
    blocks = stored(_blocks(table, table.count(), block).withColumnRenamed("rows", "others").drop("block"))
    small = count * width * 16 <= BROADCAST_BYTES

    def compared(queries: DataFrame, own: bool, k: int) -> DataFrame:
        asked = _blocks(queries, count, block)
        pairs = (blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(_block_count(count, block) - 1))))
                 .join(F.broadcast(asked) if small else asked, "block"))
        # A row holds two blocks, so each task gets about one row.
        tasks = _block_count(table.count(), block) * _block_count(count, block)
        return pairs.select("rows", "others").repartition(tasks).mapInArrow(_best_in_blocks(width, own, k, least, most), _FOUND)

    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "found_id")
    none = F.array().cast("array<struct<id:long,score:long>>")
    best = (compared(anchors.withColumn("positives", none), True, positives).withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= positives).groupBy(F.col("anchor_id").alias("id"))
            .agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives")))
    return _ranked(compared(stored(anchors.join(best, "id")), False, negatives), negatives)


_FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def _ranked(found: DataFrame, negatives: int) -> DataFrame:
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def _block_count(rows: int, block: int) -> int:
    return max(1, -(-rows // block))


def _blocks(rows: DataFrame, count: int, block: int) -> DataFrame:
    """Rows gathered into blocks of about ``block`` rows, by a hash of the id."""
    number = F.pmod(F.xxhash64("id"), F.lit(_block_count(count, block))).cast("int")
    return rows.groupBy(number.alias("block")).agg(F.collect_list(F.struct("*")).alias("rows"))


def _summaries(width: int, scale: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Whole-numbered vectors with the mean and deviation of their segments, each times the root of the segment's length."""
    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, parts = np.floor(scale * _matrix(batch["vector"], width)), []
            for segments in LEVELS:
                starts = np.unique(np.arange(segments) * width // segments)
                lengths = np.diff(np.append(starts, width))
                means = np.add.reduceat(vectors, starts, axis=1) / lengths
                gaps = np.add.reduceat((vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1)
                parts += [means * np.sqrt(lengths), np.sqrt(gaps)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], _lists(vectors), _lists(np.hstack(parts))], ["id", "label", "vector", "summary"])

    return summarised


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """The lists as rows of a matrix, filled up with zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(lists), width)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]), pa.array(matrix.ravel()))


def _best_in_blocks(width: int, own: bool, k: int, least: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For pairs of blocks, the ``k`` best rows of the second for each anchor of the first: of its own label, or of others in each band."""
    sizes = [len(np.unique(np.arange(segments) * width // segments)) for segments in LEVELS]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(len(batch)):
                anchors, others = (batch[name].slice(pair, 1).flatten() for name in ("rows", "others"))
                ids, labels = (others.field(name).to_numpy() for name in ("id", "label"))
                vectors, summaries = _matrix(others.field("vector"), width), _matrix(others.field("summary"), 2 * sum(sizes))
                asked, asked_summaries = _matrix(anchors.field("vector"), width), _matrix(anchors.field("summary"), 2 * sum(sizes))
                out = []
                for i, (anchor, label, goals) in enumerate(zip(*(anchors.field(n).to_pylist() for n in ("id", "label", "positives")), strict=True)):
                    rows = np.flatnonzero((labels == label) & (ids != anchor) if own else labels != label)
                    bands = [_ANY] if own else [(least * goal["score"], most * goal["score"]) for goal in goals]
                    rows = _within_reach(asked_summaries[i], summaries, rows, bands, k, sizes)
                    scores = vectors[rows] @ asked[i]
                    for goal, (low, high) in zip(goals or [{"id": None, "score": None}], bands, strict=True):
                        fits = np.flatnonzero((100 * scores >= low) & (100 * scores <= high))
                        best = fits[np.lexsort((ids[rows[fits]], -scores[fits]))[:k]]
                        out += [(anchor, goal["id"], goal["score"], int(ids[rows[b]]), int(scores[b])) for b in best]
                columns = list(zip(*out, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    return found


def _within_reach(anchor: np.ndarray, summaries: np.ndarray, rows: np.ndarray, bands: list[tuple[float, float]], k: int,
                  sizes: list[int]) -> np.ndarray:
    """The rows that may be among the ``k`` best of a band, by bounds on 100 times their scores, level by level."""
    first = 0
    for size in sizes:
        means, gaps = slice(first, first + size), slice(first + size, first + 2 * size)
        first += 2 * size
        middle, reach = 100 * (summaries[rows, means] @ anchor[means]), 100 * (summaries[rows, gaps] @ anchor[gaps]) + 1  # 1 for rounding
        low, high, may = middle - reach, middle + reach, np.zeros(len(rows), bool)
        for least, most in bands:
            sure = low[(low >= least) & (high <= most)]
            enough = max(least, np.partition(sure, -k)[-k]) if len(sure) >= k else least
            may |= (high >= enough) & (low <= most)
        rows = rows[may]
    return rows
