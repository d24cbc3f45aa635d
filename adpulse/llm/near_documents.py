"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document's signature has 64 symbols of 16 bits.  The first 32 are split into
eight chunks of four.  If two signatures differ in at most 15 of those 32
symbols, then by the pigeonhole principle some chunk differs in at most one,
so indexing every chunk under its four ways to leave one symbol out finds the
pair for certain.  Candidates must agree in 33 of all 64 symbols, and links are
then confirmed on the full shingle sets.  Signatures depend on chance, and about
2 in 100,000 pairs with a similarity of 0.75 differ more; an exact search
(:mod:`adpulse.llm.least_hashes`) then adds the links between components that
the signatures have overlooked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import components
from adpulse.llm.least_hashes import overlooked
from adpulse.llm.shingles import mixed, multipliers, signature, word_shingles
from adpulse.llm.similarity import confirmed, families, fetched
from adpulse.llm.storage import stored

SYMBOLS, CHUNKS, AGREE = 64, 8, 33
_SET = "doc_id long, size long, set_a long, set_b long, signature array<long>"


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by = multipliers(SYMBOLS)
    for batch in batches:
        sizes, a, b, signatures = [], [], [], []
        for shingles in word_shingles(batch["text"]):
            sizes.append(len(shingles))
            a.append(np.add.reduce(shingles).astype(np.int64))
            b.append(np.add.reduce(mixed(shingles)).astype(np.int64))
            signatures.append(signature(shingles, by).view(np.int64) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
             pa.array(signatures, pa.list_(pa.int64()))], ["doc_id", "size", "set_a", "set_b", "signature"])


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """Every chunk with one of its four symbols left out; the free place holds the chunk's number."""
    keys = np.repeat(symbols[:, :4 * CHUNKS].reshape(-1, CHUNKS, 1, 4), 4, axis=2)
    for free in range(4):
        keys[:, :, free, free] = np.arange(CHUNKS)
    return keys.reshape(len(symbols), 4 * CHUNKS, 4).view(np.uint64)[:, :, 0]


def near_documents(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by ``percent`` or more.

    Reads doc_id and text; other columns are ignored.  Returns one row for each
    row of ``documents``: doc_id, n_shingles, component_id (the least doc_id
    reachable over links) and kept (whether it is that document).

    A null, empty or blank text has no shingles and stays alone.  Rows that
    share a doc_id count as one document with several texts.  A row without a
    doc_id is not grouped: its component_id is null and it is kept.  An empty
    table gives an empty result.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(docs.mapInArrow(_sets, _SET))
    # Documents with equal sets stand behind the one with the least doc_id.
    classes = sets.where("size > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"))
    member = stored(sets.select("doc_id", "size", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
                    .select("doc_id", "size", F.coalesce("id", "doc_id").alias("id")))
    first = member.where("doc_id = id and size > 0").select("doc_id").distinct()
    items = stored(sets.where("size > 0").join(first, "doc_id", "left_semi").select(F.col("doc_id").alias("id"), "signature"))
    family = families(items, chunk_keys, AGREE)
    sizes = member.where("doc_id = id").groupBy("id").agg(F.max("size").alias("size"))
    texts = docs.withColumnRenamed("doc_id", "id")
    found = stored(confirmed(family.join(sizes, "id"), lambda ids: fetched(ids, texts, "id"), word_shingles, percent))
    known = stored(sizes.where("size > 0").join(found, "id", "left").select("id", "size", F.coalesce("component", "id").alias("component")))
    more = stored(overlooked(known, texts, word_shingles, percent))
    if not more.isEmpty():
        found = components(found.union(more).toDF("a", "b"))
    return (member.join(found, "id", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))
