"""How the sources of a corpus differ in their vocabulary, exactly and for every pair.

Within each language every source gets a smoothed share for each term, and the distance
of one source from another is the sum of (p - q)^2 / q over all terms.  Most terms have
one of a few counts in a source, so the terms are not compared one by one: for each source and
count, a bitmap marks the terms that occur so often.  ANDing two bitmaps and counting
bits tells how many terms two sources share at two counts, and one product serves
them all.  Terms that a source lacks follow from the rest by subtraction.

Bitmaps are stored in words of 64 terms, and terms are numbered by frequency: equal counts then
share words, and a rare count costs a few words instead of a whole bitmap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.shingles import slices, utf8, words
from adpulse.llm.storage import stored

SCALE = 1_000_000_000
# Bytes of a term: ASCII letters and everything outside ASCII.
_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
_LOWER = np.where((np.arange(256) >= 0x41) & (np.arange(256) < 0x5B), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def source_divergence(documents: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language with each other, and name the terms that set them apart.

    Reads text, lang and source; null counts as ''.  Terms are runs of letters, with A-Z
    lower-cased; those in fewer than ``min_documents`` documents of a language are left out.
    A term that occurs n times among N has the share 1 + floor(SCALE * (n + 1) / (N + terms)).
    Returns lang, source, part, item, value and rank: in part 'pair' a row for every other
    source of the language, in part 'term' the ``top_terms`` terms that are more frequent
    than in the language as a whole.  Values are whole numbers, and exact.  Repeated rows
    count as often as they occur; sources without terms are compared like others, and
    an empty table gives no rows.
    """
    counts = stored(_term_counts(documents).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    sources = counts.where("term = ''").select("lang", "source")
    terms = stored(counts.where("term <> ''").groupBy("lang", "term")
                   .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
                   .where(F.col("docs") >= min_documents).drop("docs")
                   .repartitionByRange("lang", F.desc("total"), "term").sortWithinPartitions("lang", F.desc("total"), "term")
                   .withColumn("id", F.monotonically_increasing_id()))
    langs = sources.select("lang").distinct().join(terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("total").alias("lang_n")), "lang", "left")
    uses = terms.select("lang", "term", "total", "id", F.inline("uses"))
    sizes = stored(sources.join(uses.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left")
                   .join(langs, "lang").fillna(0, ["v", "lang_n", "size"]))
    pairs = _pairs(uses, sizes)
    over = F.col("p") > F.col("q")
    own = (uses.join(sizes, ["lang", "source"])
           .select("lang", "source", F.col("term").alias("item"), _share("n", "size", "v").alias("p"), _share("total", "lang_n", "v").alias("q"))
           .where(over).select("lang", "source", F.lit("term").alias("part"), "item", _distance("p", "q").alias("value")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
            .unionByName(pairs.withColumn("rank", F.row_number().over(best))))


def _share(n: str | Column, size: str, v: str) -> Column:
    """A smoothed share in parts of SCALE; decimals keep the product exact."""
    n = F.col(n) if isinstance(n, str) else n
    above = (n + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", above, (F.col(size) + F.col(v)).cast("decimal(19,0)")) + 1


def _distance(p: str, q: str) -> Column:
    gap = F.col(p) - F.col(q)
    return F.call_function("div", gap * gap, F.col(q))


def _pairs(uses: DataFrame, sizes: DataFrame) -> DataFrame:
    """The distance of every source from every other source of its language.

    With n(a, b) terms that occur a times here and b times there, the sum of n(a, b) * f(a, b) over
    all a and b is split so that only terms in both sources need their bitmaps joined; the
    number of terms that one source or both lack is what remains of the whole.
    """
    word = F.shiftright("id", 6).alias("word")
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    share = _share("n", "size", "v").alias("p")
    bitmaps = stored(uses.groupBy("lang", word, "source", "n").agg(F.bit_or(bit).alias("bits"))
                     .join(F.broadcast(sizes), ["lang", "source"])  # one row for each source
                     .select("lang", "word", "source", "bits", share, _share(F.lit(0), "size", "v").alias("p0")))
    here = bitmaps.select("lang", "word", "source", "bits", "p", "p0")
    there = bitmaps.select("lang", "word", F.col("source").alias("item"), F.col("bits").alias("other"), F.col("p").alias("q"), F.col("p0").alias("q0"))
    both = (here.join(there, ["lang", "word"]).where("source <> item").withColumn("shared", F.bit_count(F.col("bits").bitwiseAND(F.col("other"))))
            .where("shared > 0")
            .withColumn("f", _distance("p", "q") - _distance("p", "q0") - _distance("p0", "q") + _distance("p0", "q0"))
            .groupBy("lang", "source", "item").agg(F.sum(F.col("shared") * F.col("f")).alias("shared_value")))
    levels = stored(bitmaps.groupBy("lang", "source", "p").agg(F.sum(F.bit_count("bits")).alias("terms")))
    pairs = stored(_two(sizes).select("lang", "source", "item", "v", _share(F.lit(0), "size", "v").alias("p0"), _share(F.lit(0), "other_size", "v").alias("q0"))
                   .where("v > 0"))
    only_here = (levels.join(pairs, ["lang", "source"])
                 .groupBy("lang", "source", "item").agg(F.sum(F.col("terms") * (_distance("p", "q0") - _distance("p0", "q0"))).alias("here")))
    only_there = (levels.select("lang", F.col("source").alias("item"), F.col("p").alias("q"), "terms").join(pairs, ["lang", "item"])
                  .groupBy("lang", "source", "item").agg(F.sum(F.col("terms") * (_distance("p0", "q") - _distance("p0", "q0"))).alias("there")))
    key = ["lang", "source", "item"]
    parts = (_two(sizes).select(*key).join(pairs, key, "left").join(both, key, "left").join(only_here, key, "left").join(only_there, key, "left"))
    zero = F.lit(0).cast("long")
    value = (F.coalesce("shared_value", zero) + F.coalesce("here", zero) + F.coalesce("there", zero)
             + F.coalesce(F.col("v") * _distance("p0", "q0"), zero))
    return parts.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))


def _two(sizes: DataFrame) -> DataFrame:
    """Every source with every other one of its language: the rows that the result has."""
    others = sizes.select("lang", F.col("source").alias("item"), F.col("size").alias("other_size"))
    return sizes.join(others, "lang").where("source <> item")


def _term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) for each slice of texts, and a row with the term '' for every source in it."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            group = batch["group"].dictionary_encode()
            groups, of = group.dictionary, group.indices.to_numpy()
            yield _rows(groups, np.arange(len(groups)), pa.array([""] * len(groups)), *np.zeros((2, len(groups)), np.int64))
            for a, b in slices(offsets):
                yield _counted(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], of[a:b], groups)

    def text(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    # The two names go through as one string: the length of the first tells where the second begins.
    group = F.concat(F.length(text("lang")).cast("string"), F.lit(":"), text("lang"), text("source"))
    rows = documents.select(text("text").alias("text"), group.alias("group")).mapInArrow(counted, "group string, term string, n long, docs long")
    length = F.substring_index("group", ":", 1)
    names = F.substring("group", F.length(length) + 2, F.length("group"))
    return rows.select(F.substring(names, F.lit(1), length.cast("int")).alias("lang"),
                       F.substring(names, length.cast("int") + 1, F.length("group")).alias("source"), "term", "n", "docs")


def _rows(groups: pa.Array, of: np.ndarray, terms: pa.Array, n: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([groups.take(pa.array(of)), terms.cast(pa.string()), pa.array(n), pa.array(docs)], ["group", "term", "n", "docs"])


def _counted(data: np.ndarray, offsets: np.ndarray, group: np.ndarray, groups: pa.Array) -> pa.RecordBatch:
    """Occurrences and documents of each term in each group, for one slice of texts."""
    ink = _LETTER[data]
    data = np.where(ink, _LOWER[data], np.uint8(0x20))
    h, bounds = words(data, offsets)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(ink & (edge[:-1] | np.concatenate([[True], ~ink[:-1]])[:len(ink)]))
    ends = np.flatnonzero(ink & (edge[1:] | np.concatenate([~ink[1:], [True]])[:len(ink)])) + 1
    doc = np.repeat(np.arange(len(group)), np.diff(bounds))
    of = group[doc]
    order = np.lexsort((doc, h, of))
    of, h, doc = of[order], h[order], doc[order]
    new_term = np.ones(len(h), bool)
    new_term[1:] = (h[1:] != h[:-1]) | (of[1:] != of[:-1])
    new_doc = new_term.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    first = np.flatnonzero(new_term)
    n = np.diff(np.append(first, len(h)))
    docs = np.add.reduceat(new_doc.astype(np.int64), first) if len(first) else n
    # The terms' texts: all words end to end in the order of their starts, then the first of each group.
    at = order[first]
    lengths = ends[at] - starts[at]
    text_offsets = np.concatenate([[0], np.cumsum(lengths)])
    letters = data[np.repeat(starts[at] - text_offsets[:-1], lengths) + np.arange(text_offsets[-1])]
    terms = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(text_offsets.astype(np.int64)), pa.py_buffer(letters.tobytes()))
    return _rows(groups, of[first], terms, n, docs)
