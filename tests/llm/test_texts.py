"""Operators on whole texts against plain Python versions, on invented texts with odd rows among them."""

import collections
import itertools
import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from adpulse.llm.byte_pairs import PATTERN, _ranks, decoded, encoded, packed, unpacked
from adpulse.llm.imatch import Fingerprinter, _fingerprints, _terms, lexicon, likeness
from adpulse.llm.least_hashes import least_hashes, may_link, parities
from adpulse.llm.near_documents import near_documents
from adpulse.llm.near_lines import without_repeated_lines
from adpulse.llm.outliers import judged_quality, text_statistics
from adpulse.llm.similarity import _exact_tree, _linked_pairs, whole_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, id string"
ODD = [None, "", " \n\t ", "one", "One", "two words", "Grüße 🙂 x y", "a b c d e", "it's  1234 --- !!\n\n  x", "same line of some length\n" * 40]


def invented(seed=7):
    """Invented texts, each followed by copies with more and more words replaced."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(800)]
    texts = list(ODD)
    for _ in range(25):
        text = rng.choices(words, k=rng.randint(5, 300))
        for edits in (0, 0, 1, 2, 5, 12):
            changed = list(text)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            texts.append("".join(w + ("\n" if i % 23 == 22 else " ") for i, w in enumerate(changed)))
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "s", 0, 1, "x") for i, text in enumerate(invented())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def groups(items, linked):
    """The least member of each item's component, by comparing all pairs."""
    least = {i: i for i in items}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for a, b in itertools.combinations(items, 2):
        if linked(a, b):
            x, y = sorted((root(a), root(b)))
            least[y] = x
    return {i: root(i) for i in items}


def overlap(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(*(w[i:] for i in range(5)))) if len(w) >= 5 else frozenset([tuple(w)] if w else [])


def test_whole_groups_are_never_empty():
    batches = [pa.RecordBatch.from_pydict({"key": keys}) for keys in ([1, 1], [1], [2, 2], [2, 3])]
    assert [part["key"].tolist() for part in whole_groups(iter(batches), ["key"])] == [[1, 1, 1], [2, 2, 2], [3]]


def test_near_documents_find_all_groups(docs):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    want = groups(sets, lambda a, b: overlap(sets[a], sets[b], 75))
    got = near_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), c, c == i) for i, c in want.items()}


def test_near_documents_whose_signatures_differ_are_found(spark):
    # Six of eight shingles are common to each pair, and yet the MinHash index does not bring the pair together.
    rows = [(first, " ".join(map(str, range(first, first + 11)))) for at in (16496, 79438, 87973) for first in (at, at + 1)]
    got = near_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {16496: 16496, 16497: 16496, 79438: 79438, 79439: 79438, 87973: 87973, 87974: 87973}


def test_no_linked_set_is_ruled_out_by_least_hashes_or_parities():
    random = np.random.default_rng(5)
    frequent = np.sort(random.integers(0, 1 << 63, 300).astype(np.uint64))
    for size in (1, 3, 4, 7, 60, 683, 900, 6000):
        pool = np.unique(np.append(frequent[:size // 3], random.integers(0, 1 << 63, 2 * size).astype(np.uint64)))
        base = random.permutation(pool)
        for drop in {0, size // 8, size // 7, size // 4}:
            a, b = np.sort(base[:size]), np.sort(base[drop:size + drop // 2])
            both = len(np.intersect1d(a, b))
            if 100 * both >= 75 * (len(a) + len(b) - both):
                assert len(np.intersect1d(least_hashes(a, frequent, 75), least_hashes(b, frequent, 75)))
                assert may_link(np.array([len(a), len(b)]), [parities(a), parities(b)], 0, np.array([1]), 75).all()
    assert not may_link(np.array([900, 900]), [parities(base[:900]), parities(base[900:1800])], 0, np.array([1]), 75).any()


def test_comparison_within_a_family_equals_all_pairs():
    random = np.random.default_rng(3)
    base = [random.integers(0, 3000, 60) for _ in range(12)]
    sets = [np.unique(np.append(base[i % 12][random.random(60) > 0.08], random.integers(0, 3000, 4))).astype(np.uint64) for i in range(90)]
    linked = {(i, j) for i in range(90) for j in range(i + 1, 90)
              if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))}
    tree = {tuple(sorted(link)) for link in _exact_tree(sets, 75)}
    assert tree <= linked

    def groups(links):
        group = list(range(90))
        for i, j in links:
            group = [group[i] if g == group[j] else g for g in group]
        return {frozenset(k for k in range(90) if group[k] == g) for g in group}

    assert groups(tree) == groups(linked)
    assert {i for i, j in linked if j == i + 12} == set(_linked_pairs([(i, [sets[i], sets[i + 12]]) for i in range(78)], 75))


@pytest.mark.parametrize("n", [0, 1, 70_000, 140_001])
def test_packed_numbers_come_back(n):
    numbers = (np.arange(n, dtype=np.uint32) * np.uint32(2654435761)) >> np.uint32(4) >> (np.arange(n, dtype=np.uint32) % 28)
    assert (unpacked(packed(numbers)) == numbers).all()


def test_near_documents_with_missing_and_repeated_ids(spark):
    text = "a b c d e f g h"
    rows = [(None, text), (1, text), (1, text), (2, text), (3, None)]
    got = near_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got if r.doc_id) == [(1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    assert len(got) == 5


def test_lines_keep_one_of_each_group(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    lines = {(i, k): line.strip(" \t\n\x0b\x0c\r") for i, text in texts.items() for k, line in enumerate((text or "").split("\n"))}
    lines = {at: line for at, line in lines.items() if len(line) >= 20 or any(map(str.isalpha, line))}
    runs = {at: frozenset(line[i:i + 5] for i in range(len(line) - 4)) if len(line) >= 20 else frozenset([line]) for at, line in lines.items()}
    first = groups(lines, lambda a, b: overlap(runs[a], runs[b], 55))
    want = {i: text and "\n".join(x for k, x in enumerate(text.split("\n")) if first.get((i, k), (i, k)) == (i, k)) for i, text in texts.items()}
    got = without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "removed_lines"]
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_lines_with_one_word_changed_are_similar(spark):
    # Invented lines.
    pairs = [("Sign up for our weekly letter and save today", "Sign up for our monthly letter and save today"),
             ("The museum is closed on Mondays and on public holidays.", "The museum is closed on Sundays and on public holidays."),
             ("Please log in to leave a comment on this article.", "Please log in to leave a comment on this picture."),
             ("All prices include tax but not the cost of delivery.", "All prices include tax but not the cost of delivary."),
             ("Share this story with your friends on social media now", "Share this recipe with your friends on social media now"),
             ("Copyright 2019 by the authors. All rights reserved.", "Copyright 2023 by the authors. All rights reserved.")]
    alone = ["The train to the coast leaves at nine in the morning.", "The bus to the airport stops at the old town hall."]
    rows = [(i, line) for i, line in enumerate([a for a, _ in pairs] + alone + [b for _, b in pairs])]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.removed_lines} == set(range(len(pairs) + len(alone), len(rows)))


def test_short_lines_repeat_only_if_equal(spark):
    # Invented lines.
    texts = ["Accept all cookies\n}\n今日はとても良い天気です。\n* * *\nRead more", " Accept all cookies\n}\n今日はとても良い天気です。\n* * *\nRead mere", "- 1 -", "- 1 -"]
    got = without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {0: texts[0], 1: "}\n* * *\nRead mere", 2: "- 1 -", 3: "- 1 -"}


def test_encoding_equals_the_library_and_decodes(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as file:
        library = tiktoken.Encoding("all", pat_str=PATTERN, mergeable_ranks=_ranks(file.read()), special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = decoded(encoded(docs, ranks), ranks).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = [int.from_bytes(row.token_ids[i:i + 4], "little") for i in range(0, len(row.token_ids), 4)]
        assert ids == library.encode_ordinary(texts[row.doc_id]) and bytes(row.decoded).decode() == texts[row.doc_id]


def test_text_statistics(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in text_statistics(docs).collect():
        text = texts[row.doc_id]
        w = WORD.findall(text)
        runs = list(zip(w, w[1:], w[2:]))
        often = collections.Counter(runs)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len({i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}))
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")


def test_quality_rejects_what_is_unlike_its_source(spark):
    rng = random.Random(3)
    usual = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(60, 200))) for _ in range(300)]
    junk = [" ".join("abc###$$$" for _ in range(3)) + " " + text.replace(" ", "### ") for text in usual[:5]]
    rows = [(i, text, None, "s") for i, text in enumerate(usual + junk)]
    kept = {r.doc_id for r in judged_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect() if r.kept}
    assert kept == set(range(300))


@pytest.mark.parametrize("sources", [1, 30])
def test_quality_rejects_an_outlier_in_each_statistic(spark, sources):
    rng = random.Random(5)

    def text(letters=8):
        return ["".join(rng.choices("abcdefgh", k=rng.randint(2, letters))) for _ in range(120)]

    def lines(words):
        return "\n".join(" ".join(words[i:i + 6]) for i in range(0, len(words), 6))

    usual = [lines(text()) for _ in range(300)]
    base = text()
    long_words, symbols, repeats = text(60), [w + "#" for w in base], base[:93] + base[:27]
    short = [w for i, w in enumerate(base) for w in ([w, "\nok\nok\n"] if i % 5 == 4 else [w])]
    junk = [lines(long_words), lines(symbols), " ".join(repeats), " ".join(short)]
    rows = [(i, t, "en", f"s{i % sources}") for i, t in enumerate(usual + junk)]
    got = judged_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if not r.kept} == {300, 301, 302, 303}


def test_fingerprints(docs):
    fingerprint = Fingerprinter(docs, most=0.5)
    prints = docs.select("doc_id", "text", fingerprint(F.col("text")).alias("f"), fingerprint(F.concat("text", F.lit(" zzz"))).alias("g"))
    got = prints.withColumn("near", likeness("f", "g")).withColumn("same", likeness("f", "f")).collect()
    by_text = {}
    for row in got:
        assert by_text.setdefault(row.text or "", row.f) == row.f and row.same == 1
        assert 0 <= row.near <= 1 and (row.text is None or len(row.text) < 100 or row.near > 0.9 or row.f[0] == "-")
    texts = docs.select("doc_id", "text", F.concat("text", F.lit(" zzz")).alias("longer"))
    at_once = fingerprint.of_columns(texts, {"text": "f", "longer": "g"}, {"near": ("f", "g")})
    one_by_one = [(r.doc_id, r.f, r.g, r.near) for r in got]
    assert sorted(map(str, one_by_one)) == sorted(str(tuple(r)) for r in at_once.collect())
    assert fingerprint.of_columns(texts.limit(0), {"text": "f", "longer": "g"}, {"near": ("f", "g")}).count() == 0


def test_copies_do_not_take_terms_from_the_lexicon(spark):
    texts = [f"only{i} pair{i // 2} all" for i in range(60)]
    docs = spark.createDataFrame([(text,) for text in texts + texts[:1] * 30 + [None, ""]], "text string")
    found = lexicon(docs)
    assert len(found) == 30 and (found == lexicon(docs.distinct())).all()


@pytest.mark.parametrize("n", [300, 3000, 30_000])
def test_likeness_of_edited_long_texts(n):
    terms = [f"t{i}" for i in range(2 * n)]
    texts = [" ".join(terms[a:a + n]) for a in (0, n // 8, n)]
    known = np.unique(np.concatenate([h for h, _ in _terms(pa.array([" ".join(terms)]))]))
    text, edited, other = _fingerprints(pa.array(texts), known)
    near, far = likeness.func(pd.Series([text, text]), pd.Series([edited, other]))
    # Of all terms that either text has, 7 in 9 are in both.
    assert near > 0.5 and far < 0.1


@pytest.mark.parametrize("operator", [near_documents, without_repeated_lines, judged_quality])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
