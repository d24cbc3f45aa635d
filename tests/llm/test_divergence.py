"""Source divergence against a term-by-term version.  All texts are made up."""

import collections
import itertools
import re

import numpy as np
import pytest

from adpulse.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def _plain(rows, top=200):
    docs = [(t or "", lang or "", source or "") for _, t, lang, source, _ in rows]
    out = set()
    for lang in {d[1] for d in docs}:
        df, total, count = collections.Counter(), collections.Counter(), collections.defaultdict(collections.Counter)
        for text, own, source in docs:
            if own == lang:
                terms = [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
                df.update(set(terms))
                count[source].update(terms)
                total.update(terms)
        kept = [t for t in df if df[t] >= 3]

        def shares(counts):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (size + len(kept)) for t in kept}

        whole, share = shares(total), {s: shares(c) for s, c in count.items()}
        for s in count:
            pairs = [(o, sum((share[s][t] - share[o][t]) ** 2 // share[o][t] for t in kept)) for o in count if o != s]
            terms = [(t, (share[s][t] - whole[t]) ** 2 // whole[t]) for t in kept if count[s][t] and share[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("seed, docs, vocabulary", [(1, 300, 400), (2, 40, 5000), (3, 500, 30)])
def test_equals_a_comparison_term_by_term(spark, seed, docs, vocabulary):
    rng = np.random.default_rng(seed)
    rows = []
    for n in range(docs):
        words = [f"w{'abcdefghij'[i % 10]}{'xyz'[i % 3]}{chr(97 + i // 30 % 26)}{chr(224 + i // 780 % 20)}"
                 for i in rng.zipf(1.3, rng.integers(0, 80)) % vocabulary]
        rows.append((n, " ".join(w.upper() if rng.random() < 0.1 else w for w in words) + ", É1É", ["en", "de", None][n % 3],
                     ["web", "books", "", None, "a:b", "héh"][int(rng.zipf(1.5)) % 6], "clash"))
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), top_terms=20).drop("nothing")
    assert {tuple(r) for r in got.collect()} == _plain(rows, 20)


def test_odd_rows(spark):
    rows = [(1, None, "en", "a", ""), (1, None, "en", "a", ""), (2, "", "en", "b", ""), (3, "12 34", None, None, ""),
            *[(n, "same Word " * 3000, "fr", source, "") for n, source in itertools.product(range(3), "ab")]]
    got = {tuple(r) for r in source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _plain(rows)
    assert {r for r in got if r[0] == "en"} == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
