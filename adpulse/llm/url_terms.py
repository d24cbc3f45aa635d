"""Judge URLs by host rules and by a weighted vocabulary.

Rules for a host and path decide first.  Any other URL is searched for the
terms of the vocabulary in one pass of an Aho-Corasick automaton.  A term
counts only between boundaries, so that "sex" is not found in "essex", and not
inside a harmless phrase such as "adult-education".  One strict term rejects a
URL, and so does a term in the host that names the site's trade.  Soft terms
reject only when several different ones of the same trade occur.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.url_words import HARMLESS, SOFT, STRICT, TRADE


class Rule(NamedTuple):
    """What holds for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or an address without "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


Terms = Mapping[str, Sequence[str]]


def automaton(strict: Sequence[str], soft: Terms, trade: Terms, harmless: Sequence[str] = ()) -> ahocorasick.Automaton:
    """Finds every form of the terms; a form in several lists has the weight of the last of soft, trade, strict and harmless."""
    found = ahocorasick.Automaton()
    for weight, lists in (("soft", soft), ("trade", trade), ("strict", {"": strict}), ("harmless", {"": harmless})):
        for kind, terms in lists.items():
            for term in terms:
                for form in term.split():
                    found.add_word(form, (len(form), term, weight, kind))
    found.make_automaton()
    return found


def rejected(url: str, host: str, terms: ahocorasick.Automaton, several: int) -> bool:
    """Whether the lower-cased URL holds a strict term, a trade term in its host, or ``several`` different others of one trade.

    Only terms between non-letters count, and none inside a harmless phrase or a longer term.
    """
    found = [(end + 1 - size, end + 1, term, weight, kind) for end, (size, term, weight, kind) in terms.iter(url)
             if not (end >= size and url[end - size].isalpha()) and not url[end + 1:end + 2].isalpha()]
    host_end = url.find("://") + 3 + len(host) if host else 0
    soft = defaultdict(set)
    for start, end, term, weight, kind in found:
        if weight == "harmless" or any(a <= start and end <= b and (w == "harmless" or b - a > end - start) for a, b, _, w, _ in found):
            continue
        if weight == "strict" or (weight == "trade" and end <= host_end):
            return True
        soft[kind].add(term)
    return any(len(different) >= several for different in soft.values())


def judged_urls(pages: DataFrame, rules: Sequence[Rule] = (), strict: Sequence[str] = STRICT, soft: Terms = SOFT,
                several: int = 2, trade: Terms = TRADE, harmless: Sequence[str] = HARMLESS) -> DataFrame:
    """Allow or block every page: page_id, host, path, rule and verdict.

    Reads page_id and url.  A rule fits its host and all subdomains if the path
    starts with the rule's; of several, the longest wins, and its verdict holds.
    Without a rule (rule is null) the vocabulary decides over the whole URL.
    A null or empty url is allowed, with empty host and path.  Repeated rows
    give repeated rows, and an empty table an empty result.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        by_host.setdefault(rule.host, []).append(rule)

    def judge(host: str, path: str, url: str | None, terms: ahocorasick.Automaton) -> tuple[str | None, str]:
        labels = host.split(".")
        fits = [rule for i in range(len(labels)) for rule in by_host.get(".".join(labels[i:]), ()) if path.startswith(rule.path)]
        if fits:
            best = max(fits, key=lambda rule: len(rule.name))
            return best.name, best.verdict
        return None, "block" if url and rejected(url.lower(), host.lower(), terms, several) else "allow"

    def judge_all(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = automaton(strict, soft, trade, harmless)
        for part in parts:
            verdicts = [judge(*row, terms) for row in part[["host", "path", "url"]].itertuples(index=False)]
            part["rule"] = [rule for rule, _ in verdicts]
            part["verdict"] = [verdict for _, verdict in verdicts]
            yield part[["page_id", "host", "path", "rule", "verdict"]]

    host, path = url_parts(F.col("url"))
    given = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    return given.select("page_id", "url", host.alias("host"), path.alias("path")).mapInPandas(
        judge_all, "page_id long, host string, path string, rule string, verdict string")
