"""Operators on tables of documents, pages and tool calls, on small invented rows."""

import base64
import collections
import gzip
import hashlib
import json
import random
import zlib

import pytest
from pyspark.sql import functions as F

from adpulse.llm.components import components
from adpulse.llm.mixing import budgets, in_turn, mixed_sources, mixture
from adpulse.llm.sharding import balanced_shards
from adpulse.llm.tool_calls import linked_calls
from adpulse.llm.url_terms import Rule, judged_urls
from adpulse.llm.web_archive import captures, read_archive, with_revisits, write_archive


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 300), (300, 200)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {300: 200}


@pytest.mark.parametrize("n, big", [(0, 0), (5, 2), (1000, 400)])
def test_shards_are_even_and_keep_links(spark, n, big):
    rows = [(i, 0 if i < big else i // 3 if i < 0.7 * n else None, str(i)) for i in range(n)]
    got = balanced_shards(spark.createDataFrame(rows, "id long, link long, about string"), shards=8).collect()
    slots = collections.defaultdict(list)
    for row in got:
        slots[row.shard].append(row.slot)
    assert sorted(r.id for r in got) == list(range(n)) and all(str(r.id) == r.about for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert not n or max(map(len, slots.values())) - min(len(slots[s]) for s in range(8)) <= 1
    homes = collections.defaultdict(set)
    for row in got:
        homes[row.link].add(row.shard)
    if n == 1000:
        assert sum(len(h) > 1 for link, h in homes.items() if link) <= 5


def test_shards_cut_no_link_that_fits(spark):
    rows = spark.range(6000).select("id", (F.col("id") % 2000).alias("link"), F.lit("").alias("about"))
    got = balanced_shards(rows)
    assert {r["count"] for r in got.groupBy("shard").count().collect()} == {375}
    assert got.groupBy("link").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0


def test_budgets_share_what_small_sources_cannot_take():
    assert budgets([100, 10, 890, 0], [5, 2, 1, 1]) == [300, 30, 670, 0]
    assert budgets([], []) == []


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 50), [None, "a", "b", "b"][i % 4]) for i in range(4000)] + [(None, "x y", "a"), (7, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixed_sources(docs, in_turn(5, 2, 1)).collect()
    assert len(got) == len(rows)
    taken = collections.Counter()
    for r in got:
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 3
    assert all(abs(taken[r.source] - r.target) <= 50 for r in got)
    assert mixture(docs, in_turn(5, 2, 1)).count() == sum(r.copies for r in got)


def test_url_verdicts(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/")]
    urls = {"http://a.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"), "http://example.net/de": ("example.net", "/de", "net/", "block"),
            "http://example.net": ("example.net", "", None, "allow"), "http://essex.org/sex": ("essex.org", "/sex", None, "allow"),
            "http://x.org/sex-dating": ("x.org", "/sex-dating", None, "block"), "http://x.org/a#porn": ("x.org", "/a", None, "block"),
            "nothing": ("", "", None, "allow"), None: ("", "", None, "allow")}
    given = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [tuple(r)[1:] for r in sorted(judged_urls(given, rules).collect())] == list(urls.values())


def test_url_vocabulary(spark):
    # Invented addresses.
    block = ["m.casino-win.example.com", "free-bets.example.com/en/1", "www.cheap-pills.example.com", "adult-x.example.net", "spam-farm.example.com", "ads-track.example.com",
             "pornhub.example.com", "x.org/freeporn", "x.org/a?q=online+poker", "poker.example.org", "x.org/casino/poker", "ad-network.example.com"]
    allow = ["essex.org", "adult-education.example.org", "anti-spam.example.org", "x.org/casino", "x.org/casino/casinos", "x.org/loans", "gov.ad", "x.org/young-adult/sex-education",
             "alphabets.example.org", "x.org/downloads/roads", "x.org/casino/loans", "x.org/man1/ssh-keygen.1", "torrent.example-linux.org", "x.org/super-bowl-xxx",
             "x.org/blog/what-is-an-ad-network", "adult-nursing.example.ac.uk", "x.org/qt/signals-and-slots/serial-port", "x.org/news/payday-loans-law",
             "x.org/news/online-gambling-law", "x.org/what-is-a-link-farm"]
    given = spark.createDataFrame([(i, f"https://{url}") for i, url in enumerate(block + allow)], "page_id long, url string")
    assert {r.page_id for r in judged_urls(given).collect() if r.verdict == "block"} == set(range(len(block)))


def test_archive_round_trip(spark, tmp_path):
    payloads = ["same\r\n\r\nWARC/1.1\r\n", "same\r\n\r\nWARC/1.1\r\n", "", None, "é"]
    pages = with_revisits(spark.createDataFrame(list(enumerate(payloads)), "id long, payload string"))
    found = {r.id: (r.type, r.refers_to, r.payload_digest) for r in pages.collect()}
    digests = [base64.b32encode(hashlib.sha1((p or "").encode()).digest()).decode() for p in payloads]
    assert found == {0: ("revisit", 1, digests[0]), 1: ("response", None, digests[1]), 2: ("revisit", 3, digests[2]),
                     3: ("response", None, digests[3]), 4: ("response", None, digests[4])}
    none = F.lit(None).cast("string")
    response = pages.select("type", F.col("id").cast("string").alias("record_id"), none.alias("date"), F.lit("http://x/\n").alias("target_uri"),
                            none.alias("concurrent_to"), none.alias("refers_to"), "payload_digest", none.alias("content_type"), F.col("payload").alias("block"))
    request = response.withColumns({"type": F.lit("request"), "concurrent_to": F.col("record_id"), "record_id": F.concat(F.lit("q"), "record_id"), "block": F.lit("GET")})
    write_archive(response.union(request.where("record_id <> 'q4'")), str(tmp_path / "archive"))
    got = {int(r.capture_id): r for r in captures(read_archive(spark, str(tmp_path / "archive"))).collect()}
    assert {i: bytes(r.response.block).decode() for i, r in got.items()} == {i: p or "" for i, p in enumerate(payloads)}
    assert [got[i].request is not None for i in range(5)] == [True] * 4 + [False] and got[0].others == 0
    packed = b"".join(path.read_bytes() for path in (tmp_path / "archive").glob("part-*"))
    members = []
    while packed:
        member = zlib.decompressobj(31)
        members.append(member.decompress(packed))
        packed = member.unused_data
    assert len(members) == 9 and all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members)
    assert sum(b"WARC-Profile: " in m for m in members) == 2


def record(name, block, digest="", length=None):
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: {name}\r\n{digest}Content-Length: {len(block) if length is None else length}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_archives_with_broken_records(spark, tmp_path):
    # Deliberately broken records, made up for this test.
    large = random.Random(1).randbytes(3_000_000)
    wrong = record("wrong", b"abc", "WARC-Payload-Digest: sha1:AAAA\r\n")
    torn = gzip.compress(record("torn", large))
    (tmp_path / "plain.warc").write_bytes(record("a", b"x") + record("none", b"", length="?") + wrong + record("b", large) + record("cut", b"abc", length=99))
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(record("c", large) + record("d", b"")))
    (tmp_path / "many.warc.gz").write_bytes(gzip.compress(record("e", b"y")) + torn[:2_000_000] + gzip.compress(record("f", b"z")) + gzip.compress(record("g", large))[:-900_000])
    (tmp_path / "empty.warc").write_bytes(b"")
    got = {r.record_id: r for r in read_archive(spark, str(tmp_path)).collect()}
    assert {name: r.problem for name, r in got.items()} == {
        "a": None, "none": "no length", "wrong": "digest", "b": None, "cut": "cut off", "c": None, "d": None, "e": None, "torn": "cut off", "f": None, "g": "cut off"}
    assert got["b"].block == got["c"].block == large and got["f"].block == b"z"


def test_captures_count_their_other_records_exactly(spark):
    kinds = F.explode(F.array(*map(F.lit, ("response", "request", "metadata", "metadata")))).alias("type")
    rows = spark.range(3000).select(F.col("id").cast("string").alias("n"), kinds)
    records = rows.select("type", F.concat("type", "n").alias("record_id"), F.when(F.col("type") != "response", F.concat(F.lit("response"), "n")).alias("concurrent_to"))
    assert {r.others for r in captures(records).select("others").distinct().collect()} == {0}


def test_tool_calls(spark):
    # Invented calls.
    calls = [(1, "a", 1, "add", '{"y": 2, "x": 1}', []), (1, "b", 3, "add", '{"x": 1, "y": "2"}', ["a"]), (1, "c", 5, "add", "{", ["b", "a"]),
             (1, "d", 7, "add", '{"x":1,"y":2}', ["e"]), (1, "e", 9, "add", '{"x":1,"y":2}', ["d"]), (2, "a", 1, "add", '{"x":1,"y":2.5}', None), (None, "a", 1, "add", "{}", []),
             (1, "b", 4, "add", "again", []), (2, "a", 1, "add", '{"x":1,"y":2.5}', None)]
    results = [(1, "a", 2, "3"), (1, "b", 4, None), (1, "c", 6, ""), (1, "z", 8, "?"), (1, "a", 9, "later"), (3, None, None, "nameless")]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, tool string, arguments string, uses array<string>")
    results = spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string")
    got = linked_calls(calls, results, {"add": {"x": "integer", "y": "number"}}).collect()
    assert {(r.conv_id, r.call_id): (r.step, r.status) for r in got if r.status not in ("repeated", "unlinked")} == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "invalid"), (1, "c"): (2, "invalid"), (1, "d"): (None, "cyclic"), (1, "e"): (None, "cyclic"),
        (1, "z"): (None, "orphan"), (2, "a"): (0, "unanswered")}
    found = {(r.conv_id, r.call_id, r.turn): (r.status, json.loads(r.json)) for r in got}
    assert len(found) == len(got) == 11
    assert found[1, "c", 5][1]["arguments"] == "{" and found[1, "b", 4] == ("repeated", {"arguments": "again", "call_id": "b", "result": None, "tool": "add"})
    assert found[1, "a", 9][1]["result"] == "later" and found[None, "a", 1][0] == "unlinked" and found[3, None, None][1]["result"] == "nameless"
    first = next(r.json for r in got if (r.conv_id, r.call_id, r.turn) == (1, "a", 1))
    assert first == json.dumps(json.loads(first), sort_keys=True, separators=(",", ":")) == '{"arguments":{"x":1,"y":2},"call_id":"a","result":"3","tool":"add"}'
    assert linked_calls(calls.limit(0), results.limit(0), {}).count() == 0
