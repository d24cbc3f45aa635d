"""Operators against brute-force versions on small made-up data.

Buckets are made tiny so that carries across many buckets are exercised,
and one key holds most rows, as a shared terminal would.
"""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adpulse.operators.asof import busy_keys, next_in_order, range_sums, segmented_scan
from adpulse.operators.latest import latest_per_key
from adpulse.operators.ranking import prefix_sum, rank_descending
from adpulse.operators.sessions import assign_sessions

BUCKET = 7


def _events(seed=1, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        rows.append((key, rnd.randint(0, 200), f"f{rnd.randint(0, 3)}", i, rnd.choice(["x", "y", None])))
    return rows


def _probes(seed=2, n=120):
    rnd = random.Random(seed)
    return [(i, rnd.choice(["hot", "a", "b", "c", "d"]), rnd.randint(-10, 210)) for i in range(n)]


@pytest.fixture(scope="module")
def frames(spark):
    ev = spark.createDataFrame(_events(), "key string, t long, file string, line long, label string")
    pr = spark.createDataFrame(_probes(), "pid long, key string, at long")
    return ev, pr


def test_latest_and_earliest_event_match_brute_force(frames):
    ev, pr = frames
    events, probes = _events(), _probes()
    payload = F.struct("t", "file", "line", "label")
    back = {r["pid"]: r["e"] for r in segmented_scan(
        ev, pr, ["key"], event_time=F.col("t"), probe_time=F.col("at"),
        aggregates={"e": ("max", payload)}, direction="backward", bucket=BUCKET).collect()}
    fwd = {r["pid"]: r["e"] for r in segmented_scan(
        ev, pr, ["key"], event_time=F.col("t"), probe_time=F.col("at"),
        aggregates={"e": ("min", payload)}, direction="forward", bucket=BUCKET).collect()}
    for pid, key, at in probes:
        before = [e for e in events if e[0] == key and e[1] <= at]
        after = [e for e in events if e[0] == key and e[1] >= at]
        want_b = max(((e[1], e[2], e[3]) for e in before), default=None)
        want_f = min(((e[1], e[2], e[3]) for e in after), default=None)
        got_b = None if back[pid] is None else (back[pid]["t"], back[pid]["file"], back[pid]["line"])
        got_f = None if fwd[pid] is None else (fwd[pid]["t"], fwd[pid]["file"], fwd[pid]["line"])
        assert got_b == want_b and got_f == want_f


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_range_sums_match_brute_force(frames, direction):
    ev, pr = frames
    events, probes = _events(), _probes()
    got = {r["pid"]: (r["n"], r["w"]) for r in range_sums(
        ev, pr, ["key"], probe_key=["pid"], event_time=F.col("t"),
        low=F.col("at") - F.lit(30), high=F.col("at"),
        sums={"n": F.lit(1), "w": F.col("line").cast("double") / 7.0},
        bucket=BUCKET, direction=direction).collect()}
    assert set(got) == {p[0] for p in probes}
    for pid, key, at in probes:
        inside = [e for e in events if e[0] == key and at - 30 <= e[1] <= at]
        assert got[pid][0] == len(inside)
        assert math.isclose(got[pid][1], sum(e[3] / 7.0 for e in inside), rel_tol=1e-9, abs_tol=1e-9)


def test_next_in_order_matches_brute_force(frames):
    ev, _ = frames
    events = _events()
    got = {(r["key"], r["line"]): r["nxt"] for r in
           next_in_order(ev, ["key"], "t", ["file", "line"], ["label"], "nxt", bucket=BUCKET).collect()}
    for key in {e[0] for e in events}:
        ordered = sorted((e for e in events if e[0] == key), key=lambda e: (e[1], e[2], e[3]))
        for cur, nxt in zip(ordered, ordered[1:] + [None]):
            g = got[(key, cur[3])]
            assert (None if g is None else g["line"]) == (None if nxt is None else nxt[3])


def test_sessions_match_brute_force(frames):
    ev, _ = frames
    events = _events()
    gap = 5
    got = {(r["key"], r["line"]): r["session_no"] for r in
           assign_sessions(ev, ["key"], "t", ["file", "line"], gap, bucket=BUCKET).collect()}
    for key in {e[0] for e in events}:
        ordered = sorted((e for e in events if e[0] == key), key=lambda e: (e[1], e[2], e[3]))
        session, prev = 0, None
        for e in ordered:
            if prev is None or e[1] - prev > gap:
                session += 1
            prev = e[1]
            assert got[(key, e[3])] == session


@pytest.fixture(scope="module")
def busy(spark):
    """The hash of the one key that is cut into buckets; other keys are left whole."""
    return [spark.range(1).select(F.xxhash64(F.lit("hot"))).first()[0]]


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_scans_that_cut_only_busy_keys_find_the_same(frames, busy, direction):
    ev, pr = frames

    def found(keys):
        scan = segmented_scan(ev, pr, ["key"], event_time=F.col("t"), probe_time=F.col("at"), direction=direction, bucket=BUCKET, busy=keys,
                              aggregates={"n": ("sum", F.lit(1)), "e": ("max" if direction == "backward" else "min", F.struct("t", "file", "line"))})
        sessions = assign_sessions(ev, ["key"], "t", ["file", "line"], 5, bucket=BUCKET, busy=keys).select("key", "line", "session_no")
        return sorted(scan.collect(), key=lambda r: r["pid"]), sorted(sessions.collect())

    assert found(None) == found(busy) == found([])


def test_busy_keys_are_those_with_a_large_share(spark):
    rows = spark.range(20_000).selectExpr("if(id % 10 = 0, 'hot', string(id)) as key")
    assert busy_keys(rows, ["key"]) == [spark.range(1).select(F.xxhash64(F.lit("hot"))).first()[0]]
    assert busy_keys(rows.limit(0), ["key"]) == []


def test_keys_left_whole_are_not_shuffled_again(frames):
    ev, pr = frames
    scan = segmented_scan(ev, pr, ["key"], event_time=F.col("t"), probe_time=F.col("at"), aggregates={"n": ("sum", F.lit(1))}, busy=[])
    assert scan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_prefix_sum_and_rank(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["s", "t"]), i, float(rnd.randint(0, 20))) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = {r["id"]: r for r in rank_descending(
        prefix_sum(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "v", "cum", partitions=5),
        ["g"], "v", "rank").collect()}
    for g in ("s", "t"):
        part = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        running = 0.0
        for r in part:
            running += r[2]
            assert math.isclose(got[r[1]]["cum"], running)
            assert got[r[1]]["rank"] == 1 + sum(1 for o in part if o[2] > r[2])


def test_latest_per_key_ignores_merge_order(spark):
    rows = [(k, t, f"f{t % 3}", t, f"v{t}") for k in range(5) for t in range(8)]
    df = spark.createDataFrame(rows, "k long, t long, file string, line long, value string")
    whole = latest_per_key(df, ["k"], ["t", "file", "line"], ["value"])
    first, second = df.where("t < 4"), df.where("t >= 4")
    staged = latest_per_key(latest_per_key(second, ["k"], ["t", "file", "line"], ["value"])
                            .unionByName(first), ["k"], ["t", "file", "line"], ["value"])
    replayed = latest_per_key(whole.unionByName(first), ["k"], ["t", "file", "line"], ["value"])
    expected = sorted(tuple(r) for r in whole.collect())
    assert sorted(tuple(r) for r in staged.collect()) == expected
    assert sorted(tuple(r) for r in replayed.collect()) == expected
    assert all(r["value"] == "v7" for r in whole.collect())
