"""Hard negatives against a comparison of all pairs, on invented vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm.hard_negatives import LEVELS, _summaries, _within_reach, hard_negatives

SCHEMA = "id long, label int, vector array<float>, block int"


def _plain(rows, anchor, positives=5, negatives=10):
    rows = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float))) for i, label, v, _ in rows
            if None not in (i, label, v) and None not in v and np.isfinite(v).all()]
    out = set()
    for a, label, v in rows:
        if anchor(a):
            scored = sorted(((-int(w @ v), i, own) for i, own, w in rows if i != a))
            for p, pid, _ in [s for s in scored if s[2] == label][:positives]:
                fit = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
                out |= {(a, pid, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("width, block", [(64, 8192), (64, 37), (5, 50), (1, 8192)])
def test_equals_a_comparison_of_all_pairs(spark, width, block):
    rng = np.random.default_rng(width + block)
    centres = rng.normal(0, 1, (6, width))
    vectors = centres[rng.integers(0, 6, 400)] + rng.normal(0, 0.5, (400, width))
    vectors[50:90] = vectors[50]  # copies tie
    rows = [(n, int(rng.integers(0, 4)), [float(x) for x in v], 7) for n, v in enumerate(vectors / 8)]
    rows += [(1000, None, rows[0][2], 7), (1010, 1, None, 7), (1020, 1, [float("nan")] * width, 7), (1030, 1, [float("inf")] * width, 7),
             (None, 1, rows[0][2], 7), (1040, 1, [None] * width, 7), (1050, 9, rows[0][2], 7)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0, block=block)
    expected = _plain(rows, lambda i: i % 10 == 0)
    assert {tuple(r) for r in got.collect()} == expected and (width == 1 or expected)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("id") == 0).count() == 0
    rows = [(0, 1, [1.0, 1.0], 0), (0, 1, [1.0, 1.0], 0), (1, 1, [1.0], 0), (2, 2, [0.5], 0), (3, 2, [], 0)]
    got = [tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0).collect()]
    assert got == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") == 77).count() == 0


def test_bounds_spare_most_pairs_of_clustered_vectors():
    import pyarrow as pa

    rng = np.random.default_rng(1)
    centres = np.repeat(rng.normal(0, 1, (20, 16)), 4, axis=1)  # smooth vectors, whose segments say much
    vectors = centres[np.arange(2000) % 20] + rng.normal(0, 0.05, (2000, 64))
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array([0] * 2000), pa.array(list(vectors))], ["id", "label", "vector"])
    summaries = np.array(next(_summaries(64, 256.0)(iter([batch])))["summary"].to_pylist())
    left = _within_reach(summaries[0], summaries, np.arange(2000), [(-np.inf, np.inf)], 5, list(LEVELS))
    best = np.argsort(-(np.floor(256 * vectors) @ np.floor(256 * vectors[0])))[:5]
    assert set(best) <= set(left) and len(left) <= 200
