"""Hard negatives against a comparison of every anchor with every row."""

import math
import random

import pytest
from pyspark.sql import functions as F

from carryover.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def brute_force(rows, k=5, percent=80):
    whole = {}
    clean = []
    for vec_id, label, vector, _ in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        clean.append((vec_id, label, [math.floor(256 * x) for x in vector]))
    out = set()
    for anchor, label, vector in clean:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in clean)
        positives = [(i, -s) for s, i, l in scored if l == label and i != anchor][:k]
        for positive, p in positives:
            inside = [(i, -s) for s, i, l in scored if l != label and percent * p <= -100 * s <= 100 * p][:k]
            out |= {(anchor, positive, r, i, p, s) for r, (i, s) in enumerate(inside, 1)}
    return out


def exact_floats(rng, n, spread):
    """Components that a 32-bit float holds exactly, so both sides see the same numbers."""
    return [rng.randrange(-spread, 2 * spread) / 512 for _ in range(n)]


@pytest.mark.parametrize("spread,block", [(3, 4096), (200, 7), (100_000, 4096)])
def test_against_all_pairs(spark, monkeypatch, spread, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = random.Random(spread)
    rows = [(i, rng.randrange(3), exact_floats(rng, 6, spread), "x") for i in range(400)]
    rows += [(500 + i, 1, rows[10][2], "copy") for i in range(9)]  # many equal scores
    rows += [(600, None, [1.0] * 6, ""), (610, 1, None, ""), (620, 1, [1.0, None] * 3, ""), (630, 1, [float("inf")] * 6, "")]
    rows += [(640, 2, [0.5, 0.25], "short"), (650, 7, [0.5] * 6, "alone"), (None, 1, [0.5] * 6, "")]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0).collect()
    expected = brute_force(rows)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100


def test_empty_table(spark):
    found = hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0)
    assert found.columns[:4] == ["anchor_id", "positive_id", "rank", "negative_id"] and found.collect() == []
