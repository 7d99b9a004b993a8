"""Mined negatives against a brute-force search. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from netspend.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label long"


def by_hand(rows, anchors):
    usable = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows
              if v is not None and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, v, y in usable:
        if i not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, w, z in usable if j != i)
        for p, j, _ in [s for s in scored if s[2] == y][:5]:
            fits = [s for s in scored if s[2] != y and -50 * p <= -100 * s[0] <= -95 * p][:3]
            out |= {(i, j, rank + 1, s[1], -p, -s[0]) for rank, s in enumerate(fits)}
    return out


@pytest.mark.parametrize("scattered", [True, False])
def test_against_all_pairs(spark, monkeypatch, scattered):
    monkeypatch.setattr(hard_negatives, "TASK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "TASK_ANCHORS", 20)
    rng = np.random.RandomState(3)
    centres = rng.normal(size=(8, 21))
    points = rng.normal(size=(400, 21)) if scattered else centres[rng.randint(8, size=400)] + rng.normal(size=(400, 21)) / 3
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    points[50:60] = points[49]                                   # ties
    rows = [(i, [float(x) for x in p], int(i * 7 % 3) if i % 11 else 9) for i, p in enumerate(points)]
    rows += [(1000, None, 1), (1001, [1.0, None] + [0.0] * 19, 1), (1002, [float("nan")] * 21, 1), (1003, [0.0] * 21, 1),
             (1004, rows[0][1], None), (1005, [0.1] * 21, 77), (1006, [0.5] * 3, 1)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'mine' as window", "1 as norm")
    anchors = [i for i, _, _ in rows if i % 10 == 0 or i > 1000]
    got = hard_negatives.mine(df.where(df.vec_id.isin(anchors)), df).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == by_hand(rows, anchors)


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(df, df).collect() == []


def test_pairs_above_limits():
    rng = np.random.RandomState(1)
    rows, anchors = np.floor(rng.normal(size=(300, 40)) * 50), np.floor(rng.normal(size=(70, 40)) * 50)
    exact = anchors @ rows.T
    for limit in (-1e9, 0, 20_000, 60_000):
        limits = limit + rng.randint(0, 9000, 70)
        found = {(a, r, s) for part in hard_negatives.pairs_above(anchors, limits, rows) for a, r, s in zip(*part)}
        assert found == {(a, r, exact[a, r]) for a, r in zip(*np.nonzero(exact >= limits[:, None]))}
