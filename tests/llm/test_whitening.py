"""Whitened vectors against sums of Python's exact fractions."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from concordia.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def vectors(scale=1.0):
    """Made-up vectors: repeated ones, and some that can't take part."""
    draw = random.Random(3)
    rows = [[draw.gauss(0, s) * scale for s in (3, 2, 1, 0.5)] for _ in range(200)]
    for row in rows:
        row[3] += row[0]
    rows = [list(map(float, np.float32(r))) for r in [*rows, *rows[:50], *[rows[7]] * 90]]
    odd = [None, [], [1.0, None, 2.0, 3.0], [1.0, math.nan, 2.0, 3.0], [math.inf, 1.0, 2.0, 3.0], [1.0, 2.0]]
    return rows, odd


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_equals_exact_fractions(spark, scale):
    rows, odd = vectors(scale)
    df = spark.createDataFrame([(i, v, "a") for i, v in enumerate([*rows, *odd])], SCHEMA).repartition(3)
    got = {}
    for r in whitening.whiten(df, 3).collect():
        got.setdefault(r.vec_id, []).append(r)
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in rows]
    fit = sorted(set(map(tuple, x)))
    n, size = len(fit), range(4)
    sums = [sum(v[i] for v in fit) for i in size]
    centred = [[Fraction(n * v[i] - sums[i], n) for i in size] for v in fit]
    cov = np.array([[float(sum(c[i] * c[j] for c in centred) / n) for j in size] for i in size])
    values, axes = np.linalg.eigh(cov)
    assert sorted(got) == list(range(len(rows)))
    for i, found in got.items():
        found.sort(key=lambda r: r.component)
        assert [r.component for r in found] == [1, 2, 3]
        for r in found:
            away = np.array([float(Fraction(n * x[i][d] - sums[d], n)) for d in size])
            assert abs(r.whitened) == pytest.approx(abs(away @ axes[:, -r.component]) / values[-r.component] ** 0.5, abs=1e-9)
            assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
            assert r.n == n and r.deviation == sum((n * x[i][d] - sums[d]) ** 2 for d in size)
            assert r.identity_error < 1e-9


def test_nothing_to_whiten(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "a")], SCHEMA)
    assert whitening.whiten(one).count() == 0
    assert whitening.whiten(one.limit(0)).count() == 0
