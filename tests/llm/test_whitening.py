"""Whitening against a plain computation of all rows."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstar.llm import whitening

SCHEMA = "id long, vector array<float>"


def brute_force(rows, components, weigh=True):
    """Grid vectors, the sums and the covariance over every usable row, in exact fractions."""
    grid = {i: [int(np.floor(1024 * float(np.float32(c)))) + 100_000 for c in v] for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all()}
    fit = list(grid.values()) if weigh else [list(x) for x in set(map(tuple, grid.values()))]
    n, total = len(fit), [sum(c) for c in zip(*fit)]
    mean = [Fraction(s, n) for s in total]
    centred = np.array([[float(c - m) for c, m in zip(x, mean)] for x in fit])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    own = {i: np.array([float(c - m) for c, m in zip(x, mean)]) for i, x in grid.items()}
    return n, {i: sum((n * c - s) ** 2 for c, s in zip(grid[i], total)) for i in grid}, {
        i: d @ directions[:, order] / np.sqrt(values[order]) for i, d in own.items()}, values[order] / values.sum()


@pytest.mark.parametrize("weigh", [True, False])
def test_whitening_equals_a_plain_computation(spark, weigh):
    rng = np.random.default_rng(2)
    # made-up vectors: a third of the rows are one vector, some are unusable
    rows = [(i, (rng.normal(size=12) * np.arange(1, 13)).tolist()) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(200)]
    rows += [(900, None), (901, [None] + [1.0] * 11), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, []),
             (905, [1.0, 2.0])]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("clash") for c in ("x", "key", "weight", "n")})
    got = whitening.whiten(df, 5, weigh).collect()
    n, deviation, expected, explained = brute_force([r for r in rows if r[0] < 904], 5, weigh)
    assert len(got) == 600 * 5 and {r.n for r in got} == {n}
    signs = {c: np.sign(expected[0][c - 1]) for c in range(1, 6)}
    flips = {r.component: np.sign(r.whitened) * signs[r.component] for r in got if r.id == 0}
    for r in got:
        assert int(r.deviation) == deviation[r.id]
        assert abs(r.whitened - flips[r.component] * expected[r.id][r.component - 1]) < 1e-9
        assert abs(r.explained - explained[r.component - 1]) < 1e-9
        assert r.identity_error < 1e-9


def test_whitening_of_few_equal_and_no_vectors(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], SCHEMA)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (2, [3.0, 4.0])], SCHEMA)).collect()
    assert sorted((r.id, r.component) for r in line) == [(1, 1), (2, 1), (2, 1)]


def test_deviations_are_exact_beyond_64_bits():
    offsets = np.array([[3, -5], [2**40, 7]])
    for n, rest in [(10**12, [5, 10**11]), (3, [1, 2])]:
        assert whitening.deviations(offsets, rest, n) == [
            sum((n * int(c) - r) ** 2 for c, r in zip(row, rest)) for row in offsets]
