"""Whitening against exact rational covariances on small tables with odd rows."""

from fractions import Fraction

import numpy as np
import pytest

from ledgerlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, id string, a int"


def invented_vectors(n: int = 300, width: int = 7) -> list:
    rng = np.random.default_rng(8)
    found = (rng.normal(0, 1, (n, width)) @ rng.normal(0, 1, (width, width)) + 5).astype(np.float32).tolist()
    return found + [found[0]] * 90 + [None, [], [None] * width, [float("nan")] * width,
                                      [1.0] * (width - 1) + [float("inf")], [1.0, 2.0]]


def by_brute_force(vectors: list, width: int):
    """Whole vectors with their ids, and exact covariances of the distinct ones."""
    whole = {i: tuple(int(np.floor(256 * float(c))) for c in v) for i, v in enumerate(vectors)
             if v and len(v) == width and None not in v and np.isfinite(v).all()}
    fitted = sorted(set(whole.values()))
    n, sums = len(fitted), [sum(c) for c in zip(*fitted)]
    centred = [[Fraction(c) - Fraction(s, n) for c, s in zip(v, sums)] for v in fitted]
    covariance = np.array([[float(sum(v[a] * v[b] for v in centred) / n) for b in range(width)] for a in range(width)])
    return whole, n, sums, covariance


def test_whitened_vectors(spark):
    vectors = invented_vectors()
    whole, n, sums, covariance = by_brute_force(vectors, 7)
    table = spark.createDataFrame([(i, v, "t", "u", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(4)
    found = whitening.whiten(table).collect()
    assert len(found) == 4 * len(whole) and {r.vec_id for r in found} == set(whole)
    values, axes = np.linalg.eigh(covariance)
    by_component = {k: [r for r in found if r.component == k] for k in range(1, 5)}
    for k, rows in by_component.items():
        axis, value = axes[:, -k], values[-k]
        expected = {i: (np.array(x) - np.array(sums) / n) @ axis / np.sqrt(value) for i, x in whole.items()}
        sign = np.sign(rows[0].whitened * expected[rows[0].vec_id])
        for r in rows:
            assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(whole[r.vec_id], sums))
            assert abs(r.whitened - sign * expected[r.vec_id]) < 1e-9
            assert abs(r.explained - value / np.trace(covariance)) < 1e-9 and r.identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    vectors = [[2.0 ** 30 + i, float(i % 3), -(2.0 ** 31) * i] for i in range(20)]
    whole, n, sums, _ = by_brute_force(vectors, 3)
    found = whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert all(r.deviation == sum((n * c - s) ** 2 for c, s in zip(whole[r.vec_id], sums)) for r in found)
    assert found[0].identity_error < 1e-4


@pytest.mark.parametrize("vectors,rows", [([], 0), ([None, []], 0), ([[1.0, 2.0]] * 3, 6), ([[1.0, 2.0], [1.0, 4.0]], 4)])
def test_tables_without_spread(spark, vectors, rows):
    found = whitening.whiten(spark.createDataFrame([(None, v) for v in vectors], "vec_id long, embedding array<float>")).collect()
    assert len(found) == rows
    assert all((r.whitened is None) == (r.explained == 0) for r in found)
