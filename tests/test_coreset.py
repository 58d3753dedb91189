import statistics
import tracemalloc

import numpy as np
import pytest

from segmart.operators.coreset import condense, fit_summary, summarise


def test_condensed_points_keep_weight_mean_and_total_spread():
    rng = np.random.default_rng(3)
    x, w = rng.normal(size=(4000, 3)) * [1, 5, 100], rng.integers(1, 4, 4000).astype(float)
    points, weights, spread = condense(x, w, np.zeros(4000), 300, rng)
    assert len(points) <= 300 and weights.sum() == pytest.approx(w.sum())
    mean = np.average(x, axis=0, weights=w)
    assert np.allclose(np.average(points, axis=0, weights=weights), mean)
    around = (weights * ((points - mean) ** 2).sum(1)).sum() + spread.sum()
    assert around == pytest.approx((w * ((x - mean) ** 2).sum(1)).sum())


def test_condensing_takes_little_memory():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(12_000, 11))
    tracemalloc.start()
    condense(x, np.ones(12_000), np.zeros(12_000), 2000, rng)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6


def test_few_distinct_points_are_kept_exactly(spark):
    rows = [([float(i % 3), 1.0],) for i in range(90)]
    summary = summarise(spark.createDataFrame(rows, "features array<double>").repartition(40), merged=3)
    assert sorted((tuple(r.features), r.weight, r.spread) for r in summary.collect()) == [((i, 1.0), 30.0, 0.0) for i in (0.0, 1.0, 2.0)]
    got = {r.k: r for r in fit_summary(summary, [2, 5]).collect()}
    assert len(got[2].centres) == 2 and len(got[5].centres) == 3 and got[5].cost == 0 and got[2].cost == pytest.approx(15)
    assert fit_summary(summarise(spark.createDataFrame([], "features array<double>")), [2]).count() == 0
