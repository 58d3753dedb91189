import numpy as np
import pytest
from pyspark.sql import functions as F

from segmart.config import MEASURES
from segmart.operators.imputation import expectation_maximisation, impute
from segmart.plans.dump import rule_flags
from segmart.sources.tables import read_table, store


def test_fit_without_missing_values_is_the_plain_mean_and_covariance():
    x = np.random.default_rng(1).normal(size=(50, 3)) @ np.array([[1, 2, 0], [0, 1, 1], [0, 0, 1]])
    mean, cov = expectation_maximisation([(np.ones(3, bool), 50, x.sum(0), x.T @ x)])
    assert np.allclose(mean, x.mean(0)) and np.allclose(cov, np.cov(x.T, bias=True))


def test_odd_rows_have_finite_estimates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, float(i), 2.0 * i, None) for i in range(1, 200)] + [(200, None, 100.0, None), (201, 50.0, nan, nan), (201, 50.0, nan, nan),
                                                                   (202, None, None, None), (203, inf, None, None), (204, -5.0, 8.0, None)]
    out = impute(spark.createDataFrame(rows, "id int, a double, b double, c double"), ["a", "b", "c"])
    assert out.columns == ["id", "a", "b", "c", "estimated"] and out.count() == len(rows)
    got = {r.id: r for r in out.collect()}
    assert got[200].a == pytest.approx(50, rel=0.02) and got[201].b == pytest.approx(100, rel=0.02)
    assert got[200].estimated == ["a", "c"] and got[7].estimated == ["c"] and all(r.c == 0 for r in got.values())
    assert got[203].a == inf and got[204].a == -5 and got[204].b == 8
    assert all(0 <= v < inf for v in (got[202].a, got[202].b, got[203].b))
    empty = impute(spark.createDataFrame([], "a double, b double"), ["a", "b"])
    assert empty.count() == 0 and empty.columns == ["a", "b", "estimated"]


def test_hidden_values_are_nearer_than_zero_or_the_mean(spark, sf001):
    dump = read_table(spark, sf001, "product_dump").select(*MEASURES)
    broken = F.lit(False)
    for flag in rule_flags(dump).values():
        broken = broken | F.coalesce(flag, F.lit(False))
    dump = store(dump.withColumns({"sound": ~broken, "n": F.monotonically_increasing_id()}), "hidden")
    for i, c in enumerate(MEASURES[1:]):
        hide = (F.xxhash64("n", F.lit(i)) % 10 == 0) & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
        hidden = store(dump.withColumns({"true": F.when(hide, F.col(c)), c: F.when(~hide, F.col(c))}), "hidden")
        mean = hidden.where("sound").agg(F.avg(F.when(~F.isnan(c), F.col(c)))).first()[0]
        error, of_zero, of_mean = impute(hidden, MEASURES).where("sound AND true IS NOT NULL").agg(
            F.avg(F.abs(F.col(c) - F.col("true"))), F.avg("true"), F.avg(F.abs(F.col("true") - mean))).first()
        print(c, error, of_zero, of_mean)
        assert error < min(of_zero, of_mean), c
