import math

import pytest
from pyspark.sql import functions as F
from segmart.plans.marts import build_mart

INF = float("inf")
NAN = float("nan")


def test_scaler_sample_deviation_no_centring(spark):
    df = spark.createDataFrame([(1, 2.0, 7.0), (2, 4.0, 7.0), (3, 6.0, 7.0)], "id bigint, a double, b double")
    mart, model = build_mart(df, "id", ["a", "b"], include_key=False)
    got = [r["stdized_features"] for r in mart.orderBy("id").collect()]
    assert got == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]
    assert model.stds[0] == 2.0


def test_mart_laws_unit_deviation_and_scale_invariance(spark):
    rows = [(i, float(i % 7), float((i * 3) % 11), None if i % 5 == 0 else float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, c double")
    mart, _ = build_mart(df, "id", ["a", "b", "c"], include_key=False)
    devs = mart.select(*[F.stddev_samp(F.element_at("stdized_features", j + 1)) for j in range(3)]).first()
    assert all(abs(d - 1.0) < 1e-12 for d in devs)
    scaled = df.select("id", *[(F.col(c) * 3.5).alias(c) for c in ["a", "b", "c"]])
    mart2, _ = build_mart(scaled, "id", ["a", "b", "c"], include_key=False)
    a = {r["id"]: r["stdized_features"] for r in mart.collect()}
    b = {r["id"]: r["stdized_features"] for r in mart2.collect()}
    assert all(abs(x - y) < 1e-12 for k in a for x, y in zip(a[k], b[k]))
