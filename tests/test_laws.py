"""Laws of the clustering and mart jobs, checked on the sf0.01 tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmart.plans import marts


def test_mart_identities(spark, sf001):
    full = {r["id"]: r["stdized_features"] for r in marts.feature_mart(spark, sf001).collect()}
    nokey = {r["id"]: r["stdized_features"] for r in marts.feature_mart_without_key(spark, sf001).collect()}
    centred = {r["id"]: r["features"] for r in marts.scale_centered(spark, sf001).collect()}
    assert full.keys() == nokey.keys() == centred.keys()
    a = np.array([full[i][1:] for i in sorted(full)])
    b = np.array([nokey[i] for i in sorted(full)])
    c = np.array([centred[i] for i in sorted(full)])
    assert np.allclose(a, b, rtol=0, atol=1e-12)
    assert np.allclose(c, b - b.mean(0), atol=1e-9)
    devs = np.array([full[i] for i in sorted(full)]).std(0, ddof=1)
    assert np.all((np.abs(devs - 1) < 1e-9) | (devs == 0))
