import datetime as dt

import numpy as np

from segmart.operators.drift import drift, monthly_sketches


def test_drift_is_near_that_of_all_values(spark):
    rng = np.random.default_rng(8)
    months = {dt.date(2024, 1, 1): rng.normal(0, 1, 6000), dt.date(2024, 2, 1): np.where(rng.random(5000) < 0.4, 0.0, rng.normal(1, 2, 5000)),
              dt.date(2024, 5, 1): np.where(rng.random(900) < 0.7, 0.0, 3.0), dt.date(2024, 6, 1): np.array([3.0]), dt.date(2024, 7, 1): np.array([5.0] * 50)}
    rows = [(dt.datetime(m.year, m.month, 1 + i % 28), float(v)) for m, values in months.items() for i, v in enumerate(values)]
    rows += [(dt.datetime(2024, 3, 1), v) for v in (None, float("nan"), float("inf"), float("-inf"))] + [(None, 1.0)]
    got = {r.month: r for r in drift(monthly_sketches(spark.createDataFrame(rows, "t timestamp, fat double").repartition(5), "t", ["fat"])).collect()}
    assert got.keys() == months.keys()
    before = None
    for month, values in months.items():
        r = got[month]
        assert r.n_values == len(values) and r.median in values and r.previous_month == before
        assert max((values < r.median).mean(), (values > r.median).mean()) <= 0.51
        if before:
            places = np.concatenate([values, months[before]])
            share = lambda x: np.searchsorted(np.sort(x), places, "right") / len(x)
            assert abs(r.drift - np.abs(share(values) - share(months[before])).max()) <= 0.02 and 0 <= r.drift <= 1
        else:
            assert r.drift is None
        before = month
