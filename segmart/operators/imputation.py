"""Estimates of missing measures from the known ones of the same row."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmart.functions.columns import is_finite


def _weights(mean: np.ndarray, cov: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(constant, weights, covariance)`` of the expected missing columns, given the known ones."""
    missing = ~known
    weights = cov[np.ix_(missing, known)] @ np.linalg.pinv(cov[np.ix_(known, known)], rcond=1e-9, hermitian=True)
    rest = cov[np.ix_(missing, missing)] - weights @ cov[np.ix_(known, missing)]
    return mean[missing] - weights @ mean[known], weights, rest


def expectation_maximisation(patterns: Sequence[tuple[np.ndarray, int, np.ndarray, np.ndarray]], rounds: int = 100,
                             tolerance: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of a normal distribution from rows with missing values.

    ``patterns`` holds, per set of known columns, a mask of these columns, the number
    of rows, and the rows' sums and sums of products with zeros for what is missing.
    """
    n = sum(rows for _, rows, _, _ in patterns)
    seen = sum(rows * known for known, rows, _, _ in patterns)
    mean = sum(sums for _, _, sums, _ in patterns) / np.maximum(seen, 1)
    square = sum(np.diag(products) for _, _, _, products in patterns) / np.maximum(seen, 1)
    cov = np.diag(np.maximum(square - mean ** 2, 0))
    for _ in range(rounds):
        total, squares = np.zeros_like(mean), np.zeros_like(cov)
        for known, rows, sums, products in patterns:
            constant, weights, rest = _weights(mean, cov, known)
            # Every row's full vector is ``fill @ (1, known values)``.
            fill = np.zeros((len(mean), known.sum() + 1))
            fill[known, 1:] = np.eye(known.sum())
            fill[~known, 0], fill[~known, 1:] = constant, weights
            moments = np.block([[np.array([[rows]]), sums[known][None]], [sums[known][:, None], products[np.ix_(known, known)]]])
            total += fill @ moments[:, 0]
            squares += fill @ moments @ fill.T
            squares[np.ix_(~known, ~known)] += rows * rest
        new_mean = total / n
        new_cov = squares / n - np.outer(new_mean, new_mean)
        moved = max(np.abs(new_mean - mean).max(), np.abs(new_cov - cov).max())
        mean, cov = new_mean, new_cov
        if moved < tolerance:
            break
    return mean, cov


def impute(rows: DataFrame, columns: Sequence[str], trusted: float = 0.995) -> DataFrame:
    """``rows`` with an estimate, finite and not below 0, for each NULL or NaN in ``columns``, and their names in ``estimated``.

    An estimate is the value expected from the row's other columns under a normal
    distribution, fitted by expectation-maximisation.  Only sums per set of
    known columns are gathered for that, at most 2 ** len(columns) of them.
    Values that are infinite, negative or beyond their column's ``trusted``
    quantile are kept but neither shape the fit nor an estimate, since
    such values are often recorded in a wrong unit; estimates stay
    within the same bounds.  A column without usable values gets 0.
    """
    spark = rows.sparkSession
    plain = [F.when(is_finite(F.col(c).cast("double")) & (F.col(c) >= 0), F.col(c).cast("double")) for c in columns]
    tops = [top or 0.0 for top in rows.agg(*[F.percentile_approx(x, trusted, 10_000) for x in plain]).first()]
    usable = [F.when(x <= top, x / (top or 1.0)) for x, top in zip(plain, tops)]
    pattern = sum((F.when(x.isNotNull(), 1 << i).otherwise(0) for i, x in enumerate(usable)), F.lit(0))
    scaled = rows.withColumns({"_x": F.array(*[F.coalesce(x, F.lit(0.0)) for x in usable]), "_pattern": pattern})

    d = len(columns)
    cells = [(i, j) for i in range(d) for j in range(i, d)]
    x = [F.col("_x")[i] for i in range(d)]
    stats = scaled.groupBy("_pattern").agg(F.count("*"), F.array(*[F.sum(v) for v in x]),
                                           F.array(*[F.sum(x[i] * x[j]) for i, j in cells])).orderBy("_pattern").collect()
    patterns = []
    for number, n, sums, products in stats:
        square = np.zeros((d, d))
        for (i, j), value in zip(cells, products):
            square[i, j] = square[j, i] = value
        patterns.append((np.array([number >> i & 1 == 1 for i in range(d)]), n, np.array(sums), square))
    if not patterns:
        return rows.withColumn("estimated", F.array().cast("array<string>"))

    mean, cov = expectation_maximisation(patterns)
    models = []
    for (number, *_), (known, *_) in zip(stats, patterns):
        model = np.zeros((d, d + 1))
        constant, weights, _ = _weights(mean, cov, known)
        model[~known, 0] = constant
        model[np.ix_(~known, np.append(False, known))] = weights
        models.append((number, model.tolist()))
    table = F.broadcast(spark.createDataFrame(models, "_pattern int, _model array<array<double>>"))

    def estimate(i: int) -> Column:
        line = F.col("_model")[i]
        value = sum((line[j + 1] * x[j] for j in range(d)), line[0])
        return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)) * tops[i]

    absent = {c: F.col(c).isNull() | F.isnan(F.col(c).cast("double")) for c in columns}
    names = F.array_compact(F.array(*[F.when(absent[c], F.lit(c)) for c in columns]))
    return scaled.join(table, "_pattern").withColumns(
        {"estimated": names} | {c: F.when(absent[c], estimate(i)).otherwise(F.col(c)) for i, c in enumerate(columns)}
    ).select(*rows.columns, "estimated")
