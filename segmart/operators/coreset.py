"""k-means for many k from one reading of the points, by way of a small weighted summary."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmart.sources.tables import store

SUMMARY = "features array<double>, weight double, spread double"


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    apart = (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)
    return np.maximum(apart, 0)


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centre and the squared distance to it, in memory for a million distances."""
    near, apart = np.empty(len(points), np.int64), np.empty(len(points))
    rows = max(1, 1_000_000 // len(centres))
    for start in range(0, len(points), rows):
        block = _squares(points[start:start + rows], centres)
        near[start:start + rows], apart[start:start + rows] = block.argmin(1), block.min(1)
    return near, apart


def _pick(points: np.ndarray, weights: np.ndarray, size: int, steps: int, rng: np.random.Generator) -> np.ndarray:
    """Up to ``size`` of the points, far ones likelier, chosen in ``steps`` draws; fewer only if the rest are copies."""
    chosen = [int(rng.choice(len(points), p=weights / weights.sum()))]
    apart = ((points - points[chosen[0]]) ** 2).sum(1)
    while len(chosen) < size and (apart > 0).any():
        far = weights * apart
        n = min(-(-size // steps), size - len(chosen), int((far > 0).sum()))
        new = rng.choice(len(points), n, replace=False, p=far / far.sum())
        chosen.extend(new)
        apart = np.minimum(apart, _nearest(points, points[new])[1])
        apart[new] = 0
    return np.array(chosen)


def condense(points: np.ndarray, weights: np.ndarray, spread: np.ndarray, size: int, rng: np.random.Generator):
    """At most ``size`` weighted means of near points, each with the sum of squares around it."""
    points, group = np.unique(points, axis=0, return_inverse=True)
    group = group.ravel()
    weights, spread = np.bincount(group, weights), np.bincount(group, spread)
    if len(points) <= size:
        return points, weights, spread
    middle = np.average(points, axis=0, weights=weights)
    points = points - middle
    near, _ = _nearest(points, points[_pick(points, weights, size, 16, rng)])
    _, near = np.unique(near, return_inverse=True)
    total = np.bincount(near, weights)
    means = np.stack([np.bincount(near, weights * column) / total for column in points.T], 1)
    inside = weights * ((points - means[near]) ** 2).sum(1)
    return means + middle, total, np.bincount(near, spread + inside)


def _condense_rows(batches: Iterator[pd.DataFrame], size: int, seed: Sequence[int]) -> pd.DataFrame:
    """One summary of all rows, in memory for a few times ``size`` rows."""
    rng = np.random.default_rng(seed)
    held, n = [], 0
    for batch in batches:
        for start in range(0, len(batch), 3 * size):
            part = batch.iloc[start:start + 3 * size]
            held.append((np.stack(part["features"]), part["weight"].to_numpy(), part["spread"].to_numpy()))
            n += len(part)
            if n > 3 * size:
                held = [condense(*map(np.concatenate, zip(*held)), size, rng)]
                n = len(held[0][0])
    if not held:
        return pd.DataFrame({"features": pd.Series(dtype=object), "weight": [], "spread": []})
    points, weights, spread = condense(*map(np.concatenate, zip(*held)), size, rng)
    return pd.DataFrame({"features": list(points), "weight": weights, "spread": spread})


def summarise(points: DataFrame, features: str = "features", size: int = 4000, seed: int = 42, merged: int = 16) -> DataFrame:
    """A stored summary of at most ``size`` weighted points: ``(features, weight, spread)``.

    ``spread`` is the sum of squared distances of a point's members to it, so that
    the cost of any centres can be told from the summary.  The points are read
    once: each task condenses its partition, then ``merged`` summaries at a time
    are condensed to one.  Points that are all the same, or few, are kept exactly.
    """
    def of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        yield _condense_rows(batches, size, [seed, part]).assign(part=part)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0]) // merged
        rows = rows.assign(order=rows["features"].map(tuple)).sort_values(["part", "order"])
        return _condense_rows(iter([rows]), size, [seed, part]).assign(part=part)

    single = points.select(F.col(features).alias("features"), F.lit(1.0).alias("weight"), F.lit(0.0).alias("spread"))
    parts = store(single.mapInPandas(of_partition, SUMMARY + ", part int"), "summaries")
    while (parts.agg(F.max("part")).first()[0] or 0) > 0:
        parts = store(parts.groupBy(F.floor(F.col("part") / merged)).applyInPandas(merge, SUMMARY + ", part int"), "summaries")
    return parts.drop("part")


def weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator, updates: int = 50):
    """``(cost, centres)`` of one k-means fit of weighted points."""
    centres = points[_pick(points, weights, k, k, rng)]
    for _ in range(updates):
        near = _squares(points, centres).argmin(1)
        total = np.bincount(near, weights, len(centres))
        sums = np.stack([np.bincount(near, weights * column, len(centres)) for column in points.T], 1)
        moved = np.where(total[:, None] > 0, sums / np.maximum(total, 1e-300)[:, None], centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return float((weights * _squares(points, centres).min(1)).sum()), centres


def fit_summary(summary: DataFrame, ks: Sequence[int], seed: int = 42, restarts: int = 20) -> DataFrame:
    """The best of ``restarts`` k-means fits for each k, with its cost over all summarised points: ``(k, centres, cost)``.

    There are fewer than k centres only if there are fewer distinct points.  An empty summary gives no rows.
    """
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        k = int(rows["k"].iloc[0])
        rows = rows.assign(order=rows["features"].map(tuple)).sort_values("order")
        points, weights = np.stack(rows["features"]), rows["weight"].to_numpy()
        middle = np.average(points, axis=0, weights=weights)
        rng = np.random.default_rng([seed, k])
        cost, centres = min((weighted_kmeans(points - middle, weights, k, rng) for _ in range(restarts)), key=lambda f: f[0])
        return pd.DataFrame({"k": [k], "centres": [(centres + middle).tolist()], "cost": [cost + rows["spread"].sum()]})

    each = summary.withColumn("k", F.explode(F.array(*[F.lit(int(k)) for k in ks])))
    return each.groupBy("k").applyInPandas(fit, "k int, centres array<array<double>>, cost double")
