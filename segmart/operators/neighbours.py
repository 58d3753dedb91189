"""Nearest neighbours among the points that share a tag and have a better grade."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmart.operators.joins import attach_small
from segmart.sources.tables import store


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances, summed element by element so that no digits cancel."""
    apart = np.zeros((len(points), len(others)))
    for a, b in zip(points.T, others.T):
        apart += (a[:, None] - b) ** 2
    return apart


def better_neighbours(points: DataFrame, visits: int = 12, most_cells: int = 1000, tile: int = 1000) -> DataFrame:
    """``id``, ``grade``, ``alternative_id`` and squared ``distance`` of a near point with a common tag and a lower grade.

    ``points`` has ``id``, an integer ``grade`` from 0 to 126, ``tags`` and
    ``features`` (arrays of equal length).  Every point that has such a neighbour gets one, nearly always the nearest.

    Some of the points, at most ``most_cells``, serve as the centres of cells.
    For each of its tags a point visits the ``visits`` nearest cells that hold a
    better one.  Cells with more than ``tile`` points are compared in tiles, so no task gets a whole tag or cell.
    """
    cells = min(most_cells, 8 + math.isqrt(points.count()))
    centres = np.array([r["features"] for r in points.orderBy(F.xxhash64("id"), "id").limit(cells).select("features").collect()])

    def home(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            near = [_distances(np.stack(part), centres).argmin(1) for _, part in frame["features"].groupby(np.arange(len(frame)) // 1000)]
            yield frame.assign(cell=np.concatenate(near) if near else [])

    placed = store(points.select("id", "grade", "features", F.explode(F.array_distinct("tags")).alias("tag"))
                   .mapInPandas(home, "id bigint, grade int, features array<double>, tag string, cell int"), "tagged_points")
    # The best grade in each cell of a tag, 127 where it holds no point.
    best = placed.groupBy("tag", "cell").agg(F.min("grade").alias("grade")).groupBy("tag").agg(
        F.map_from_entries(F.collect_list(F.struct("cell", "grade"))).alias("grades"))
    best = best.select("tag", F.transform(F.sequence(F.lit(0), F.lit(max(len(centres), 1) - 1)), lambda cell: F.coalesce(
        F.try_element_at("grades", cell.cast("int")), F.lit(127)).cast("tinyint")).alias("best"))

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby(np.arange(len(frame)) // 1000):
                apart = _distances(np.stack(part["features"]), centres)
                apart[np.stack(part["best"]) >= part["grade"].to_numpy()[:, None]] = np.inf
                order = np.argsort(apart, 1, kind="stable")[:, :visits]
                row, rank = np.nonzero(np.isfinite(np.take_along_axis(apart, order, 1)))
                yield part.drop(columns=["best", "cell"]).iloc[row].assign(cell=order[row, rank])

    asking = store(attach_small(placed, best, ["tag"], salt_by=["id"], max_rows=10_000).select("id", "grade", "features", "tag", "cell", "best")
                   .mapInPandas(visit, "id bigint, grade int, features array<double>, tag string, cell int"), "cell_visits")
    tiles = lambda rows, name: rows.groupBy("tag", "cell").agg(F.ceil(F.count("*") / tile).cast("int").alias(name))
    sizes = tiles(placed, "own").join(tiles(asking, "guests"), ["tag", "cell"])
    slot = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sized = lambda rows: attach_small(rows, sizes, ["tag", "cell"], salt_by=["id"])
    keys = ["tag", "cell", "i", "j"]
    own = sized(placed).withColumn("i", slot("own")).withColumn("j", each("guests")).select(*keys, "id", "grade", "features")
    guests = sized(asking).withColumn("j", slot("guests")).withColumn("i", each("own")).select(*keys, "id", "grade", "features")

    def compare(guests: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if guests.empty or own.empty:
            return pd.DataFrame({"id": [], "grade": [], "alternative_id": [], "distance": []})
        apart = _distances(np.stack(guests["features"]), np.stack(own["features"]))
        apart[own["grade"].to_numpy() >= guests["grade"].to_numpy()[:, None]] = np.inf
        nearest = apart.argmin(1)
        found = pd.DataFrame({"id": guests["id"], "grade": guests["grade"], "alternative_id": own["id"].to_numpy()[nearest],
                              "distance": apart.min(1)})
        return found[np.isfinite(found["distance"])]

    found = guests.groupBy(*keys).cogroup(own.groupBy(*keys)).applyInPandas(
        compare, "id bigint, grade int, alternative_id bigint, distance double")
    nearest = F.min(F.struct("distance", "alternative_id")).alias("nearest")
    return found.groupBy("id", "grade").agg(nearest).select("id", "grade", "nearest.alternative_id", "nearest.distance")
