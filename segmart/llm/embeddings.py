"""Near-duplicate vectors through an inverted multi-index.

Unit vectors are cut in halves, and each half has its own codebook, so that a few
centres form a fine grid of cells.  Every vector lies in the cell of its nearest
centres and visits the cells nearest to it, in the order of their summed
distances, until the wanted share of its neighbours must lie in them.  Vectors
that meet in a cell are verified by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.llm.common import sample_rows, stored
from segmart.operators.components import components, smallest_ids
from segmart.operators.joins import attach_small
from segmart.sources.tables import read_table


def codebook(points: np.ndarray, size: int, rng: np.random.Generator, steps: int = 15) -> np.ndarray:
    """``size`` centres of the points by Lloyd's algorithm."""
    centres = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(steps):
        nearest = ((points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)).argmin(1)
        for i in np.unique(nearest):
            centres[i] = points[nearest == i].mean(0)
    return centres


def nearest_cells(left: np.ndarray, right: np.ndarray, count: int) -> list[int]:
    """The ``count`` cells of the product grid with the least sum of distances, in that order."""
    a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, cells = [(left[a[0]] + right[b[0]], 0, 0)], []
    while heap and len(cells) < count:
        _, i, j = heapq.heappop(heap)
        cells.append(int(a[i]) * len(right) + int(b[j]))
        if j + 1 < len(b):
            heapq.heappush(heap, (left[a[i]] + right[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (left[a[i + 1]] + right[b[0]], i + 1, 0))
    return cells


def unit(vectors: list | pd.Series) -> np.ndarray:
    points = np.stack([np.asarray(v, float) for v in vectors])
    points /= np.abs(points).max(1, keepdims=True)  # squares of extreme components stay finite
    return points / np.sqrt((points ** 2).sum(1, keepdims=True))


class Grid:
    """Codebooks of both halves, and how many cells to visit for the wanted recall."""

    def __init__(self, sample: np.ndarray, centres: int, cosine: float, recall: float, seed: int = 42):
        rng, self.half = np.random.default_rng(seed), sample.shape[1] // 2
        self.books = [codebook(part, centres, rng) for part in (sample[:, :self.half], sample[:, self.half:])]
        # Neighbours exactly as far away as allowed, in random directions, need the most cells.
        away = rng.normal(size=sample.shape)
        away -= (away * sample).sum(1, keepdims=True) * sample
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        other = cosine * sample + (1 - cosine ** 2) ** 0.5 * away
        cells = len(self.books[0]) * len(self.books[1])
        ranks = sorted(order.index(there[0]) + 1 for order, there in zip(self.cells(sample, cells), self.cells(other, 1)))
        self.visits = ranks[min(int(recall * len(ranks)), len(ranks) - 1)]

    def cells(self, points: np.ndarray, count: int) -> list[list[int]]:
        apart = [((part[:, None] - book) ** 2).sum(2) for part, book in
                 zip((points[:, :self.half], points[:, self.half:]), self.books)]
        return [nearest_cells(a, b, count) for a, b in zip(*apart)]


def tile_links(own: pd.DataFrame, guests: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Linked copies of each vector in a tile, and links enough to keep connected vectors connected.

    ``own`` vectors lie in the cell and ``guests`` visit it.  A pair that meets
    in both its cells counts in the smaller one.
    """
    close = unit(own["vector"]) @ unit(guests["vector"]).T >= cosine
    a, b = own["node"].to_numpy()[:, None], guests["node"].to_numpy()
    cell, home = own["home"].iloc[0], guests["home"].to_numpy()
    visited = np.stack([np.isin(home, visits) for visits in own["cells"]])  # the own vector visits the guest's cell
    close &= np.where(home == cell, a < b, ~visited | (cell < home))
    at, other = np.nonzero(close)
    a, b = own["node"].to_numpy()[at], guests["node"].to_numpy()[other]
    links = pd.DataFrame({"node": np.concatenate([a, b]), "least": np.concatenate([b, a]), "n": np.concatenate(
        [guests["copies"].to_numpy()[other], own["copies"].to_numpy()[at]])})
    root = {n: n for n in links["node"].unique()}
    table, (left, right) = np.array(sorted(root)), (np.searchsorted(sorted(root), x) for x in (a, b))
    label = np.arange(len(table))
    while True:  # spread the smallest label along the links
        new = label.copy()
        np.minimum.at(new, left, label[right])
        np.minimum.at(new, right, label[left])
        new = new[new]
        if (new == label).all():
            break
        label = new
    counts = links.groupby("node")["n"].sum()
    return pd.DataFrame({"node": table, "least": table[label], "n": counts.reindex(table).to_numpy()})


def near_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                 cosine: float = 0.98, recall: float = 0.99, centres: int = 12, sample: int = 2000, tile: int = 1000) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link if they share a group that is not NULL and their cosine in
    double precision is ``cosine`` or more.  NULL, empty and zero vectors and
    those with NULL or non-finite components link with nothing, nor do vectors
    of different length.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the
    row of that id.  Repeated rows are vectors of their own; a NULL id never is
    a component's id unless it stands alone.

    The codebooks are fitted on ``sample`` vectors; all vectors are indexed.
    Equal vectors are folded into one before the search, and cells with more
    than ``tile`` vectors are compared in tiles, so that no task gets a whole cell.
    """
    rows = stored(rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(group_col).alias("part"),
                              F.transform(F.col(vector_col).cast("array<double>"), lambda x: x + F.lit(0.0)).alias("vector")), "vectors")
    usable = (F.col("part").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
              & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    distinct = stored(rows.where(usable).groupBy("part", "vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
                      .withColumns({"length": F.size("vector"), "node": F.monotonically_increasing_id()}), "distinct_vectors")
    found = []
    for (length,) in distinct.select("length").distinct().orderBy("length").collect():
        same = distinct.where(F.col("length") == length)
        grid = Grid(unit([r["vector"] for r in sample_rows(same, "node", sample).select("vector").collect()]), centres, cosine, recall)
        found.append(linked_tiles(same, grid, cosine, tile))
    if found:
        tiles = found[0]
        for more in found[1:]:
            tiles = tiles.union(more)
        tiles = stored(tiles, "vector_links")
        linked = components(tiles.select(F.col("node").alias("u"), F.col("least").alias("v")))
        degrees = tiles.groupBy("node").agg(F.sum("n").alias("n"))
        distinct = distinct.join(degrees, "node", "left").join(smallest_ids(linked, distinct.select("node", "least")), "node", "left")
    else:
        distinct = distinct.withColumns({"n": F.lit(0), "component_id": F.lit(None).cast("bigint")})
    classes = distinct.select(F.col("part").alias("p"), F.col("vector").alias("v"),
                              (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).cast("bigint").alias("n_links"),
                              F.coalesce("component_id", "least").alias("component_id"))
    return (rows.join(classes, (F.col("part") == F.col("p")) & (F.col("vector") == F.col("v")), "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def linked_tiles(vectors: DataFrame, grid: Grid, cosine: float, tile: int) -> DataFrame:
    """``(node, least, n)`` of all links between distinct vectors that meet in a cell."""
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cells = grid.cells(unit(frame["vector"]), grid.visits) if len(frame) else []
            yield frame.assign(cells=cells, home=[c[0] for c in cells])

    kind = vectors.schema["part"].dataType.simpleString()
    placed = stored(vectors.select("part", "vector", "node", "copies").mapInPandas(
        place, f"part {kind}, vector array<double>, node bigint, copies bigint, cells array<int>, home int"), "vector_cells")
    visits = placed.withColumn("cell", F.explode("cells")).withColumn("is_own", F.col("cell") == F.col("home"))
    sizes = visits.groupBy("part", "cell").agg(
        F.ceil(F.count_if("is_own") / tile).cast("int").alias("own_tiles"), F.ceil(F.count("*") / tile).cast("int").alias("all_tiles"))
    visits = attach_small(visits, sizes, ["part", "cell"], salt_by=["node"], max_rows=10_000).where("own_tiles > 0")
    spread = lambda tiles: F.sequence(F.lit(0), F.col(tiles) - 1)
    slot = lambda tiles: F.array(F.pmod(F.xxhash64("node"), F.col(tiles)).cast("int"))
    keys = ["part", "cell", "i", "j"]
    own = visits.where("is_own").withColumn("i", F.explode(slot("own_tiles"))).withColumn("j", F.explode(spread("all_tiles")))
    guests = (visits.withColumn("is_own", F.lit(False))
              .withColumn("j", F.explode(slot("all_tiles"))).withColumn("i", F.explode(spread("own_tiles"))))
    columns = [*keys, "is_own", "node", "copies", "vector", "home", "cells"]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["is_own"].astype(bool)
        if own.all() or not own.any():
            return pd.DataFrame({"node": [], "least": [], "n": []}, dtype="int64")
        return tile_links(rows[own], rows[~own], cosine)

    return own.select(columns).union(guests.select(columns)).groupBy(*keys).applyInPandas(
        compare, "node bigint, least bigint, n bigint")


def duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every stored embedding, compared within its label."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
