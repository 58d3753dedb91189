"""Regions of a plane where points crowd together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmart.operators.components import components
from segmart.sources.tables import store

# Cells per radius.  Finer cells settle more points by counts alone.
FINE = 16
BLOCK = 1000


def _near_cells(cells: DataFrame) -> DataFrame:
    """Pairs of cells that may hold points within a radius of each other, with the number of points in the second.

    ``least`` and ``most`` bound the distance of their points, in cell sides.
    """
    reach = F.sequence(F.lit(-FINE - 1), F.lit(FINE + 1))
    di, dj = F.abs("di"), F.abs("dj")
    around = (cells.select("i", "j", F.explode(reach).alias("di")).select("*", F.explode(reach).alias("dj"))
              .withColumns({"least": F.hypot(F.greatest(di - 1, F.lit(0)), F.greatest(dj - 1, F.lit(0))), "most": F.hypot(di + 1, dj + 1)})
              .where(F.col("least") <= FINE + 1e-6))
    return around.select("i", "j", (F.col("i") + F.col("di")).alias("ni"), (F.col("j") + F.col("dj")).alias("nj"), "least", "most").join(
        cells.select(F.col("i").alias("ni"), F.col("j").alias("nj"), "n"), ["ni", "nj"])


def _compared(points: DataFrame, pairs: DataFrame, others: DataFrame, cells: DataFrame) -> DataFrame:
    """Each point with blocks of the other points in the cells paired with its own: column ``block`` of ``(apart, id)``.

    A crowded cell is cut into blocks of about ``BLOCK`` points.
    """
    number = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK))
    blocks = others.join(cells, ["i", "j"]).groupBy(F.col("i").alias("ni"), F.col("j").alias("nj"), number.alias("number")).agg(
        F.collect_list(F.struct("x", "y", "id")).alias("block"))
    joined = points.join(pairs.select("i", "j", "ni", "nj"), ["i", "j"]).join(blocks, ["ni", "nj"])
    return joined.withColumn("block", F.transform("block", lambda o: F.struct(
        F.hypot(o["x"] - F.col("x"), o["y"] - F.col("y")).alias("apart"), o["id"].alias("id"))))


def dense_regions(points: DataFrame, radius: float = 0.2, share: float = 0.01) -> DataFrame:
    """``(id, core, region)`` for every point ``(id, x, y)``; ids are unique, coordinates finite.

    A core point has at least ``share`` of all points within ``radius``, itself
    included.  Core points that are near each other, directly or through others, form a
    region, named by their smallest id.  Other points belong to the region of
    their nearest core point within ``radius`` (ties: the smaller id), or to none.

    The plane is cut into fine cells.  Their counts tell for most cells that all of their
    points are core points, or none; only the points of the other cells are
    compared, with those cells that the circle around them crosses.
    """
    side = radius / FINE
    placed = store(points.select("id", "x", "y", F.floor(F.col("x") / side).alias("i"), F.floor(F.col("y") / side).alias("j")), "cells")
    cells = store(placed.groupBy("i", "j").agg(F.count("*").alias("n")), "cells")
    needed = share * placed.count()
    near = store(_near_cells(cells), "near_cells")
    within = F.col("most") <= FINE

    bounds = near.groupBy("i", "j").agg(F.sum(F.when(within, F.col("n")).otherwise(0)).alias("sure"), F.sum("n").alias("possible"))
    crossed = near.where(~within).join(bounds.where((F.col("sure") < needed) & (F.col("possible") >= needed)), ["i", "j"], "left_semi")
    found = _compared(placed, crossed, placed, cells).groupBy("id").agg(
        F.sum(F.size(F.filter("block", lambda o: o["apart"] <= radius))).alias("found"))
    core = F.col("sure") + F.coalesce("found", F.lit(0)) >= needed
    flagged = store(placed.join(bounds, ["i", "j"]).join(found, "id", "left").select(*placed.columns, core.alias("core")), "core_points")
    cores = flagged.where("core")

    # All core points of a cell are near each other, so cells stand for them, named by their smallest id.
    named = store(cores.groupBy("i", "j").agg(F.min("id").alias("u")), "core_cells")
    others = named.select(F.col("i").alias("ni"), F.col("j").alias("nj"), F.col("u").alias("v"))
    linked = store(near.join(named, ["i", "j"]).join(others, ["ni", "nj"]).where("u > v"), "core_links")
    sure = _regions(named, linked.where(within))
    # Cells that may only just reach each other matter if they lie in different regions.
    apart = linked.where(~within).join(sure.select("u", F.col("region").alias("one")), "u").join(
        sure.select(F.col("u").alias("v"), F.col("region").alias("other")), "v").where("one <> other")
    touching = _compared(cores, apart, cores, cells).where(F.exists("block", lambda o: o["apart"] <= radius)).select(
        "i", "j", "ni", "nj").distinct()
    regions = store(_regions(named, linked.where(within).unionByName(linked.join(touching, ["i", "j", "ni", "nj"], "left_semi"))), "regions")

    rest = flagged.where("NOT core")
    reachable = near.join(others, ["ni", "nj"]).join(rest.select("i", "j").distinct(), ["i", "j"], "left_semi")
    closest = reachable.groupBy("i", "j").agg(F.min("most").alias("bound"))
    candidates = reachable.join(closest, ["i", "j"]).where("least <= bound")
    nearest = _compared(rest, candidates, cores, cells).groupBy("id").agg(F.min(F.array_min("block")).alias("nearest")).where(
        F.col("nearest.apart") <= radius).select("id", F.col("nearest.id").alias("core_id"))
    of_core = store(cores.join(regions, ["i", "j"]).select(F.col("id").alias("core_id"), "region"), "core_regions")
    owner = of_core.select(F.col("core_id").alias("id"), "core_id").union(nearest)
    return flagged.select("id", "core").join(owner, "id", "left").join(of_core, "core_id", "left").select("id", "core", "region")


def _regions(cells: DataFrame, links: DataFrame) -> DataFrame:
    """``cells`` with the smallest ``u`` that they reach as ``region``."""
    reached = components(links.select("u", "v")).withColumnRenamed("node", "u")
    return cells.join(reached, "u", "left").select("i", "j", "u", F.coalesce("component_id", "u").alias("region"))
