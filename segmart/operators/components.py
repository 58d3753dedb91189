"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmart.sources.tables import store


def _star(links: DataFrame, larger: bool, rows: int) -> DataFrame:
    """One star step over links ``u > v``: hang each node's larger (or smaller) neighbours on its least neighbour.

    Nodes with over a 5,000th of all links are few, so their least neighbours
    are sent to all tasks and their links stay where they are.
    """
    least = (links.union(links.select("v", "u")) if larger else links).groupBy("u").agg(
        F.min("v").alias("m"), F.count("*").alias("n"))
    if larger:
        moved = links.union(links.select("v", "u")).where("v > u")
        least = least.withColumn("m", F.least("m", "u"))
    else:
        moved = links.union(least.select("u", F.col("u").alias("v")))
    busy = F.col("n") > 1000 + rows // 5000
    few, rest = F.broadcast(least.where(busy).select("u", "m")), least.where(~busy).select("u", "m")
    hung = moved.join(few, "u").union(moved.join(few, "u", "left_anti").join(rest, "u"))
    return hung.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node of ``links`` (columns ``u`` and ``v``, of one type that can be ordered).

    ``component_id`` is the smallest node that can be reached.  Alternating
    large-star and small-star steps turn every component into a star around its
    smallest node in a number of rounds that grows with the logarithm of its
    size.  All steps are joins and partial aggregates; the neighbours of a busy node
    are never gathered in one task.  Self-links and repeated links change nothing; a
    table without links gives no rows.
    """
    links = store(links.where("u <> v").select(F.greatest("u", "v").alias("u"),
                                                F.least("u", "v").alias("v")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        links = store(_star(store(_star(links, True, now[0]), "links"), False, now[0]), "links")
    return (links.groupBy("u").agg(F.min("v").alias("component_id"))
            .withColumnRenamed("u", "node")
            .union(links.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct()))


def smallest_ids(linked: DataFrame, ids: DataFrame) -> DataFrame:
    """``components`` with the smallest id, ``least`` in ``ids``, of each component's nodes as ``component_id``."""
    named = linked.join(ids, "node")
    least = named.groupBy("component_id").agg(F.min("least").alias("smallest"))
    return named.join(least, "component_id").select("node", F.col("smallest").alias("component_id"))
