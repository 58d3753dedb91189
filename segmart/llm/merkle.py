"""Merkle tree over the rows of a dataset, with a proof for every row.

The rows of each group are the leaves of its own tree, and the trees' roots are the
leaves of one tree above them.  Only every few levels are stored.  The levels
between are computed again from the stored digests of their subtree when its
proofs are wanted, and are not kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmart.llm.common import stored
from segmart.sources.tables import read_table



def digest(*columns: str | Column) -> Column:
    """Hex SHA-256 of a row's columns: ``-`` for NULL, else the number of UTF-8 bytes, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def positions(rows: DataFrame) -> DataFrame:
    """``rows`` with their place ``at``, from 0 in ``order``, in their ``tree``, and the tree's ``size``.

    Rows are cut into ranges of the whole order, so that a large tree is spread
    over many tasks; a row number spreads equal rows too.
    """
    keys = [F.asc_nulls_first(c) for c in ("tree", "order", "_row")]
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "merkle_rows")
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = stored(ordered.withColumns({"_row": F.monotonically_increasing_id(), "range": F.spark_partition_id()}), "merkle_order")
    tree = Window.partitionBy("tree")
    ranges = ordered.groupBy("tree", "range").agg(F.min("_row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")
    ranges = ranges.select("tree", "range", F.sum("n").over(tree).alias("size"), before.alias("before"))
    return ordered.join(ranges, ["tree", "range"]).withColumn("at", F.col("_row") + F.col("before")).drop(
        "range", "before", "_row", "order")


def parents(nodes: Column, fanout: int) -> Column:
    """The level above a list of digests: one digest of each run of ``fanout``."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
    return F.transform(starts, lambda start: F.sha2(F.array_join(F.slice(nodes, start, fanout), ""), 256))


def subtrees(level: DataFrame, fanout: int, levels: int) -> DataFrame:
    """One row for each aligned subtree of a stored level: its ``nodes`` in order, and how many levels lie above them.

    A tree that fits into one subtree ends at its root, however few levels that takes.
    """
    height = sum((F.when(F.first("size") > fanout ** i, 1).otherwise(0) for i in range(levels)), F.lit(0))
    return level.groupBy("tree", F.floor(F.col("at") / fanout ** levels).alias("at")).agg(
        F.sort_array(F.collect_list(F.struct("at", "node", "row"))).alias("nodes"), height.alias("height"),
        F.ceil(F.first("size") / fanout ** levels).alias("size"))


def build(leaves: DataFrame, fanout: int = 8, levels: int = 3) -> list[DataFrame]:
    """Every ``levels``-th level of the trees over ``leaves``, stored, from the leaves to one root for each tree.

    ``leaves`` has the columns ``tree``, ``order`` (their order in it), ``node``
    (a digest) and ``row`` (anything to keep).  ``fanout`` neighbours at a time
    are joined, the last run being shorter, until one node is left.
    """
    found = [stored(positions(leaves), "merkle_level")]
    most = found[0].agg(F.max("size")).first()[0] or 0
    while most > 1:
        above = subtrees(found[-1], fanout, levels)
        node = nodes = F.transform("nodes", lambda x: x["node"])
        for level in range(levels):
            nodes = parents(nodes, fanout)
            node = F.when(F.col("height") > level, nodes).otherwise(node)
        found.append(stored(above.select("tree", "at", "size", node[0].alias("node"), F.lit(None).cast("string").alias("row")),
                            "merkle_level"))
        most = -(-most // fanout ** levels)
    return found


def prove(tree: list[DataFrame], roots: DataFrame, fanout: int = 8, levels: int = 3) -> DataFrame:
    """``tree``, ``node``, ``row`` and ``proof`` of every leaf of the stored levels that ``build`` gave.

    ``roots`` holds a ``proof`` for the root of each ``tree``, empty if nothing
    lies above it; its other columns are passed on to the leaves.  A proof lists from the
    leaf up which digests stand ``before`` and ``after`` the node in its run.

    Each task regenerates the missing levels of one subtree of at most
    ``fanout ** levels`` nodes, hands every node its siblings and forgets them.
    """
    found = roots.withColumn("at", F.lit(0).cast("bigint"))
    if len(tree) == 1:
        return tree[0].drop("size", "at").join(found.drop("at"), "tree")
    for stage in reversed(tree[:-1]):
        found = subtrees(stage, fanout, levels).drop("size").join(found, ["tree", "at"])
        for level in range(levels, 0, -1):
            width = fanout ** (level - 1)
            children = F.transform("nodes", lambda x: x["node"])
            for _ in range(level - 1):
                children = parents(children, fanout)
            found = found.withColumn("children", children)
            found = found.select("*", F.posexplode("children").alias("i", "child"))
            step = F.struct(F.array_join(F.slice("children", 1, F.col("i")), "").alias("before"),
                            F.array_join(F.slice("children", F.col("i") + 2, fanout), "").alias("after"))
            found = found.withColumns({
                "proof": F.when(F.col("height") >= level, F.concat(F.array(step), "proof")).otherwise(F.col("proof")),
                "nodes": F.slice("nodes", F.col("i") * width + 1, width)}).drop("children", "i", "child")
        leaf = F.col("nodes")[0]
        found = found.withColumns({"at": leaf["at"], "node": leaf["node"], "row": leaf["row"]}).drop("nodes", "height")
    return found.drop("at")


def manifest(docs: DataFrame, group: str, order: str, leaf: Column, fanout: int = 8, levels: int = 3) -> DataFrame:
    """``docs`` as column ``row``, with its ``leaf``, the ``subroot`` of its group, the ``root`` of all, and its ``proof``.

    The rows of each group, by ``order`` (NULL first), are the leaves of a tree
    of their own, and those trees' roots, by group (NULL first, then by bytes), are the leaves of
    the tree above.  Repeated rows are leaves of their own.  A table without
    rows has no proofs.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.struct(F.col(order).alias("key"), leaf.alias("leaf")).alias("order"),
                         leaf.alias("node"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    groups = build(leaves, fanout, levels)
    above = build(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("order"), "node", F.col("tree").alias("row")),
                  fanout, levels)
    none = F.array().cast("array<struct<before:string,after:string>>")
    tops = prove(above, above[-1].select("tree", F.col("node").alias("root"), none.alias("proof")), fanout, levels)
    tops = tops.select(F.col("row").alias("tree"), F.col("node").alias("subroot"), "root", "proof")
    return prove(groups, tops, fanout, levels).select("row", F.col("node").alias("leaf"), "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proof of every document in a manifest by language, and whether a changed copy would be noticed.

    One document in three is checked with its capitals A to Z made small; the others unchanged.
    """
    docs = read_table(spark, base_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0,
                     F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    leaf = lambda text: digest("doc_id", "source", "lang", "n_chars", text)
    rows = docs.select("doc_id", "lang", leaf(F.col("text")).alias("stated"), leaf(changed).alias("seen"))
    found = manifest(rows, "lang", "doc_id", F.col("stated"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return found.select("row.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        folded(F.col("row.seen"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
