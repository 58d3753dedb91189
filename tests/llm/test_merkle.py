import hashlib

import pytest
from pyspark.sql import functions as F

from segmart.llm.merkle import build, digest, folded, manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_levels(nodes, fanout):
    found = [nodes]
    while len(found[-1]) > 1:
        last = found[-1]
        found.append([sha(*last[i:i + fanout]) for i in range(0, len(last), fanout)])
    return found


def plain_manifest(rows, fanout):
    """``{key: (leaf, subroot, root, proof)}`` from whole trees held in memory."""
    groups = {}
    for key, lang in rows:
        groups.setdefault(lang, []).append((key is not None, key or 0, leaf_of(key, lang)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree_levels([leaf for *_, leaf in sorted(groups[g])], fanout) for g in order}
    top = tree_levels([trees[g][-1][0] for g in order], fanout)
    found = []
    for n, group in enumerate(order):
        for i, (_, key, leaf) in enumerate(sorted(groups[group])):
            proof = []
            for levels, at in ((trees[group], i), (top, n)):
                for level in levels[:-1]:
                    run = level[at // fanout * fanout:][:fanout]
                    proof.append(("".join(run[:at % fanout]), "".join(run[at % fanout + 1:])))
                    at //= fanout
            found.append((leaf, trees[group][-1][0], top[-1][0], tuple(proof)))
    return sorted(found)


def leaf_of(key, lang):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, lang)])


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 1}, {"en": 37, "de": 8, "ä": 9, None: 3}, {"en": 70, **{f"x{i}": 1 for i in range(20)}}])
def test_proofs_equal_those_of_whole_trees(spark, sizes):
    rows = [(i if i else None, lang) for lang, n in sizes.items() for i in range(n)] + [(5, "en")] * 3
    docs = spark.createDataFrame([(k, g, 0, "x") for k, g in rows], "doc_id long, lang string, tree int, node string").repartition(3)
    got = manifest(docs, "lang", "doc_id", digest("doc_id", "lang"), fanout=2, levels=2)
    got = got.withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got) == plain_manifest(rows, 2)
    assert all(r.folded == r.root and r.row.node == "x" and r.leaf == leaf_of(r.row.doc_id, r.row.lang) for r in got)


def test_only_every_few_levels_are_stored(spark):
    leaves = spark.range(100).select(F.lit("").alias("tree"), F.col("id").alias("order"), digest("id").alias("node"), F.col("id").alias("row"))
    assert [level.count() for level in build(leaves, fanout=2, levels=3)] == [100, 13, 2, 1]


def test_a_changed_leaf_misses_the_root(spark):
    docs = spark.range(30).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"))
    found = manifest(docs, "lang", "doc_id", digest("doc_id"))
    wrong = found.where(folded(digest(F.lit("changed")), F.col("proof")) == F.col("root"))
    assert found.count() == 30 and wrong.count() == 0


def test_a_table_without_rows_has_no_proofs(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string")
    assert manifest(docs, "lang", "doc_id", digest("doc_id")).count() == 0
