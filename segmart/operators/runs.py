"""Published clustering runs: ordering, one label per id and run, comparisons, costs.

The assignment table holds rows (id, prediction, run_id, sent_at).  Rows
with a NULL run id are legacy appends.  A run's time is its latest
``sent_at``; ties go to the greater run id.  Within a run an id normally has
one label; when it has several, the row with the later ``sent_at`` and then
the greater prediction wins.  Run-level tables (one row per run) are small;
they are joined onto the rows after a size check.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmart.functions.vectors import sq_distance
from segmart.operators.joins import attach_small


def run_times(assignments: DataFrame) -> DataFrame:
    """(run_id, last_sent, run_rank) with rank 1 for the latest run; legacy rows left out."""
    runs = assignments.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.max("sent_at").alias("last_sent")
    )
    order = Window.orderBy(F.col("last_sent").desc_nulls_last(), F.col("run_id").desc())
    return runs.withColumn("run_rank", F.row_number().over(order))


def latest_runs(assignments: DataFrame, n: int = 1) -> list[str]:
    """Ids of the ``n`` latest runs, latest first."""
    rows = run_times(assignments).where(F.col("run_rank") <= n).orderBy("run_rank").collect()
    return [r["run_id"] for r in rows]


def run_labels(assignments: DataFrame) -> DataFrame:
    """One (run_id, id, prediction, sent_at) per run and id; legacy rows left out."""
    best = F.max(F.struct("sent_at", "prediction")).alias("_b")
    return (
        assignments.where(F.col("run_id").isNotNull())
        .groupBy("run_id", "id")
        .agg(best)
        .select("run_id", "id", F.col("_b.prediction").alias("prediction"),
                F.col("_b.sent_at").alias("sent_at"))
    )


def latest_assignment(assignments: DataFrame) -> DataFrame:
    """Per id, its label from the latest run that labelled it."""
    labels = run_labels(assignments)
    times = run_times(assignments).select("run_id", "last_sent")
    joined = attach_small(labels, times, ["run_id"], salt_by=["id"])
    best = F.max(F.struct("last_sent", "run_id", "sent_at", "prediction")).alias("_b")
    return joined.groupBy("id").agg(best).select(
        "id", "_b.run_id", "_b.prediction", "_b.sent_at"
    )


def run_cluster_sizes(assignments: DataFrame) -> DataFrame:
    """Per run (legacy as NULL) and label: rows, distinct ids, first and last send."""
    return assignments.groupBy("run_id", "prediction").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_ids"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )


def duplicate_sends(assignments: DataFrame) -> DataFrame:
    """(run_id, id) groups with more than one row, with their number of distinct labels."""
    return (
        assignments.groupBy("run_id", "id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("prediction").alias("n_labels"))
        .where(F.col("n_rows") > 1)
    )


def migration(assignments: DataFrame) -> DataFrame:
    """Cross-tabulation of the labels of the two latest runs over the ids both labelled."""
    runs = latest_runs(assignments, 2)
    if len(runs) < 2:
        return assignments.sparkSession.createDataFrame(
            [], "old_prediction int, new_prediction int, n_ids bigint")
    new, old = runs
    labels = run_labels(assignments.where(F.col("run_id").isin(new, old)))
    per_id = labels.groupBy("id").agg(
        F.max(F.when(F.col("run_id") == old, F.col("prediction"))).alias("old_prediction"),
        F.max(F.when(F.col("run_id") == new, F.col("prediction"))).alias("new_prediction"),
    )
    return (
        per_id.where(F.col("old_prediction").isNotNull() & F.col("new_prediction").isNotNull())
        .groupBy("old_prediction", "new_prediction")
        .agg(F.count(F.lit(1)).alias("n_ids"))
    )


def _choose2(c):
    return c * (c - F.lit(1)) / F.lit(2.0)


def agreement(assignments: DataFrame) -> DataFrame:
    """Adjusted Rand index of every pair of runs over the ids both labelled; NULL for fewer than two ids.

    Each id's labels across runs form a signature; ids are first counted per
    signature, and only then are run pairs formed, one set per distinct
    signature.  The contingency tables are then summed per pair of runs.
    """
    labels = run_labels(assignments)
    sig = labels.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("run_id", "prediction"))).alias("sig")
    )
    weighted = sig.groupBy("sig").agg(F.count(F.lit(1)).alias("w"))
    pairs = F.filter(
        F.flatten(F.transform("sig", lambda x: F.transform("sig", lambda y: F.struct(x.alias("a"), y.alias("b"))))),
        lambda p: p["a"]["run_id"] < p["b"]["run_id"],
    )
    cells = (
        weighted.select("w", F.explode(pairs).alias("p"))
        .select(
            F.col("p.a.run_id").alias("run_a"), F.col("p.b.run_id").alias("run_b"),
            F.col("p.a.prediction").alias("la"), F.col("p.b.prediction").alias("lb"), "w",
        )
        .groupBy("run_a", "run_b", "la", "lb")
        .agg(F.sum("w").alias("nij"))
    )
    # Per pair of runs the contingency table has at most k_a x k_b cells, so it
    # is gathered into one array and the marginals are summed inside it.
    per_pair = cells.groupBy("run_a", "run_b").agg(
        F.collect_list(F.struct("la", "lb", "nij")).alias("t"),
        F.sum("nij").alias("n_ids"),
        F.sum(_choose2(F.col("nij"))).alias("sum_ij"),
    )

    def marginal_pairs(side: str):
        values = F.array_distinct(F.transform("t", lambda c: c[side]))
        return F.aggregate(
            values, F.lit(0.0),
            lambda acc, v: acc + _choose2(F.aggregate(
                F.filter("t", lambda c: c[side] == v), F.lit(0).cast("long"),
                lambda tot, c: tot + c["nij"])),
        )

    t = per_pair.withColumn("sum_a", marginal_pairs("la")).withColumn("sum_b", marginal_pairs("lb"))
    expected = F.col("sum_a") * F.col("sum_b") / _choose2(F.col("n_ids").cast("double"))
    denom = F.lit(0.5) * (F.col("sum_a") + F.col("sum_b")) - expected
    ari = F.when((F.col("n_ids") >= 2) & (denom != 0.0), (F.col("sum_ij") - expected) / denom)
    runs = labels.groupBy().agg(F.array_sort(F.collect_set("run_id")).alias("runs"))
    every = runs.select(F.explode("runs").alias("run_a"), "runs").select(
        "run_a", F.explode(F.filter("runs", lambda other: other > F.col("run_a"))).alias("run_b"))
    return (every.join(t.select("run_a", "run_b", "n_ids", ari.alias("ari")), ["run_a", "run_b"], "left")
            .fillna(0, ["n_ids"]))


def cluster_means(points: DataFrame, groups: list[str], dims: int,
                  features: str = "features") -> DataFrame:
    """Per group: n_rows and the element-wise mean vector ``mean``."""
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.avg(F.element_at(F.col(features), j + 1)).alias(f"_m{j}") for j in range(dims)
    ]
    return points.groupBy(*groups).agg(*aggs).select(
        *groups, "n_rows", F.array(*[F.col(f"_m{j}") for j in range(dims)]).alias("mean")
    )


def distance_to_mean(points: DataFrame, groups: list[str], dims: int,
                     features: str = "features") -> DataFrame:
    """Each point with ``distance``: its squared Euclidean distance to its group's mean."""
    means = cluster_means(points, groups, dims, features).drop("n_rows")
    joined = attach_small(points, means, groups, salt_by=["id"])
    return joined.withColumn("distance", sq_distance(F.col(features), F.col("mean"))).drop("mean")


def on_plane(points: DataFrame, features: str) -> DataFrame:
    """``points`` with ``x`` and ``y``: their places along the two directions of greatest variance.

    Means and covariances are aggregated in one pass over the centred vectors,
    and only those few numbers reach the Spark driver.  Each direction is signed
    so that its largest element is positive.  A direction without variance, or
    that vectors of one element don't have, gives 0.
    """
    dims = points.agg(F.max(F.size(features))).first()[0] or 0
    at = lambda i: F.element_at(features, i + 1)
    means = list(points.agg(F.count("*"), *[F.avg(at(i)) for i in range(dims)]).first())[1:]
    pairs = [(i, j) for i in range(dims) for j in range(i, dims)]
    shared = list(points.agg(F.count("*"), *[F.covar_pop(at(i) - means[i], at(j) - means[j]) for i, j in pairs]).first())[1:]
    spread = np.zeros((dims, dims))
    for (i, j), value in zip(pairs, shared):
        spread[i, j] = spread[j, i] = value
    sizes, axes = np.linalg.eigh(spread)
    columns = {}
    for name, axis in zip("xy", [1, 2]):
        along = axes[:, -axis] if axis <= dims and sizes[-axis] > 0 else np.zeros(dims)
        if dims and along[np.abs(along).argmax()] < 0:
            along = -along
        columns[name] = sum(((at(i) - means[i]) * float(along[i]) for i in range(dims)), F.lit(0.0))
    return points.withColumns(columns)
