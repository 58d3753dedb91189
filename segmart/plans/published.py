"""Audits of published clustering runs against the assignment table and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmart.config import MEASURES, new_run_dir
from segmart.functions.columns import finite_or_null
from segmart.operators import density, runs
from segmart.operators.asof import as_of
from segmart.operators.dedup import product_key
from segmart.operators.matching import stable_labels
from segmart.operators.silhouette import (
    euclidean_silhouette_points,
    squared_silhouette,
    vector_dims,
)
from segmart.sinks.versioned import write_version
from segmart.sources.marts import MART_VECTOR, clustering_points
from segmart.sources.tables import read_table, store


def _assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cluster_assignments")


def latest_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each id with its label from the latest run that labelled it."""
    return runs.latest_assignment(_assignments(spark, base_dir))


def run_cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct ids per run and label, with the run's first and last send."""
    return runs.run_cluster_sizes(_assignments(spark, base_dir))


def cluster_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many ids moved from each label of the previous run to each label of the latest."""
    return runs.migration(_assignments(spark, base_dir))


def run_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjusted Rand index of every pair of published runs over their shared ids."""
    return runs.agreement(_assignments(spark, base_dir))


def duplicate_sends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows appended more than once, and legacy ids with conflicting labels."""
    return runs.duplicate_sends(_assignments(spark, base_dir))


def orphan_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the labelled ids no longer in the measure table."""
    pairs = _assignments(spark, base_dir).select("run_id", "id").distinct()
    ids = read_table(spark, base_dir, "food_measures").select("id").distinct().withColumn(
        "_live", F.lit(True))
    joined = pairs.join(ids, "id", "left")
    return (
        joined.groupBy("run_id")
        .agg(F.count(F.when(F.col("_live").isNull(), 1)).alias("n_orphans"),
             F.count(F.lit(1)).alias("n_ids"))
        .where(F.col("n_orphans") > 0)
    )


def latest_run_labels(assignments: DataFrame) -> tuple[str | None, DataFrame]:
    """The latest run's id and its (id, prediction) labels, one per id."""
    latest = runs.latest_runs(assignments, 1)
    run = latest[0] if latest else None
    labels = runs.run_labels(assignments.where(F.col("run_id") == F.lit(run)))
    return run, labels.select("id", "prediction")


def _latest_with_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    _, labels = latest_run_labels(_assignments(spark, base_dir))
    return labels.join(read_table(spark, base_dir, "food_measures"), "id")


def cluster_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label of the latest run: size and mean of each raw finite measure."""
    joined = _latest_with_measures(spark, base_dir)
    return joined.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n_ids"),
        *[F.avg(finite_or_null(F.col(c).cast("double"))).alias(f"avg_{c}") for c in MEASURES],
    )


def approx_cluster_medians(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each raw finite measure within each label of the latest run."""
    joined = _latest_with_measures(spark, base_dir)
    aggs = []
    for j, c in enumerate(MEASURES):
        fin = finite_or_null(F.col(c).cast("double"))
        aggs += [F.count(fin).alias(f"n{j}"), F.percentile_approx(fin, 0.5, accuracy).alias(f"m{j}")]
    per = joined.groupBy("prediction").agg(*aggs)
    return per.select("prediction", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{j}").alias("n_values"),
                 F.col(f"m{j}").alias("median"))
        for j, c in enumerate(MEASURES)
    ])))


def run_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: ids labelled, how many are in the stored mart, and the share of the mart."""
    mart_ids = (read_table(spark, base_dir, "mart_vectors").where(F.col(MART_VECTOR).isNotNull())
                .select("id").distinct())
    m = mart_ids.count()
    pairs = _assignments(spark, base_dir).where(F.col("run_id").isNotNull()).select(
        "run_id", "id").distinct()
    joined = pairs.join(mart_ids.withColumn("_in", F.lit(1)), "id", "left")
    out = joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_labelled"), F.count("_in").alias("n_in_mart"))
    cov = (F.col("n_in_mart") / F.lit(float(m))) if m else F.lit(None).cast("double")
    return out.withColumn("coverage", cov)


def run_points(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """(run_id, id, prediction, features) for ids labelled by a run and present in the mart.

    Each id has one label for each run (see ``runs.run_labels``).  The points are
    stored, so that an audit reads the labels and the mart once.
    """
    a = _assignments(spark, base_dir).where(F.col("run_id").isNotNull())
    if run_id is not None:
        a = a.where(F.col("run_id") == run_id)
    labels = runs.run_labels(a).select("run_id", "id", "prediction")
    return store(labels.join(clustering_points(read_table(spark, base_dir, "mart_vectors")), "id"), "run_points")


def silhouette_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette (squared Euclidean) of every published run over the mart vectors."""
    return squared_silhouette(run_points(spark, base_dir), ["run_id"], "prediction", "features")


def run_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and label: points and their summed squared distance to the label's mean."""
    pts = run_points(spark, base_dir)
    dims = vector_dims(pts, "features")
    d = runs.distance_to_mean(pts, ["run_id", "prediction"], dims)
    return d.groupBy("run_id", "prediction").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("distance").alias("cost"))


def _latest_points(spark: SparkSession, base_dir: str) -> DataFrame:
    run = runs.latest_runs(_assignments(spark, base_dir), 1)
    return run_points(spark, base_dir, run[0] if run else "")


def cluster_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each point of the latest run on the plane of the two directions along which the mart varies most."""
    return runs.on_plane(_latest_points(spark, base_dir), "features").select("id", "prediction", "x", "y")


def dense_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The regions where points crowd together on the cluster map, to compare with the labels of the latest run."""
    places = store(cluster_map(spark, base_dir), "cluster_map")
    return places.select("id", "prediction").join(density.dense_regions(places), "id")


def stable_cluster_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run's labels with numbers that stay the same from run to run."""
    return stable_labels(_assignments(spark, base_dir))


def labels_as_of_send(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each label of a run with the product measures that were known when it was sent."""
    codes = read_table(spark, base_dir, "measure_codes").select("id", F.trim("code").alias("code"))
    labels = runs.run_labels(_assignments(spark, base_dir)).join(codes, "id", "left")
    versions = read_table(spark, base_dir, "product_dump").select(
        product_key(F.col("code")).alias("code"), F.coalesce("last_modified_t", "created_t").alias("version_t"), *MEASURES)
    found = as_of(labels, versions, "code", "sent_at", "version_t")
    return found.select("run_id", "id", "prediction", "sent_at", "code", "known.*")


LABELS_AS_OF_SEND_SQL = """
WITH labels AS (
  SELECT run_id, id, prediction, sent_at FROM cluster_assignments WHERE run_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY sent_at DESC NULLS LAST, prediction DESC) = 1
), versions AS (
  SELECT trim(code) AS code, coalesce(last_modified_t, created_t) AS version_t, """ + ", ".join(MEASURES) + """
  FROM product_dump
)
SELECT l.*, m.code, v.* EXCLUDE (code)
FROM labels l LEFT JOIN measure_codes m ON l.id = m.id LEFT JOIN versions v ON v.code = m.code AND v.version_t <= l.sent_at
QUALIFY row_number() OVER (PARTITION BY l.run_id, l.id ORDER BY version_t DESC NULLS LAST, """ + ", ".join(
    f"{c} DESC NULLS LAST" for c in MEASURES) + """) = 1
"""


def _labelled_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, prediction, code) for the ids of the latest run whose product is known."""
    assignments = _assignments(spark, base_dir)
    run = runs.latest_runs(assignments, 1)
    labels = runs.run_labels(assignments.where(F.col("run_id") == (run[0] if run else ""))).select("id", "prediction")
    codes = read_table(spark, base_dir, "measure_codes").select("id", F.trim("code").alias("code")).distinct()
    return labels.join(codes, "id")


def labels_by_creator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contributing account and label of the latest run: the ids whose product the account has edited.

    A product that several accounts have edited counts for each of them, once.
    """
    editors = read_table(spark, base_dir, "product_dump").select(F.trim("code").alias("code"), "creator").distinct()
    pairs = _labelled_products(spark, base_dir).join(editors, "code").select("creator", "prediction", "id").distinct()
    return pairs.groupBy("creator", "prediction").agg(F.count("*").alias("n_ids"))


LABELS_BY_CREATOR_SQL = """
WITH latest AS (SELECT run_id FROM cluster_assignments WHERE run_id IS NOT NULL
                GROUP BY run_id ORDER BY max(sent_at) DESC NULLS LAST, run_id DESC LIMIT 1)
SELECT creator, prediction, count(DISTINCT a.id) AS n_ids
FROM cluster_assignments a JOIN latest USING (run_id) JOIN measure_codes m ON a.id = m.id
JOIN product_dump d ON trim(d.code) = trim(m.code)
GROUP BY creator, prediction
"""


def cluster_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which product categories each cluster of the latest run holds, and how over-represented they are.

    Per label and tag: the cluster's ids with the tag, their share of the
    cluster's ids, and that share divided by the tag's share of all ids.  Ids of
    products without a tag are left out.
    """
    tags = (read_table(spark, base_dir, "product_dump")
            .select(F.trim("code").alias("code"), F.explode("categories_tags").alias("tag")).where("tag IS NOT NULL").distinct())
    tagged = _labelled_products(spark, base_dir).join(tags, "code").select("prediction", "id", "tag").distinct()
    # One row per id comes first, so that the number of ids is right however many tags they have.
    sizes = tagged.select("prediction", "id").distinct().groupBy("prediction").agg(F.count("*").alias("size"))
    sizes = sizes.withColumn("total", F.sum("size").over(Window.partitionBy(F.lit(0))))
    counts = tagged.groupBy("prediction", "tag").agg(F.count("*").alias("n_ids"))
    counts = counts.withColumn("tag_ids", F.sum("n_ids").over(Window.partitionBy("tag")))
    share = F.col("n_ids") / F.col("size")
    return counts.join(sizes, "prediction").select(
        "prediction", "tag", "n_ids", share.alias("share"), (share / (F.col("tag_ids") / F.col("total"))).alias("lift"))


CLUSTER_CATEGORIES_SQL = """
WITH latest AS (SELECT run_id FROM cluster_assignments WHERE run_id IS NOT NULL
                GROUP BY run_id ORDER BY max(sent_at) DESC NULLS LAST, run_id DESC LIMIT 1),
labels AS (SELECT DISTINCT id, prediction FROM cluster_assignments JOIN latest USING (run_id)),
tags AS (SELECT DISTINCT trim(code) AS code, unnest(categories_tags) AS tag FROM product_dump),
tagged AS (SELECT DISTINCT l.id, prediction, tag FROM labels l JOIN measure_codes m ON l.id = m.id
           JOIN tags t ON trim(m.code) = t.code WHERE tag IS NOT NULL)
SELECT prediction, tag, n_ids, n_ids / in_cluster AS share, n_ids / in_cluster / (with_tag / ids) AS lift
FROM (SELECT prediction, tag, count(*) AS n_ids FROM tagged GROUP BY prediction, tag)
JOIN (SELECT prediction, count(DISTINCT id) AS in_cluster FROM tagged GROUP BY prediction) USING (prediction)
JOIN (SELECT tag, count(*) AS with_tag FROM tagged GROUP BY tag) USING (tag)
CROSS JOIN (SELECT count(DISTINCT id) AS ids FROM tagged)
"""


def centre_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each point of the latest run with its squared distance to its own cluster mean."""
    pts = _latest_points(spark, base_dir)
    dims = vector_dims(pts, "features")
    return runs.distance_to_mean(pts, ["prediction"], dims).select("id", "prediction", "distance")


def cluster_outliers(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` points of the latest run farthest from their cluster mean (ties: lower id)."""
    top = centre_distance(spark, base_dir).orderBy(F.col("distance").desc(), F.col("id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("distance").desc(), F.col("id")))
    return top.select(rank.cast("int").alias("rank"), "id", "prediction", "distance")


def silhouette_euclidean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classic silhouette with plain Euclidean distance over all pairs of the latest run."""
    assignments = _assignments(spark, base_dir)
    latest = runs.latest_runs(assignments, 1)
    run = latest[0] if latest else None
    pts = run_points(spark, base_dir, run or "")
    s = euclidean_silhouette_points(pts, "prediction", "features")
    return s.agg(F.count(F.lit(1)).alias("n_rows"), F.avg("s").alias("silhouette")).select(
        F.lit(run).alias("run_id"), "n_rows", "silhouette")


def scored_json_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored mart rows of the latest run written as JSON lines and read back without a schema."""
    mart = read_table(spark, base_dir, "mart_vectors").where(F.col(MART_VECTOR).isNotNull())
    _, labels = latest_run_labels(_assignments(spark, base_dir))
    scored = mart.join(labels, "id")
    root = new_run_dir(spark, "scored_snapshot")
    path = write_version(scored.select("id", "prediction", MART_VECTOR), root, "json")
    back = spark.read.json(path)
    return back.drop(MART_VECTOR).select("id", "prediction")


RUN_CLUSTER_SIZES_SQL = """
SELECT run_id, prediction, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM cluster_assignments GROUP BY run_id, prediction
"""

DUPLICATE_SENDS_SQL = """
SELECT run_id, id, count(*) AS n_rows, count(DISTINCT prediction) AS n_labels
FROM cluster_assignments GROUP BY run_id, id HAVING count(*) > 1
"""

ORPHAN_ASSIGNMENTS_SQL = """
SELECT p.run_id, count(*) FILTER (WHERE f.id IS NULL) AS n_orphans, count(*) AS n_ids
FROM (SELECT DISTINCT run_id, id FROM cluster_assignments) p
LEFT JOIN (SELECT DISTINCT id FROM food_measures) f ON p.id = f.id
GROUP BY p.run_id HAVING count(*) FILTER (WHERE f.id IS NULL) > 0
"""

# One label per run and id (later sent_at, then greater prediction; unknown times
# count as earliest) and runs ranked by their latest send (ties: greater run id).
RUN_LABELS_CTES = """
labels AS (
  SELECT run_id, id, prediction, sent_at FROM (
    SELECT run_id, id, prediction, sent_at,
           row_number() OVER (PARTITION BY run_id, id
                              ORDER BY sent_at DESC NULLS LAST, prediction DESC) AS rn
    FROM cluster_assignments WHERE run_id IS NOT NULL) WHERE rn = 1
), runs AS (
  SELECT run_id, row_number() OVER (ORDER BY max(sent_at) DESC NULLS LAST, run_id DESC) AS run_rank,
         max(sent_at) AS last_sent
  FROM cluster_assignments WHERE run_id IS NOT NULL GROUP BY run_id
)"""

LATEST_ASSIGNMENT_SQL = "WITH" + RUN_LABELS_CTES + """
SELECT id, run_id, prediction, sent_at FROM (
  SELECT l.id, l.run_id, l.prediction, l.sent_at,
         row_number() OVER (PARTITION BY l.id ORDER BY r.run_rank) AS rk
  FROM labels l JOIN runs r USING (run_id)) WHERE rk = 1
"""

CLUSTER_MIGRATION_SQL = "WITH" + RUN_LABELS_CTES + """
SELECT o.prediction AS old_prediction, n.prediction AS new_prediction, count(*) AS n_ids
FROM (SELECT id, prediction FROM labels JOIN runs USING (run_id) WHERE run_rank = 2) o
JOIN (SELECT id, prediction FROM labels JOIN runs USING (run_id) WHERE run_rank = 1) n USING (id)
GROUP BY ALL
"""

RUN_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT id FROM mart_vectors WHERE stdized_features IS NOT NULL),
p AS (SELECT DISTINCT run_id, id FROM cluster_assignments WHERE run_id IS NOT NULL)
SELECT p.run_id, count(*) AS n_labelled, count(m.id) AS n_in_mart,
       count(m.id) / nullif((SELECT count(*) FROM m), 0)::DOUBLE AS coverage
FROM p LEFT JOIN m ON p.id = m.id GROUP BY p.run_id
"""

CLUSTER_PROFILES_SQL = "WITH" + RUN_LABELS_CTES + """
SELECT prediction, count(*) AS n_ids, """ + ", ".join(
    f"avg(CASE WHEN isfinite({c}) THEN CAST({c} AS DOUBLE) END) AS avg_{c}" for c in MEASURES
) + """
FROM (SELECT id, prediction FROM labels JOIN runs USING (run_id) WHERE run_rank = 1) l
JOIN food_measures f USING (id) GROUP BY prediction
"""

SCORED_JSON_ROUNDTRIP_SQL = "WITH" + RUN_LABELS_CTES + """
SELECT m.id, CAST(l.prediction AS BIGINT) AS prediction
FROM mart_vectors m
JOIN (SELECT id, prediction FROM labels JOIN runs USING (run_id) WHERE run_rank = 1) l USING (id)
WHERE m.stdized_features IS NOT NULL
"""

STREAMING_ASSIGNMENT_COUNTS_SQL = """
SELECT run_id, prediction, count(DISTINCT id) AS n_ids
FROM cluster_assignments WHERE run_id IS NOT NULL GROUP BY run_id, prediction
"""

JDBC_APPEND_SQL = """
SELECT id, prediction FROM cluster_assignments
UNION ALL SELECT id, prediction FROM cluster_assignments
"""


# Points of each published run: its ids, each with its label in that run, and the stored
# mart vector of the id (usable vectors only, one per id), decoded to a list.
RUN_POINTS_CTES = RUN_LABELS_CTES + """,
mart AS (
  SELECT DISTINCT ON (id) id, stdized_features AS v FROM mart_vectors WHERE stdized_features IS NOT NULL
), usable AS (
  SELECT id, CASE WHEN v.type = 1 THEN v."values"
    ELSE list_transform(range(v.size), lambda i: coalesce(v."values"[list_position(v.indices, CAST(i AS INTEGER))], 0.0))
    END AS x
  FROM mart
  WHERE len(CASE WHEN v.type = 1 THEN v."values" ELSE range(v.size) END) = 11
), pts AS (
  SELECT a.run_id, a.id, a.prediction, u.x FROM labels a JOIN usable u USING (id)
)"""


def _pairwise_silhouette_sql(distance: str, latest_only: bool) -> str:
    run_filter = ""
    if latest_only:
        run_filter = """ WHERE run_id = (SELECT run_id FROM cluster_assignments WHERE run_id IS NOT NULL
                        GROUP BY run_id ORDER BY max(sent_at) DESC NULLS LAST, run_id DESC LIMIT 1)"""
    return "WITH" + RUN_POINTS_CTES + f""", sel AS (SELECT * FROM pts{run_filter}),
d AS (
  SELECT p.run_id, p.id, p.prediction AS own, q.prediction AS lab, q.id AS qid, {distance} AS d
  FROM sel p JOIN sel q USING (run_id)
), per AS (
  SELECT run_id, id, own, lab, sum(d) AS sd, count(*) FILTER (WHERE qid <> id) AS n FROM d GROUP BY ALL
), s AS (
  SELECT run_id, id, own,
         max(CASE WHEN lab = own AND n > 0 THEN sd / n END) AS a,
         max(CASE WHEN lab = own THEN n END) AS n_own,
         min(CASE WHEN lab <> own THEN sd / n END) AS b
  FROM per GROUP BY ALL
)
SELECT run_id, count(*) AS n_rows, CAST(count(DISTINCT own) AS INTEGER) AS n_clusters,
       CASE WHEN count(DISTINCT own) > 1 THEN avg(CASE WHEN n_own = 0 OR b IS NULL THEN 0.0
            WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
FROM s GROUP BY run_id
"""


SILHOUETTE_BY_RUN_SQL = _pairwise_silhouette_sql("list_sum(list_transform(list_zip(p.x, q.x), lambda t: (t[1] - t[2]) * (t[1] - t[2])))", False)

SILHOUETTE_EUCLIDEAN_SQL = ("SELECT run_id, n_rows, silhouette FROM ("
                            + _pairwise_silhouette_sql("list_distance(p.x, q.x)", True) + ")")

_MEANS = """, means AS (
  SELECT run_id, prediction, list(m ORDER BY pos) AS mean FROM (
    SELECT run_id, prediction, pos, avg(x[pos + 1]) AS m
    FROM (SELECT run_id, prediction, x, unnest(range(11)) AS pos FROM pts) GROUP BY ALL)
  GROUP BY ALL
), dist AS (
  SELECT p.run_id, p.id, p.prediction,
         list_sum(list_transform(list_zip(p.x, m.mean), lambda t: (t[1] - t[2]) * (t[1] - t[2]))) AS distance
  FROM pts p JOIN means m USING (run_id, prediction)
)"""

RUN_COST_SQL = "WITH" + RUN_POINTS_CTES + _MEANS + """
SELECT run_id, prediction, count(*) AS n_rows, sum(distance) AS cost FROM dist GROUP BY ALL
"""

_LATEST_RUN = """(SELECT run_id FROM cluster_assignments WHERE run_id IS NOT NULL
   GROUP BY run_id ORDER BY max(sent_at) DESC NULLS LAST, run_id DESC LIMIT 1)"""

CENTRE_DISTANCE_SQL = "WITH" + RUN_POINTS_CTES + _MEANS + f"""
SELECT id, prediction, distance FROM dist WHERE run_id = {_LATEST_RUN}
"""

CLUSTER_OUTLIERS_SQL = "WITH" + RUN_POINTS_CTES + _MEANS + f"""
SELECT CAST(row_number() OVER (ORDER BY distance DESC, id) AS INTEGER) AS rank, id, prediction, distance
FROM dist WHERE run_id = {_LATEST_RUN}
ORDER BY distance DESC, id LIMIT 100
"""
