"""Bringing the measure table up to date with a new dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.config import MEASURES, new_run_dir
from segmart.operators.dedup import filled_floats, latest_versions, product_key
from segmart.operators.rowids import dense_ids
from segmart.plans.extract import check_key
from segmart.sinks.versioned import write_version
from segmart.sources.tables import read_table, store


def refresh(dump: DataFrame, measures: DataFrame, codes: DataFrame, labels: DataFrame, root: str) -> DataFrame:
    """Write the measure table of a new dump and return what becomes of each id.

    The table has one row per product of ``dump``, with the measures of its latest
    version.  A known product keeps its id, so that labels published for it stay valid: the
    smallest that ``codes`` gives it and ``measures`` still has, else the smallest that
    ``codes`` gives it.  New products are numbered on from the greatest id ever used.

    The table becomes the current version of ``root/measures`` and the codes, new
    products included, that of ``root/codes``; neither is written if an id would be NULL
    or repeated.  Returned are the ids of the old and the new table with ``action``
    (insert, update, keep or delete), code and measures.  Rows of ``codes`` without a code are ignored.
    """
    spark = dump.sparkSession
    versions = filled_floats(dump.select("code", "last_modified_t", "created_t", *MEASURES), MEASURES)
    products = latest_versions(versions).select("code", *MEASURES)
    old_ids = measures.select("id", F.lit(True).alias("held"))
    known = codes.select("id", product_key(F.col("code")).alias("code")).where("code IS NOT NULL").join(old_ids, "id", "left")
    kept = known.groupBy("code").agg(F.min(F.struct(F.col("held").isNull(), "id"))["id"].alias("id"))
    matched = store(products.join(kept, "code", "left"), "matched_products")

    used = measures.select("id").union(codes.select("id")).union(labels.select("id")).agg(F.max("id")).first()[0]
    # Sorted ranges of codes, stored so that a repeated task finds the same ones.
    ranges = store(matched.where("id IS NULL").drop("id").orderBy("code").withColumn("range", F.spark_partition_id()), "new_products")
    new = dense_ids(ranges, F.col("range"), ["code"], "id").withColumn("id", F.col("id") + F.lit(-1 if used is None else used) + 1)
    table = store(matched.where("id IS NOT NULL").unionByName(new.drop("range")).select("id", "code", *MEASURES), "refreshed_measures")
    check_key(table, "id")
    recorded = codes.select("id", "code").union(new.select("id", "code"))
    write_version(recorded, f"{root}/codes")
    write_version(table.drop("code"), f"{root}/measures")

    before = measures.select("id", F.struct(*MEASURES).alias("old"))
    same = F.lit(True)
    for c in MEASURES:
        same = same & F.coalesce((F.col(c) == F.col(f"old.{c}")) & ~F.isnan(F.col(f"old.{c}")), F.lit(False))
    action = F.when(F.col("code").isNull(), "delete").when(F.col("old").isNull(), "insert").when(same, "keep").otherwise("update")
    return store(table.join(before, "id", "full").select("id", action.alias("action"), "code", *MEASURES), "refreshed_ids")


def refresh_measure_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measure table brought up to date with the dump: what is inserted, updated, kept and deleted."""
    tables = [read_table(spark, base_dir, name) for name in ("product_dump", "food_measures", "measure_codes", "cluster_assignments")]
    return refresh(*tables, new_run_dir(spark, "refresh_measure_table"))


_FILLED = ", ".join(f"CASE WHEN isnan({c}) THEN 0 ELSE coalesce({c}, 0) END::FLOAT AS {c}" for c in MEASURES)
REFRESH_MEASURE_TABLE_SQL = rf"""
WITH products AS (
  SELECT regexp_replace(code, '^\s+|\s+$', '', 'g') AS code, last_modified_t, created_t, {_FILLED} FROM product_dump
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(code, '^\s+|\s+$', '', 'g')
    ORDER BY last_modified_t DESC NULLS LAST, created_t DESC NULLS LAST, {", ".join(f"{c} DESC" for c in MEASURES)}) = 1
), kept AS (
  SELECT c.code, coalesce(min(c.id) FILTER (WHERE f.id IS NOT NULL), min(c.id)) AS id
  FROM measure_codes c LEFT JOIN food_measures f USING (id) GROUP BY c.code
), used AS (
  SELECT max(id) AS top FROM (SELECT id FROM food_measures UNION ALL SELECT id FROM measure_codes UNION ALL SELECT id FROM cluster_assignments)
), fresh AS (
  SELECT p.* EXCLUDE (last_modified_t, created_t),
         coalesce(k.id, coalesce(top, -1) + row_number() OVER (PARTITION BY k.id IS NULL ORDER BY p.code)) AS id
  FROM products p LEFT JOIN kept k USING (code), used
)
SELECT coalesce(n.id, o.id) AS id, CASE WHEN n.id IS NULL THEN 'delete' WHEN o.id IS NULL THEN 'insert'
       WHEN {" AND ".join(f"coalesce(n.{c} = o.{c} AND NOT isnan(o.{c}), false)" for c in MEASURES)} THEN 'keep' ELSE 'update' END AS action,
       n.code, {", ".join(f"n.{c}" for c in MEASURES)}
FROM fresh n FULL JOIN food_measures o ON n.id = o.id
"""
