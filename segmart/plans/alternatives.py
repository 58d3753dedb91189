"""Suggestions of similar but healthier products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.operators.neighbours import better_neighbours
from segmart.sources.marts import clustering_points
from segmart.sources.tables import read_table, store


def graded_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mart points without their id element, with the tags and the grade (0 for a to 4 for e) of their product.

    The grade is that of the product's latest graded version, the worst of several at the same time.
    """
    dump = read_table(spark, base_dir, "product_dump").withColumn("code", F.trim("code"))
    letter = F.lower(F.regexp_replace("nutriscore_grade", r"^\s+|\s+$", ""))
    graded = dump.where(letter.isin(*"abcde")).groupBy("code").agg(
        F.max(F.struct("last_modified_t", (F.ascii(letter) - ord("a")).alias("grade")))["grade"].alias("grade"))
    tags = dump.select("code", F.explode("categories_tags").alias("tag")).where("tag IS NOT NULL").groupBy("code").agg(
        F.collect_set("tag").alias("tags"))
    products = graded.join(tags, "code")
    codes = read_table(spark, base_dir, "measure_codes").select("id", F.trim("code").alias("code"))
    points = clustering_points(read_table(spark, base_dir, "mart_vectors"))
    return store(points.join(codes, "id").join(products, "code").select(
        "id", "grade", "tags", F.slice("features", 2, F.size("features")).alias("features")), "graded_points")


def healthier_alternatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every graded product of the mart a similar one that shares a category and has a better nutrition grade."""
    found = better_neighbours(graded_points(spark, base_dir))
    return found.select("id", F.char(F.col("grade") + ord("a")).alias("grade"), "alternative_id", "distance")
