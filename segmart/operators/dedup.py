"""Product versions: key checks, latest version per product, and keyed upserts.

A product's key is its code with surrounding white space removed.  Its
latest version is the row with the greatest ``last_modified_t`` (NULL
lowest), then the greatest ``created_t``; remaining ties are broken by the
rest of the row, so the choice is deterministic.  All of this is grouping
with partial aggregation, so a key or an account holding many rows is
combined on every executor before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmart.functions.columns import zero_filled


def product_key(code: Column) -> Column:
    return F.regexp_replace(code, r"^\s+|\s+$", "")


VERSION_FIRST = ("last_modified_t", "created_t")


def version_order_columns(df: DataFrame) -> list[str]:
    """last_modified_t, created_t, then every other column except the key."""
    rest = [c for c in df.columns if c not in VERSION_FIRST and c != "code" and not c.startswith("_")]
    return list(VERSION_FIRST) + rest


def version_order(df: DataFrame) -> Column:
    """The struct whose maximum is the winning version (struct order puts NULL lowest)."""
    return F.struct(*[F.col(c) for c in version_order_columns(df)])


def latest_versions(dump: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per product key: the winning version (all dump columns, code trimmed).

    With ``with_counts`` adds ``n_versions``, the number of distinct rows with the key.
    """
    keyed = dump.dropDuplicates().withColumn("code", product_key(F.col("code")))
    aggs = [F.max(version_order(keyed)).alias("_w")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("n_versions"))
    won = keyed.groupBy("code").agg(*aggs)
    cols = [F.col(f"_w.{c}").alias(c) for c in version_order_columns(keyed)]
    return won.select("code", *cols, *(["n_versions"] if with_counts else []))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Keys on two or more rows: (key, n_rows, n_distinct whole rows)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def upsert_batch(batch: DataFrame, table: str) -> None:
    """Merge a batch of versions into the keyed table at ``table`` (merge on read).

    Only the batch's winning row per key is appended; nothing is rewritten.
    Readers (``read_merged``) keep, per key, the version that wins, so a row
    replaces its key's row exactly when it would win against it, new keys are
    inserted, nothing is deleted, and merging a batch twice changes nothing.
    """
    latest_versions(batch).write.mode("append").parquet(table)


def read_merged(spark, table: str) -> DataFrame:
    """The keyed table's current rows: one winning version per key."""
    stored = spark.read.parquet(table)
    won = stored.groupBy("code").agg(F.max(version_order(stored)).alias("_w"))
    return won.select("code", *[F.col(f"_w.{c}").alias(c) for c in version_order_columns(stored)])


def filled_floats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measures narrowed to float with NULL and NaN as 0."""
    return df.withColumns({c: zero_filled(F.col(c).cast("float")).cast("float") for c in columns})
