"""Joining each event with what was known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmart.sources.tables import store


def as_of(events: DataFrame, history: DataFrame, key: str, at: str, since: str, out: str = "known") -> DataFrame:
    """``events`` with ``out``: the last row of ``history`` with the same ``key`` from at or before the event's time ``at``.

    History rows date from ``since``; of several with the same date the
    greatest holds, compared column by column.  ``out`` is a struct of ``since`` and the other columns, NULL if there is
    no such row or the key or time is NULL.

    Events and history meet by key and day.  What was known when a day began comes from
    one row per key and day, so a key with very many rows is spread over its days.
    """
    rest = [c for c in history.columns if c not in (key, since)]
    versions = history.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("key"), F.col(since).alias("time"), F.struct(since, *rest).alias("version"))
    versions = versions.groupBy("key", "time").agg(F.max("version").alias("version"))
    placed = F.col(key).isNotNull() & F.col(at).isNotNull()
    event = F.struct(*[F.col(f"`{c}`") for c in events.columns])
    asked = events.where(placed).select(F.col(key).alias("key"), F.col(at).alias("time"), event.alias("event"))
    both = store(versions.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("time")), "as_of_rows")
    # On the same time the version comes first.
    in_day = Window.partitionBy("key", "day").orderBy("time", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    days = both.groupBy("key", "day").agg(F.max("version").alias("last"))
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("key", "day", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    found = (both.withColumn("version", F.last("version", ignorenulls=True).over(in_day)).where(F.col("event").isNotNull())
             .join(days, ["key", "day"]).select("event.*", F.coalesce("version", "earlier").alias(out)))
    return found.unionByName(events.where(~placed), allowMissingColumns=True)
