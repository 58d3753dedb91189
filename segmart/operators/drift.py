"""Distributions by month, kept as small sketches that can be compared at any time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 1600  # of a sketch; ranks are then right within about 0.3%
STEPS = 250  # places of each distribution at which two are compared


def monthly_sketches(rows: DataFrame, time: str, columns: Sequence[str]) -> DataFrame:
    """``column_name``, ``month``, exact ``n_values`` and the ``sketch`` of the finite values of every column and month that has any.

    Sketches are merged from one of each task, so a month with most of the rows is no larger than others.
    """
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    values = rows.select(F.trunc(time, "month").alias("month"), cells).where("month IS NOT NULL AND abs(value) < double('infinity')")
    return values.groupBy("column_name", "month").agg(
        F.count("*").alias("n_values"), F.kll_sketch_agg_double("value", F.lit(SIZE)).alias("sketch"))


def difference(a: Column, b: Column) -> Column:
    """Greatest difference, over all numbers, between the shares of two sketches' values at or below it.

    Each sketch gives ``STEPS`` values that stand for equal shares.  Those of
    both are passed in order, and after each value it is counted how many more came from one side.
    """
    ranks = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    side = lambda sketch, n: F.transform(F.kll_sketch_get_quantile_double(sketch, ranks),
                                         lambda value: F.struct(value.alias("value"), F.lit(n).alias("side")))
    start = F.struct(F.lit(float("-inf")).alias("value"), F.lit(0).alias("ahead"), F.lit(0).alias("most"))
    step = lambda done, place: F.struct(
        place["value"].alias("value"), (done["ahead"] + place["side"]).alias("ahead"),
        F.when(place["value"] == done["value"], done["most"]).otherwise(F.greatest(done["most"], F.abs(done["ahead"]))).alias("most"))
    return F.aggregate(F.array_sort(F.concat(side(a, 1), side(b, -1))), start, step)["most"] / STEPS


def drift(sketches: DataFrame) -> DataFrame:
    """Median of every month, and how far its values lie from those of the latest month before it."""
    order = Window.partitionBy("column_name").orderBy("month")
    pairs = sketches.withColumns({"previous_month": F.lag("month").over(order), "before": F.lag("sketch").over(order)})
    return pairs.select("column_name", "month", "n_values", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median"),
                        "previous_month", F.when(F.col("before").isNotNull(), difference(F.col("before"), F.col("sketch"))).alias("drift"))
