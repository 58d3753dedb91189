"""Column profiles and plausibility rules for measure data.

Each profile is one global aggregate (partial on every executor, k counters
per column) followed by an unpivot of its single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmart.functions.columns import finite_or_null, is_finite, is_infinite


def _unpivot(one_row: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    return one_row.select(
        F.inline(
            F.array(*[
                F.struct(F.lit(n).alias("column_name"),
                         *[F.col(f"{f}_{j}").alias(f) for f in fields])
                for j, n in enumerate(names)
            ])
        )
    )


def measure_profile(df: DataFrame, columns: Sequence[str], with_negative: bool = True,
                    with_zero: bool = False, with_rows: bool = True) -> DataFrame:
    """Per column: NULL, NaN, infinite (and negative / zero) counts, and finite min, max, mean."""
    aggs, fields = [], []
    if with_rows:
        fields.append("n_rows")
    fields += ["n_null", "n_nan"]
    if with_zero:
        fields.append("n_zero")
    fields.append("n_inf")
    if with_negative:
        fields.append("n_negative")
    fields += ["min", "max", "mean"]
    for j, c in enumerate(columns):
        x = F.col(c).cast("double")
        fin = finite_or_null(x)
        parts = {
            "n_rows": F.count(F.lit(1)),
            "n_null": F.count(F.when(x.isNull(), 1)),
            "n_nan": F.count(F.when(F.isnan(x), 1)),
            "n_zero": F.count(F.when(x == 0.0, 1)),
            "n_inf": F.count(F.when(is_infinite(x), 1)),
            "n_negative": F.count(F.when(is_finite(x) & (x < 0.0), 1)),
            "min": F.min(fin),
            "max": F.max(fin),
            "mean": F.avg(fin),
        }
        aggs += [parts[f].alias(f"{f}_{j}") for f in fields]
    return _unpivot(df.agg(*aggs), columns, fields)


def ieee_gt(a: Column, b: Column) -> Column:
    """``a > b`` with IEEE semantics: false when either side is NaN, NULL when either is NULL."""
    return F.when(F.isnan(a) | F.isnan(b), F.lit(False)).otherwise(a > b)
