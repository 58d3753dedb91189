"""Numeric column expressions used by the fill, profile and mart jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_filled(c: str | Column, floating: bool = True) -> Column:
    """NULL and NaN become 0; infinities and every other value stay."""
    c = col_of(c)
    filled = F.coalesce(c, F.lit(0))
    if floating:
        filled = F.when(F.isnan(c), F.lit(0)).otherwise(filled)
    return filled


def is_finite(c: str | Column) -> Column:
    """True for a finite number, false for NaN and infinities, NULL for NULL."""
    c = col_of(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_infinite(c: str | Column) -> Column:
    c = col_of(c)
    return F.abs(c) == F.lit(float("inf"))


def finite_or_null(c: str | Column) -> Column:
    """The value when finite, else NULL; aggregates then skip NaN and infinities."""
    c = col_of(c)
    return F.when(is_finite(c), c)


def as_double(c: str | Column) -> Column:
    return col_of(c).cast("double")


def as_float(c: str | Column) -> Column:
    """Narrow to single precision, rounding to nearest; NULL, NaN and infinities keep."""
    return col_of(c).cast("float")
