"""Vector forms.

A mart stores each vector as the struct MLlib's JSON writer uses:
``type`` 1 is dense (``values`` holds every element), ``type`` 0 is sparse
(``size`` elements, non-zeros at ascending ``indices``).  Outside MLlib the
library works with ``array<double>`` columns, which Spark's higher-order
functions handle inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmart.functions.columns import col_of

VECTOR_STRUCT_DDL = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def positions(n: Column) -> Column:
    """0..n-1 as an array, empty when n <= 0 (``sequence`` alone would count down)."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def decode_vector(v: str | Column, strict: bool = True) -> Column:
    """Struct vector form -> ``array<double>``; NULL stays NULL.

    Dense vectors give their values as listed.  Sparse vectors give an array of
    ``size`` zeros with the listed values placed at the listed indices.  With
    ``strict`` a sparse vector whose indices fall outside ``[0, size)`` or whose
    index and value counts differ raises an error.
    """
    v = col_of(v)
    idx = v.getField("indices")
    vals = v.getField("values")
    size = v.getField("size")
    lookup = F.map_from_arrays(idx, vals)
    sparse = F.transform(
        positions(size), lambda i: F.coalesce(F.element_at(lookup, i), F.lit(0.0))
    )
    if strict:
        bad = (
            idx.isNull()
            | (F.size(idx) != F.size(vals))
            | F.exists(idx, lambda i: (i < 0) | (i >= size))
        )
        sparse = F.when(
            bad, F.raise_error(F.lit("malformed sparse vector in mart")).cast("array<double>")
        ).otherwise(sparse)
    return (
        F.when(v.isNull(), F.lit(None).cast("array<double>"))
        .when(v.getField("type") == 1, vals)
        .otherwise(sparse)
    )


def encode_vector(a: str | Column, sparse_below: float = 0.5) -> Column:
    """``array<double>`` -> struct vector form.

    A vector whose non-zero share is below ``sparse_below`` is stored sparse,
    otherwise dense.  Both forms decode back to the same array.
    """
    a = col_of(a)
    n = F.size(a)
    nz = F.filter(positions(n), lambda i: F.element_at(a, i + 1) != 0.0)
    use_sparse = F.size(nz) < n * F.lit(sparse_below)
    dense = F.struct(
        F.lit(1).cast("tinyint").alias("type"),
        F.lit(None).cast("int").alias("size"),
        F.lit(None).cast("array<int>").alias("indices"),
        a.alias("values"),
    )
    sparse = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        n.alias("size"),
        nz.alias("indices"),
        F.transform(nz, lambda i: F.element_at(a, i + 1)).alias("values"),
    )
    return F.when(a.isNull(), F.lit(None).cast(VECTOR_STRUCT_DDL)).when(
        use_sparse, sparse
    ).otherwise(dense)


def array_of(cols: Sequence[str | Column]) -> Column:
    """Pack columns, widened to double, into one ``array<double>``."""
    return F.array(*[col_of(c).cast("double") for c in cols])


def sq_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length double arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, t: acc + t
    )


def sq_norm(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, t: acc + t)


def literal_matrix(rows: Sequence[Sequence[float]]) -> Column:
    """A small matrix (e.g. k centres) as one ``array<array<double>>`` literal."""
    return F.array(*[F.array(*[F.lit(float(x)) for x in r]) for r in rows])


def nearest(point: Column, centres: Column) -> Column:
    """``struct(distance, index)`` of the nearest row of ``centres`` to ``point``.

    Ties go to the lower index because structs compare field by field.
    """
    scored = F.transform(
        centres, lambda c, i: F.struct(sq_distance(point, c).alias("distance"), i.alias("index"))
    )
    return F.array_min(scored)

