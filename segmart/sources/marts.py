"""Stored feature marts: the struct vector form, its checks, and typed JSON marts."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmart.functions.vectors import decode_vector

MART_VECTOR = "stdized_features"


def decode_mart(mart: DataFrame, key: str = "id", vector: str = MART_VECTOR,
                out: str = "features", strict: bool = True) -> DataFrame:
    """(key, vector struct) -> (key, array<double>); every row kept, NULL stays NULL."""
    return mart.select(F.col(key), decode_vector(F.col(vector), strict=strict).alias(out))


def quarantine_reason(v: Column, dims: int) -> Column:
    """Why a stored vector is unusable, or NULL when it is fine.

    The first matching reason applies: null_vector, bad_sparse (indices NULL,
    out of range, not ascending, or not as many as the values), bad_length
    (decoded length differs from ``dims``), nonfinite (a NaN or infinite element).
    """
    idx = v.getField("indices")
    vals = v.getField("values")
    size = v.getField("size")
    is_sparse = v.getField("type") == 0
    bad_sparse = is_sparse & (
        idx.isNull()
        | vals.isNull()
        | size.isNull()
        | (F.size(idx) != F.size(vals))
        | F.exists(idx, lambda i: i.isNull() | (i < 0) | (i >= size))
        | F.exists(
            F.sequence(F.lit(1), F.greatest(F.size(idx) - 1, F.lit(1))),
            lambda j: (F.size(idx) > 1) & (F.element_at(idx, j) >= F.element_at(idx, j + 1)),
        )
    )
    length = F.when(is_sparse, size).otherwise(F.size(vals))
    nonfinite = F.exists(
        vals, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    )
    return (
        F.when(v.isNull(), F.lit("null_vector"))
        .when(bad_sparse, F.lit("bad_sparse"))
        .when(vals.isNull() | (length != F.lit(dims)), F.lit("bad_length"))
        .when(nonfinite, F.lit("nonfinite"))
    )


def quarantine(mart: DataFrame, dims: int = 11, key: str = "id",
               vector: str = MART_VECTOR) -> DataFrame:
    """(key, reason) for every unusable mart row, repeats kept."""
    return mart.select(F.col(key), quarantine_reason(F.col(vector), dims).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def usable_rows(mart: DataFrame, dims: int = 11, vector: str = MART_VECTOR) -> DataFrame:
    """The mart without the rows that ``quarantine`` lists."""
    return mart.where(quarantine_reason(F.col(vector), dims).isNull())


def clustering_points(mart: DataFrame, dims: int = 11, key: str = "id",
                      vector: str = MART_VECTOR, out: str = "features") -> DataFrame:
    """The mart rows with a vector, decoded, one per id: the input of every clustering job.

    A vector that is malformed, of another length or not finite is an error that
    names its row; ``quarantine`` lists all such rows.

    Rows of the mart that share an id are copies, so keeping one per id loses
    nothing.  The rows are hash-partitioned by key into a fixed number of
    partitions (``spark.sql.shuffle.partitions``, which adaptive execution does
    not coalesce when it is asked for explicitly) and sorted by key inside each,
    so a seeded fit sees the same partitions in the same order on every run,
    cached or not.
    """
    reason = quarantine_reason(F.col(vector), dims)
    refuse = F.raise_error(F.concat(F.lit("unusable mart vector of "), F.coalesce(F.col(key).cast("string"), F.lit("NULL")),
                                    F.lit(": "), reason)).cast("boolean")
    ok = mart.where(F.when(reason.isNull(), True).when(reason == "null_vector", False).otherwise(refuse))
    decoded = decode_mart(ok, key, vector, out, strict=False)
    return (decoded.repartition(fixed_partitions(mart.sparkSession), key)
            .dropDuplicates([key]).sortWithinPartitions(key))


def fixed_partitions(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else 200


def mart_json_schema(key: str = "id", vector: str = MART_VECTOR) -> T.StructType:
    return T.StructType([
        T.StructField(key, T.LongType(), True),
        T.StructField(vector, VectorUDT(), True),
    ])


def read_mart_json(spark: SparkSession, path: str, key: str = "id",
                   vector: str = MART_VECTOR, out: str = "features") -> DataFrame:
    """Read a JSON-lines mart under a declared schema; malformed lines fail the read.

    The vector field is declared as an MLlib vector, so both the dense and the
    sparse JSON forms are restored, then returned as ``array<double>``.
    """
    df = spark.read.schema(mart_json_schema(key, vector)).option("mode", "FAILFAST").json(path)
    v = F.col(vector)
    return df.select(F.col(key), F.when(v.isNotNull(), vector_to_array(v)).alias(out))
