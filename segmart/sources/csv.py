"""Comma-separated extracts: export with a header, strict positional load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmart.config import MEASURES

MEASURE_TABLE_DDL = "id bigint, " + ", ".join(f"{c} float" for c in MEASURES)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header line to a new folder ``path``.

    Floats are written in their shortest exact form, NULL as an empty field
    and NaN as ``NaN``, so a load in the same types restores every value.
    """
    df.write.option("header", True).csv(path)


def load_csv_positional(spark: SparkSession, path: str, schema: StructType | str = MEASURE_TABLE_DDL) -> DataFrame:
    """Load CSV files binding fields by position to ``schema``; the header line is skipped.

    Any field that does not parse in its declared type fails the whole load.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
