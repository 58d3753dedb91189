"""Text files read line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` as ``value``.

    A line ends at ``\\n``, ``\\r\\n`` or ``\\r``, which is not part of it.
    """
    return spark.read.option("recursiveFileLookup", True).text(folder)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, line_no, line)`` of every file under ``folder``; lines count from 1 and end at ``\\n``.

    Large files are read in several splits.  The lines of each split are counted
    first, and a line's number is its place in its split after the lines of the
    splits before it, so no file has to fit into one task.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    blocks = lines.groupBy(F.col("file").alias("f"), F.col("block").alias("b")).agg(
        F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("f").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("f", "b", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    path = F.url_decode(F.replace(F.col("file"), F.lit("+"), F.lit("%2B")))
    return lines.join(starts, (F.col("file") == F.col("f")) & (F.col("block") == F.col("b"))).select(
        path.alias("file"), (F.col("at") + F.col("shift")).alias("line_no"), "line")
