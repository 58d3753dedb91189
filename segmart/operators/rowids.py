"""Dense row numbers 0..n-1 without a global sort in one task.

Rows are cut into bounded blocks that follow the wanted order.  Block sizes
are counted (a small table, one row per block), running offsets are taken
over that small table, and each row's number is its block's offset plus its
position inside the block.  No task ever holds more than one block, so a
file or key holding a third of the rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmart.operators.joins import attach_small

DEFAULT_BLOCK_ROWS = 1 << 20


def dense_ids(df: DataFrame, block: Column, order: Sequence[Column | str],
              out: str = "row_id") -> DataFrame:
    """Number rows densely from 0 in the order (block, *order).

    ``block`` must be a sortable column whose values group consecutive rows
    of the wanted order into bounded blocks.
    """
    b = df.withColumn("_blk", block)
    counts = b.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = attach_small(b, offsets, ["_blk"])
    inside = Window.partitionBy("_blk").orderBy(*order)
    return joined.withColumn(
        out, (F.col("_off") + F.row_number().over(inside) - 1).cast("bigint")
    ).drop("_blk", "_off")


def scan_order_ids(df: DataFrame, out: str = "id", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Dense ids in scan order (input split, then position in the split).

    ``monotonically_increasing_id`` holds the split number in its upper bits
    and the position in the lower 33 bits, so blocks of ``block_rows`` rows of
    one split are consecutive in scan order.
    """
    mid = F.monotonically_increasing_id()
    scanned = df.withColumn("_mid", mid)
    block = F.struct(
        F.shiftright(F.col("_mid"), 33).alias("split"),
        F.floor((F.col("_mid") % F.lit(1 << 33)) / F.lit(block_rows)).alias("blk"),
    )
    return dense_ids(scanned, block, [F.col("_mid")], out).drop("_mid")


def ordered_ids(df: DataFrame, group: str, position: str, out: str = "row_id",
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Dense ids in (group, position) order, e.g. (file, line number)."""
    block = F.struct(
        F.col(group).alias("g"), F.floor(F.col(position) / F.lit(block_rows)).alias("blk")
    )
    return dense_ids(df, block, [F.col(group), F.col(position)], out)
