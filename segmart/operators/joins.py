"""Joining a small, data-derived side (cluster statistics, run orderings).

The small side is computed once and fetched only up to a bound of rows; if it
fits, those rows are broadcast (as a broadcast join would collect them
anyway).  Beyond the bound it is replicated over a number of salts and
joined with a shuffle, so that no single key (one run, one cluster) lands in
one task however many rows it covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side at or below this many rows is broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000
DEFAULT_SALTS = 64


def attach_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str | Column] | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join ``small`` onto every matching row of ``big`` on the columns ``on``.

    ``salt_by`` names deterministic columns of ``big`` used to spread one key
    over ``salts`` tasks when ``small`` is too large to broadcast.
    """
    on = list(on)
    rows = small.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        spark = big.sparkSession
        local = spark.createDataFrame(rows, small.schema)
        return big.join(F.broadcast(local), on, how)
    salt_cols = [F.col(c) if isinstance(c, str) else c for c in (salt_by or big.columns)]
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")
