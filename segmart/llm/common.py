"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmart.config import new_run_dir

# White space that separates words: the space and the control characters 9 to 13.
# ``bytes.split()`` splits at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"
# Column of row numbers; no table that is worked on has a column of this name.
ROW = "_row_8d1f6c2e"


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the id, written as text, leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder shared by all executors and read it back.

    Later steps start from the written table, so a lost executor costs no
    recomputation of what came before.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df``, stored with a last column ``ROW`` that numbers its rows, repeated ones and those without an id included."""
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), name)


def sample_rows(df: DataFrame, key: str, rows: int, seed: int = 42) -> DataFrame:
    """The ``rows`` rows with the smallest seeded hash of ``key``: a repeatable sample."""
    return df.orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key)).limit(rows)


def bounded_slices(column: pa.Array, size: int) -> Iterator[pa.Array]:
    """An Arrow column in slices of consecutive rows with about ``size`` bytes or list elements each, or a single larger row."""
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4) if len(column) else [0]
    start = 0
    while start < len(column):
        end = max(int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1)
        yield column.slice(start, end - start)
        start = end
