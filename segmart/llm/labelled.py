"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmart.llm.common import sample_rows


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents, chosen by a seeded hash of their id.

    Only ids for which ``usable`` holds are taken.  Rows without an id or a
    label are left out, and of an id labelled more than once the larger label
    counts.  The chosen ids are at most ``rows``, so they are broadcast and the
    texts stay where they are.
    """
    chosen = sample_rows(labels.select(F.col(id_col), F.col(label).cast("double").alias("label"))
                         .where(F.col(id_col).isNotNull() & F.col("label").isNotNull() & usable)
                         .groupBy(id_col).agg(F.max("label").alias("label")), id_col, rows)
    return docs.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).join(
        F.broadcast(chosen), id_col).select("text", "label")
