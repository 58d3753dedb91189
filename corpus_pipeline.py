"""Prepare a corpus for training: clean it, remove repeats and leaks, and mix its sources.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  ``run`` writes
the result of each stage as Parquet and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.config import new_run_dir
from segmart.llm.common import ROW, numbered, stored
from segmart.llm.decontamination import find_passages
from segmart.llm.mixing import mixed_documents
from segmart.llm.secrets import mask_secrets, scan_secrets
from segmart.llm.simhash import near_duplicates
from segmart.llm.toxicity import toxicity, train
from segmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below one half."""
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Groups are made of rows, so different texts stay, also without an id or under
    the same one.  Documents without an id come last in their group, and the hash
    of the text decides between equal ids.
    """
    rows = numbered(docs, "near_duplicate_documents")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), ROW)
    kept = (near_duplicates(rows, ROW).join(rows.select(ROW, first.alias("first")), ROW)
            .groupBy("component_id").agg(F.min("first").getField(ROW).alias(ROW)))
    return rows.join(kept, ROW, "left_semi").drop(ROW)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return find_passages(docs, read_table(spark, sf_dir, "benchmark")).where(F.size("passages") == 0).drop("passages")


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a mark and the text length brought up to date."""
    found = scan_secrets(docs, new_run_dir(spark, "secret_ledger"))
    masked = found.withColumn("text", mask_secrets(F.col("text"), F.col("secrets"))).drop("secrets")
    length = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return masked if length is None else masked.withColumn("n_chars", length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the weighted mix of sources takes, with the number of ``copies`` of each."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_found_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
