"""Shared names and the work-folder convention.

Jobs that must write intermediate or output tables (marts, snapshots,
quarantine tables, streaming checkpoints) put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors, so a written table survives the loss of any executor.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# The ten measures of the measure table, in table order.
MEASURES = [
    "completeness",
    "energy_kcal_100g",
    "energy_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "proteins_100g",
    "salt_100g",
    "sodium_100g",
]

# The same ten measures as the raw export spells them in its header line.
DUMP_HEADER_MEASURES = [
    "completeness",
    "energy-kcal_100g",
    "energy_100g",
    "fat_100g",
    "saturated-fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "proteins_100g",
    "salt_100g",
    "sodium_100g",
]

# Text columns of the raw export, in header order, before the measures.
DUMP_TEXT_COLUMNS = [
    "code",
    "creator",
    "created_t",
    "last_modified_t",
    "product_name",
    "brands",
    "categories_tags",
    "countries_tags",
    "ingredients_text",
    "nutriscore_grade",
]

DEFAULT_SEED = 42
DEFAULT_K = 5


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing to a machine-local folder
    would lose data when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the work root for one job run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/segmart/{name}/{stamp}-{uuid.uuid4().hex[:12]}"
