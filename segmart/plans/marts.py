"""Feature marts: fill, assemble, scale, store; and the stored mart's own checks.

The mart is what the clustering jobs read: one row per measure-table id with
a vector of the filled measures divided by their sample standard deviations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.config import MEASURES, new_run_dir
from segmart.functions.columns import zero_filled
from segmart.functions.vectors import encode_vector
from segmart.operators.features import assemble_long as _assemble_long
from segmart.operators.features import chain
from segmart.operators.features import conform, fill_zero as _fill_zero, skip_invalid as _skip
from segmart.operators.scaling import ScalerModel, fit_scaler, scaler_stats_table
from segmart.sinks.versioned import read_current, write_version
from segmart.sources.marts import (
    MART_VECTOR,
    decode_mart,
    quarantine,
    read_mart_json,
    usable_rows,
)
from segmart.sources.tables import read_table, store


def build_mart(measures: DataFrame, key: str = "id", columns: Sequence[str] = MEASURES,
               include_key: bool = True, center: bool = False,
               out: str = MART_VECTOR) -> tuple[DataFrame, ScalerModel]:
    """Zero-fill, assemble and scale; returns (key, out array) and the fitted scaler.

    ``include_key`` puts the key itself first in the vector (the default mart
    layout: 11 elements, the scaled key first).  Infinity in any column fails the build, naming it.
    """
    cols = ([key] if include_key else []) + list(columns)
    filled = chain(measures, [lambda df: df.select(key, *columns), lambda df: widened(df, key, cols)])
    model = fit_scaler(filled, [f"_x{j}" for j in range(len(cols))])
    model.names = cols
    model.check_finite()
    scaled = model.scaled([f"_x{j}" for j in range(len(cols))], center=center)
    return filled.select(F.col(key), scaled.alias(out)), model


def widened(measures: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """The key as stored plus ``_x0.._xn``: ``cols`` widened to double, NULL and NaN as 0."""
    return measures.select(
        F.col(key), *[zero_filled(F.col(c).cast("double")).alias(f"_x{j}") for j, c in enumerate(cols)]
    )


def store_mart(mart: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Write the mart as the new current version of ``root`` and read it back."""
    write_version(mart, root, fmt)
    return read_current(mart.sparkSession, root)


def feature_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The standard mart: id and the ten measures, filled and divided by their deviations."""
    mart, _ = build_mart(read_table(spark, base_dir, "food_measures"), include_key=True)
    return store_mart(mart, new_run_dir(spark, "feature_mart"))


def feature_mart_without_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart from the ten measures only; id is the row key and is not scaled."""
    mart, _ = build_mart(read_table(spark, base_dir, "food_measures"), include_key=False)
    return store_mart(mart, new_run_dir(spark, "feature_mart_without_key"))


def scale_centered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten filled measures scaled to zero mean and unit sample deviation."""
    mart, _ = build_mart(read_table(spark, base_dir, "food_measures"), include_key=False,
                         center=True, out="features")
    return mart


def scaler_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample deviation of id and each filled measure: what the scaler fits."""
    fm = read_table(spark, base_dir, "food_measures")
    cols = ["id"] + MEASURES
    model = fit_scaler(widened(fm, "id", cols), [f"_x{j}" for j in range(len(cols))])
    model.names = cols
    for j, k in enumerate(model.n_infinite):
        if k:
            model.means[j] = float("nan")
            model.stds[j] = float("nan")
    return scaler_stats_table(spark, model)


def assemble_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """id and the ten filled measures as one vector per row, one output row per element."""
    fm = read_table(spark, base_dir, "food_measures")
    cols = ["id"] + MEASURES
    return _assemble_long(widened(fm, "id", cols), "id", [f"_x{j}" for j in range(len(cols))])


def fill_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dump with NULL and NaN as 0 in its measures; everything else unchanged."""
    return _fill_zero(read_table(spark, base_dir, "product_dump"), MEASURES)


def skip_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure rows with no NULL and no NaN measure; infinities kept."""
    return _skip(read_table(spark, base_dir, "food_measures"), MEASURES)


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dump's code and ten measures in the measure table's single-precision types."""
    return conform(read_table(spark, base_dir, "product_dump"), "code", MEASURES)


def mart_json_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored mart with dense and sparse vectors decoded to arrays, every row kept."""
    return decode_mart(read_table(spark, base_dir, "mart_vectors"))


def preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` decoded mart rows by id: the preview a clustering run prints."""
    return decode_mart(read_table(spark, base_dir, "mart_vectors")).orderBy("id").limit(n)


def mart_vector_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable stored mart rows with the first reason that applies.

    The other rows are stored as a mart of their own, ``usable_mart``, for clustering.
    """
    mart = read_table(spark, base_dir, "mart_vectors")
    store(usable_rows(mart), "usable_mart")
    return quarantine(mart)


def mart_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids in only one of the stored mart and the measure table."""
    mart_ids = read_table(spark, base_dir, "mart_vectors").select("id").distinct()
    table_ids = read_table(spark, base_dir, "food_measures").select("id").distinct()
    both = mart_ids.withColumn("_m", F.lit(True)).join(
        table_ids.withColumn("_t", F.lit(True)), "id", "full_outer"
    )
    return both.where(F.col("_m").isNull() | F.col("_t").isNull()).select(
        "id", F.when(F.col("_t").isNull(), "mart_only").otherwise("table_only").alias("side")
    )


def write_mart_json(mart: DataFrame, root: str, key: str = "id", vector: str = MART_VECTOR) -> str:
    """Store an (id, array) mart as JSON lines in the vector form the clustering job reads."""
    return write_version(mart.select(F.col(key), encode_vector(F.col(vector)).alias(vector)), root,
                         "json")


def mart_json_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the feature mart as JSON lines, replacing the previous mart, and read it back."""
    mart, _ = build_mart(read_table(spark, base_dir, "food_measures"), include_key=True)
    root = new_run_dir(spark, "mart_json")
    path = write_mart_json(mart, root)
    return read_mart_json(spark, path)


MART_STALENESS_SQL = """
SELECT coalesce(m.id, t.id) AS id,
       CASE WHEN t.id IS NULL THEN 'mart_only' ELSE 'table_only' END AS side
FROM (SELECT DISTINCT id FROM mart_vectors) m
FULL OUTER JOIN (SELECT DISTINCT id FROM food_measures) t ON m.id = t.id
WHERE m.id IS NULL OR t.id IS NULL
"""

SKIP_INVALID_SQL = "SELECT * FROM food_measures WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})" for c in MEASURES
)

CONFORM_SCHEMA_SQL = "SELECT code, " + ", ".join(
    f"CAST({c} AS REAL) AS {c}" for c in MEASURES
) + " FROM product_dump"

ASSEMBLE_LONG_SQL = "SELECT id, 0 AS pos, CAST(id AS DOUBLE) AS value FROM food_measures\n" + "".join(
    f"UNION ALL SELECT id, {j + 1} AS pos, CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 "
    f"ELSE CAST({c} AS DOUBLE) END AS value FROM food_measures\n"
    for j, c in enumerate(MEASURES)
)


DECODED_FEATURES_SQL = """CASE WHEN stdized_features IS NULL THEN NULL
  WHEN stdized_features.type = 1 THEN stdized_features."values"
  ELSE list_transform(range(stdized_features.size), lambda i:
         coalesce(stdized_features."values"[list_position(stdized_features.indices, CAST(i AS INTEGER))], 0.0))
  END"""

MART_JSON_SCAN_SQL = f"SELECT id, {DECODED_FEATURES_SQL} AS features FROM mart_vectors"

PREVIEW_SQL = MART_JSON_SCAN_SQL + " ORDER BY id LIMIT 20"

MART_VECTOR_QUARANTINE_SQL = """
SELECT id, reason FROM (
  SELECT id, CASE
    WHEN v IS NULL THEN 'null_vector'
    WHEN v.type = 0 AND (v.indices IS NULL OR v."values" IS NULL OR v.size IS NULL
         OR len(v.indices) <> len(v."values")
         OR list_bool_or(list_transform(v.indices, lambda i: i IS NULL OR i < 0 OR i >= v.size))
         OR (len(v.indices) > 1 AND list_bool_or(list_transform(range(1, len(v.indices)),
               lambda j: v.indices[j] >= v.indices[j + 1]))))
      THEN 'bad_sparse'
    WHEN v."values" IS NULL OR (CASE WHEN v.type = 0 THEN v.size ELSE len(v."values") END) <> 11
      THEN 'bad_length'
    WHEN list_bool_or(list_transform(v."values", lambda x: x IS NULL OR NOT isfinite(x))) THEN 'nonfinite'
  END AS reason
  FROM (SELECT id, stdized_features AS v FROM mart_vectors))
WHERE reason IS NOT NULL
"""

FILL_ZERO_SQL = "SELECT code, creator, created_t, last_modified_t, product_name, brands, categories_tags, " \
    "countries_tags, ingredients_text, nutriscore_grade, " + ", ".join(
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" for c in MEASURES
    ) + " FROM product_dump"

SCALER_STATS_SQL = " UNION ALL ".join(
    f"SELECT {j} AS pos, '{c}' AS name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std "
    f"FROM (SELECT CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS x "
    f"FROM food_measures)"
    for j, c in enumerate(["id"] + MEASURES)
)



def _filled(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE CAST({c} AS DOUBLE) END"


def _mart_sql(columns: list[str], center: bool, out: str) -> str:
    stats = ", ".join(
        f"avg({_filled(c)}) AS m{j}, stddev_samp({_filled(c)}) AS s{j}" for j, c in enumerate(columns))
    elems = ", ".join(
        f"CASE WHEN coalesce(s{j}, 0) = 0 THEN 0.0 ELSE ({_filled(c)}{' - m' + str(j) if center else ''}) / s{j} END"
        for j, c in enumerate(columns))
    return f"SELECT id, [{elems}] AS {out} FROM food_measures, (SELECT {stats} FROM food_measures) st"


FEATURE_MART_SQL = _mart_sql(["id"] + MEASURES, False, "stdized_features")
FEATURE_MART_WITHOUT_KEY_SQL = _mart_sql(MEASURES, False, "stdized_features")
SCALE_CENTERED_SQL = _mart_sql(MEASURES, True, "features")
