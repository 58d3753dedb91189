"""Jobs over the raw product dump: versions, keys, quarantines, profiles, sketches."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.config import MEASURES, new_run_dir
from segmart.functions.columns import finite_or_null, is_finite
from segmart.functions.text import normalized_tokens
from segmart.operators.dedup import (
    filled_floats,
    key_violations as _key_violations,
    latest_versions,
    product_key,
    read_merged,
    upsert_batch,
)
from segmart.operators.drift import drift, monthly_sketches
from segmart.operators.imputation import impute
from segmart.operators.profile import ieee_gt, measure_profile
from segmart.operators.similarity import similar_groups
from segmart.sources.tables import read_table, store

log = logging.getLogger(__name__)


def dump_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product key: the latest version's time and name, and the distinct versions seen."""
    won = latest_versions(read_table(spark, base_dir, "product_dump"), with_counts=True)
    return won.select("code", "last_modified_t", "product_name", "n_versions")


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes (compared exactly as stored) on two or more dump rows."""
    return _key_violations(read_table(spark, base_dir, "product_dump"), "code")


def clock_error_rows(dump: DataFrame) -> DataFrame:
    """Rows modified before they were created, with the lag in whole seconds (rounded down)."""
    lag = F.floor(
        (F.unix_micros(F.col("created_t")) - F.unix_micros(F.col("last_modified_t"))) / F.lit(1_000_000)
    ).cast("bigint")
    return dump.where(
        F.col("last_modified_t").isNotNull() & (F.col("last_modified_t") < F.col("created_t"))
    ).select("code", "creator", "created_t", "last_modified_t", lag.alias("lag_seconds"))


def clock_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine dump rows whose modification precedes their creation; repeats kept."""
    path = new_run_dir(spark, "clock_errors") + "/quarantine"
    clock_error_rows(read_table(spark, base_dir, "product_dump")).write.parquet(path)
    return spark.read.parquet(path)


RULES = ["nonfinite", "negative", "over_100g", "energy_range", "sat_fat_over_fat", "sugars_over_carbs"]
PER_100G = ["fat_100g", "saturated_fat_100g", "carbohydrates_100g", "sugars_100g", "proteins_100g",
            "salt_100g"]


def _any(conds):
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def rule_flags(df: DataFrame) -> dict:
    """Per rule, a boolean column: does the row break it (NULL values never break a rule)."""
    m = {c: F.col(c) for c in MEASURES}
    hundred = F.lit(100.0)
    return {
        "nonfinite": _any([~is_finite(m[c]) for c in MEASURES]),
        "negative": _any([is_finite(m[c]) & (m[c] < 0.0) for c in MEASURES]),
        "over_100g": _any([ieee_gt(m[c], hundred) for c in PER_100G]),
        "energy_range": _any([ieee_gt(m["energy_kcal_100g"], F.lit(900.0)),
                              ieee_gt(m["energy_100g"], F.lit(3800.0))]),
        "sat_fat_over_fat": _any([ieee_gt(m["saturated_fat_100g"], m["fat_100g"])]),
        "sugars_over_carbs": _any([ieee_gt(m["sugars_100g"], m["carbohydrates_100g"])]),
    }


def nutrient_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each plausibility rule; the breaking rows are quarantined with their rules."""
    dump = read_table(spark, base_dir, "product_dump")
    flags = rule_flags(dump)
    broken = F.filter(
        F.array(*[F.when(flags[r], F.lit(r)) for r in RULES]), lambda x: x.isNotNull()
    )
    flagged = dump.withColumn("broken_rules", broken)
    path = new_run_dir(spark, "nutrient_consistency") + "/quarantine"
    flagged.where(F.size("broken_rules") > 0).write.parquet(path)
    counts = dump.agg(*[F.count(F.when(flags[r], 1)).alias(r) for r in RULES])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("n_rows")) for r in RULES]))
    )


def dump_measure_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, NaN, infinite and negative counts and the finite range of each dump measure."""
    return measure_profile(read_table(spark, base_dir, "product_dump"), MEASURES)


def table_measure_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, NaN, zero and infinite counts and the finite range of each table measure."""
    return measure_profile(read_table(spark, base_dir, "food_measures"), MEASURES,
                           with_negative=False, with_zero=True, with_rows=False)


QUANTILES = [0.5, 0.9, 0.99]


def measure_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each measure's values shift from month to month, from stored sketches of the months alone."""
    dump = read_table(spark, base_dir, "product_dump")
    return drift(store(monthly_sketches(dump, "created_t", MEASURES), "monthly_sketches"))


def similar_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of products whose names and brands are so alike that they may be one product, entered several times."""
    named = read_table(spark, base_dir, "product_dump").where(F.size(normalized_tokens("product_name")) > 0)
    title = F.concat_ws(" ", "product_name", "brands")
    return similar_groups(named.select(product_key(F.col("code")).alias("code"), normalized_tokens(title).alias("words")))


def impute_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dump's measures with missing ones estimated from the product's other measures."""
    return impute(read_table(spark, base_dir, "product_dump").select("code", *MEASURES), MEASURES)


def approx_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of each dump measure's finite values.

    One pass of Greenwald-Khanna sketches (``percentile_approx``), merged
    across executors; rank error at most n / ``accuracy``.
    """
    dump = read_table(spark, base_dir, "product_dump")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    aggs = []
    for j, c in enumerate(MEASURES):
        fin = finite_or_null(F.col(c).cast("double"))
        aggs += [F.percentile_approx(fin, qs, accuracy).alias(f"p{j}"), F.count(fin).alias(f"n{j}")]
    one = dump.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("q"),
                 F.col(f"p{j}")[i].alias("value"), F.col(f"n{j}").alias("n_values"))
        for j, c in enumerate(MEASURES) for i, q in enumerate(QUANTILES)
    ])))


def approx_distinct_codes_by_creator(spark: SparkSession, base_dir: str, log2_size: int = 14) -> DataFrame:
    """Rows and estimated distinct product keys per account (HyperLogLog, under 1% error).

    The sketches are built per executor and merged, so an account holding a
    large share of the rows costs no more than any other.
    """
    dump = read_table(spark, base_dir, "product_dump")
    return dump.groupBy("creator").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(product_key(F.col("code")), log2_size)).alias("n_codes"),
    )


UPSERT_SPLIT = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def measure_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge product versions into a code-keyed measure table in two batches.

    Batch 1 (modified before 2023 or never) forms the table; batch 2 is merged
    into it.  The later version wins, as in a single pass over all rows.
    """
    dump = read_table(spark, base_dir, "product_dump")
    lm = F.col("last_modified_t")
    first = lm.isNull() | (lm < F.lit(UPSERT_SPLIT))
    table = new_run_dir(spark, "measure_upsert") + "/table"
    upsert_batch(dump.where(first), table)
    upsert_batch(dump.where(~first), table)
    merged = read_merged(spark, table)
    return filled_floats(merged.select("code", "last_modified_t", *MEASURES), MEASURES)


CLOCK_ERRORS_SQL = """
SELECT code, creator, created_t, last_modified_t,
       CAST(floor((epoch_us(created_t) - epoch_us(last_modified_t)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM product_dump
WHERE last_modified_t IS NOT NULL AND last_modified_t < created_t
"""


KEY_VIOLATIONS_SQL = """
SELECT code, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM (SELECT code, creator, created_t, last_modified_t, product_name, brands, categories_tags, countries_tags, ingredients_text, nutriscore_grade, completeness, energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, carbohydrates_100g, sugars_100g, proteins_100g, salt_100g, sodium_100g, count(*) AS c FROM product_dump GROUP BY ALL) t
GROUP BY code HAVING sum(c) > 1
"""

STREAMING_DUMP_INGEST_SQL = r"""
SELECT regexp_replace(code, '^\s+|\s+$', '', 'g') AS code, max(last_modified_t) AS last_modified_t,
       count(*) AS n_versions
FROM (SELECT DISTINCT * FROM product_dump
      WHERE NOT coalesce(last_modified_t < created_t, false)) t
GROUP BY 1
"""

DUMP_LATEST_VERSION_SQL = r"""
SELECT code, last_modified_t, product_name, n_versions FROM (
  SELECT regexp_replace(code, '^\s+|\s+$', '', 'g') AS code, last_modified_t, product_name,
         count(*) OVER w AS n_versions,
         row_number() OVER (w ORDER BY last_modified_t DESC NULLS LAST, created_t DESC NULLS LAST,
           creator DESC NULLS LAST, product_name DESC NULLS LAST, brands DESC NULLS LAST,
           categories_tags DESC NULLS LAST, countries_tags DESC NULLS LAST,
           ingredients_text DESC NULLS LAST, nutriscore_grade DESC NULLS LAST, completeness DESC NULLS LAST, energy_kcal_100g DESC NULLS LAST, energy_100g DESC NULLS LAST, fat_100g DESC NULLS LAST, saturated_fat_100g DESC NULLS LAST, carbohydrates_100g DESC NULLS LAST, sugars_100g DESC NULLS LAST, proteins_100g DESC NULLS LAST, salt_100g DESC NULLS LAST, sodium_100g DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM product_dump) d
  WINDOW w AS (PARTITION BY regexp_replace(code, '^\s+|\s+$', '', 'g'))
) WHERE rn = 1
"""


def _profile_sql(table: str, with_rows: bool, with_zero: bool, with_negative: bool) -> str:
    parts = []
    for c in MEASURES:
        x = f"CAST({c} AS DOUBLE)".format(c=c)
        cols = [f"'{c}' AS column_name".format(c=c)]
        if with_rows:
            cols.append("count(*) AS n_rows")
        cols += [f"count(*) FILTER (WHERE {x} IS NULL) AS n_null".format(x=x),
                 f"count(*) FILTER (WHERE isnan({x})) AS n_nan".format(x=x)]
        if with_zero:
            cols.append(f"count(*) FILTER (WHERE {x} = 0) AS n_zero".format(x=x))
        cols.append(f"count(*) FILTER (WHERE isinf({x})) AS n_inf".format(x=x))
        if with_negative:
            cols.append(f"count(*) FILTER (WHERE isfinite({x}) AND {x} < 0) AS n_negative".format(x=x))
        fin = f"CASE WHEN isfinite({x}) THEN {x} END".format(x=x)
        cols += [f"min({fin}) AS min".format(fin=fin), f"max({fin}) AS max".format(fin=fin),
                 f"avg({fin}) AS mean".format(fin=fin)]
        parts.append("SELECT " + ", ".join(cols) + f" FROM {table}".format(table=table))
    return "\nUNION ALL ".join(parts)


DUMP_MEASURE_PROFILE_SQL = _profile_sql("product_dump", True, False, True)
TABLE_MEASURE_PROFILE_SQL = _profile_sql("food_measures", False, True, False)


def _gt(a: str, b: str) -> str:
    return f"({a} > {b} AND NOT isnan({a}) AND NOT isnan({b}))".format(a=a, b=b)


def _any_sql(conds) -> str:
    return " OR ".join(f"coalesce({c}, false)".format(c=c) for c in conds)


NUTRIENT_CONSISTENCY_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS n_rows FROM product_dump".format(rule=rule, cond=cond)
    for rule, cond in [
        ("nonfinite", _any_sql([f"NOT isfinite({c})".format(c=c) for c in MEASURES])),
        ("negative", _any_sql([f"isfinite({c}) AND {c} < 0".format(c=c) for c in MEASURES])),
        ("over_100g", _any_sql([_gt(c, "100") for c in PER_100G])),
        ("energy_range", _any_sql([_gt("energy_kcal_100g", "900"), _gt("energy_100g", "3800")])),
        ("sat_fat_over_fat", _any_sql([_gt("saturated_fat_100g", "fat_100g")])),
        ("sugars_over_carbs", _any_sql([_gt("sugars_100g", "carbohydrates_100g")])),
    ]
)
