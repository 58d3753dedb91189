"""Extract and load: dump -> numbered measure extract -> typed, key-checked measure table.

Also the raw TSV dump parser and the CSV round trip of the measure table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.config import DUMP_HEADER_MEASURES, MEASURES, new_run_dir
from segmart.functions.text import strip_cr
from segmart.operators.dedup import filled_floats
from segmart.operators.rowids import ordered_ids, scan_order_ids
from segmart.sources import tsv
from segmart.sources.csv import export_csv, load_csv_positional
from segmart.sources.tables import read_table, store
from segmart.sources.text import read_numbered_lines

log = logging.getLogger(__name__)


class KeyViolation(ValueError):
    """A load would give a NULL or repeated key."""


def check_key(df: DataFrame, key: str) -> None:
    """Refuse a load whose key is NULL or repeated (the primary-key check)."""
    bad = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col(key).isNull() | (F.col("n") > 1)).limit(1).collect())
    if bad:
        raise KeyViolation(f"key {key} is NULL or repeated (e.g. {bad[0][key]!r}, {bad[0]['n']} rows)")


def extract(dump: DataFrame) -> DataFrame:
    """The ten measures of every dump row as float, NULL and NaN as 0, with a dense row id first."""
    measures = filled_floats(dump.select(*MEASURES), MEASURES)
    return scan_order_ids(measures, "id").select("id", *MEASURES)


def load_extract(spark: SparkSession, extract_path: str, table_path: str) -> DataFrame:
    """Load a CSV extract by position in declared types, check the key, write the table.

    ``table_path`` must not exist yet: nothing is written when the key check fails.
    """
    loaded = load_csv_positional(spark, extract_path)
    check_key(loaded, "id")
    loaded.write.parquet(table_path)
    return spark.read.parquet(table_path)


def extract_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump -> CSV extract with header and row number -> measure table under a key check."""
    run = new_run_dir(spark, "extract_load")
    export_csv(extract(read_table(spark, base_dir, "product_dump")), f"{run}/extract")
    return load_extract(spark, f"{run}/extract", f"{run}/food_measures")


def csv_export_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measure table exported as CSV with header and loaded back strictly by position."""
    run = new_run_dir(spark, "csv_export_load")
    fm = read_table(spark, base_dir, "food_measures").select("id", *MEASURES)
    export_csv(fm, f"{run}/export")
    return load_csv_positional(spark, f"{run}/export")


def row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 0-based numbers of the dump files' data lines in (file, line number) order."""
    lines = read_table(spark, base_dir, "dump_lines")
    data = lines.where((F.col("line_no") != 1) & (F.col("line") != "")).select("file", "line_no")
    return ordered_ids(data, "file", "line_no").select("row_id", "file", "line_no")


def parse_dump_files(lines: DataFrame, quarantine_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split raw dump lines into typed rows and good lines; quarantine wrong field counts.

    Returns (typed rows, good split lines).
    """
    good, bad = tsv.good_and_quarantined(tsv.split_lines(lines))
    if quarantine_path:
        bad.write.parquet(quarantine_path)
    return tsv.typed_rows(good), good


def dump_tsv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the raw TSV dump files; malformed lines quarantined, cast failures logged.

    The lines are parsed once: the typed rows are written together with a
    failure flag per measure, the failures are counted from that table, and
    the table without the flags is returned.
    """
    return load_lines(read_table(spark, base_dir, "dump_lines"), new_run_dir(spark, "dump_tsv_load"))


def load_lines(lines: DataFrame, run: str) -> DataFrame:
    """Typed rows of ``(file, line_no, line)``, stored under the new folder ``run`` beside the quarantined lines."""
    _, good = parse_dump_files(lines, f"{run}/quarantine")
    flags = [f"_failed_{m}" for m in MEASURES]
    flagged = good.select("*", *tsv.failure_flags(good))
    tsv.typed_rows(flagged, keep=flags).write.parquet(f"{run}/rows")
    stored = lines.sparkSession.read.parquet(f"{run}/rows")
    counts = stored.agg(*[F.count(F.when(F.col(f), 1)).alias(f) for f in flags]).first()
    for m, f in zip(MEASURES, flags):
        log.info("cast failures in %s: %d", m, counts[f])
    return stored.drop(*flags)


def import_dump_files(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """The measure table made from the TSV dump files under ``folder``.

    Good lines are numbered from 0 by file path and line, missing and unparsable
    measures become 0, and the numbered extract is loaded under a key check.  A
    header without one of the measures fails the load.  Everything stored on the
    way, malformed lines included, lies under the new folder ``run``.
    """
    lines = read_numbered_lines(spark, folder)
    names = tsv.split_fields(strip_cr(F.col("line")))
    lacking = F.array_except(F.array(*[F.lit(m) for m in DUMP_HEADER_MEASURES]), names)
    bad = lines.where("line_no = 1").select("file", lacking.alias("lacking")).where(F.size("lacking") > 0).first()
    if bad:
        raise ValueError(f"the header of {bad['file']} lacks {', '.join(bad['lacking'])}")
    rows = filled_floats(load_lines(lines, run), MEASURES)
    export_csv(ordered_ids(rows, "file", "line_no", "id").select("id", *MEASURES), f"{run}/extract")
    return load_extract(spark, f"{run}/extract", f"{run}/food_measures")


def load_untyped(lines: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Load ``(file, line_no, line)`` without a declared schema: the types found, and the stored table in these types.

    The lines are split once and stored; types and table both come from there.
    """
    named = store(tsv.named_lines(lines), f"{name}_fields")
    types = store(tsv.column_types(named), f"{name}_types")
    known = {r["column_name"]: r["type"] for r in types.orderBy("column_name").collect()}
    return types, store(tsv.typed_columns(named, known), name)


def infer_dump_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Narrowest type of every column of the raw dump files, with its fields of each kind; the typed table is stored."""
    return load_untyped(read_table(spark, base_dir, "dump_lines"), "untyped_dump")[0]


def tsv_cast_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, parsed and unparsable field counts per measure column of the raw dump files."""
    _, good = parse_dump_files(read_table(spark, base_dir, "dump_lines"))
    return tsv.cast_failures(good)


ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY file, line_no) - 1 AS row_id, file, line_no
FROM dump_lines WHERE line_no <> 1 AND line <> ''
"""

CSV_EXPORT_LOAD_SQL = "SELECT id, " + ", ".join(MEASURES) + " FROM food_measures"
