import datetime as dt

from pyspark.sql import functions as F

from segmart.operators.dedup import key_violations, latest_versions, read_merged, upsert_batch
from segmart.operators.rowids import dense_ids, ordered_ids, scan_order_ids

D = dt.datetime
SCHEMA = "code string, created_t timestamp, last_modified_t timestamp, product_name string, fat double"


def test_latest_version_rules(spark):
    rows = [
        (" 1 ", D(2020, 1, 1), None, "a", 1.0),
        ("1", D(2020, 1, 1), D(2021, 1, 1), "b", 2.0),
        ("1", D(2020, 1, 1), D(2021, 1, 1), "b", 2.0),
        ("1", D(2020, 6, 1), D(2021, 1, 1), "c", 3.0),
        ("2", D(2020, 1, 1), None, "d", 4.0),
        ("2", D(2021, 1, 1), None, "e", 5.0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["code"]: r for r in latest_versions(df, with_counts=True).collect()}
    assert got["1"]["product_name"] == "c" and got["1"]["n_versions"] == 3
    assert got["2"]["product_name"] == "e" and got["2"]["n_versions"] == 2
    kv = {r["code"]: (r["n_rows"], r["n_distinct"]) for r in key_violations(df, "code").collect()}
    assert kv == {"1": (3, 2), "2": (2, 2)}


def test_upsert_in_batches_equals_one_pass_and_is_idempotent(spark, scratch):
    rows = [(str(i % 7), D(2020, 1, 1 + i % 5), D(2021, 1 + i % 12, 1) if i % 4 else None, f"n{i}", float(i))
            for i in range(60)]
    df = spark.createDataFrame(rows, SCHEMA)
    early = F.col("last_modified_t").isNull() | (F.col("last_modified_t") < F.lit(D(2021, 6, 1)))
    table = f"{scratch}/t"
    upsert_batch(df.where(early), table)
    upsert_batch(df.where(~early), table)
    once = sorted(map(tuple, read_merged(spark, table).collect()))
    upsert_batch(df.where(~early), table)
    assert sorted(map(tuple, read_merged(spark, table).collect())) == once
    full = latest_versions(df).select(*read_merged(spark, table).columns)
    assert sorted(map(tuple, full.collect())) == once


def test_dense_ids_over_many_small_blocks(spark):
    rows = [("big", i) for i in range(1, 500)] + [("a", i) for i in range(1, 20)] + [("z", 3)]
    df = spark.createDataFrame(rows, "file string, line_no bigint").repartition(7)
    got = ordered_ids(df, "file", "line_no", block_rows=16).orderBy("row_id").collect()
    assert [r["row_id"] for r in got] == list(range(len(rows)))
    assert [(r["file"], r["line_no"]) for r in got] == sorted(rows)


def test_scan_order_ids_dense(spark):
    df = spark.range(0, 1000, numPartitions=5).withColumn("x", F.col("id") % 3).drop("id")
    ids = [r["id"] for r in scan_order_ids(df, block_rows=64).collect()]
    assert sorted(ids) == list(range(1000))
