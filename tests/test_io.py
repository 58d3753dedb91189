import datetime as dt
import math
import os
import uuid

import pytest
from segmart.plans.extract import import_dump_files
from segmart.plans.marts import write_mart_json
from segmart.sources.csv import MEASURE_TABLE_DDL, export_csv, load_csv_positional
from segmart.sources.marts import clustering_points, read_mart_json
from segmart.sources.text import read_numbered_lines
from segmart.sources.tsv import BOUND_FIELDS

NAN, INF = float("nan"), float("inf")


def measure_rows(spark):
    rows = [
        (0, 0.1, None, NAN, INF, -0.0, 1e-38, 3.4e38, 0.0, 12.5, 7.0),
        (2 ** 40, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, -INF),
    ]
    return spark.createDataFrame(rows, MEASURE_TABLE_DDL)


def test_csv_round_trip_is_exact(spark, scratch):
    df = measure_rows(spark)
    export_csv(df, f"{scratch}/x")
    back = load_csv_positional(spark, f"{scratch}/x").orderBy("id").collect()
    want = df.orderBy("id").collect()
    for a, b in zip(back, want):
        for x, y in zip(a, b):
            assert (x is None and y is None) or (isinstance(x, float) and math.isnan(x) and math.isnan(y)) or x == y


def test_csv_load_fails_on_unparsable_field(spark, scratch):
    path = f"{scratch}/bad"
    # A deliberately corrupted extract made up for the test.
    spark.createDataFrame([("id,a,b,c,d,e,f,g,h,i,j",), ("1,NA,2,3,4,5,6,7,8,9,10",)], "v string").coalesce(1).write.text(path)
    with pytest.raises(Exception):
        load_csv_positional(spark, path).collect()


def test_mart_json_dense_and_sparse_round_trip(spark, scratch):
    rows = [(1, [0.0] * 10 + [1.5]), (2, [float(i) for i in range(11)]), (3, None)]
    mart = spark.createDataFrame(rows, "id bigint, stdized_features array<double>")
    path = write_mart_json(mart, f"{scratch}/mart")
    text = spark.read.text(path).collect()
    assert any('"type":0' in r[0] for r in text) and any('"type":1' in r[0] for r in text)
    back = {r["id"]: r["features"] for r in read_mart_json(spark, path).collect()}
    assert back == dict(rows)


def test_dump_files_are_numbered_and_loaded_however_they_are_split(spark, scratch):
    # Made-up dump files; the second has its columns in another order.
    head = BOUND_FIELDS
    line = lambda names, values: "\t".join(values.get(n, "") for n in names)
    first = ["\t".join(head), line(head, {"fat_100g": "1.5"}), "", "too\tshort", line(head, {"fat_100g": "5d", "energy_100g": "inf"}) + "\r"]
    second = ["\t".join(head[::-1])] + [line(head[::-1], {"fat_100g": str(i), "product_name": "x" * i}) for i in range(40)]
    os.makedirs(f"{scratch}/in/a b")
    for name, lines in [("a b/1+.tsv", first), ("b.tsv", second)]:
        with open(f"{scratch}/in/{name}", "w", newline="") as file:
            file.write("\n".join(lines) + "\n")
    for size in ("134217728", "100"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            lines = read_numbered_lines(spark, f"{scratch}/in").orderBy("file", "line_no").collect()
            assert [(r.line_no, r.line) for r in lines] == [*enumerate(first, 1), *enumerate(second, 1)]
            assert lines[0].file.endswith("/in/a b/1+.tsv")
            got = import_dump_files(spark, f"{scratch}/in", f"{scratch}/load{size}").orderBy("id").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert [(r.id, r.fat_100g, r.energy_100g) for r in got] == [(0, 1.5, 0), (1, 0, INF)] + [(i + 2, i, 0) for i in range(40)]
    with open(f"{scratch}/in/c.tsv", "w") as file:
        file.write("code\tfat_100g\n")
    with pytest.raises(ValueError, match="lacks"):
        import_dump_files(spark, f"{scratch}/in", f"{scratch}/bad")


def test_unusable_mart_vector_is_an_error_that_names_its_row(spark):
    ddl = "id bigint, stdized_features struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
    good, bad = (1, None, None, [1.0, 2.0]), (1, None, None, [1.0, NAN])
    points = lambda rows: clustering_points(spark.createDataFrame(rows, ddl), dims=2).collect()
    assert [tuple(r) for r in points([(1, good), (1, good), (2, None)])] == [(1, [1.0, 2.0])]
    with pytest.raises(Exception, match="unusable mart vector of 77: nonfinite"):
        points([(1, good), (77, bad)])
