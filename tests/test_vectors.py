import pytest
from pyspark.sql import functions as F

from segmart.functions.vectors import VECTOR_STRUCT_DDL, decode_vector, encode_vector
from segmart.sources.marts import clustering_points, quarantine, usable_rows

SCHEMA = f"id bigint, v {VECTOR_STRUCT_DDL}"


def test_dense_and_sparse_decode_equal(spark):
    df = spark.createDataFrame(
        [(1, (1, None, None, [0.0, 4.0, 0.0])), (2, (0, 3, [1], [4.0])), (3, None), (4, (0, 0, [], []))],
        SCHEMA,
    )
    got = {r["id"]: r["f"] for r in df.select("id", decode_vector("v").alias("f")).collect()}
    assert got[1] == got[2] == [0.0, 4.0, 0.0]
    assert got[3] is None and got[4] == []


@pytest.mark.parametrize("bad", [(0, 3, [3], [1.0]), (0, 3, [0, 1], [1.0]), (0, 3, [-1], [1.0])])
def test_malformed_sparse_is_an_error(spark, bad):
    df = spark.createDataFrame([(1, bad)], SCHEMA)
    with pytest.raises(Exception):
        df.select(decode_vector("v")).collect()


def test_encode_decode_round_trip(spark):
    rows = [(1, [0.0] * 10 + [2.5]), (2, [1.0, 2.0, 3.0]), (3, None), (4, [])]
    df = spark.createDataFrame(rows, "id bigint, a array<double>")
    back = df.select("id", decode_vector(encode_vector("a")).alias("b"))
    assert {r["id"]: r["b"] for r in back.collect()} == dict(rows)
    forms = {r["id"]: r["t"] for r in df.select("id", encode_vector("a")["type"].alias("t")).collect()}
    assert forms[1] == 0 and forms[2] == 1


def test_quarantine_reasons_first_match(spark):
    # Vectors made up for the test, most of them deliberately broken.
    ok = (1, None, None, [1.0] * 11)
    rows = [
        (1, ok),
        (2, None),
        (3, (0, 11, [5, 2], [1.0, 2.0])),
        (4, (0, 11, None, [1.0])),
        (5, (1, None, None, [1.0] * 10)),
        (6, (1, None, None, [1.0] * 10 + [float("nan")])),
        (7, (0, 12, [0], [1.0])),
        (8, (0, 11, [1], [float("inf")])),
    ]
    df = spark.createDataFrame(rows, "id bigint, stdized_features " + VECTOR_STRUCT_DDL)
    got = {r["id"]: r["reason"] for r in quarantine(df).collect()}
    assert got == {2: "null_vector", 3: "bad_sparse", 4: "bad_sparse", 5: "bad_length",
                   6: "nonfinite", 7: "bad_length", 8: "nonfinite"}
    pts = clustering_points(usable_rows(df.unionByName(df)))
    assert [r["id"] for r in pts.collect()] == [1]
