import csv
import re
from collections import Counter

import pytest

from segmart.plans.extract import load_untyped
import math

from segmart.config import DUMP_HEADER_MEASURES, DUMP_TEXT_COLUMNS, MEASURES
from segmart.sources import tsv

HEADER = "\t".join(DUMP_TEXT_COLUMNS + DUMP_HEADER_MEASURES)


def row(code, name, measures, created="1600000000", modified="1600000100"):
    return "\t".join([code, "acct", created, modified, name, "b", "t", "c", "ingr", "a"] + measures)


def parse(spark, lines):
    df = spark.createDataFrame([("f.tsv", i + 1, l) for i, l in enumerate(lines)], "file string, line_no bigint, line string")
    good, bad = tsv.good_and_quarantined(tsv.split_lines(df))
    return good, bad


def test_quotes_tabs_missing_tokens_and_quarantine(spark):
    # Dump lines made up for the test, some deliberately malformed.
    measures = ["0.5", "NA", "", "nan", "null", "unknown", "-", "inf", "-inf", "1,5"]
    lines = [
        HEADER + "\r",
        row("1", '"say ""hi""\tthere"', measures) + "\r",
        "",
        "too\tfew\tfields",
        row("2", "x", ["1"] * 10) + "\textra",
        row("3", "", ["2"] * 10, modified=""),
    ]
    good, bad = parse(spark, lines)
    assert sorted(r["line_no"] for r in bad.collect()) == [4, 5]
    rows = {r["line_no"]: r for r in tsv.typed_rows(good).collect()}
    r = rows[2]
    assert r["product_name"] == 'say "hi"\tthere' and r["completeness"] == 0.5
    assert [r[c] for c in ["energy_kcal_100g", "energy_100g", "fat_100g", "saturated_fat_100g",
                           "carbohydrates_100g", "sugars_100g"]] == [None] * 6
    assert r["proteins_100g"] == math.inf and r["salt_100g"] == -math.inf and r["sodium_100g"] is None
    assert rows[6]["product_name"] is None and rows[6]["last_modified_t"] is None
    assert rows[6]["created_t"].year == 2020
    fails = {x["column_name"]: x for x in tsv.cast_failures(good).collect()}
    assert fails["sodium_100g"]["n_failed"] == 1 and fails["energy-kcal_100g"]["n_missing"] == 1
    assert all(x["n_missing"] + x["n_parsed"] + x["n_failed"] == 2 for x in fails.values())


def test_quotes_anywhere_and_only_plain_numbers(spark):
    # Dump lines made up for the test.
    many = '"' + '""' * 40000 + '"'
    lines = [HEADER, row("1", 'a "b\tc" d', ["5d", "5f", "0x1p3", "NaN", "1e3", ".5", "-2.", "+7", "1 2", "Infinity"]), row("2", many, ["1"] * 10)]
    good, bad = parse(spark, lines)
    assert bad.count() == 0
    rows = {r["code"]: r for r in tsv.typed_rows(good).collect()}
    assert rows["1"]["product_name"] == "a b\tc d" and rows["2"]["product_name"] == '"' * 40000
    assert [rows["1"][m] for m in MEASURES] == [None] * 4 + [1000.0, 0.5, -2.0, 7.0, None, None]
    assert sum(r["n_failed"] for r in tsv.cast_failures(good).collect()) == 6


UNTYPED_HEADER = "code\tname\tsalt-100g"
# Made-up lines: missing values, signs, spaces, numbers beyond 64 bits, a decimal comma, too few fields.
LINES = ["01\tx\t1.5", " +7 \tNA\t", "-3\t\"a\tb\"\t-inf", "9223372036854775808\t\t2e3", "unknown\t5\t.5\r", "8\tnan", "", "NULL \t-\tinf "]


def plain_types(files):
    """Kinds of all fields with Python's own numbers."""
    found = {}
    for header, *lines in files:
        names = header.split("\t")
        for fields in csv.reader([line.rstrip("\r") for line in lines if line], delimiter="\t"):
            if len(fields) != len(names):
                continue
            for name, field in zip(names, fields):
                kind = "string"
                if field in ("", "NA", "nan", "null", "unknown", "-"):
                    kind = "missing"
                elif re.fullmatch(r" *[+-]?\d+ *", field) and -2 ** 63 <= int(field) < 2 ** 63:
                    kind = "bigint"
                elif re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|-?inf", field):
                    kind = "double"
                found.setdefault(name, Counter())[kind] += 1
    widest = lambda n: next((k for k in ("string", "double", "bigint") if n[k]), None)
    return {name: (widest(n), n["missing"], n["bigint"], n["double"], n["string"]) for name, n in found.items()}


@pytest.mark.parametrize("cut", [len(LINES), 3, 1])
def test_types_are_the_same_however_lines_are_split_over_files(spark, cut):
    files = [[UNTYPED_HEADER, *LINES[i:i + cut]] for i in range(0, len(LINES), cut)]
    rows = [(f"f{i}", n, line) for i, file in enumerate(files) for n, line in enumerate(file, 1)]
    types, table = load_untyped(spark.createDataFrame(rows, "file string, line_no long, line string").repartition(3), "untyped")
    got = {r["column_name"]: tuple(r)[1:] for r in types.collect()}
    assert got == plain_types(files)
    assert dict(table.dtypes) == {"file": "string", "line_no": "bigint", "code": "string", "name": "string", "salt-100g": "string"}


def test_files_with_other_column_orders_give_one_typed_table(spark):
    files = {"a": ["id\tsalt", "1\t2", "2\tinf"], "b": ["salt\tid\tnote", "0.5\t3\t-"]}
    rows = [(f, n, line) for f, lines in files.items() for n, line in enumerate(lines, 1)]
    types, table = load_untyped(spark.createDataFrame(rows, "file string, line_no long, line string"), "untyped")
    assert {r["column_name"]: r["type"] for r in types.collect()} == {"id": "bigint", "salt": "double", "note": None}
    assert sorted(map(tuple, table.select("id", "salt", "note").collect())) == [(1, 2.0, None), (2, float("inf"), None), (3, 0.5, None)]
