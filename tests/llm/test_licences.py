import re

from pyspark.sql import functions as F

from segmart.llm.licences import canonical, find_licences, known_licences

def test_equivalent_texts_have_one_form(spark):
    texts = ["The Licence:\nauthorised 'use', whilst NON-commercial.", "/* Copyright (c) 2019 A. Person */\nthe license authorized use while\n noncommercial",
             "  © 2001-2003 somebody\nAll rights reserved.\nThe licence authorised use; whilst noncommercial!"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(canonical(F.col("text")).alias("c")).collect()
    assert {r.c for r in rows} == {"the license authorized use while noncommercial"}


def test_documents_match_entire_texts_and_lines(spark):
    known = known_licences(spark)
    full = {r.licence: r.text for r in known.where("length(text) > 500").collect()}
    assert {"MIT", "Apache-2.0", "GPL-3.0"} <= set(full)
    relicensed = full["MIT"].replace("2000 The Authors", "1999 Somebody Else").replace("license", "licence").upper()
    rows = [(1, relicensed, "x"), (1, full["Apache-2.0"], None), (2, full["MIT"] + "more", None),
            (3, "Some text.\nReleased under the MIT Licence\nLicensed under CC BY-NC 4.0.\nreleased under the MIT license.", ""),
            (4, None, "a"), (5, "", "b"), (None, "Released under the MIT License.", "c"), (6, "©\n.\n" * 20000, "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, licence string")
    got = sorted(((r.doc_id or 0, r.licence or "", r.notices) for r in find_licences(docs, known).collect()))
    assert got == [(0, "MIT", ["MIT"]), (1, "Apache-2.0", []), (1, "MIT", []), (2, "", []), (3, "", ["CC-BY-NC-4.0", "MIT"]),
                   (4, "", []), (5, "", []), (6, "", [])]
    assert find_licences(docs.where(F.lit(False)), known).count() == 0
    assert find_licences(docs, known.where(F.lit(False))).where("licence IS NOT NULL").count() == 0


def test_licences_of_any_holder(spark):
    known = known_licences(spark)
    own = r"(?im)^[ \t]*copyright[ \t]*(\(c\)|\[)[^\n]*$"
    lines = ["Copyright (c) 2011 Jane Doe", "Copyright (c) Jane Doe", "Copyright (c) <year> <copyright holders>", "(c) Jane Doe",
             "© Jane Doe", "Copyright [yyyy] [name of copyright owner]"]
    texts = [(r.licence, r.text) for r in known.where("length(text) > 500").collect()]
    assert [name for name, _ in texts].count("BSD-3-Clause") == 2
    rows = [(name, line + "\n" + re.sub(own, "", text)) for name, text in texts for line in lines]
    bsd = next(text for name, text in texts if name == "BSD-3-Clause" and "University" in text)
    rows += [("BSD-3-Clause", re.sub("The Regents of the University of California|the University|the regents", holder, bsd, flags=re.I))
             for holder in ("Example Inc.", "the copyright holder", "Jane Doe")]
    rows += [(None, bsd.replace("Neither the name", "Both the name"))]
    docs = spark.createDataFrame(rows, "expected string, text string")
    assert find_licences(docs, known).where("NOT licence <=> expected").select("expected", F.substring("text", 1, 60)).collect() == []


def test_third_list_items_are_no_copyright_lines(spark):
    texts = ["(c) Jane Doe\nwords (a) one\n(b) two\n(c) three", "words (a) one (b) two (c) three"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(canonical(F.col("text")).alias("c")).collect()
    assert {r.c for r in rows} == {"words a one b two c three"}


def test_headings_list_marks_and_plain_copyright_lines_don_t_matter(spark):
    known = known_licences(spark)
    texts = {r.licence: r.text for r in known.where("length(text) > 500").orderBy("text").collect()}
    mit, bsd2, bsd3 = (texts[name].replace("MIT License", "").replace("BSD 3-Clause License", "") for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause"))
    marks = r"(?m)^\s*(\d)\. "
    rows = [("MIT", mit), ("MIT", "The MIT License (MIT)\n" + mit), ("MIT", re.sub(r"Copyright \(c\)[^\n]*", "Copyright Jane Doe and contributors", mit)),
            ("MIT", " ".join(mit.split("Authors")[1].split())), ("BSD-3-Clause", re.sub(marks, "* ", bsd3)), ("BSD-3-Clause", re.sub(marks, "", bsd3)),
            ("BSD-3-Clause", re.sub(marks, r"(\1) ", bsd3)), ("BSD-2-Clause", re.sub(marks, "- ", bsd2)),
            ("BSD-3-Clause", texts["BSD-3-Clause"].replace("copyright holder", "The Very Long Name of a Society " * 20)),
            ("Unlicense", texts["Unlicense"]), (None, mit.replace("without restriction", "with restrictions")),
            (None, re.sub("provided that", "even if not", bsd2))]
    docs = spark.createDataFrame([(e, t, "x") for e, t in rows], "expected string, text string, text_digest string")
    got = find_licences(docs, known).where("NOT licence <=> expected").select("expected", "licence", F.substring("text", 1, 60)).collect()
    assert got == []
