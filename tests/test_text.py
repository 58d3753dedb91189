import unicodedata
from collections import Counter

from hypothesis import given, settings, strategies as st

from pyspark.sql import functions as F

from segmart.functions.text import line_tokens, normalized_tokens, text_tokens
from segmart.operators import words


def lines(spark, values, path="p"):
    return spark.createDataFrame([(path, i + 1, v) for i, v in enumerate(values)], "path string, line_no bigint, value string")


def test_word_count_splitting_rules(spark):
    # The text file "a  b\r\n\nA a\tb \n" read as lines.
    df = lines(spark, ["a  b\r", "", "A a\tb "])
    got = {r["word"]: r["count"] for r in words.word_count(df).collect()}
    assert got == {"a": 1, "b": 1, "": 3, "A": 1, "a\tb": 1}
    assert sum(got.values()) == 3 + 4  # lines plus spaces


def test_multiline_text_tokens(spark):
    df = spark.createDataFrame([("x y\r\nz\rw\n\nv",)], "t string")
    assert df.select(text_tokens("t")).first()[0] == ["x", "y", "z", "w", "", "v"]


def test_normalized_tokens_fold_case_and_forms(spark):
    composed = "café"
    decomposed = unicodedata.normalize("NFD", composed)
    df = lines(spark, [f"{composed.upper()}, {decomposed}!", "\tMilk--milk  42"])
    got = {r["word"]: r["count"] for r in words.count_tokens(words.tokens(df, normalized_tokens("value"))).collect()}
    assert got == {"café": 2, "milk": 2, "42": 1}


def test_file_stats(spark):
    df = lines(spark, ["a b\r", " \t ", "", "xyz"], "f1").unionByName(lines(spark, ["q"], "f2"))
    got = {r["path"]: r for r in words.file_stats(df).collect()}
    assert (got["f1"]["n_lines"], got["f1"]["n_blank"], got["f1"]["n_tokens"]) == (4, 2, 7)
    assert got["f1"]["n_distinct"] == 5 and got["f1"]["max_chars"] == 3
    assert got["f2"]["n_tokens"] == 1


def test_top_words_ties_by_code_point(spark):
    df = lines(spark, ["b a", "a b", "c", "B"])
    top = words.top_words(words.word_count(df), 3).collect()
    assert [(r["rank"], r["word"], r["count"]) for r in top] == [(1, "a", 2), (2, "b", 2), (3, "B", 1)]


def test_frequent_tokens_bounds(spark):
    import random
    rnd = random.Random(1)
    vocab = [f"w{i}" for i in range(3000)]
    toks = [rnd.choice(vocab[:5]) if rnd.random() < 0.3 else rnd.choice(vocab) for _ in range(60000)]
    df = spark.createDataFrame([(t,) for t in toks], "token string").repartition(6)
    exact = Counter(toks)
    n = len(toks)
    share = 1 / 1000
    got = {r["word"]: r["count"] for r in words.frequent_tokens(df, share=share, counters=200).collect()}
    for w, t in exact.items():
        if t > share * n:
            assert w in got
    for w, c in got.items():
        assert exact[w] <= c <= exact[w] + n * share


# Lines made up for the test from a small alphabet with spaces, tabs and carriage returns.
LINE = st.text(alphabet=st.sampled_from(list("ab \tC\u00e9\r")), max_size=12)


@settings(max_examples=15, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=6))
def test_word_counts_sum_to_lines_plus_spaces(spark, values):
    df = lines(spark, values)
    total = sum(r["count"] for r in words.word_count(df).collect())
    stripped = [v[:-1] if v.endswith("\r") else v for v in values]
    assert total == len(values) + sum(v.count(" ") for v in stripped)
    want = Counter(t for v in stripped for t in v.split(" "))
    assert {r["word"]: r["count"] for r in words.word_count(df).collect()} == dict(want)
