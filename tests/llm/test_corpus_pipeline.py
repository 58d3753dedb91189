from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, mix_sources

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def texts(n, words=40):
    """Unlike texts of random words, made up for the tests."""
    rng = np.random.default_rng(7)
    return [" ".join(f"w{i}" for i in rng.integers(0, 100_000, words)) for _ in range(n)]


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d, e, f = texts(6)
    rows = [(None, a), (None, b), (None, b.upper()), (5, c), (5, d), (5, d), (3, e), (2, e), (None, e), (1, f), (5, f)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    got = drop_near_duplicates(spark, docs, "")
    assert got.schema == docs.schema
    assert Counter((r.doc_id, r.text.lower()) for r in got.collect()) == Counter(
        [(None, a), (None, b), (5, c), (5, d), (2, e), (1, f)])
    assert drop_near_duplicates(spark, docs.where(F.lit(False)), "").count() == 0


def test_the_mix_takes_effect_on_the_documents(spark):
    rows = [(i // 2 if i % 5 else None, t, "en", "abc"[i % 3], len(t)) for i, t in enumerate(texts(90))]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(spark, docs, "")
    assert got.columns == [*docs.columns, "copies"]
    got = got.collect()
    assert len({r.text for r in got}) == len(got) and {tuple(r)[:5] for r in got} <= set(rows)
    taken = Counter()
    for r in got:
        assert r.copies > 0
        taken[r.source] += r.copies
    # Equal lengths, 30 documents a source, weights 5 to 2 to 1: 90 * 5 / 8 and so on.
    assert all(abs(taken[s] - w) <= 1 for s, w in zip("abc", (56.25, 22.5, 11.25)))
    assert sorted(map(tuple, mix_sources(spark, docs.repartition(5), "").collect()), key=str) == sorted(map(tuple, got), key=str)
