import random
from collections import Counter
from math import isclose, log10

import numpy as np
from pyspark.sql import functions as F

from segmart.llm.language_model import context_class, mixture_weights, score_texts


def brute_scores(rows):
    """The same model with plain dictionaries and exact held-out probabilities."""
    tokens = lambda text: (text or "").lower().split() + [""]
    words, pairs = Counter(), Counter()
    for _, train, text in rows:
        if train:
            words.update(tokens(text))
            pairs.update(zip([""] + tokens(text), tokens(text)))
    total, distinct = sum(words.values()), len(words)
    return {i: (len(tokens(text)), sum(words[w] > 0 for w in tokens(text)),
                sum(log10((words[w] + 1) / (total + distinct + 1)) for w in tokens(text))) for i, _, text in rows}, total


def test_counts_and_base_equal_plain_counting(spark):
    rng = random.Random(4)
    vocabulary = [f"W{i}" for i in range(60)]
    rows = [(i, i % 4 != 0, " ".join(rng.choices(vocabulary, range(1, 61), k=rng.randint(0, 80)))) for i in range(300)]
    rows += [(1000, True, None), (1001, False, " \t\n"), (1002, False, "never seen"), (1003, True, "w1 w2 " * 20000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, train boolean, text string, score string")
    want, total = brute_scores(rows)
    for size in (1 << 23, 3000):  # one block or many, one bucket or many
        got = {r.doc_id: r for r in score_texts(docs, F.col("train"), block=size, bucket=size).collect()}
        assert len(got) == len(rows)
        for i, (n, known, base) in want.items():
            assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (n, known, total)
            assert isclose(got[i].base_score, base, rel_tol=1e-9)
        first = {i: r.score for i, r in got.items()} if size > 3000 else first
        assert all(isclose(first[i], got[i].score, rel_tol=1e-9) for i in first)
    assert score_texts(docs.where(F.lit(False)), F.col("train")).count() == 0
    assert score_texts(docs.limit(3), F.lit(False)).where("isnan(score) OR score IS NULL").count() == 0


def test_model_learns_word_order(spark):
    rng = random.Random(5)
    def chain():
        at, words = rng.randrange(30), []
        for _ in range(40):
            words.append(f"w{at}")
            at = (at * 7 + rng.randrange(2)) % 30
        return " ".join(words)
    docs = spark.createDataFrame([(i, i % 5 != 0, chain()) for i in range(400)], "doc_id bigint, train boolean, text string")
    got = score_texts(docs, F.col("train")).where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > 0.5 * got[1]


def test_weights_reach_the_best_likelihood():
    cells = np.array([(3 * 1024 + a) * 1024 + b for a, b in ((4, 20), (1023, 8), (1023, 1023))], np.int64)
    weights = mixture_weights(cells, np.array([5000.0, 3000.0, 2000.0]), 0.001, 500)[3]
    p = np.array([[0.5, 2.0 ** -5, 0.001], [0, 0.25, 0.001], [0, 0, 0.001]])
    value = lambda w: (np.array([5000, 3000, 2000]) * np.log(p @ w)).sum()
    assert all(value(weights) >= value(np.array([a, b, 1 - a - b])) - 1
               for a in np.linspace(0.01, 0.9, 30) for b in np.linspace(0.01, 0.99 - a, 30))
    assert context_class(np.array([-1, 0, 1, 2, 3, 4])).tolist() == [0, 0, 1, 2, 2, 3]
