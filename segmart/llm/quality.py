"""Quality classifier made of a few readable rules over text statistics.

A small forest is grown over statistics of labelled texts.  Every path from a
root to a node is a rule, a conjunction of comparisons; a lasso logistic
regression keeps the few rules that matter and weighs them.  The result is
compiled into plain column expressions.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.llm.common import in_fold
from segmart.llm.labelled import labelled_sample
from segmart.sources.tables import read_table

# Comparisons that must all hold: statistic, "<=" or ">", threshold.
Rule = tuple[tuple[str, str, float], ...]

STATISTICS = ("words", "letters_per_word", "capitals", "digits", "marks", "symbols", "new_words", "repeats", "new_lines")


def with_statistics(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``texts`` with ``stats``, a struct of the numbers named in ``STATISTICS``; NULL counts as empty.

    Shares are taken of all characters, words or lines, and an empty text has 0
    for all of them.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    words = F.col("_words_8d1f6c2e")
    size, chars = F.size(words), F.length(text)
    lines = F.filter(F.split(text, "\n"), lambda x: x != "")
    follows = F.size(F.filter(F.arrays_zip(F.slice(words, 1, F.greatest(size - 1, F.lit(0))).alias("a"),
                                           F.slice(words, 2, F.greatest(size - 1, F.lit(0))).alias("b")),
                              lambda x: x["a"] == x["b"]))
    return texts.withColumn("_words_8d1f6c2e", F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda x: x != "")).withColumn(
        "stats", F.struct(*[value.cast("double").alias(name) for name, value in zip(STATISTICS, (
            size, share(chars, size), share(count(r"\p{Lu}"), chars), share(count(r"[0-9]"), chars),
            share(count(r"[.,;:!?]"), chars), share(count(r"[^\p{L}\p{M}0-9\s.,;:!?'\"()-]"), chars),
            share(F.size(F.array_distinct(words)), size), share(follows, size),
            share(F.size(F.array_distinct(lines)), F.size(lines))))])).drop("_words_8d1f6c2e")


def paths_of(tree: str) -> set[Rule]:
    """All rules of a decision tree, read from the text that Spark prints for it."""
    rules, path = set(), []
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(found[2])], found[3], float(found[4])))]
            rules.add(tuple(sorted({test for _, test in path})))
    return rules


def holds(rule: Rule) -> Column:
    return reduce(and_, [F.col(f"stats.{name}") <= at if sign == "<=" else F.col(f"stats.{name}") > at
                         for name, sign, at in rule])


@dataclass(frozen=True)
class Model:
    bias: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Quality from 0 to 1 of a row that has ``stats``."""
        total = reduce(lambda a, b: a + b, [F.when(holds(rule), w).otherwise(0.0) for rule, w in self.weights.items()],
                       F.lit(self.bias))
        return 1 / (1 + F.exp(-total))

    def describe(self) -> str:
        """One line for each rule, the heaviest first."""
        return "\n".join(f"{w:+.3f} if " + " and ".join(f"{n} {s} {at:.4g}" for n, s, at in rule)
                         for rule, w in sorted(self.weights.items(), key=lambda x: -abs(x[1])))


def fit(sample: DataFrame, trees: int = 12, depth: int = 3, lasso: float = 0.001, seed: int = 42) -> Model:
    """Fit on the rows ``(text, label)`` of a bounded sample.

    Without rows of both labels there are no rules, and every text gets the
    share of good rows as its score, or one half without any rows.
    """
    rows = with_statistics(sample).select("label", "stats").persist()
    good, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if good in (0, total):
        rows.unpersist()
        return Model(math.log((good + 0.5) / (total - good + 0.5)), {})
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows.select("label", "stats.*"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.7, seed=seed).fit(vectors)
    rules = sorted(set().union(*[paths_of(tree.toDebugString) for tree in forest.trees]))
    if not rules:
        rows.unpersist()
        return Model(math.log(good / (total - good)), {})
    tests = rows.select("label", *[holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    lines = VectorAssembler(inputCols=tests.columns[1:], outputCol="features").transform(tests)
    fitted = LogisticRegression(regParam=lasso, elasticNetParam=1.0, standardization=False, maxIter=60).fit(lines)
    rows.unpersist()
    return Model(float(fitted.intercept), {rule: float(w) for rule, w in zip(rules, fitted.coefficients) if w})


def train(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> Model:
    """Model from at most ``rows`` labelled documents outside the held-out fold."""
    return fit(labelled_sample(docs, labels, "quality", rows, ~in_fold(F.col("doc_id"), 4, 2)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of three folds in four."""
    docs = read_table(spark, base_dir, "documents")
    model = train(docs, read_table(spark, base_dir, "labels"))
    scored = with_statistics(docs.select("doc_id", "text")).select(
        "doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
