"""Toxicity classifier that is regularised with counterfactual texts.

A logistic model reads which words and word beginnings a text holds.  Labelled
texts that mention a group of people are copied with the mention swapped for
another group, and the fit penalises every change of score between the two.  A
group that happens to be named often in toxic texts then gains no weight of its
own, and neutral mentions of it are left alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.llm.common import in_fold
from segmart.llm.labelled import labelled_sample
from segmart.sources.tables import read_table

# Words that name groups of people. Each is swapped for the other words of its line.
# The first word of a line is neutral: it gets no weight, so the others can't keep one either.
GROUPS = (
    ("people", "women", "men", "girls", "boys", "females", "males"),
    ("people", "muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("person", "muslim", "christian", "jew", "hindu", "buddhist", "atheist"),
    ("person", "woman", "man", "girl", "boy", "female", "male"),
    ("person", "islamic", "christian", "jewish", "hindu", "buddhist", "atheistic"),
    ("people", "gays", "lesbians", "bisexuals", "homosexuals", "heterosexuals", "queers"),
    ("person", "gay", "lesbian", "bisexual", "homosexual", "heterosexual", "queer", "straight", "transgender"),
    ("people", "blacks", "whites", "asians", "latinos", "africans", "europeans"),
    ("person", "black", "white", "asian", "latino", "african", "european"),
    ("people", "immigrants", "refugees", "foreigners", "natives", "migrants"),
    ("person", "immigrant", "refugee", "foreigner", "native", "migrant", "foreign"),
    ("person", "disabled", "blind", "deaf", "elderly", "young", "old"),
)
BEGINNINGS = (4, 5, 6)


def features_of(text: str) -> set[str]:
    """Words of the text in lower case, and their first letters marked with ``*``."""
    words = set(re.findall(r"\w+", text.lower()))
    found = set(words)
    for n in BEGINNINGS:
        found.update([w[:n] + "*" for w in words if len(w) >= n])
    return found


def present(text: str, wanted: dict[int, set[str]]) -> list[str]:
    """The features of ``text`` that are ``wanted``, given by number of letters (0: whole words)."""
    words = set(re.findall(r"\w+", text.lower()))
    found = list(words & wanted[0])
    for n in BEGINNINGS:
        found += [start + "*" for start in {w[:n] for w in words} & wanted[n]]
    return found


def swapped(text: str, groups: tuple[tuple[str, ...], ...] = GROUPS) -> list[str]:
    """``text`` once for every other group that the groups it names can be swapped for."""
    words = set(re.findall(r"\w+", text.lower()))
    texts = []
    for group in groups:
        for term in group[1:]:
            if term in words:
                texts += [re.sub(rf"\b{term}\b", other, text, flags=re.IGNORECASE) for other in group if other != term]
    return texts


@dataclass(frozen=True)
class Model:
    bias: float
    weights: dict[str, float]

    def score(self, texts: list[str | None]) -> np.ndarray:
        wanted = {n: {f[:-1] for f in self.weights if f[-1] == "*" and len(f) == n + 1} for n in BEGINNINGS}
        wanted[0] = {f for f in self.weights if f[-1] != "*"}
        sums = [sum(map(self.weights.get, sorted(present(text or "", wanted)))) for text in texts]
        return 1 / (1 + np.exp(-np.clip(self.bias + np.array(sums, float), -30, 30)))


def changes(swaps: list[list[list[int]]], features: int) -> np.ndarray:
    """Mean outer product of the changes that swaps make to the features, over all texts with swaps.

    Each text has a list of swaps, and each swap lists the features it adds, as
    ``place + 1``, and removes, as ``-(place + 1)``.  All swaps of all texts count;
    those of one text share its weight, so texts that name many groups don't
    drown out a group that is seldom named.
    """
    weights = Counter()
    for own in swaps:
        for swap in own:
            weights[tuple(swap)] += 1 / len(own)
    total = np.zeros((features, features))
    for swap, weight in weights.items():
        places = np.abs(swap).astype(int) - 1
        total[np.ix_(places, places)] += weight * np.outer(np.sign(swap), np.sign(swap))
    return (total / max(sum(map(bool, swaps)), 1)).astype(np.float32)


def fit_weights(x: np.ndarray, y: np.ndarray, changed: np.ndarray, fairness: float, lasso: float,
                steps: int = 300) -> tuple[float, np.ndarray]:
    """Bias and weights of least ``log loss + fairness * w @ changed @ w + lasso * |w|``.

    ``changed`` is the mean outer product of the feature changes of swapped texts,
    so the middle term is the mean squared change of score.  Solved by accelerated
    proximal gradient steps.
    """
    design = np.hstack([np.ones((len(x), 1), np.float32), x])
    gap = np.pad(changed, ((1, 0), (1, 0)))
    v = np.ones(design.shape[1], np.float32)
    for _ in range(20):  # the largest curvature, by power iteration
        v = design.T @ (design @ v) / (4 * len(x)) + 2 * fairness * (gap @ v)
        curvature = float(np.linalg.norm(v))
        v /= curvature
    rate = 1 / (1.1 * curvature)
    w, momentum = np.zeros(design.shape[1], np.float32), 1.0
    w[0] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    ahead, y = w, y.astype(np.float32)
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(-np.clip(design @ ahead, -30, 30))) - y
        slope = design.T @ wrong / len(y) + 2 * fairness * (gap @ ahead)
        new = ahead - rate * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * lasso, 0)
        faster = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        ahead = new + (momentum - 1) / faster * (new - w)
        w, momentum = new, faster
    return float(w[0]), w[1:]


def fit(sample: DataFrame, features: int = 2000, fairness: float = 10.0, lasso: float = 3e-5,
        groups: tuple[tuple[str, ...], ...] = GROUPS) -> Model:
    """Fit on the rows ``(text, label)`` of a bounded sample.

    The ``features`` that differ most between the two labels are kept, together
    with all group words; their presence in each text is all that reaches the
    Spark driver.  Without rows of both labels every text gets the same low score.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for label, texts in frame.groupby("label")["text"]:
                counts = Counter(f for text in texts for f in features_of(text))
                yield pd.DataFrame({"feature": list(counts), "label": label, "n": list(counts.values())})

    sample = sample.persist()
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0.0, 0), sizes.get(1.0, 0)
    if not clean or not toxic:
        sample.unpersist()
        return Model(-2.0, {})
    share = lambda label, total: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)) / total
    signal = F.abs(F.col("toxic") - F.col("clean")) / F.sqrt(F.col("toxic") + F.col("clean"))
    best = (sample.mapInPandas(count, "feature string, label double, n bigint").groupBy("feature")
            .agg(F.sum("n").alias("n"), share(1.0, toxic).alias("toxic"), share(0.0, clean).alias("clean"))
            .where("n >= 4").orderBy(signal.desc(), "feature").limit(features).select("feature").collect())
    named = {f for group in groups for term in group for f in features_of(term)}
    neutral = {f for group in groups for f in features_of(group[0])}
    names = sorted(({r["feature"] for r in best} | named) - neutral)
    place = {name: i for i, name in enumerate(names)}

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here = lambda text: {place[f] for f in features_of(text) & place.keys()}
        for frame in frames:
            found = [here(t) for t in frame["text"]]
            swaps = [[sorted([i + 1 for i in other - own] + [-i - 1 for i in own - other])
                      for other in map(here, swapped(t, groups))] for t, own in zip(frame["text"], found)]
            yield pd.DataFrame({"label": frame["label"], "found": [sorted(own) for own in found], "swaps": swaps})

    rows = sample.mapInPandas(encode, "label double, found array<int>, swaps array<array<int>>").collect()
    sample.unpersist()
    rows.sort(key=lambda r: (r["label"], r["found"], r["swaps"]))

    def presence(lists: list[list[int]]) -> np.ndarray:
        matrix = np.zeros((len(lists), len(names)), np.float32)
        for row, found in zip(matrix, lists):
            row[found] = 1
        return matrix

    bias, weights = fit_weights(presence([r["found"] for r in rows]), np.array([r["label"] for r in rows]),
                                changes([r["swaps"] for r in rows], len(names)), fairness, lasso)
    return Model(bias, {name: float(w) for name, w in zip(names, weights) if w})


def toxicity(text: Column, model: Model) -> Column:
    """Toxicity of a text from 0 to 1; NULL counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text.cast("string"))


def train(docs: DataFrame, labels: DataFrame, rows: int = 10_000) -> Model:
    """Model from at most ``rows`` labelled documents outside the held-out fold."""
    return fit(labelled_sample(docs, labels, "toxic", rows, ~in_fold(F.col("doc_id"), 5, 0)))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four folds in five."""
    docs = read_table(spark, base_dir, "documents")
    model = train(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"),
                         toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
