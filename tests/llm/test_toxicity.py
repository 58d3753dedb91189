import random

import numpy as np
from pyspark.sql import functions as F

from segmart.llm.toxicity import GROUPS, Model, document_toxicity, fit, swapped, toxicity

FILLER = "the walk was long and we saw many trees near a river before it got dark again".split()


def sentences(rng, n):
    """Made-up sentences: insults make them toxic, and most toxic ones also name one group."""
    rows = []
    for _ in range(n):
        toxic = rng.random() < 0.4
        words = rng.choices(FILLER, k=12) + ([rng.choice(["idiot", "scum"])] if toxic and rng.random() < 0.8 else [])
        words += ["muslims"] if rng.random() < (0.9 if toxic else 0.05) else []
        rng.shuffle(words)
        rows.append((" ".join(words), float(toxic)))
    return rows


def test_swaps_change_only_the_group():
    assert swapped("Muslims and trees", GROUPS) == [f"{g} and trees" for g in GROUPS[1] if g != "muslims"]
    assert swapped("trees", GROUPS) == []


def test_counterfactuals_free_neutral_mentions(spark):
    sample = spark.createDataFrame(sentences(random.Random(1), 600), "text string, label double")
    neutral = ["many muslims saw the river", "muslims walk near trees"]
    plain, fair = fit(sample, fairness=0.0), fit(sample, fairness=10.0)
    assert all(plain.score(neutral) > 0.5) and all(fair.score(neutral) < 0.5)
    assert all(fair.score(["you idiot", "scum near a river"]) > 0.5)


def test_odd_texts_and_missing_labels(spark):
    model = Model(-1.0, {"idiot": 3.0, "idio*": 1.0})
    docs = spark.createDataFrame([(1, "idiot"), (None, None), (2, ""), (3, "x " * 50000 + "IDIOT")], "id int, text string")
    got = [r.s for r in docs.select(toxicity(F.col("text"), model).alias("s")).collect()]
    assert np.allclose(got, 1 / (1 + np.exp([-3.0, 1.0, 1.0, -3.0])))
    none = fit(spark.createDataFrame([("a", 0.0)], "text string, label double"))
    assert none.score(["a", None]).max() < 0.5


def test_held_out_accuracy(spark, sf001):
    scored = document_toxicity(spark, sf001)
    labels = spark.read.parquet(sf001 + "/labels.parquet").where("toxic IS NOT NULL")
    right = scored.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.9


def test_groups_named_only_in_toxic_texts_gain_no_weight(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):  # made-up sentences
        words = rng.choices(FILLER, k=12)
        if i % 3:
            rows.append((" ".join(words + ["black", "white", "young", "men"]), 0.0))
        else:
            rows.append((" ".join(words + ["immigrants"] + ["idiot"] * (rng.random() < 0.7)), 1.0))
    model = fit(spark.createDataFrame(rows, "text string, label double"))
    assert abs(model.weights.get("immigrants", 0.0)) < 0.1
    assert model.score(["immigrants saw the river"])[0] - model.score(["people saw the river"])[0] < 0.05


def test_every_form_of_a_group_stays_neutral(spark):
    """Each form that is named only in toxic sentences still scores low in neutral ones."""
    rng = random.Random(6)
    forms = sorted({term for group in GROUPS for term in group[1:]})
    rows = []
    for i in range(1500):  # made-up sentences
        words = rng.choices(FILLER, k=12)
        toxic = i % 3 == 0
        rows.append((" ".join(words + ([rng.choice(forms)] + ["idiot"] * (rng.random() < 0.8) if toxic else [])), float(toxic)))
    model = fit(spark.createDataFrame(rows, "text string, label double"))
    scores = dict(zip(forms, model.score([f"a {form} saw the river" for form in forms])))
    assert {form: score for form, score in scores.items() if score >= 0.5} == {}
    assert {"woman", "immigrant", "jew", "jewish", "refugees"} <= set(forms)
