import random
from fractions import Fraction

import pytest

from segmart.operators import similarity
from segmart.operators.similarity import similar_groups


def brute_force(titles, least):
    group = {code: code for code, words in titles if code is not None and words}
    sets = [(code, set(words)) for code, words in titles if code is not None and words]
    for code, a in sets:
        for other, b in sets:
            if len(a & b) >= least * len(a | b) and group[code] != group[other]:
                old, new = sorted((group[code], group[other]), reverse=True)
                group = {c: new if g == old else g for c, g in group.items()}
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    return {(c, g, sizes[g]) for c, g in group.items() if sizes[g] > 1}


@pytest.mark.parametrize("least", [Fraction(3, 4), Fraction(3, 5)])
def test_groups_equal_those_of_all_pairs(spark, least):
    rng = random.Random(5)
    titles = []
    for i in range(160):
        words = [f"w{int(rng.paretovariate(0.4)) % 60}" for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 8, 10, 11, 14, 25]))]
        titles.append((f"{i:03d}", words))
        if i % 3 == 0:  # a near copy under another code, or a second title of this one
            near = [w for w in words if rng.random() > 0.12] + ["extra"] * (i % 2)
            titles.append((rng.choice([f"{i:03d}", f"n{i:03d}"]), near[::-1]))
    titles += [("001", titles[1][1]), (None, ["w1"]), ("empty", []), ("nothing", None)]
    got = similar_groups(spark.createDataFrame(titles, "code string, words array<string>"), least)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(titles, least)


def test_no_titles_give_no_groups(spark):
    assert similar_groups(spark.createDataFrame([], "code string, words array<string>")).count() == 0


def test_only_links_between_titles_are_searched_for_components(spark, monkeypatch):
    searched, search = [], similarity.components
    monkeypatch.setattr(similarity, "components", lambda links: searched.append(links.distinct().count()) or search(links))
    names = ["green tea", "black tea with milk", "black tea with milk sugar", "rye bread"]
    titles = [(f"{i:03d}", names[i % 4].split()) for i in range(200)] + [("000", ["rye", "bread"])]
    got = similar_groups(spark.createDataFrame(titles, "code string, words array<string>"))
    assert {tuple(r) for r in got.collect()} == brute_force(titles, Fraction(3, 4))
    assert searched[0] <= 2 * len(names)


def test_busy_words_and_groups_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BUSY", 5)
    common = [f"c{i}" for i in range(10)]
    titles = [(f"{i:03d}", [*common, f"w{i}", f"w{i // 2}"]) for i in range(20)]
    titles += [(f"s{i}", ["pair", f"p{i // 2}"]) for i in range(6)]
    got = similar_groups(spark.createDataFrame(titles, "code string, words array<string>"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(titles, Fraction(3, 4))
