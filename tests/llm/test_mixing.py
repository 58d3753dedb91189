import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from segmart.llm.mixing import fill_budget, mix, share_budget


def test_budget_is_shared_by_weight_up_to_the_cap():
    assert share_budget([100, 100, 100], [5, 2, 1], 300, 3) == pytest.approx([187.5, 75, 37.5])
    # The first source stops at 30; the rest of the budget goes 2 to 1.
    assert share_budget([10, 100, 100], [5, 2, 1], 210, 3) == pytest.approx([30, 120, 60])
    assert share_budget([0, 5], [1, 1], 5, 3) == pytest.approx([0, 5])


@pytest.mark.parametrize("slack", [0, 8192])
def test_filled_budget_is_as_near_as_any_choice(slack):
    rng = random.Random(1)
    for _ in range(60):
        counts = {size: rng.randint(1, 3) for size in rng.sample(range(3, 40), 4)}
        budget = rng.randint(0, sum(s * n for s, n in counts.items()) + 5)
        taken = fill_budget(counts, budget, slack)
        assert all(0 <= taken.get(s, 0) <= n for s, n in counts.items())
        got = abs(budget - sum(s * n for s, n in taken.items()))
        even = {s: n * budget // sum(a * b for a, b in counts.items()) for s, n in counts.items()}
        best = min(abs(budget - sum(s * x for s, x in zip(counts, xs)))
                   for xs in product(*[range(min(even[s], n), n + 1) for s, n in counts.items()]))
        assert got <= (best if slack else max(counts))


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(["a", "a", "a", "b", "c", None]), 1.0) for i in range(600)]
    rows += [(1000 + i, "same words here", "a", 2.0) for i in range(500)] + [(2000, None, "b", 0.0), (2001, "", "d", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size double")
    got = mix(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    total = sum(r["size"] for r in got)
    for source in ("a", "b", "c", "d", None):
        own = [r for r in got if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 1
        assert all(0 <= r.copies <= 3 for r in own)
    assert abs(sum(r["size"] * r.copies for r in got) - total) <= 5
    again = mix(docs.repartition(7))
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in again.collect())
    assert mix(docs.where(F.lit(False))).count() == 0
