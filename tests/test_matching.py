import datetime as dt
import random
from itertools import permutations

import numpy as np

from segmart.operators.matching import best_matching, stable_labels


def most_gain(gain):
    """Greatest total of all matchings, tried one by one."""
    if gain.shape[0] > gain.shape[1]:
        gain = gain.T
    return max(sum(gain[i, j] for i, j in enumerate(columns)) for columns in permutations(range(gain.shape[1]), gain.shape[0]))


def test_no_other_matching_has_more_gain():
    rng = np.random.default_rng(5)
    for _ in range(300):
        gain = rng.integers(0, 6, rng.integers(1, 6, 2)).astype(float)
        pairs = best_matching(gain)
        assert sum(gain[i, j] for i, j in pairs) == most_gain(gain)
        assert len({i for i, _ in pairs}) == len({j for _, j in pairs}) == len(pairs)
        assert all(gain[i, j] > 0 for i, j in pairs)


def test_numbers_stay_along_the_chain_of_runs(spark):
    pick, rows = random.Random(2), []
    for run, k in enumerate([3, 5, 2, 4, 4, 1, 3]):
        labels = [(i, pick.randrange(k)) for i in pick.sample(range(60), 45)]
        rows += [(i, p, f"run-{9 - run}", dt.datetime(2024, 1, 1 + run, 0, i % 60)) for i, p in labels]
    rows += rows[::7] + [(i, 1, None, None) for i in range(5)]  # repeated and legacy rows
    rows += [(100 + i, i % 2, "alone", dt.datetime(2024, 2, 1)) for i in range(4)]  # shares no id with the run before
    found = stable_labels(spark.createDataFrame(rows, "id long, prediction int, run_id string, sent_at timestamp")).collect()
    runs = [f"run-{9 - run}" for run in range(7)] + ["alone"]
    labels = {run: {i: p for i, p, r, _ in rows if r == run} for run in runs}
    by_run = {run: {r.prediction: r for r in found if r.run_id == run} for run in runs}
    assert len(found) == sum(len(set(labels[run].values())) for run in runs)
    earlier = set()
    for before, run in zip([None, *runs], runs):
        now = by_run[run]
        assert len({r.stable_label for r in now.values()}) == len(now)
        if before is None:
            assert all((r.previous_prediction, r.n_common, r.stable_label) == (None, 0, p) for p, r in now.items())
        else:
            shared = np.zeros((max(by_run[before]) + 1, max(now) + 1))
            for i in labels[run].keys() & labels[before].keys():
                shared[labels[before][i], labels[run][i]] += 1
            assert sum(r.n_common for r in now.values()) == most_gain(shared)
            for p, r in now.items():
                if r.previous_prediction is None:
                    assert r.n_common == 0 and r.stable_label not in earlier
                else:
                    assert r.n_common == shared[r.previous_prediction, p] > 0
                    assert r.stable_label == by_run[before][r.previous_prediction].stable_label
        earlier |= {r.stable_label for r in now.values()}


def test_no_runs_give_no_labels(spark):
    legacy = spark.createDataFrame([(1, 0, None, None)], "id long, prediction int, run_id string, sent_at timestamp")
    assert stable_labels(legacy).count() == 0
