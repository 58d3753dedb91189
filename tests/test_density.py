import numpy as np
import pytest

from segmart.operators.density import dense_regions


def brute_force(ids, places, radius, share):
    apart = np.hypot(*(places[:, None] - places[None]).transpose(2, 0, 1))
    core = (apart <= radius).sum(1) >= share * len(ids)
    region = {i: int(ids[i]) for i in np.flatnonzero(core)}
    changed = True
    while changed:
        changed = False
        for i in region:
            least = min(region[j] for j in np.flatnonzero(core & (apart[i] <= radius)))
            changed |= least < region[i]
            region[i] = min(region[i], least)
    for i in np.flatnonzero(~core):
        near = min(((apart[i, j], ids[j], j) for j in np.flatnonzero(core)), default=(np.inf,))
        region[i] = region[near[2]] if near[0] <= radius else None
    return {(int(ids[i]), bool(core[i]), region[i]) for i in range(len(ids))}


@pytest.mark.parametrize("turn", [0.0, 0.7])
def test_regions_equal_those_of_all_pairs(spark, turn):
    rng = np.random.default_rng(11)
    places = np.concatenate([rng.normal((0, 0), 0.15, (500, 2)), rng.normal((1, 0.1), 0.2, (400, 2)), rng.uniform(-2, 2, (250, 2)),
                             np.stack([np.linspace(-1.5, -0.4, 150), np.full(150, 0.3)], 1), np.full((40, 2), 1.9), [[500.0, -500.0]]])
    places = places @ np.array([[np.cos(turn), -np.sin(turn)], [np.sin(turn), np.cos(turn)]])
    ids = rng.permutation(len(places)) * 3
    rows = [(int(i), float(x), float(y)) for i, (x, y) in zip(ids, places)]
    got = dense_regions(spark.createDataFrame(rows, "id bigint, x double, y double")).collect()
    want = brute_force(ids, places, 0.2, 0.01)
    assert len(got) == len(rows) and {tuple(r) for r in got} == want
    assert 2 <= len({r for _, _, r in want if r is not None}) < 20 and any(r is None for _, _, r in want)


def test_no_points_give_no_regions(spark):
    assert dense_regions(spark.createDataFrame([], "id bigint, x double, y double")).count() == 0
