import numpy as np
import pytest

from segmart.operators.neighbours import better_neighbours


def make_points(n, seed):
    """Made-up points in clumps; one tag is on nearly all of them, some on few, and some points are equal."""
    rng = np.random.default_rng(seed)
    clumps = rng.normal(size=(12, 4)) * 5
    features = clumps[rng.integers(0, 12, n)] + rng.normal(size=(n, 4))
    features[n // 2:n // 2 + 20] = features[0]
    tags = [["common"] * (rng.random() < 0.9) + [f"rare{rng.integers(0, 40)}"] * 2 for _ in range(n)]
    return [(i, int(rng.integers(0, 5)), tags[i], features[i].tolist()) for i in range(n)]


@pytest.mark.parametrize("options", [{}, {"tile": 50, "visits": 8}])
def test_nearly_all_neighbours_are_the_nearest(spark, options):
    rows = make_points(2500, 1)
    got = {r.id: r for r in better_neighbours(spark.createDataFrame(rows, "id long, grade int, tags array<string>, features array<double>"), **options).collect()}
    x, grade = np.array([r[3] for r in rows]), np.array([r[1] for r in rows])
    names = sorted({t for r in rows for t in r[2]})
    has = np.array([[t in r[2] for t in names] for r in rows])
    near = []
    for i, *_ in rows:
        allowed = (grade < grade[i]) & (has & has[i]).any(1)
        assert (i in got) == allowed.any()
        if i in got:
            apart = ((x - x[i]) ** 2).sum(1)
            assert allowed[got[i].alternative_id] and np.isclose(got[i].distance, apart[got[i].alternative_id])
            near.append(got[i].distance <= 1.1 * apart[allowed].min() + 1e-12)
    assert np.mean(near) >= 0.97


def test_no_better_point_gives_no_row(spark):
    schema = "id long, grade int, tags array<string>, features array<double>"
    rows = [(1, 0, ["a"], [0.0]), (2, 0, ["a"], [1.0]), (3, 4, ["b"], [0.0]), (4, 4, [], [0.0])]
    assert better_neighbours(spark.createDataFrame(rows, schema)).count() == 0
    assert better_neighbours(spark.createDataFrame([], schema)).count() == 0
