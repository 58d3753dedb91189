import numpy as np
from pyspark.sql import functions as F

from segmart.llm.embeddings import near_vectors, nearest_cells


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(1)
    a, b = rng.random(6), rng.random(5)
    want = sorted(range(30), key=lambda c: a[c // 5] + b[c % 5])
    assert nearest_cells(a, b, 30) == want and nearest_cells(a, b, 4) == want[:4]


def brute(rows):
    units = {}
    for at, (i, v, label) in enumerate(rows):
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            units[at] = np.array(v) / np.linalg.norm(v)
    links = {at: {b for b in units if b != at and at in units and rows[at][2] == rows[b][2] and len(units[at]) == len(units[b])
                  and units[at] @ units[b] >= 0.98} for at in range(len(rows))}
    out = {}
    for at in range(len(rows)):
        seen, todo = {at}, [at]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[rows[at][0]] = (len(links[at]), min(rows[s][0] for s in seen))
    return out


def test_links_equal_brute_force_and_odd_vectors_stand_alone(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + rng.normal(size=16) * 0.12).tolist(), i % 2) for i in range(400)]
    rows += [(500 + i, [1.0] * 16, 1) for i in range(30)] + [(600 + i, [2.0] * 16, 1) for i in range(3)]
    rows += [(700, None, 1), (701, [0.0] * 16, 1), (702, [float("nan")] * 16, 1), (703, [None] * 16, 1), (704, [1.0] * 16, None),
             (705, [], 1), (706, [1.0] * 8, 1), (707, [1e-200] * 16, 1), (708, [1.0] * 15 + [float("inf")], 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").withColumn("node", F.lit("clash"))
    want = brute([r if r[0] != 707 else (707, [1.0] * 16, 1) for r in rows])
    for tile in (1000, 7):
        got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(vectors, tile=tile).collect()}
        assert got.keys() == want.keys()
        assert sum(n for n, _ in got.values()) >= 0.97 * sum(n for n, _ in want.values())
        assert all(got[i][0] <= want[i][0] for i in got)
        assert sum(got[i] == want[i] for i in got) > 0.9 * len(got)
        assert all(got[i] == want[i] for i in want if i >= 500)
    assert near_vectors(vectors.where(F.lit(False))).count() == 0


def test_vectors_without_or_under_the_same_id_are_nodes_of_their_own(spark):
    one, other = [1.0] * 8 + [0.0] * 8, [0.0] * 8 + [1.0] * 8
    near = lambda v: [x + 0.01 * (i % 2) for i, x in enumerate(v)]
    rows = [(5, one, 1), (None, near(one), 1), (5, other, 1), (9, near(other), 1), (None, [1.0, -1.0] * 8, 1)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in got) == [(0, 0, 0), (0, 1, 5), (5, 1, 5), (5, 1, 5), (9, 1, 5)]
