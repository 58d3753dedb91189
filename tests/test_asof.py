import datetime as dt
import random

from segmart.operators.asof import as_of


def test_each_event_gets_the_last_row_before_it(spark):
    pick = random.Random(4)
    time = lambda: pick.choice([None, *[dt.datetime(2024, 1, day, hour) for day in (1, 2, 5, 9) for hour in (0, 7, 23)]])
    key = lambda: pick.choice(["a", "a", "a", "b", "c", None])  # one key holds half of all rows
    value = lambda: pick.choice([None, 1.0, 2.0, float("nan")])
    history = [(key(), time(), value(), pick.randrange(3)) for _ in range(60)] * 2
    events = [(n, key(), time(), "x") for n in range(80)]
    found = as_of(spark.createDataFrame(events, "n int, k string, at timestamp, version string"),
                  spark.createDataFrame(history, "k string, since timestamp, v double, w int"), "k", "at", "since").collect()
    rank = lambda v: (0, 0) if v is None else (2, 0) if v != v else (1, v)  # NULL lowest, NaN highest
    for r in found:
        known = [h for h in history if None not in (h[0], h[1], r.at) and h[0] == r.k and h[1] <= r.at]
        want = max(known, key=lambda h: (h[1], rank(h[2]), h[3]), default=None)
        assert repr(r.known and tuple(r.known)) == repr(want and want[1:])
    assert sorted(r.n for r in found) == list(range(80)) and {r.version for r in found} == {"x"}
