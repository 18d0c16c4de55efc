"""The latest reading before each row, against a plain search."""

from __future__ import annotations

import random

from pitwall.operators.asof import latest_reading


def test_equals_plain_search(spark):
    draw = random.Random(2)

    def times(n, *more):
        return [(draw.choice(["a", "a", "a", "b", None]), draw.choice([None, *map(float, range(60))]), i, *(f() for f in more)) for i in range(n)]

    rows, readings = times(300), times(80, lambda: draw.choice([None, draw.random()]))
    found = latest_reading(spark.createDataFrame(rows, "k string, t double, row int"),
                           spark.createDataFrame(readings, "k string, t double, id int, x double"), ["k"], "t", ["id", "x"], ["id"], 7.0)
    expected = set()
    for k, t, row in rows:
        earlier = [(s, i, x) for key, s, i, x in readings if None not in (k, t, s) and key == k and s <= t]
        expected.add((k, t, row, *(max(earlier, key=lambda r: r[:2])[1:] if earlier else (None, None))))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == 300 and set(got) == expected
