"""Segmented previous-row and running-total operators against brute force.

Rows are small and built here, with a hot group spread over many segments,
a null group key, null order values (sorted last) and null values.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitwall.operators.sequence import previous_in_sequence, running_total

SCHEMA = "g string, t bigint, tie bigint, v bigint"


def _rows(seed: int = 7) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    tie = 0
    for g, n in (("hot", 300), ("small", 5), (None, 12), ("one", 1)):
        for _ in range(n):
            tie += 1
            t = None if rnd.random() < 0.05 else rnd.randrange(0, 200)
            v = None if rnd.random() < 0.1 else rnd.randrange(-5, 6)
            rows.append((g, t, tie, v))
    return rows


def _ordered(rows):
    """Rows per group in (t asc nulls last, tie) order."""
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g in groups:
        groups[g].sort(key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[2]))
    return groups


def _segment():
    return F.coalesce(F.floor(F.col("t") / F.lit(16)), F.lit(2**62)).cast("bigint")


@pytest.mark.parametrize("segmented", [True, False])
def test_previous_in_sequence(spark, segmented):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    out = previous_in_sequence(df, ["g"], ["t", "tie"], ["v"], _segment() if segmented else None)
    got = {r["tie"]: (r["prev_v"], r["has_prev"]) for r in out.collect()}
    want = {}
    for seq in _ordered(rows).values():
        for i, r in enumerate(seq):
            want[r[2]] = (seq[i - 1][3], True) if i else (None, False)
    assert got == want


@pytest.mark.parametrize("segmented", [True, False])
def test_running_total(spark, segmented):
    rows = _rows(11)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("one", F.lit(1))
    out = running_total(df, ["g"], ["t", "tie"], "one", _segment() if segmented else None, "n")
    got = {r["tie"]: r["n"] for r in out.collect()}
    want = {}
    for seq in _ordered(rows).values():
        for i, r in enumerate(seq):
            want[r[2]] = i + 1
    assert got == want
