"""Pit stops and pace on small invented races with results worked out by hand."""

from __future__ import annotations

import pytest

from pitwall.plans.pace import pace_delta_of, pit_stops_of


def clock(seconds):
    return None if seconds is None else f"0 days 00:{seconds // 60:02d}:{seconds % 60:02d}"


def laps(spark, rows):
    schema = ("file_name string, row_index long, driver string, pit_in_time string, pit_out_time string, "
              "lap_time_in_seconds double, deleted boolean, track_status int")
    return spark.createDataFrame([("r", i, d, clock(a), clock(b), t, x, s) for i, (d, a, b, t, x, s) in rows], schema)


def test_pit_stops(spark):
    rows = [("A", None, 5), ("A", 100, None), ("A", None, 125), ("A", 300, None), ("A", 310, 330), ("A", 900, None),
            ("B", None, None), (None, 10, 20)]
    log = laps(spark, [*enumerate((d, a, b, 1.0, True, 1) for d, a, b in rows), (1, ("A", 100, None, 1.0, True, 1))])
    found = {r.driver: (r.pit_stops, r.pit_lane_s) for r in pit_stops_of(log).collect()}
    assert found == {"A": (2, 45.0), "B": (0, 0.0)}


def test_pace(spark):
    rows = [("A", 80.0, False, 1), ("A", 84.0, False, 1), ("A", 10.0, True, 1), ("A", 10.0, None, 1), ("A", 10.0, False, 4),
            ("B", 90.2, False, 1), (None, 1.0, False, 1), ("C", None, False, 1)]
    log = laps(spark, [*enumerate((d, None, None, t, x, s) for d, t, x, s in rows), (5, ("B", None, None, 90.2, False, 1)),
                       (20, ("A", 5, None, 20.0, False, 1))])
    found = {r.driver: r for r in pace_delta_of(log).collect()}
    assert set(found) == {"A", "B"} and (found["A"].clean_laps, found["B"].clean_laps) == (2, 1)
    assert (found["A"].median_lap_s, found["A"].delta_s) == (82.0, 0.0)
    assert found["B"].delta_s == pytest.approx(8.2) and found["B"].delta_pct == pytest.approx(10.0)
