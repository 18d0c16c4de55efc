"""Driver and car parts of the pace against a dense least-squares solution."""

from __future__ import annotations

import numpy as np
import pytest

from invented import lap, races
from pitwall.plans.driver_ratings import split_pace
from pitwall.plans.pace import pace_delta_of

#: The drivers of each car, by race.  FFF and GGG only share cars with one another, HHH drives alone.
CARS = [
    {"X": ["AAA", "BBB"], "Y": ["CCC", "DDD"], "Z": ["FFF", "GGG"]},
    {"X": ["AAA", "CCC", "BBB"], "Y": ["DDD", "EEE"], "Z": ["HHH"]},
    {"X": ["EEE", "AAA"], "Y": ["BBB"], "Z": ["GGG", "FFF"], None: ["DDD"]},
]


def season(spark, slower=0.0):
    times = iter(np.random.default_rng(3).uniform(80, 90, 20).tolist())
    laps = [lap(f"00{r}-2024-A Grand Prix-Race.csv", driver, 1.0, 5, team=team, deleted=False, track_status=1,
                lap_time_in_seconds=next(times) + slower * (r == 1 and team == "X"))
            for r, cars in enumerate(CARS) for team, drivers in cars.items() for driver in drivers]
    # Sets the fastest lap of each race, so that other drivers' differences don't depend on one another.
    laps += [lap(f"00{r}-2024-A Grand Prix-Race.csv", "ZZZ", 1.0, 5, team="Fast", deleted=False, track_status=1,
                 lap_time_in_seconds=70.0) for r in range(len(CARS))]
    return races(spark, laps)


def test_parts_are_least_squares(spark):
    d = season(spark)
    drivers, cars = split_pace(d)
    found = {r.driver: r for r in drivers.collect()}
    car_parts = {(r.race_file, r.team): r.car_pct for r in cars.collect()}
    team_of = {(f"00{r}-2024-A Grand Prix-Race.csv", x): team for r, c in enumerate(CARS) for team, names in c.items() for x in names}
    rows = [(r.race_file, r.driver, team_of.get((r.race_file, r.driver), "Fast"), r.delta_pct) for r in pace_delta_of(d.lap_log).collect()]
    rows = [x for x in rows if x[2]]
    names, seats = sorted({x[1] for x in rows}), sorted({(x[0], x[2]) for x in rows})
    matrix = np.zeros((len(rows), len(names) + len(seats)))
    for i, (race, driver, team, _) in enumerate(rows):
        matrix[i, names.index(driver)] = matrix[i, len(names) + seats.index((race, team))] = 1
    y = np.array([x[3] for x in rows])
    best = y - matrix @ np.linalg.lstsq(matrix, y)[0]
    errors = np.array([y - found[driver].driver_pct - car_parts[race, team] for race, driver, team, y in rows])
    assert errors == pytest.approx(best, abs=1e-9) and len(car_parts) == len(seats)
    groups = {x: found[x].driver_group for x in names}
    assert groups == dict.fromkeys(["AAA", "BBB", "CCC", "DDD", "EEE"], "AAA") | {"FFF": "FFF", "GGG": "FFF", "HHH": "HHH", "ZZZ": "ZZZ"}
    for group in set(groups.values()):
        assert sum(found[x].driver_pct for x in names if groups[x] == group) == pytest.approx(0, abs=1e-9)
    assert (found["AAA"].races, found["DDD"].races, found["HHH"].driver_pct) == (3, 2, 0)


def test_slower_car_changes_no_driver(spark):
    before, after = ({r.driver: r.driver_pct for r in split_pace(season(spark, x))[0].collect()} for x in (0.0, 7.0))
    assert after == pytest.approx(before, abs=1e-9)
    assert split_pace(races(spark, []))[0].count() == 0
