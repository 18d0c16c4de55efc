"""Results, standings, duels, safety-car periods and tyre wear on small invented races, worked out by hand."""

from __future__ import annotations

import pytest

from invented import lap, races
from pitwall.plans.race_events import safety_car_periods_of, undercuts_of
from pitwall.plans.results import race_classification_of, season_standings_of, teammate_duels_of
from pitwall.plans.tyre_wear import stint_slopes_of, tyre_weather_pace_of

FIRST, SECOND = "001-2024-A Grand Prix-Race.csv", "003-2024-B Grand Prix-Race.csv"


@pytest.fixture
def season(spark):
    laps = [lap(FIRST, "AAA", 1.0, 10), lap(FIRST, "AAA", 2.0, 30), lap(FIRST, "AAB", 2.0, 25), lap(FIRST, "AAC", 1.0, 5),
            lap(FIRST, "BBB", 2.0, 30, deleted=True), lap(FIRST, None, 9.0, 1), lap(FIRST, "BBC", None, 1),
            lap(FIRST, "AAA", 2.0, 40), lap(SECOND, "AAA", 3.0, 50), lap(SECOND, "AAB", 3.0, 51)]
    return races(spark, [*laps, laps[1] | {"row_index": 1}])


def test_classification(season):
    found = {(r.race_file, r.driver): tuple(r[3:]) for r in race_classification_of(season).collect()}
    assert found == {
        (FIRST, "AAB"): (1, 2.0, 25.0, 0.0, 0.0), (FIRST, "AAA"): (2, 2.0, 30.0, 0.0, 5.0), (FIRST, "BBB"): (3, 2.0, 30.0, 0.0, 5.0),
        (FIRST, "AAC"): (4, 1.0, 5.0, 1.0, None), (SECOND, "AAA"): (1, 3.0, 50.0, 0.0, 0.0), (SECOND, "AAB"): (2, 3.0, 51.0, 0.0, 1.0)}


def test_standings(season):
    found = sorted(map(tuple, season_standings_of(season).collect()))
    assert found == [
        (2024, "driver", "AAA", 2, 1, 2, 43, 1), (2024, "driver", "AAB", 2, 1, 2, 43, 2), (2024, "driver", "AAC", 1, 0, 0, 12, 4),
        (2024, "driver", "BBB", 1, 0, 1, 15, 3), (2024, "team", "Team A", 2, 2, 4, 98, 1), (2024, "team", "Team B", 1, 0, 1, 15, 2)]


def test_duels_of_three_team_mates(spark, season):
    # AAB has two qualifying rows; AAC and AAA qualified level.
    season.qualifying = spark.createDataFrame(
        [(FIRST, "AAA", 3), (FIRST, "AAB", 9), (FIRST, "AAB", 2), (FIRST, "AAC", 3), (SECOND, "AAA", None), (SECOND, "AAB", 1)],
        "race_file string, driver string, position int")
    found = sorted(tuple(r) for r in teammate_duels_of(season).collect())
    assert found == [(2024, "Team A", "AAA", "AAB", 2, 1, 1, 0, 1), (2024, "Team A", "AAA", "AAC", 1, 1, 1, 0, 0),
                     (2024, "Team A", "AAB", "AAC", 1, 1, 1, 1, 0)]


def test_safety_car_periods(spark):
    def status(number, code, driver="AAA", **more):
        return lap(FIRST, driver, number, 1, track_status=code, **more)

    laps = [status(1.0, 14), status(2.0, 4), status(2.0, 1, "BBB", pit_in_time="0 days 00:00:01"), status(3.0, 1, position=1.0),
            # Nobody has lap 4; laps 5 and 7 are neutralised, lap 6 isn't there.
            status(5.0, 45, position=1.0), status(7.0, 4, "BBB", position=1.0), status(7.0, 4, None, pit_in_time="0 days 00:00:01"),
            status(8.0, None, position=1.0), status(8.0, 2, "BBB", position=1.0), status(None, 4), status(11.0, 26)]
    assert [tuple(r)[1:] for r in safety_car_periods_of(races(spark, laps)).orderBy("period_no").collect()] == [
        (1, 1.0, 2.0, 2, 1, None, "AAA"), (2, 5.0, 5.0, 1, 0, None, None), (3, 7.0, 7.0, 1, 0, None, None)]


def test_tyre_wear(spark):
    def stint(driver, begin, seconds, **more):
        return [lap(FIRST, driver, begin + i, 1, compound="SOFT", tyre_life=i + 1.0, lap_time_in_seconds=x, deleted=False,
                    track_status=1, **more) for i, x in enumerate(seconds)]

    laps = stint("AAA", 1.0, [80.0, 81.0, 82.0]) + stint("AAA", 4.0, [90.0, 90.5]) + stint("BBB", 1.0, [80.0])
    laps += [x | {"deleted": True} for x in stint("CCC", 1.0, [1.0, 99.0])] + stint("DDD", 1.0, [1.0, 9.0], pit_in_time="0 days 00:00:01")
    found = {(r.driver, r.stint_no): (r.laps, r.slope) for r in stint_slopes_of(races(spark, laps)).collect()}
    assert found == {("AAA", 1): (3, pytest.approx(1.0)), ("AAA", 2): (2, pytest.approx(0.5))}
    # A slower car, not a faster wear.
    slower = [x | {"lap_time_in_seconds": x["lap_time_in_seconds"] + 7 * (x["lap_number"] < 4)} for x in laps]
    again = {(r.driver, r.stint_no): (r.laps, r.slope) for r in stint_slopes_of(races(spark, slower)).collect()}
    assert again == found


def test_tyre_pace_by_weather(spark):
    def clean(number, seconds, compound, time):
        return lap(FIRST, "AAA", number, seconds, compound=compound, lap_time_in_seconds=time, deleted=False, track_status=1)

    laps = [clean(1.0, 5, "SOFT", 1.0), clean(2.0, 10, "SOFT", 90.0), clean(3.0, 20, "HARD", 110.0), clean(4.0, 29, "HARD", 100.0),
            clean(5.0, 30, "WET", 99.0), clean(6.0, 31, "UNKNOWN", 1.0)]
    # Nothing is known before second 10.  From second 30 on it rains, and only one compound is driven.
    weather = [{"file_name": "002-2024-A Grand Prix-Race-weather.csv", "time": f"0 days 00:00:{s}", "rainfall": rain, "track_temp": 40.0}
               for s, rain in ((10, False), (15, None), (30, True))]
    found = tyre_weather_pace_of(races(spark, laps, weather_log=weather)).collect()
    assert sorted(map(tuple, found)) == [("HARD", "Dry", "Medium", 1, 2, pytest.approx(5.0)), ("SOFT", "Dry", "Medium", 1, 1, pytest.approx(-10.0))]


def test_undercuts(spark):
    def drive(driver, positions, stops, gap):
        return [lap(FIRST, driver, i + 1.0, 90 * i + gap, position=p and float(p), pit_in_time="0 days 00:00:01" if i + 1 in stops else None)
                for i, p in enumerate(positions)]

    # BBB stops on lap 2, AAA ahead on lap 4; CCC stops with AAA, so it undercuts nobody; DDD has no car ahead of it.
    laps = drive("AAA", [1, 1, 1, 1, 2, 2], {4}, 0) + drive("BBB", [2, 2, 3, 3, 1, 1], {2}, 3) + drive("CCC", [3, 3, 2, 2, 3, 3], {4}, 5)
    laps += drive("DDD", [5, 5, 5, 5, 5, 5], {3}, 9)
    assert [tuple(r) for r in undercuts_of(races(spark, laps)).collect()] == [(FIRST, "BBB", 2.0, "AAA", 4.0, 3.0, True)]
