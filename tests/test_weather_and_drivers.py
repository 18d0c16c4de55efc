"""Weather, correlation, driver and quality analyses on small invented races, with results worked out by hand."""

from __future__ import annotations

import pandas as pd
import pytest

from invented import lap, races
from pitwall.plans import drivers, quality, weather

#: Six races: two in rain, two on cold tracks, half of them at night in a city.
NAMES = [f"{2 * i + 1:03d}-2024-{'Harbour' if i % 2 else 'Forest'} {i} Grand Prix-Race.csv" for i in range(6)]
RAIN, TRACK = [True, True, False, False, False, False], [20.0, 45.0, 33.0, 34.0, 36.0, None]


@pytest.fixture(scope="module")
def season(spark):
    laps, samples = [], []
    for i, name in enumerate(NAMES):
        laps += [lap(name, "AAA", 1.0, position=9.0, deleted=False), lap(name, "AAA", 2.0, position=i + 1.0, deleted=False, speed_fl=300.0 + i, lap_time_in_seconds=90.0 - i),
                 lap(name, "BBB", 2.0, position=7.0 - i, deleted=i == 5, speed_fl=None, lap_time_in_seconds=80.0)]
        weather_file = f"{2 * i + 2:03d}{name[3:-4]}-weather.csv"
        samples += [{"file_name": weather_file, "time": "0 days 00:00:01", "rainfall": RAIN[i], "track_temp": TRACK[i], "air_temp": 20.0 + i},
                    {"file_name": weather_file, "time": "0 days 00:00:02", "rainfall": None, "track_temp": TRACK[i], "air_temp": 22.0 + i}]
    samples.append({"file_name": "099-2024-Nowhere-Race-weather.csv", "time": "0 days 00:00:01", "air_temp": 99.0})
    words = [{"keyword_id": 1, "kind": "city", "keyword": "Harbour"}, {"keyword_id": 2, "kind": "night", "keyword": "Harbour"},
             {"keyword_id": 3, "kind": "circuit", "keyword": "forest", "circuit_id": 5}]
    return races(spark, laps, weather_log=samples, name_keywords=words, circuit_info=[{"circuit_id": 6}],
                 driver_info=[{"driver_id": 1, "code": "AAA"}, {"driver_id": 1, "code": "AAB"}],
                 quali_log=[{"qualify_id": 1, "ext_driver_id": 1, "ext_race_id": 8}, {"qualify_id": 2, "ext_driver_id": 7}])


def by_race(rows):
    return [tuple(r)[1:] for r in sorted(rows.collect(), key=lambda r: r.race_file)]


def test_race_weather(spark, season):
    means = {r.race_file: r.avg_air_temp for r in weather.weather_avg(spark, season).collect()}
    assert means == {name: 21.0 + i for i, name in enumerate(NAMES)}
    assert by_race(weather.rain_share(spark, season)) == [(0.5, True)] * 2 + [(0.0, False)] * 4
    assert by_race(weather.weather_class(spark, season)) == [  # the last race has no track temperature
        (1.0, 20.0, "Rain", "Cold"), (1.0, 45.0, "Rain", "Hot"), *((0.0, t, "Dry", "Medium") for t in (33.0, 34.0, 36.0))]


def test_final_lap_and_weather(spark, season):
    rows = {(r.race_file, r.driver): r for r in weather.weather_perf(spark, season).collect()}
    assert len(rows) == 12
    found = rows[NAMES[3], "AAA"]
    assert (found.final_position, found.avg_speed, found.avg_lap_time, found.avg_air_temp) == (4.0, 303.0, 87.0, 24.0)


def test_correlations_equal_pandas(spark, season):
    rows = weather.weather_perf(spark, season).toPandas()
    found = weather.corr_weather(spark, season).toPandas().pivot(index="x", columns="y", values="r")
    plain = rows[list(found.index)].astype(float).corr()
    pd.testing.assert_frame_equal(found.astype(float), plain, check_names=False)
    assert found.loc["avg_speed", "avg_air_temp"] == pytest.approx(1.0)


def test_driver_comparisons(spark, season):
    # AAA finishes as 1 to 6; BBB as 7 to 3, and its last race doesn't count.
    def found(query):
        return {r.driver: tuple(r)[1:] for r in query(spark, season).collect()}

    assert found(drivers.driver_rain_dry) == {"AAA": (4.5, 4, 1.5, 2, 3.0), "BBB": (4.0, 3, 6.5, 2, -2.5)}
    assert found(drivers.driver_cold_hot) == {"AAA": (8 / 3, 3, 13 / 3, 3, pytest.approx(-5 / 3)), "BBB": (pytest.approx(16 / 3), 3, 4.5, 2, pytest.approx(5 / 6))}
    assert found(drivers.driver_day_night) == {"AAA": (3.0, 3, 4.0, 3, -1.0), "BBB": (5.0, 3, 5.0, 2, 0.0)}


def test_driver_matrices(spark, season):
    conditions = {r.driver: r.asDict() for r in drivers.driver_cond_pivot(spark, season).collect()}
    assert sorted(x for x in conditions["AAA"].values() if isinstance(x, float)) == [3.0, 3.5, 4.0]  # two cells and their mean
    assert {k: v["ordinal"] for k, v in conditions.items()} == {"AAA": 1, "BBB": 2}
    classes = {(r.driver, r.weather_condition): (r.avg_position, r.races) for r in drivers.driver_weather(spark, season).collect()}
    assert classes == {("AAA", "Rain + Cold"): (1.0, 1), ("AAA", "Rain + Hot"): (2.0, 1), ("AAA", "Dry + Medium"): (4.0, 3),
                       ("BBB", "Rain + Cold"): (7.0, 1), ("BBB", "Rain + Hot"): (6.0, 1), ("BBB", "Dry + Medium"): (4.0, 3)}
    wide = {r.driver: r for r in drivers.driver_weather_pivot(spark, season).collect()}
    assert wide["AAA"].row_mean == pytest.approx(7 / 3) and wide["BBB"].ordinal == 2


def test_keys_and_references(spark, season):
    keys = {(r.table_name, r.key_value): (r.copies, r.distinct_rows) for r in quality.dq_primary_keys(spark, season).collect()}
    assert keys == {("driver_info", "1"): (2, 2)}
    found = {(r.check_name, r.value): r.offending_rows for r in quality.dq_foreign_keys(spark, season).collect()}
    assert found == {("quali_race", "8"): 1, ("quali_driver", "7"): 1, ("keyword_circuit", "5"): 1,
                     ("weather_race", "099-2024-Nowhere-Race-weather.csv"): 1,
                     **{("race_circuit", f"Harbour {i} Grand Prix"): 3 for i in (1, 3, 5)}}
