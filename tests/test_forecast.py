"""Season forecasts from invented results: what they may know, and what they say."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.plans.forecast import fit_seasons, predict_seasons, seasonal_features
from pitwall.session import new_output_dir


def tables(spark, last_season=lambda x: x):
    results = [(f"{y - 2019:03d}-{y}-X-Race.csv", f"D{i}", float((i * 7 + y) % 10 + 1)) for y in range(2020, 2024) for i in range(10)]
    results = [(r, d, last_season(p) if "-2023-" in r else p) for r, d, p in results if (r[4:8], d) != ("2020", "D3")]
    features = spark.createDataFrame(
        [(i, r, d, int(p) % 7 + 1, p, 0, 1, 0, 5.0, 1.0, 3) for i, (r, d, p) in enumerate(results)],
        "qualify_id long, race_file string, driver string, quali_position int, final_position double, is_city_circuit int, "
        "is_night_race int, is_rain int, driver_avg_position double, driver_stddev_position double, driver_total_races long")
    return features, spark.createDataFrame(results, "race_file string, driver string, position double")


def test_history_covers_earlier_seasons(spark):
    features, positions = tables(spark)
    rows = {(r.driver, r.year): r for r in seasonal_features(features, positions).collect()}
    assert len(rows) == 39
    known = {(r.driver, int(r.race_file[4:8])): r.position for r in positions.collect()}
    earlier = [known["D1", y] for y in (2020, 2021)]
    found = rows["D1", 2022]
    assert (found.driver_total_races, found.driver_avg_position) == (2, sum(earlier) / 2)
    assert found.driver_stddev_position == pytest.approx(abs(earlier[0] - earlier[1]) / 2 ** 0.5)
    new = rows["D3", 2021]
    assert (new.driver_total_races, new.driver_stddev_position, new.driver_avg_position) == (0, 0.0, new.quali_position)


def test_later_results_change_nothing(spark):
    found = []
    for change in (lambda x: x, lambda x: 11 - x):
        features, positions = tables(spark, change)
        features = features.withColumn("quali_position", F.lit(4))
        rows = seasonal_features(features, positions)
        predicted = predict_seasons(rows, fit_seasons(rows, new_output_dir(spark, "test_models"))).collect()
        assert len(predicted) == 30 and {r.year for r in predicted} == {2021, 2022, 2023}
        found.append({r.qualify_id: r.predicted_position for r in predicted})
    assert found[0] == pytest.approx(found[1])
