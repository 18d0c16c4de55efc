"""Driver results under race conditions: day/night, city/regular, rain/dry,
cold/hot track, combined weather classes, and career statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.compare import two_class_compare
from pitwall.operators.final_lap import classified_final_laps
from pitwall.operators.ranking import ordinal_rank
from pitwall.plans.weather import RAIN_SHARE_THRESHOLD, weather_class_of
from pitwall.sources import RaceData, race_data

# Track temperature (degrees C) below which a race counts as cold.
COLD_TRACK_BELOW = 35.0

CONDITION_COLUMNS = [
    ("night_city", "Night + City"),
    ("night_regular", "Night + Regular"),
    ("day_city", "Day + City"),
    ("day_regular", "Day + Regular"),
]
WEATHER_COLUMNS = [
    ("dry_cold", "Dry + Cold"),
    ("dry_medium", "Dry + Medium"),
    ("dry_hot", "Dry + Hot"),
    ("rain_cold", "Rain + Cold"),
    ("rain_medium", "Rain + Medium"),
    ("rain_hot", "Rain + Hot"),
]


def final_positions(d: RaceData) -> DataFrame:
    """(race_file, driver, position) of classified final laps with a position."""
    laps = d.lap_rows("race_file", "driver", "lap_number", "deleted", "position")
    return classified_final_laps(laps).where(F.col("position").isNotNull()).select(
        "race_file", "driver", "position")


def driver_conditions_of(d: RaceData) -> DataFrame:
    flags = d.races.select("race_file", "city_circuit", "night_race")
    label = F.concat(F.when(F.col("night_race"), "Night").otherwise("Day"), F.lit(" + "),
                     F.when(F.col("city_circuit"), "City").otherwise("Regular"))
    rows = final_positions(d).join(flags, on="race_file", how="inner").withColumn(
        "condition_type", label)
    return rows.groupBy("driver", "condition_type").agg(
        F.avg("position").alias("avg_position"), F.count_distinct("race_file").alias("races"))


def driver_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean final position per driver under day/night x city/regular."""
    return driver_conditions_of(race_data(spark, data_dir))


def pivot_with_ordinal(long: DataFrame, key: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Pivot (driver, key, avg_position) with explicit columns, row mean and ordinal."""
    cells = [F.max(F.when(F.col(key) == F.lit(v), F.col("avg_position"))).alias(c) for c, v in columns]
    wide = long.groupBy("driver").agg(*cells)
    present = [F.when(F.col(c).isNotNull(), 1).otherwise(0) for c, _ in columns]
    total = [F.coalesce(F.col(c), F.lit(0.0)) for c, _ in columns]
    count = present[0]
    s = total[0]
    for p, t in zip(present[1:], total[1:]):
        count = count + p
        s = s + t
    wide = wide.withColumn("row_mean", F.when(count > 0, s / count))
    # Positions are small numbers: whole-number blocks of row_mean split the ranking.
    seg = F.coalesce(F.floor("row_mean"), F.lit(2**62)).cast("bigint")
    ranked = ordinal_rank(wide, ["row_mean", "driver"], seg)
    return ranked.select("driver", *[c for c, _ in columns], "row_mean", "ordinal")


def driver_cond_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver x condition matrix of mean final positions, ranked by row mean."""
    return pivot_with_ordinal(driver_conditions_of(race_data(spark, data_dir)), "condition_type",
                              CONDITION_COLUMNS)


def _compare(rows: DataFrame, cls: str, a, b) -> DataFrame:
    return two_class_compare(rows, "driver", "race_file", cls, "position", a, b, 2)


def driver_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean final position in day races (a) against night races (b)."""
    d = race_data(spark, data_dir)
    rows = final_positions(d).join(d.races.select("race_file", "night_race"), "race_file")
    return _compare(rows, "night_race", False, True)


def driver_city_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean final position on regular circuits (a) against city circuits (b)."""
    d = race_data(spark, data_dir)
    rows = final_positions(d).join(d.races.select("race_file", "city_circuit"), "race_file")
    return _compare(rows, "city_circuit", False, True)


def race_rain_class(d: RaceData) -> DataFrame:
    """(race_file, is_rain): mean of non-null rainfall > threshold (null mean: dry)."""
    per = d.race_weather.groupBy("race_file").agg(
        F.avg(F.col("rainfall").cast("int").cast("double")).alias("r"))
    return per.select("race_file", F.coalesce(F.col("r") > RAIN_SHARE_THRESHOLD,
                                              F.lit(False)).alias("is_rain"))


def race_cold_class(d: RaceData) -> DataFrame:
    """(race_file, is_cold): mean non-null track temperature below 35 (null: hot)."""
    per = d.race_weather.groupBy("race_file").agg(F.avg("track_temp").alias("t"))
    return per.select("race_file", F.coalesce(F.col("t") < COLD_TRACK_BELOW,
                                              F.lit(False)).alias("is_cold"))


def driver_rain_dry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean final position in dry races (a) against rain races (b)."""
    d = race_data(spark, data_dir)
    rows = final_positions(d).join(race_rain_class(d), "race_file")
    return _compare(rows, "is_rain", False, True)


def driver_cold_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean final position on cold tracks (a) against hot tracks (b)."""
    d = race_data(spark, data_dir)
    rows = final_positions(d).join(race_cold_class(d), "race_file")
    return _compare(rows, "is_cold", True, False)


def driver_weather_of(d: RaceData) -> DataFrame:
    wc = weather_class_of(d).select(
        "race_file", F.concat("rain_class", F.lit(" + "), "temp_class").alias("weather_condition"))
    rows = final_positions(d).join(wc, on="race_file", how="inner")
    return rows.groupBy("driver", "weather_condition").agg(
        F.avg("position").alias("avg_position"), F.count_distinct("race_file").alias("races"))


def driver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean final position per driver and combined rain/temperature class."""
    return driver_weather_of(race_data(spark, data_dir))


def driver_weather_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver x weather-class matrix in fixed column order, ranked by row mean."""
    return pivot_with_ordinal(driver_weather_of(race_data(spark, data_dir)), "weather_condition",
                              WEATHER_COLUMNS)


def driver_stats_of(d: RaceData) -> DataFrame:
    return final_positions(d).groupBy("driver").agg(
        F.avg("position").alias("avg_position"),
        F.stddev_samp("position").alias("stddev_position"),
        F.count("*").alias("total_races"))


def driver_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career mean, spread and count of each driver's final positions."""
    return driver_stats_of(race_data(spark, data_dir))
