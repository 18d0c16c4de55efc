"""Chart data tables: axis ranges and the per-race profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans import drivers, tyres
from pitwall.plans.attractiveness import composite_score_of
from pitwall.plans.weather import rain_share_of, weather_class_of
from pitwall.sources import race_data


def _range(df: DataFrame, series: str, lo, hi) -> DataFrame:
    return df.agg(F.min(lo).alias("lo"), F.max(hi).alias("hi")).where(
        F.col("lo").isNotNull() | F.col("hi").isNotNull()).select(
        F.lit(series).alias("series"), "lo", "hi")


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis extremes: mean +- standard error, and paired class means."""
    d = race_data(spark, data_dir)
    lt = tyres.laptime_stats_of(d)
    st = tyres.stint_stats_of(d)
    parts = [
        _range(lt, "laptime", F.col("avg_lap_time_s") - F.col("se_lap_time_s"),
               F.col("avg_lap_time_s") + F.col("se_lap_time_s")),
        _range(st, "stint", F.col("avg_laps") - F.col("se_laps"), F.col("avg_laps") + F.col("se_laps")),
    ]
    for series, fn in [("day_night", drivers.driver_day_night), ("city_regular", drivers.driver_city_regular),
                       ("rain_dry", drivers.driver_rain_dry), ("cold_hot", drivers.driver_cold_hot)]:
        c = fn(spark, data_dir)
        parts.append(_range(c, series, F.least("avg_a", "avg_b"), F.greatest("avg_a", "avg_b")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def race_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per race: date, circuit, flags, score, weather class, rain, size."""
    d = race_data(spark, data_dir)
    size = d.lap_rows("race_file", "row_index", "driver").groupBy("race_file").agg(
        F.count_distinct("driver").alias("drivers"), F.count("*").alias("laps"))
    score = composite_score_of(d).select("race_file", "attractiveness_score")
    wc = weather_class_of(d).select("race_file", "rain_class", "temp_class")
    rain = rain_share_of(d).select("race_file", "is_rain")
    races = d.races.select("race_file", "race_date", "circuit_id", "city_circuit", "night_race")
    out = races
    for part in (score, wc, rain, size):
        out = out.join(part, on="race_file", how="left")
    return out.select("race_file", "race_date", "circuit_id", "city_circuit", "night_race",
                      "attractiveness_score", "rain_class", "temp_class", "is_rain",
                      F.coalesce("drivers", F.lit(0)).alias("drivers"),
                      F.coalesce("laps", F.lit(0)).alias("laps"))
