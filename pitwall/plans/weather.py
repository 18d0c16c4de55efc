"""Race weather: averages, rain share, track classes, weather vs performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.correlation import correlation_long
from pitwall.operators.final_lap import final_lap_rows
from pitwall.sources import RaceData, race_data

WEATHER_MEASURES = ["air_temp", "track_temp", "humidity", "wind_speed", "pressure"]
# Rain when more than this share of samples report rain.
RAIN_SHARE_THRESHOLD = 0.3
# Track temperature bands (degrees C): Cold below 30, Medium 30..40, Hot above.
COLD_BELOW = 30.0
HOT_ABOVE = 40.0


def weather_avg_of(d: RaceData) -> DataFrame:
    return d.race_weather.groupBy("race_file").agg(
        *[F.avg(m).alias(f"avg_{m}") for m in WEATHER_MEASURES])


def weather_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weather measures of each race."""
    return weather_avg_of(race_data(spark, data_dir))


def weather_class_of(d: RaceData) -> DataFrame:
    w = d.race_weather.where(F.col("track_temp").isNotNull())
    per_race = w.groupBy("race_file").agg(
        F.avg(F.col("rainfall").cast("int").cast("double")).alias("rain_share"),
        F.avg("track_temp").alias("avg_track_temp"))
    rain = F.when(F.col("rain_share") > RAIN_SHARE_THRESHOLD, "Rain").otherwise("Dry")
    temp = (F.when(F.col("avg_track_temp") < COLD_BELOW, "Cold")
            .when(F.col("avg_track_temp").between(COLD_BELOW, HOT_ABOVE), "Medium")
            .otherwise("Hot"))
    return per_race.select("race_file", "rain_share", "avg_track_temp",
                           rain.alias("rain_class"), temp.alias("temp_class"))


def weather_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain/dry and cold/medium/hot track class of each race."""
    return weather_class_of(race_data(spark, data_dir))


def rain_share_of(d: RaceData) -> DataFrame:
    per_race = d.race_weather.groupBy("race_file").agg(
        (F.count(F.when(F.col("rainfall") == F.lit(True), 1)) / F.count("*")).alias("rain_share"))
    return per_race.select("race_file", "rain_share",
                           (F.col("rain_share") > RAIN_SHARE_THRESHOLD).alias("is_rain"))


def rain_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rainy samples (null counts as dry) and the rainy-race flag."""
    return rain_share_of(race_data(spark, data_dir))


def weather_perf_of(d: RaceData) -> DataFrame:
    laps = d.lap_rows("race_file", "driver", "lap_number", "position", "speed_fl",
                      "lap_time_in_seconds")
    final = final_lap_rows(laps).where(F.col("position").isNotNull())
    perf = final.groupBy("race_file", "driver", F.col("position").alias("final_position")).agg(
        F.avg("speed_fl").alias("avg_speed"), F.avg("lap_time_in_seconds").alias("avg_lap_time"))
    return perf.join(weather_avg_of(d), on="race_file", how="inner")


def weather_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's final-lap performance next to the race's mean weather."""
    return weather_perf_of(race_data(spark, data_dir))


def corr_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations between final-lap performance and race weather."""
    cols = ["final_position", "avg_speed", "avg_lap_time"] + [f"avg_{m}" for m in WEATHER_MEASURES]
    return correlation_long(weather_perf_of(race_data(spark, data_dir)), cols)


def tyre_strategy_of(d: RaceData) -> DataFrame:
    laps = d.lap_rows("race_file", "driver", "lap_number", "position", "compound", "stint",
                      "tyre_life", "lap_time_in_seconds", "fresh_tyre")
    final = final_lap_rows(laps)
    per = final.groupBy("race_file", "driver").agg(
        F.max("position").alias("final_position"),
        F.count_distinct("compound").alias("compounds_used"),
        F.max("stint").alias("pit_stops"),
        F.avg("tyre_life").alias("avg_tyre_life"),
        F.avg("lap_time_in_seconds").alias("avg_lap_time"),
        F.count(F.when(F.col("fresh_tyre") == F.lit(True), 1)).alias("fresh_tyre_laps"))
    return per.where(F.col("final_position").isNotNull())


def tyre_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tyre-strategy figures on each driver's final lap."""
    return tyre_strategy_of(race_data(spark, data_dir))


def corr_tyre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations among tyre-strategy figures and final position."""
    cols = ["final_position", "compounds_used", "pit_stops", "avg_tyre_life", "avg_lap_time",
            "fresh_tyre_laps"]
    return correlation_long(tyre_strategy_of(race_data(spark, data_dir)), cols)


def circuit_type_of(d: RaceData) -> DataFrame:
    laps = d.lap_rows("race_file", "driver", "speed_fl", "lap_time_in_seconds", "stint")
    per = laps.groupBy("race_file", "driver").agg(
        F.avg("speed_fl").alias("avg_speed"), F.avg("lap_time_in_seconds").alias("avg_lap_time"),
        F.max("stint").alias("avg_pit_stops"))
    flags = d.races.select("race_file", F.col("city_circuit").cast("int").alias("city_circuit"),
                           F.col("night_race").cast("int").alias("night_race"))
    return per.join(flags, on="race_file", how="inner").select(
        "race_file", "driver", "city_circuit", "night_race", "avg_speed", "avg_lap_time",
        "avg_pit_stops")


def circuit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race and driver: pace and stops with city/night flags as 0/1."""
    return circuit_type_of(race_data(spark, data_dir))


def corr_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations between circuit-type flags and pace figures."""
    cols = ["city_circuit", "night_race", "avg_speed", "avg_lap_time", "avg_pit_stops"]
    return correlation_long(circuit_type_of(race_data(spark, data_dir)), cols)
