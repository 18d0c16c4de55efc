"""Lap times by tyre life, by the fuel burnt so far, and by the weather of the moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import interval_micros
from pitwall.operators.asof import latest_reading
from pitwall.plans.tyres import number_stints
from pitwall.plans.weather import COLD_BELOW, HOT_ABOVE
from pitwall.sources import RaceData, race_data
from pitwall.sources.sinks import stored
from pitwall.sources.tables import DRY_COMPOUNDS

#: A lap at racing speed: valid, not through the pits, and on a clear track.
CLEAN_LAP = ("lap_time_in_seconds > 0 AND deleted = false AND pit_in_text IS NULL AND pit_out_text IS NULL "
             "AND track_status = 1")
WET_COMPOUNDS = ("INTERMEDIATE", "WET")
#: Seconds that a kilogram of fuel costs per lap.
SECONDS_PER_KG = 0.03
#: Readings are looked up in stretches of half an hour.
STRETCH_US = 1800e6


def clean_stint_laps(d: RaceData, *columns: str) -> DataFrame:
    """Clean laps on dry tyres with their stint number, and more columns of the lap table.  Stints are found over all laps."""
    laps = d.lap_rows("race_file", "row_index", "driver", "lap_number", "compound", "tyre_life", "lap_time_in_seconds", "deleted",
                      "pit_in_text", "pit_out_text", "track_status", *columns)
    laps = laps.where(F.col("compound").isin(*DRY_COMPOUNDS) & F.col("tyre_life").isNotNull() & F.col("driver").isNotNull())
    return number_stints(laps, ["race_file", "driver"]).where(CLEAN_LAP)


def stint_slopes_of(d: RaceData) -> DataFrame:
    """Least-squares slope of lap time against tyre life for each stint of clean laps with at least two tyre ages.

    ``moment`` and ``spread`` are the sums of products around the stint's own
    means.  They can be added over stints, which gives the slope that fits all
    of them when each has its own intercept.
    """
    stints = clean_stint_laps(d).groupBy(
        "race_file", "driver", "compound", "stint_no").agg(
        F.count("*").alias("laps"), F.min("tyre_life").alias("youngest"), F.max("tyre_life").alias("oldest"),
        (F.covar_pop("tyre_life", "lap_time_in_seconds") * F.count("*")).alias("moment"),
        (F.var_pop("tyre_life") * F.count("*")).alias("spread"))
    return stints.where("youngest < oldest").withColumn("slope", F.col("moment") / F.col("spread")).drop("youngest", "oldest")


def stint_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of all stints with their slopes, and summarise them per compound."""
    slopes = stored(stint_slopes_of(race_data(spark, data_dir)), "stint_slopes")
    return slopes.groupBy(F.col("compound").alias("tire_compound")).agg(
        F.count("*").alias("stints"), F.sum("laps").alias("laps"), F.percentile("slope", 0.5).alias("median_slope"),
        (F.sum("moment") / F.sum("spread")).alias("common_slope"))


def fuel_corrected_laps(d: RaceData) -> DataFrame:
    """Clean laps with the fuel burnt since the driver's first reading, and the lap time with a full tank.

    The fuel of a lap is the latest reading not later than its end.  Laps
    before a driver's first reading are left out.
    """
    readings = d.raw("fuel_log").where("fuel_kg IS NOT NULL").dropDuplicates(["reading_id"]).select(
        F.col("file_name").alias("race_file"), "driver", interval_micros("time").alias("session_time_us"), "reading_id", "fuel_kg")
    full = readings.where("session_time_us IS NOT NULL").groupBy("race_file", "driver").agg(
        F.max_by("fuel_kg", F.struct(-F.col("session_time_us"), "reading_id")).alias("full_kg"))
    laps = latest_reading(clean_stint_laps(d, "session_time_us"), readings, ["race_file", "driver"], "session_time_us",
                          ["fuel_kg"], ["reading_id"], STRETCH_US)
    burnt = F.col("full_kg") - F.col("fuel_kg")
    return laps.where("fuel_kg IS NOT NULL").join(full, ["race_file", "driver"]).select(
        "race_file", "row_index", "driver", "lap_number", "stint_no", "compound", "lap_time_in_seconds", burnt.alias("burnt_kg"),
        (F.col("lap_time_in_seconds") + SECONDS_PER_KG * burnt).alias("corrected_s"))


def lap_time_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corrected time of every counted lap, and give the means of each stint."""
    laps = stored(fuel_corrected_laps(race_data(spark, data_dir)), "fuel_corrected_laps")
    return laps.groupBy("race_file", "driver", "stint_no", "compound").agg(
        F.count("*").alias("laps"), F.avg("burnt_kg").alias("avg_burnt_kg"), F.avg("lap_time_in_seconds").alias("avg_lap_s"),
        F.avg("corrected_s").alias("avg_corrected_s"))


def tyre_weather_pace_of(d: RaceData) -> DataFrame:
    """Pace of each compound against the other laps of its race in the same weather.

    A lap's weather is that of the latest sample not later than its end.  Laps
    of a race in equal weather form a cell, and those with one compound only
    compare nothing.
    """
    laps = d.lap_rows("race_file", "row_index", "session_time_us", "compound", "lap_time_in_seconds", "deleted", "pit_in_text",
                      "pit_out_text", "track_status").where(CLEAN_LAP).where(F.col("compound").isin(*DRY_COMPOUNDS, *WET_COMPOUNDS))
    samples = d.race_weather.where("rainfall IS NOT NULL AND track_temp IS NOT NULL").select(
        "race_file", F.round(F.col("session_time_s") * 1e6).cast("long").alias("session_time_us"),
        F.col("row_index").alias("sample"), "rainfall", "track_temp")
    laps = latest_reading(laps, samples, ["race_file"], "session_time_us", ["rainfall", "track_temp"], ["sample"], STRETCH_US)
    cell = ["race_file", "rain_class", "temp_class"]
    laps = laps.where("rainfall IS NOT NULL").withColumns({
        "rain_class": F.when(F.col("rainfall"), "Rain").otherwise("Dry"),
        "temp_class": F.when(F.col("track_temp") < COLD_BELOW, "Cold").when(F.col("track_temp") <= HOT_ABOVE, "Medium").otherwise("Hot")})
    cells = laps.groupBy(*cell).agg(F.percentile("lap_time_in_seconds", 0.5).alias("median_s"), F.min("compound").alias("one"),
                                    F.max("compound").alias("other")).where("one <> other")
    pace = 100 * (F.col("lap_time_in_seconds") / F.col("median_s") - 1)
    return laps.join(cells, cell).groupBy("compound", "rain_class", "temp_class").agg(
        F.count_distinct("race_file").alias("races"), F.count("*").alias("laps"), F.percentile(pace, 0.5).alias("median_pace_pct"))


def tyre_weather_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tyre is fastest in which weather, by the weather at the moment of each lap."""
    return tyre_weather_pace_of(race_data(spark, data_dir))
