"""Pit stops and clean-lap pace of each driver in each race."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import interval_micros
from pitwall.sources import race_data
from pitwall.sources.tables import clean_laps


def pit_stops_of(lap_log: DataFrame) -> DataFrame:
    """Number of stops and seconds in the pit lane per race and driver.

    A stop is an entry and the driver's next exit, unless another entry comes
    before it.  A driver's few pit times in a race are gathered as sets, so
    repeated rows change nothing and one aggregate is enough.
    """
    times = lap_log.where("driver IS NOT NULL").groupBy(F.col("file_name").alias("race_file"), "driver").agg(
        F.collect_set(interval_micros("pit_in_time")).alias("entries"),
        F.collect_set(interval_micros("pit_out_time")).alias("exits"))

    def lost(entry):
        leaves = F.array_min(F.filter("exits", lambda x: x > entry))
        enters = F.array_min(F.filter("entries", lambda x: x > entry))
        return F.when(enters.isNull() | (enters >= leaves), leaves - entry)

    stops = times.withColumn("lost", F.filter(F.transform("entries", lost), lambda x: x.isNotNull()))
    return stops.select(
        "race_file", "driver", F.size("lost").cast("long").alias("pit_stops"),
        (F.aggregate("lost", F.lit(0).cast("long"), lambda total, x: total + x) / F.lit(1e6)).alias("pit_lane_s"))


def race_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit stops and time lost in the pit lane per race and driver."""
    return pit_stops_of(race_data(spark, data_dir).lap_log)


def pace_delta_of(lap_log: DataFrame) -> DataFrame:
    """Each driver's median clean lap against the race's fastest median."""
    laps = clean_laps(lap_log, ["race_file", "row_index", "driver", "lap_time_in_seconds", "deleted", "pit_in_text",
                                "pit_out_text", "track_status"])
    clean = laps.where("driver IS NOT NULL AND lap_time_in_seconds > 0 AND deleted = false AND track_status = 1 "
                       "AND pit_in_text IS NULL AND pit_out_text IS NULL")
    medians = clean.groupBy("race_file", "driver").agg(
        F.count("*").alias("clean_laps"), F.percentile("lap_time_in_seconds", 0.5).alias("median_lap_s"))
    # One row per driver of a race.
    fastest = F.min("median_lap_s").over(Window.partitionBy("race_file"))
    delta = F.col("median_lap_s") - fastest
    return medians.select("race_file", "driver", "clean_laps", "median_lap_s", delta.alias("delta_s"),
                          (F.lit(100.0) * delta / fastest).alias("delta_pct"))


def driver_pace_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-lap pace of each driver against the fastest in the race."""
    return pace_delta_of(race_data(spark, data_dir).lap_log)
