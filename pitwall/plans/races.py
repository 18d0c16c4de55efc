"""Race records: file names, dates, circuits, flags, calendar rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import file_kind, file_number, race_name_of, season_of
from pitwall.operators.scalars import scalar_struct
from pitwall.sources import race_data
from pitwall.sources.sinks import stored


def file_name_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input file name split into number, season, race name and kind."""
    d = race_data(spark, data_dir)
    names = d.lap_log.select("file_name").unionByName(d.weather_log.select("file_name")).distinct()
    return names.select(
        "file_name",
        file_number("file_name").alias("file_number"),
        season_of("file_name").alias("year"),
        race_name_of("file_name").alias("race_name"),
        file_kind("file_name").alias("kind"),
    )


def race_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each race's date: the date of lap_start_date on its file's first row."""
    return race_data(spark, data_dir).race_dates


def keyword_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race name -> circuit through the ordered, case-insensitive dictionary."""
    return race_data(spark, data_dir).circuit_of_name


def name_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race name -> city_circuit / night_race by case-sensitive keyword lists."""
    return race_data(spark, data_dir).name_flags


def build_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the race table: one record per lap file."""
    return stored(race_data(spark, data_dir).races.drop("file_number"), "races")


def unmapped_races(races: DataFrame) -> DataFrame:
    """Races left without a circuit, with mapped and unmapped totals on each row."""
    totals = races.agg(
        F.count(F.when(F.col("circuit_id").isNotNull(), 1)).alias("mapped_total"),
        F.count(F.when(F.col("circuit_id").isNull(), 1)).alias("unmapped_total"))
    t = scalar_struct(totals)
    return races.where(F.col("circuit_id").isNull()).select(
        "race_file", "year", "race_name",
        t["mapped_total"].alias("mapped_total"), t["unmapped_total"].alias("unmapped_total"))


def remap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the race table with every race's circuit found anew, and list the races that stay unmapped."""
    return unmapped_races(build_races(spark, data_dir))


def round_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """External calendar races matched to own races by season and round."""
    return race_data(spark, data_dir).round_mapping


def weather_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weather file with its race (or null) and its distinct sample count."""
    d = race_data(spark, data_dir)
    samples = d.weather_log.groupBy(F.col("file_name").alias("weather_file")).agg(
        F.count_distinct("row_index").alias("samples"))
    return d.weather_links.join(samples, on="weather_file", how="inner").select(
        "weather_file", "race_file", "samples")
