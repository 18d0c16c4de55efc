"""Race CSV folders as delivered by the timing feed.

A folder holds lap files ``NNN-YYYY-<name>-Race.csv`` and weather files
``NNN-YYYY-<name>-Race-weather.csv`` (first column an unnamed index).  Both
kinds are read with one fixed schema each, routed by the end of their names, and
renamed to the raw-log column names so the same plans run on them.
Files of any other name are not read; ``unrouted_files`` lists them.

``RaceFolder`` is such a folder for the analyses and for loading.  A line whose
time or row index can't be read is rejected and kept apart with its file name;
it never stops the others.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import interval_micros
from pitwall.sources.tables import RaceData

LAP_FILES, WEATHER_FILES = "Race.csv", "weather.csv"

# Lap CSV header, in file order, with the raw-log column each one becomes.
LAP_CSV_COLUMNS = [
    ("", "row_index", T.LongType()),
    ("Time", "time", T.StringType()),
    ("Driver", "driver", T.StringType()),
    ("DriverNumber", "driver_number", T.IntegerType()),
    ("LapTime", "lap_time", T.StringType()),
    ("LapNumber", "lap_number", T.DoubleType()),
    ("Stint", "stint", T.DoubleType()),
    ("PitOutTime", "pit_out_time", T.StringType()),
    ("PitInTime", "pit_in_time", T.StringType()),
    ("Sector1Time", "sector1_time", T.DoubleType()),
    ("Sector2Time", "sector2_time", T.DoubleType()),
    ("Sector3Time", "sector3_time", T.DoubleType()),
    ("Sector1SessionTime", "sector1_session_time", T.StringType()),
    ("Sector2SessionTime", "sector2_session_time", T.StringType()),
    ("Sector3SessionTime", "sector3_session_time", T.StringType()),
    ("SpeedI1", "speed_i1", T.DoubleType()),
    ("SpeedI2", "speed_i2", T.DoubleType()),
    ("SpeedFL", "speed_fl", T.DoubleType()),
    ("SpeedST", "speed_st", T.DoubleType()),
    ("IsPersonalBest", "is_personal_best", T.BooleanType()),
    ("Compound", "compound", T.StringType()),
    ("TyreLife", "tyre_life", T.DoubleType()),
    ("FreshTyre", "fresh_tyre", T.BooleanType()),
    ("Team", "team", T.StringType()),
    ("LapStartTime", "lap_start_time", T.StringType()),
    ("LapStartDate", "lap_start_date", T.StringType()),
    ("TrackStatus", "track_status", T.IntegerType()),
    ("Position", "position", T.DoubleType()),
    ("Deleted", "deleted", T.BooleanType()),
    ("DeletedReason", "deleted_reason", T.StringType()),
    ("FastF1Generated", "generated_row", T.BooleanType()),
    ("IsAccurate", "is_accurate", T.BooleanType()),
    ("LapTime_in_seconds", "lap_time_in_seconds", T.DoubleType()),
    ("laptime_sum_sectortimes", "laptime_sum_sectortimes", T.DoubleType()),
]

# Weather CSV header, in file order, with the raw-log column each one becomes.
WEATHER_CSV_COLUMNS = [
    ("", "row_index", T.LongType()),
    ("Time", "time", T.StringType()),
    ("AirTemp", "air_temp", T.DoubleType()),
    ("Humidity", "humidity", T.DoubleType()),
    ("Pressure", "pressure", T.DoubleType()),
    ("Rainfall", "rainfall", T.BooleanType()),
    ("TrackTemp", "track_temp", T.DoubleType()),
    ("WindDirection", "wind_direction", T.IntegerType()),
    ("WindSpeed", "wind_speed", T.DoubleType()),
]


def _schema(columns) -> T.StructType:
    return T.StructType([T.StructField(raw, t, True) for _, raw, t in columns]
                        + [T.StructField("_corrupt_record", T.StringType(), True)])


def _read(spark: SparkSession, folder: str, glob: str, columns) -> DataFrame:
    df = (
        spark.read.schema(_schema(columns))
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("pathGlobFilter", glob)
        .csv(folder)
    )
    # Names arrive URL-encoded, but for a plus sign.
    name = F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B"))
    return df.select(
        name.alias("file_name"),
        # Splits of a file by their place in it, rows of a split in reading order.
        F.struct(F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias("stored_pos"),
        "*",
    )


def read_lap_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lap files of a folder in the lap_log shape, plus ``_corrupt_record``."""
    df = _read(spark, folder, "*" + LAP_FILES, LAP_CSV_COLUMNS)
    return df.withColumn(
        "lap_start_date", F.to_timestamp_ntz(F.col("lap_start_date"))
    )


def read_weather_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Weather files of a folder in the weather_log shape (with stored order)."""
    df = _read(spark, folder, "*" + WEATHER_FILES, WEATHER_CSV_COLUMNS)
    return df.withColumn("stored_file", F.col("file_name"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files of a folder: file_name, and kind (laps, weather or skipped) by the end of the name."""
    files = spark.read.format("binaryFile").load(folder).select(
        F.url_decode(F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\+", "%2B")).alias("file_name"))
    name = F.col("file_name")
    return files.withColumn("kind", F.when(name.endswith(WEATHER_FILES), "weather").when(name.endswith(LAP_FILES), "laps")
                            .otherwise("skipped"))


def unrouted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files in the folder that are neither lap nor weather files."""
    return list_files(spark, folder).where("kind = 'skipped'").select("file_name")


def _is_readable() -> Column:
    return interval_micros("time").isNotNull() & F.col("row_index").isNotNull()


def _rejected(lines: DataFrame, columns: list) -> DataFrame:
    fields = F.to_csv(F.struct(*(name for _, name, _ in columns)))
    return lines.where(~_is_readable()).select("file_name", F.coalesce("_corrupt_record", fields).alias("line"))


class RaceFolder(RaceData):
    """The laps and weather samples of a folder of CSV files."""

    @cached_property
    def lap_lines(self) -> DataFrame:
        return read_lap_csv_folder(self.spark, self.data_dir)

    @cached_property
    def weather_lines(self) -> DataFrame:
        return read_weather_csv_folder(self.spark, self.data_dir)

    @cached_property
    def lap_log(self) -> DataFrame:
        """The first line of each row index of a file."""
        # Numbered instead of aggregated, so that only the columns in use are moved.
        copies = Window.partitionBy("file_name", "row_index").orderBy("stored_pos")
        lines = self.lap_lines.where(_is_readable()).withColumn("copy", F.row_number().over(copies))
        return lines.where("copy = 1").select("file_name", *(x for _, x, _ in LAP_CSV_COLUMNS))

    def lap_rows(self, *columns: str) -> DataFrame:
        """Cleaned lap rows; ``lap_log`` has no copies that would have to be dropped."""
        return super().lap_rows(*columns) if self._shared_laps else self.lap_values(*columns)

    @cached_property
    def weather_log(self) -> DataFrame:
        return self.weather_lines.where(_is_readable())

    @cached_property
    def rejected(self) -> DataFrame:
        """Lines that can't be loaded: file_name, line."""
        return _rejected(self.lap_lines, LAP_CSV_COLUMNS).unionByName(_rejected(self.weather_lines, WEATHER_CSV_COLUMNS))

    @cached_property
    def files(self) -> DataFrame:
        return list_files(self.spark, self.data_dir)
