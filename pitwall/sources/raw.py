"""Raw inputs as received.

A data folder holds one Parquet file per raw table (``lap_log``,
``weather_log``, ``circuit_info``, ``driver_info``, ``race_calendar``,
``quali_log``, ``name_keywords``, and ``fuel_log`` for fuel corrections).  Weather rows also carry their stored
position (file path and row number inside the Parquet file) because
"first copy in the file" decides which re-sent sample is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "lap_log",
    "weather_log",
    "circuit_info",
    "driver_info",
    "race_calendar",
    "quali_log",
    "name_keywords",
    "fuel_log",
)


# Fixed schemas of the raw tables, in stored column order.
RAW_SCHEMAS = {
    "lap_log": """file_name string, row_index bigint, time string, driver string,
        driver_number int, lap_time string, lap_number double, stint double,
        pit_out_time string, pit_in_time string, sector1_time double, sector2_time double,
        sector3_time double, sector1_session_time string, sector2_session_time string,
        sector3_session_time string, speed_i1 double, speed_i2 double, speed_fl double,
        speed_st double, is_personal_best boolean, compound string, tyre_life double,
        fresh_tyre boolean, team string, lap_start_time string, lap_start_date timestamp_ntz,
        track_status int, position double, deleted boolean, deleted_reason string,
        generated_row boolean, is_accurate boolean, lap_time_in_seconds double,
        laptime_sum_sectortimes double""",
    "weather_log": """file_name string, row_index bigint, time string, air_temp double,
        humidity double, pressure double, rainfall boolean, track_temp double,
        wind_direction int, wind_speed double""",
    "circuit_info": """circuit_id int, circuit_ref string, name string, location string,
        country string, lat double, lng double, alt string, url string""",
    "driver_info": """driver_id bigint, driver_ref string, number string, code string,
        forename string, surname string, dob string, nationality string""",
    "race_calendar": """ext_race_id bigint, year int, round int, circuit_id int, name string,
        race_date string""",
    "quali_log": """qualify_id bigint, ext_race_id bigint, ext_driver_id bigint, position string,
        q1 string, q2 string, q3 string""",
    "name_keywords": "keyword_id int, kind string, keyword string, circuit_id int",
    "fuel_log": "reading_id bigint, file_name string, driver string, time string, fuel_kg double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of a data folder, read with its fixed schema."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(" ".join(RAW_SCHEMAS[name].split()))
    return reader.parquet(table_path(data_dir, name))


def read_weather_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """weather_log with ``stored_file`` and ``stored_pos`` (order as stored)."""
    return read_raw(spark, data_dir, "weather_log").select(
        "*",
        F.col("_metadata.file_path").alias("stored_file"),
        F.col("_metadata.row_index").alias("stored_pos"),
    )
