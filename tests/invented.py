"""Small invented races for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.raw import RAW_SCHEMAS
from pitwall.sources.tables import RaceData


def raw_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A raw table from rows by column; columns that a row doesn't name are null."""
    schema = " ".join(RAW_SCHEMAS[name].split())
    names = [x.split()[0] for x in schema.split(",")]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema)


def races(spark: SparkSession, laps: list[dict], **tables: list[dict]) -> RaceData:
    """Race tables with the given laps (numbered in order) and other raw tables; the rest are empty."""
    d = RaceData(spark, "")
    tables["lap_log"] = [{"row_index": i} | x for i, x in enumerate(laps)]
    tables["weather_log"] = [{"row_index": i} | x for i, x in enumerate(tables.get("weather_log", []))]
    given = {name: raw_table(spark, name, tables.get(name, [])) for name in RAW_SCHEMAS}
    d.raw = given.__getitem__
    d.weather_log = given["weather_log"].selectExpr("*", "'file' AS stored_file", "row_index AS stored_pos")
    return d


def lap(race: str, driver: str | None, number: float | None, seconds: int = 0, **more) -> dict:
    """One lap, finished so many seconds into the session."""
    return {"file_name": race, "driver": driver, "lap_number": number, "time": f"0 days 00:{seconds // 60:02d}:{seconds % 60:02d}",
            "team": f"Team {driver[0]}" if driver else "Team A"} | more
