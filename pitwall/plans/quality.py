"""Data-quality checks: duplicate keys, required columns, dangling references,
and the lap quarantine with the first failing rule.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import interval_micros
from pitwall.sources import RaceData, race_data
from pitwall.sources.sinks import read_table, stored, write_table

# Plausible speed-trap range (km/h).
SPEED_MIN = 50.0
SPEED_MAX = 400.0


def _key_text(df: DataFrame, col: str) -> Column:
    """Key part as text; whole doubles in plain decimal without '.0'."""
    t = dict(df.dtypes)[col]
    c = F.col(col)
    if t in ("double", "float"):
        return F.when(c == F.floor(c), F.format_string("%d", c.cast("bigint"))).otherwise(c.cast("string"))
    return c.cast("string")


def _duplicates(df: DataFrame, table: str, key_name: str, keys: list[str]) -> DataFrame:
    """Key values held by more than one row; distinct_rows counts distinct whole rows."""
    whole = F.struct(*[F.col(c) for c in df.columns])
    g = df.groupBy(*keys).agg(F.count("*").alias("copies"),
                              F.count_distinct(whole).alias("distinct_rows"))
    return g.where(F.col("copies") > 1).select(
        F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
        F.concat_ws("|", *[_key_text(g, k) for k in keys]).alias("key_value"),
        "copies", "distinct_rows")


def dq_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that occur in more than one row, per table and key."""
    d = race_data(spark, data_dir)
    checks = [
        (d.lap_log, "lap_log", "file_name|row_index", ["file_name", "row_index"]),
        (d.raw("weather_log"), "weather_log", "file_name|row_index", ["file_name", "row_index"]),
        (d.raw("circuit_info"), "circuit_info", "circuit_id", ["circuit_id"]),
        (d.raw("driver_info"), "driver_info", "driver_id", ["driver_id"]),
        (d.raw("race_calendar"), "race_calendar", "ext_race_id", ["ext_race_id"]),
        (d.raw("quali_log"), "quali_log", "qualify_id", ["qualify_id"]),
    ]
    parts = [_duplicates(df, t, k, keys) for df, t, k, keys in checks]
    lap_driver = d.lap_log.where(F.col("driver").isNotNull() & F.col("lap_number").isNotNull())
    parts.append(_duplicates(lap_driver, "lap_log", "file_name|driver|lap_number",
                             ["file_name", "driver", "lap_number"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Columns the race tables require to be filled.
REQUIRED_COLUMNS = {
    "lap_log": ["time", "driver", "driver_number", "lap_number"],
    "weather_log": ["time"],
    "quali_log": ["ext_race_id", "ext_driver_id"],
}


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and null rows of each required column ('\\N' and empty text count as null)."""
    d = race_data(spark, data_dir)
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        df = d.raw(table)
        types = dict(df.dtypes)
        aggs = [F.count("*").alias("rows")]
        for c in cols:
            missing = F.col(c).isNull()
            if types[c] == "string":
                missing = missing | F.col(c).isin("\\N", "")
            aggs.append(F.count(F.when(missing, 1)).alias(c))
        wide = df.agg(*aggs)
        long = wide.select("rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])).alias("e"))
        parts.append(long.select(F.lit(table).alias("table_name"), "e.column_name", "rows", "e.null_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dangling_rows(d: RaceData) -> DataFrame:
    """(check_name, value, row) for every row with a reference that points nowhere; the row is JSON."""
    q = d.raw("quali_log")
    cal = d.raw("race_calendar")
    circuits = d.raw("circuit_info").select("circuit_id")

    def rows(df: DataFrame, name: str, value: str) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.col(value).cast("string").alias("value"),
                         F.to_json(F.struct("*")).alias("row"))

    def anti(df: DataFrame, col: str, ref: DataFrame, ref_col: str, name: str) -> DataFrame:
        known = ref.select(F.col(ref_col).alias(col)).distinct()
        return rows(df.where(F.col(col).isNotNull()).join(known, on=col, how="left_anti"), name, col)

    unlinked = d.weather_links.where(F.col("race_file").isNull()).select(F.col("weather_file").alias("file_name"))
    no_circuit = d.races.where(F.col("circuit_id").isNull()).select("race_name", F.col("race_file").alias("file_name"))
    parts = [
        anti(q, "ext_race_id", cal, "ext_race_id", "quali_race"),
        anti(q, "ext_driver_id", d.raw("driver_info"), "driver_id", "quali_driver"),
        anti(cal, "circuit_id", circuits, "circuit_id", "calendar_circuit"),
        anti(d.keywords, "circuit_id", circuits, "circuit_id", "keyword_circuit"),
        rows(d.raw("weather_log").join(unlinked, on="file_name", how="inner"), "weather_race", "file_name"),
        rows(d.lap_log.join(no_circuit, on="file_name", how="inner"), "race_circuit", "race_name"),
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows with dangling references to a quarantine table, and count them per check and value."""
    return stored(dangling_rows(race_data(spark, data_dir)), "quarantine_references").groupBy(
        "check_name", "value").agg(F.count("*").alias("offending_rows"))


def lap_rules() -> list[tuple[str, Column]]:
    """Lap validity rules in the order they are tested."""
    return [
        ("no_driver", F.col("driver").isNull()),
        ("no_lap", F.col("lap_number").isNull()),
        ("bad_time", F.col("session_time_us").isNull()),
        ("bad_speed", F.col("speed_st").isNotNull()
         & ~F.col("speed_st").between(SPEED_MIN, SPEED_MAX)),
        ("bad_lap_time", F.col("lap_time_in_seconds").isNotNull() & ~(F.col("lap_time_in_seconds") > 0)),
    ]


def lap_rule_reason() -> Column:
    """First failing lap rule, null when the row passes all."""
    expr = None
    for name, cond in reversed(lap_rules()):
        expr = F.when(cond, F.lit(name)) if expr is None else F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def checked_laps(d: RaceData) -> DataFrame:
    laps = d.lap_rows("race_file", "row_index", "driver", "lap_number", "session_time_us",
                      "speed_st", "lap_time_in_seconds")
    return laps.withColumn("reason", lap_rule_reason())


def quarantine_bad_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and quarantined laps apart; returns the quarantined ones with the first failing rule."""
    return read_table(spark, split_laps(spark, data_dir)[1])


def split_laps(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Write accepted laps (by season) and quarantined rows; returns both folders."""
    d = race_data(spark, data_dir)
    reasons = checked_laps(d).select("race_file", "row_index", "reason")
    laps = d.laps.join(reasons, on=["race_file", "row_index"], how="inner")
    accepted = write_table(laps.where(F.col("reason").isNull()).drop("reason"), "laps_accepted", ["year"])
    quarantined = write_table(reasons.where(F.col("reason").isNotNull()), "laps_quarantine")
    return accepted, quarantined
