"""Cleaned, typed tables built lazily from a folder of raw race logs.

``RaceData(spark, data_dir)`` exposes every table the analyses use as a
DataFrame plan.  Nothing runs until an action; each property is built once
per instance so a plan that uses, say, the lap table twice shares one scan
and one de-duplication exchange (Spark reuses identical exchanges).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import (
    clean_text,
    file_kind,
    file_number,
    interval_micros,
    null_if_marker,
    race_name_of,
    season_of,
)
from pitwall.operators.keywords import match_names
from pitwall.operators.sequence import running_total
from pitwall.sources.raw import read_raw, read_weather_log

# Compounds counted as dry-weather tyres in tyre statistics.
DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")


def _seconds(raw: str):
    return interval_micros(raw) / F.lit(1_000_000.0)


# Columns of the cleaned lap table: name -> (expression, raw columns it reads).
LAP_COLUMNS = {
    "race_file": (lambda: F.col("file_name"), ["file_name"]),
    "row_index": (lambda: F.col("row_index"), ["row_index"]),
    "year": (lambda: season_of("file_name"), ["file_name"]),
    "race_name": (lambda: race_name_of("file_name"), ["file_name"]),
    "file_number": (lambda: file_number("file_name"), ["file_name"]),
    "session_time_us": (lambda: interval_micros("time"), ["time"]),
    "session_time_s": (lambda: _seconds("time"), ["time"]),
    "lap_time_s": (lambda: _seconds("lap_time"), ["lap_time"]),
    "pit_in_s": (lambda: _seconds("pit_in_time"), ["pit_in_time"]),
    "pit_out_s": (lambda: _seconds("pit_out_time"), ["pit_out_time"]),
    "time_text": (lambda: F.col("time"), ["time"]),
    "pit_out_text": (lambda: F.col("pit_out_time"), ["pit_out_time"]),
    "pit_in_text": (lambda: F.col("pit_in_time"), ["pit_in_time"]),
}
_PLAIN_LAP_COLUMNS = [
    "driver", "driver_number", "team", "lap_number", "position", "compound", "stint",
    "tyre_life", "fresh_tyre", "deleted", "speed_fl", "speed_st", "lap_start_date",
    "lap_time_in_seconds", "track_status",
]
for _c in _PLAIN_LAP_COLUMNS:
    LAP_COLUMNS[_c] = ((lambda c=_c: F.col(c)), [_c])

# Column order of the full cleaned lap table.
LAP_TABLE_COLUMNS = [
    "race_file", "row_index", "year", "race_name", "driver", "team", "lap_number",
    "session_time_s", "lap_time_s", "pit_in_s", "pit_out_s", "position", "compound", "stint",
    "tyre_life", "fresh_tyre", "deleted", "speed_fl", "lap_start_date",
]


def clean_laps(lap_log: DataFrame, columns=None, shared: bool = False) -> DataFrame:
    """Typed lap rows, one per (race_file, row_index), copies dropped.

    Only the raw columns behind ``columns`` (default: the lap table's
    columns) are read and shuffled: rows sharing (file_name, row_index) are
    identical copies, so de-duplicating the needed columns is exact, and a
    narrow shuffle is much cheaper than carrying the whole raw row.  The
    de-duplication is a partial aggregate, combined map-side.  Filters on the
    result reach the scan, unless it is ``shared`` by plans with different ones.
    """
    columns = list(columns or LAP_TABLE_COLUMNS)
    raw = ["file_name", "row_index"]
    for c in columns:
        for r in LAP_COLUMNS[c][1]:
            if r not in raw:
                raw.append(r)
    rows = lap_log.select(*raw)
    dedup = rows.dropDuplicates(["file_name", "row_index"]) if shared else rows.distinct()
    return dedup.select(*[LAP_COLUMNS[c][0]().alias(c) for c in columns])


def first_weather_copies(weather_log: DataFrame) -> DataFrame:
    """One sample per (file_name, row_index): the first copy in stored order.

    Re-sent copies may differ slightly, so the copy with the smallest stored
    position wins (min_by, a partial aggregate: a heavily re-sent sample is
    combined map-side).
    """
    measures = ["time", "air_temp", "track_temp", "humidity", "pressure",
                "wind_speed", "wind_direction", "rainfall"]
    first = weather_log.groupBy("file_name", "row_index").agg(
        F.min_by(F.struct(*measures), F.struct("stored_file", "stored_pos")).alias("s"))
    return first.select("file_name", "row_index", *[F.col(f"s.{m}").alias(m) for m in measures])


def weather_file_links(weather_files: DataFrame, lap_files: DataFrame) -> DataFrame:
    """(weather_file, race_file): the lap file numbered one less with equal season and name.

    Both inputs have a ``file_name`` column; matching is by parsed parts, so
    it does not depend on the order files arrive in.
    """
    w = weather_files.select(F.col("file_name").alias("weather_file")).distinct().select(
        "weather_file",
        (file_number("weather_file") - F.lit(1)).alias("_n"),
        season_of("weather_file").alias("_y"),
        race_name_of("weather_file").alias("_r"))
    laps = lap_files.select(F.col("file_name").alias("race_file")).distinct().where(
        file_kind("race_file") == F.lit("laps")).select(
        "race_file",
        file_number("race_file").alias("_n"),
        season_of("race_file").alias("_y"),
        race_name_of("race_file").alias("_r"))
    return w.join(laps, on=["_n", "_y", "_r"], how="left").select("weather_file", "race_file")


def race_files_of(lap_log: DataFrame) -> DataFrame:
    """One row per file_name of some laps: name parts, first row index and race date."""
    first = lap_log.groupBy("file_name").agg(
        F.min("row_index").alias("first_row_index"),
        F.min_by("lap_start_date", "row_index").alias("_d"))
    return first.select(
        F.col("file_name").alias("race_file"),
        season_of("file_name").alias("year"),
        race_name_of("file_name").alias("race_name"),
        file_number("file_name").alias("file_number"),
        "first_row_index",
        F.to_date("_d").alias("race_date"))


class RaceData:
    """All cleaned race tables of one raw data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._shared_laps: tuple[frozenset, DataFrame] | None = None

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    # ---- laps -------------------------------------------------------------
    @cached_property
    def lap_log(self) -> DataFrame:
        return self.raw("lap_log")

    @cached_property
    def laps(self) -> DataFrame:
        """The full cleaned lap table."""
        return clean_laps(self.lap_log)

    def lap_rows(self, *columns: str) -> DataFrame:
        """Cleaned lap rows with only the given columns (narrow de-duplication).

        After ``share_lap_rows``, requests covered by the shared columns are
        projections of that one de-duplicated table.
        """
        if self._shared_laps is not None and set(columns) <= self._shared_laps[0]:
            return self._shared_laps[1].select(*columns)
        return clean_laps(self.lap_log, columns)

    def share_lap_rows(self, *columns: str) -> None:
        """Serve later ``lap_rows`` calls from one de-duplication of ``columns``.

        For a plan that combines several lap metrics: the branches then hold
        the same de-duplication, so Spark runs its shuffle once and reuses it
        instead of shuffling the raw log once per metric.
        """
        self._shared_laps = (frozenset(columns), clean_laps(self.lap_log, columns, shared=True))

    def lap_values(self, *columns: str) -> DataFrame:
        """Typed lap columns *without* de-duplication.

        For duplicate-insensitive uses only (distinct, min, max, existence):
        copies are identical, so skipping the key shuffle is exact there.
        """
        return self.lap_log.select(*[LAP_COLUMNS[c][0]().alias(c) for c in columns])

    @cached_property
    def race_files(self) -> DataFrame:
        """One row per lap file: name parts, first row index and race date.

        A single partial aggregate over the raw log (copies are identical,
        so min/min_by need no de-duplication first).
        """
        return race_files_of(self.lap_log)

    @cached_property
    def lap_files(self) -> DataFrame:
        """Distinct lap file names (file_name)."""
        return self.race_files.select(F.col("race_file").alias("file_name"))

    # ---- weather ----------------------------------------------------------
    @cached_property
    def weather_log(self) -> DataFrame:
        return read_weather_log(self.spark, self.data_dir)

    @cached_property
    def weather_links(self) -> DataFrame:
        return weather_file_links(self.weather_log.select("file_name"), self.lap_files)

    @cached_property
    def first_samples(self) -> DataFrame:
        """First copy of every sample."""
        return first_weather_copies(self.weather_log)

    @cached_property
    def weather(self) -> DataFrame:
        """First copy of every sample, linked to its race (race_file may be null)."""
        micros = interval_micros("time")
        return self.first_samples.join(
            self.weather_links.withColumnRenamed("weather_file", "file_name"),
            on="file_name", how="left",
        ).select(
            F.col("file_name").alias("weather_file"),
            "row_index",
            "race_file",
            (micros / F.lit(1_000_000.0)).alias("session_time_s"),
            "air_temp", "track_temp", "humidity", "pressure", "wind_speed",
            "wind_direction", "rainfall",
        )

    @cached_property
    def race_weather(self) -> DataFrame:
        """Weather samples that belong to a race."""
        return self.weather.where(F.col("race_file").isNotNull())

    # ---- external lists -----------------------------------------------------
    @cached_property
    def keywords(self) -> DataFrame:
        return self.raw("name_keywords")

    @cached_property
    def circuits(self) -> DataFrame:
        """Typed circuit list: texts trimmed of blanks and quotes, alt as int."""
        c = self.raw("circuit_info")
        alt = null_if_marker(clean_text("alt"), empty_is_null=True)
        return c.select(
            F.col("circuit_id").cast("int").alias("circuit_id"),
            clean_text("circuit_ref").alias("circuit_ref"),
            clean_text("name").alias("name"),
            clean_text("location").alias("location"),
            clean_text("country").alias("country"),
            F.col("lat").cast("double").alias("lat"),
            F.col("lng").cast("double").alias("lng"),
            alt.try_cast("int").alias("alt"),
        )

    @cached_property
    def drivers(self) -> DataFrame:
        """driver_info with a clean ``code`` (null for the no-value marker)."""
        d = self.raw("driver_info")
        return d.select(
            "driver_id",
            null_if_marker(clean_text("code"), empty_is_null=True).alias("code"),
            null_if_marker(clean_text("number"), empty_is_null=True).alias("number"),
            "driver_ref", "forename", "surname", "dob", "nationality",
        )

    # ---- races ----------------------------------------------------------------
    @cached_property
    def name_matches(self) -> DataFrame:
        """(race_name, circuit_id, keyword_id, exact, city_circuit, night_race)."""
        return match_names(self.race_files, "race_name", self.keywords,
                           {"city_circuit": "city", "night_race": "night"})

    @cached_property
    def race_names(self) -> DataFrame:
        return self.race_files.select("race_name").where(F.col("race_name").isNotNull()).distinct()

    @cached_property
    def circuit_of_name(self) -> DataFrame:
        """(race_name, circuit_id, keyword_id, exact) by the ordered dictionary."""
        return self.race_names.join(self.name_matches, on="race_name", how="left").select(
            "race_name", "circuit_id", "keyword_id", "exact")

    @cached_property
    def name_flags(self) -> DataFrame:
        """(race_name, city_circuit, night_race) by case-sensitive keyword lists."""
        return self.race_names.join(self.name_matches, on="race_name", how="left").select(
            "race_name", F.coalesce("city_circuit", F.lit(False)).alias("city_circuit"),
            F.coalesce("night_race", F.lit(False)).alias("night_race"))

    @cached_property
    def race_dates(self) -> DataFrame:
        """(race_file, first_row_index, race_date) from the file's first row."""
        return self.race_files.select("race_file", "first_row_index", "race_date")

    @cached_property
    def races(self) -> DataFrame:
        """One row per lap file with season, name, date, circuit and flags."""
        m = self.name_matches.select("race_name", "circuit_id", "city_circuit", "night_race")
        return self.race_files.join(m, on="race_name", how="left").select(
            "race_file", "year", "race_name", "race_date", "circuit_id",
            F.coalesce("city_circuit", F.lit(False)).alias("city_circuit"),
            F.coalesce("night_race", F.lit(False)).alias("night_race"),
            "file_number")

    @cached_property
    def mapped_races(self) -> DataFrame:
        """Races with a circuit, with circuit_name and clean country."""
        c = self.circuits.select("circuit_id", F.col("name").alias("circuit_name"), "country")
        return self.races.where(F.col("circuit_id").isNotNull()).join(c, on="circuit_id", how="inner")

    @cached_property
    def race_rounds(self) -> DataFrame:
        """(race_file, year, round): races of a season numbered by date, then file number.

        Races without a date come last in their season.  The numbering is a
        running count split by race date, so a season with very many races
        is still numbered in parallel.
        """
        r = self.races.select("race_file", "year", "race_date", "file_number")
        day = F.coalesce(F.datediff("race_date", F.lit("1970-01-01").cast("date")).cast("bigint"),
                         F.lit(2**62))
        numbered = running_total(r, ["year"], ["race_date", "file_number", "race_file"],
                                 F.lit(1), day, "round")
        return numbered.select("race_file", "year", F.col("round").cast("int").alias("round"))

    @cached_property
    def round_mapping(self) -> DataFrame:
        """Calendar races matched to own races by (year, round)."""
        cal = self.raw("race_calendar").select("ext_race_id", "year", "round")
        return cal.join(self.race_rounds, on=["year", "round"], how="inner").select(
            "ext_race_id", "race_file", "year", "round")

    # ---- qualifying -------------------------------------------------------------
    @cached_property
    def known_driver_codes(self) -> DataFrame:
        return self.lap_log.select(F.col("driver").alias("code")).where(
            F.col("code").isNotNull()).distinct()

    @cached_property
    def quali_loaded(self) -> DataFrame:
        """Qualifying rows of own races and known drivers, with ``loaded`` flag.

        Keeps every quali_log row; ``loaded`` tells whether it maps.  Repeated
        rows stay repeated.
        """
        q = self.raw("quali_log")
        codes = self.drivers.select(F.col("driver_id").alias("ext_driver_id"),
                                    F.col("code").alias("driver")).where(F.col("driver").isNotNull())
        codes = codes.join(self.known_driver_codes.withColumnRenamed("code", "driver"),
                           on="driver", how="left_semi")
        rm = self.round_mapping.select("ext_race_id", "race_file")
        joined = q.join(rm, on="ext_race_id", how="left").join(codes, on="ext_driver_id", how="left")
        return joined.select(
            "qualify_id", "race_file", "driver",
            null_if_marker("position").try_cast("int").alias("position"),
            null_if_marker("q1").alias("q1"),
            null_if_marker("q2").alias("q2"),
            null_if_marker("q3").alias("q3"),
            (F.col("race_file").isNotNull() & F.col("driver").isNotNull()).alias("loaded"))

    @cached_property
    def qualifying(self) -> DataFrame:
        """Loaded qualifying rows, one per qualify_id (repeats are whole copies)."""
        return self.quali_loaded.where("loaded").drop("loaded").dropDuplicates(["qualify_id"])


def race_data(spark: SparkSession, source: str | RaceData) -> RaceData:
    """The tables of a raw data folder, or ``source`` itself if it already is such a set of tables."""
    return source if isinstance(source, RaceData) else RaceData(spark, source)
