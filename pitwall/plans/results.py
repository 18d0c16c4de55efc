"""Race results, championship tables and duels between team mates, by laps completed and finishing time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import season_of
from pitwall.sources import RaceData, race_data
from pitwall.sources.store import RaceStore, StoredRaces, lap_delivery

#: Championship points of the first places.
POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def race_classification_of(d: RaceData) -> DataFrame:
    """The finishing order of each race.

    A driver finishes with the greatest lap number, however early it was
    driven, so retired cars place behind all that went further.  Rows without
    driver or lap number don't count.  A finish without a readable time comes
    after the others of its lap.
    """
    laps = d.lap_rows("race_file", "row_index", "driver", "team", "lap_number", "session_time_s")
    time = F.coalesce("session_time_s", F.lit(float("inf")))
    finish = laps.where("driver IS NOT NULL AND lap_number IS NOT NULL").groupBy("race_file", "driver").agg(
        F.min_by(F.struct("team", F.col("lap_number").alias("laps_completed"), F.col("session_time_s").alias("finish_time_s")),
                 F.struct(-F.col("lap_number"), time, "row_index")).alias("finish")).select("race_file", "driver", "finish.*")
    # One row per driver of a race.
    order = Window.partitionBy("race_file").orderBy(F.desc("laps_completed"), F.asc_nulls_last("finish_time_s"), "driver")
    winner = F.first(F.struct("laps_completed", "finish_time_s")).over(order)
    placed = finish.select("*", F.row_number().over(order).alias("place"), winner.alias("winner"))
    laps_down = F.col("winner.laps_completed") - F.col("laps_completed")
    return placed.select(
        "race_file", "driver", "team", "place", "laps_completed", "finish_time_s", laps_down.alias("laps_down"),
        F.when(laps_down == 0, F.col("finish_time_s") - F.col("winner.finish_time_s")).alias("gap_s"))


def race_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finishing order of each race, with gaps to the winner."""
    return race_classification_of(race_data(spark, data_dir))


def season_standings_of(d: RaceData) -> DataFrame:
    """Points of drivers and teams in each season; a team gets those of all its cars."""
    points = F.coalesce(F.get(F.array(*map(F.lit, POINTS)), F.col("place") - 1), F.lit(0))
    results = race_classification_of(d).withColumns({"year": season_of("race_file"), "points": points})
    entries = results.select("year", "race_file", "place", "points", F.explode(F.create_map(
        F.lit("driver"), F.col("driver"), F.lit("team"), F.col("team"))).alias("kind", "name"))
    totals = entries.where("name IS NOT NULL").groupBy("year", "kind", "name").agg(
        F.count_distinct("race_file").alias("races"), F.count_if(F.col("place") == 1).alias("wins"),
        F.count_if(F.col("place") <= 3).alias("podiums"), F.sum("points").cast("long").alias("points"))
    # One row per driver or team of a season.
    order = Window.partitionBy("year", "kind").orderBy(F.desc("points"), F.desc("wins"), "name")
    return totals.withColumn("standing", F.row_number().over(order))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the laps of all races, and give the championship tables of each season from what is stored."""
    store = RaceStore.create(spark)
    store.add(lap_delivery(race_data(spark, data_dir)))
    return season_standings_of(StoredRaces(store))


def teammate_duels_of(d: RaceData) -> DataFrame:
    """How often each of two team mates finished and qualified ahead, by season and team.

    The few drivers of a team in a race are gathered into one list, which
    gives the pairs.
    """
    quali = d.qualifying.groupBy("race_file", "driver").agg(F.min("position").alias("quali"))
    results = race_classification_of(d).join(quali, ["race_file", "driver"], "left")
    cars = results.where("team IS NOT NULL").groupBy("race_file", "team").agg(
        F.array_sort(F.collect_list(F.struct("driver", "place", "quali"))).alias("cars"))
    pairs = cars.select("race_file", "team", "cars", F.posexplode("cars").alias("number", "a")).select(
        "race_file", "team", "a", F.explode(F.slice("cars", F.col("number") + 2, F.size("cars"))).alias("b"))
    return pairs.groupBy(season_of("race_file").alias("year"), "team", F.col("a.driver").alias("driver_a"),
                         F.col("b.driver").alias("driver_b")).agg(
        F.count("*").alias("races"), F.count_if(F.col("a.place") < F.col("b.place")).alias("a_finished_ahead"),
        F.count_if(F.col("a.quali").isNotNull() & F.col("b.quali").isNotNull()).alias("quali_duels"),
        F.count_if(F.col("a.quali") < F.col("b.quali")).alias("a_qualified_ahead"),
        F.count_if(F.col("a.quali") > F.col("b.quali")).alias("b_qualified_ahead"))


def teammate_duels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team mates compared over each season: who finished and who qualified ahead."""
    return teammate_duels_of(race_data(spark, data_dir))
