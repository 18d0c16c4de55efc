"""Events of a race: safety-car periods and undercuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.sequence import previous_in_sequence, running_total
from pitwall.sources import RaceData, race_data

#: The digits of a lap's track status are the states seen during the lap; this one is the safety car.
SAFETY_CAR = "4"


def race_laps(laps: DataFrame) -> DataFrame:
    """One row per lap number of a race: is_neutralised, its leader, and its drivers and those that pitted.

    The leader is null if nobody or more than one driver has position 1.
    """
    leads = F.when(F.col("position") == 1, F.col("driver"))
    per_lap = laps.where("lap_number IS NOT NULL").groupBy("race_file", "lap_number").agg(
        F.coalesce(F.bool_or(F.col("track_status").cast("string").contains(SAFETY_CAR)), F.lit(False)).alias("is_neutralised"),
        F.min(leads).alias("leader"), F.max(leads).alias("other_leader"), F.collect_set("driver").alias("drivers"),
        F.collect_set(F.when(F.col("pit_in_text").isNotNull(), F.col("driver"))).alias("pitted"))
    return per_lap.withColumn("leader", F.when(F.col("leader") == F.col("other_leader"), F.col("leader"))).drop("other_leader")


def safety_car_periods_of(d: RaceData) -> DataFrame:
    """Stretches of consecutive neutralised laps, who pitted in them, and who led before and after.

    The laps of all cars are first gathered into one row per lap, so a period
    is found over the race as a whole and the windows stay short.
    """
    rows = d.lap_values("race_file", "lap_number", "track_status", "position", "driver", "pit_in_text")
    race = Window.partitionBy("race_file").orderBy("lap_number")
    laps = race_laps(rows).withColumns({"before": F.max("leader").over(race.rangeBetween(-1, -1)),
                                        "after": F.max("leader").over(race.rangeBetween(1, 1))})
    neutralised = previous_in_sequence(laps.where("is_neutralised"), ["race_file"], ["lap_number"], ["lap_number"], None)
    starts = ~F.col("has_prev") | (F.col("lap_number") - F.col("prev_lap_number") != 1)
    numbered = running_total(neutralised, ["race_file"], ["lap_number"], F.when(starts, 1).otherwise(0), None, "period_no")

    def cars(lists: str):
        return F.size(F.array_distinct(F.flatten(F.collect_list(lists)))).cast("long")

    return numbered.groupBy("race_file", F.col("period_no").cast("int").alias("period_no")).agg(
        F.min("lap_number").alias("first_lap"), F.max("lap_number").alias("last_lap"), cars("drivers").alias("cars"),
        cars("pitted").alias("cars_pitted"), F.min_by("before", "lap_number").alias("leader_before"),
        F.max_by("after", "lap_number").alias("leader_after"))


def safety_car_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safety-car periods of each race, who pitted in them, and whether the lead changed hands."""
    return safety_car_periods_of(race_data(spark, data_dir))


def undercuts_of(d: RaceData) -> DataFrame:
    """Drivers who pitted before the car directly ahead, and whether they were ahead once both had stopped.

    Starts from the few laps into the pits, so the lap table is only joined
    with small tables.  The rival is the one car that was a place ahead on the
    lap before; a stop counts if the rival came in later, and before the
    driver's next stop.
    """
    rows = d.lap_values("race_file", "driver", "lap_number", "row_index", "position", "session_time_us", "pit_in_text")
    laps = rows.where("driver IS NOT NULL AND lap_number IS NOT NULL").groupBy("race_file", "driver", "lap_number").agg(
        F.min_by(F.struct("position", "session_time_us", F.col("pit_in_text").isNotNull().alias("is_in")), "row_index").alias("lap")
    ).select("race_file", "driver", "lap_number", "lap.*")
    into_pits = laps.where("is_in").select("race_file", "driver", F.col("lap_number").alias("in_lap"))
    stops = into_pits.groupBy("race_file", "driver").agg(F.sort_array(F.collect_list("in_lap")).alias("stops"))

    before = into_pits.withColumn("lap_number", F.col("in_lap") - 1).join(laps.drop("is_in"), ["race_file", "driver", "lap_number"])
    alone = laps.where("position IS NOT NULL").groupBy("race_file", "lap_number", "position").agg(
        F.count("*").alias("cars"), F.min("driver").alias("rival"), F.min("session_time_us").alias("rival_time_us")).where("cars = 1")
    pairs = before.withColumn("position", F.col("position") - 1).join(alone, ["race_file", "lap_number", "position"])
    pairs = pairs.select("race_file", "driver", "in_lap", "rival", ((F.col("session_time_us") - F.col("rival_time_us")) / 1e6).alias("gap_s"))

    pairs = pairs.join(stops, ["race_file", "driver"]).join(
        stops.select("race_file", F.col("driver").alias("rival"), F.col("stops").alias("rival_stops")), ["race_file", "rival"])
    pairs = pairs.withColumn("rival_in_lap", F.array_min(F.filter("rival_stops", lambda x: x >= F.col("in_lap")))).where(
        (F.col("rival_in_lap") > F.col("in_lap"))
        & ~F.exists("stops", lambda x: (x > F.col("in_lap")) & (x <= F.col("rival_in_lap"))))

    after = laps.where("position IS NOT NULL").select("race_file", "driver", "lap_number", "position")
    pairs = pairs.withColumn("lap_number", F.col("rival_in_lap") + 1).join(after, ["race_file", "driver", "lap_number"]).join(
        after.select("race_file", F.col("driver").alias("rival"), "lap_number", F.col("position").alias("rival_position")),
        ["race_file", "rival", "lap_number"])
    return pairs.select("race_file", "driver", "in_lap", "rival", "rival_in_lap", "gap_s",
                        (F.col("position") < F.col("rival_position")).alias("gained"))


def undercuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops before the car directly ahead, and whether they gained the place."""
    return undercuts_of(race_data(spark, data_dir))
