"""How much of a car's pace comes from its driver, judged through chains of team mates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.pace import pace_delta_of
from pitwall.plans.results import race_classification_of
from pitwall.sources import RaceData, race_data
from pitwall.sources.sinks import stored


def _smallest_linked(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the smallest one that links lead to."""
    label, before = np.arange(size), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
    return label


def solve_driver_parts(rows: pd.DataFrame) -> pd.DataFrame:
    """The driver parts that make the squared errors smallest: driver, races, driver_pct, driver_group.

    Rows without ``mate`` give a driver's number of races and the sum of its
    gaps to the means of its cars; the others give the weight of a link
    between two team mates.  With the car parts taken out, the normal equations
    have one unknown per driver and one entry per link.  They are solved by
    conjugate gradients.
    """
    drivers = rows[rows["mate"].isna()].sort_values("driver").reset_index(drop=True)
    links = rows[rows["mate"].notna()]
    index = pd.Index(drivers["driver"])
    a, b, weight = index.get_indexer(links["driver"]), index.get_indexer(links["mate"]), links["value"].to_numpy()
    size, gaps = len(drivers), drivers["value"].to_numpy()
    degree = np.bincount(a, weight, size) + np.bincount(b, weight, size)
    scale = np.where(degree > 0, degree, 1.0)
    part, left = np.zeros(size), gaps.copy()
    step = left / scale
    error = left @ step
    for _ in range(10 * size):
        if np.abs(left).max() <= 1e-13 * np.abs(gaps).max():
            break
        moved = degree * step - np.bincount(a, weight * step[b], size) - np.bincount(b, weight * step[a], size)
        length = error / (step @ moved)
        part += length * step
        left -= length * moved
        previous, error = error, left @ (left / scale)
        step = left / scale + error / previous * step
    group = _smallest_linked(a, b, size)
    part -= (np.bincount(group, part, size) / np.maximum(1, np.bincount(group, minlength=size)))[group]
    return pd.DataFrame({"driver": drivers["driver"], "races": drivers["races"], "driver_pct": part,
                         "driver_group": drivers["driver"].to_numpy()[group]})


def split_pace(d: RaceData) -> tuple[DataFrame, DataFrame]:
    """Split each driver's pace in a race into a part of the driver and one of the car (a team in a race).

    Returns the drivers (driver, races, driver_pct, driver_group) and the cars
    (race_file, team, car_pct); smaller is faster.  Only drivers of one group,
    who are linked by shared cars, can be compared; their parts have mean 0.
    Races are summed up by Spark; what one task solves has a row per pair of
    team mates, however many races and laps there are.
    """
    teams = race_classification_of(d).where("team IS NOT NULL").select("race_file", "driver", "team")
    pace = stored(pace_delta_of(d.lap_log).select("race_file", "driver", "delta_pct").join(teams, ["race_file", "driver"]),
                  "driver_pace")
    cars = pace.groupBy("race_file", "team").agg(
        F.avg("delta_pct").alias("mean"), F.array_sort(F.collect_list(F.struct("driver", "delta_pct"))).alias("drivers"))
    seats = cars.select("mean", "drivers", F.posexplode("drivers").alias("number", "seat"))
    sums = seats.groupBy(F.col("seat.driver").alias("driver")).agg(
        F.lit(None).cast("string").alias("mate"), F.count("*").alias("races"),
        F.sum(F.col("seat.delta_pct") - F.col("mean")).alias("value"))
    mates = seats.select("seat.driver", F.explode(F.slice("drivers", F.col("number") + 2, F.size("drivers"))).alias("mate"),
                         (1 / F.size("drivers")).alias("weight"))
    links = mates.groupBy("driver", F.col("mate.driver").alias("mate")).agg(
        F.count("*").alias("races"), F.sum("weight").alias("value"))
    drivers = stored(sums.unionByName(links).groupBy().applyInPandas(
        solve_driver_parts, "driver string, races long, driver_pct double, driver_group string"), "driver_parts")
    car_parts = pace.join(drivers, "driver").groupBy("race_file", "team").agg(
        F.avg(F.col("delta_pct") - F.col("driver_pct")).alias("car_pct"))
    return drivers, stored(car_parts, "car_parts")


def driver_car_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate drivers apart from their cars; the parts of the cars are written as a table beside."""
    drivers, _ = split_pace(race_data(spark, data_dir))
    return drivers
