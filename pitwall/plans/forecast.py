"""Forecast the final positions of a season from earlier seasons only."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import season_of
from pitwall.plans.drivers import final_positions
from pitwall.plans.modelling import FEATURES, TARGET, features_of
from pitwall.session import new_output_dir
from pitwall.sources import RaceData, race_data
from pitwall.sources.sinks import stored, write_table

HISTORY = ("driver_avg_position", "driver_stddev_position", "driver_total_races")
#: A weak penalty keeps the fit defined where a feature is constant.
RIDGE = 0.01


def seasonal_features(features: DataFrame, positions: DataFrame) -> DataFrame:
    """Feature rows with their season, and driver statistics over the final positions of earlier seasons.

    ``positions`` has the final position of each race_file and driver.  A
    driver's first season has no statistics: the qualifying position stands
    for the mean, with no deviation and no races.
    """
    rows = features.drop(*HISTORY).withColumn("year", season_of("race_file"))
    results = positions.withColumn("year", season_of("race_file"))
    seasons = results.groupBy("driver", "year").agg(
        F.count("*").alias("n"), F.sum("position").alias("total"), F.sum(F.col("position") ** 2).alias("squares"))
    earlier = Window.partitionBy("driver").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    history = seasons.select("driver", "year", *(F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(x) for x in ("n", "total", "squares")))
    mean = F.try_divide("total", "n")
    variance = F.try_divide(F.col("squares") - F.col("total") * mean, F.col("n") - 1)
    return rows.join(history, ["driver", "year"], "left").select(
        "qualify_id", "race_file", "driver", "year", TARGET, "quali_position",
        *(F.coalesce(F.col(x), F.lit(0)).alias(x) for x in ("is_city_circuit", "is_night_race", "is_rain")),
        F.coalesce(mean, F.col("quali_position")).alias("driver_avg_position"),
        F.sqrt(F.greatest(F.coalesce(variance, F.lit(0.0)), F.lit(0.0))).alias("driver_stddev_position"),
        F.coalesce("n", F.lit(0)).alias("driver_total_races"))


def fit_seasons(rows: DataFrame, folder: str) -> dict[int, str]:
    """For each season but the first, fit a model on all earlier ones and store it; returns the models' folders by season."""
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LinearRegression(featuresCol="features", labelCol=TARGET, predictionCol="predicted_position",
                                              regParam=RIDGE, solver="normal")])
    years = sorted(r["year"] for r in rows.select("year").distinct().collect())  # one row per season
    paths = {year: f"{folder}/season={year}" for year in years[1:]}
    for year, path in paths.items():
        model.fit(rows.where(F.col("year") < year)).write().save(path)
    return paths


def predict_seasons(rows: DataFrame, models: dict[int, str]) -> DataFrame:
    """Predictions of each season by its stored model."""
    parts = [PipelineModel.load(path).transform(rows.where(F.col("year") == year)) for year, path in models.items()]
    columns = ["qualify_id", "race_file", "driver", "year", TARGET, "predicted_position"]
    if not parts:
        return rows.limit(0).withColumn("predicted_position", F.lit(0.0)).select(*columns)
    return reduce(DataFrame.unionByName, (part.select(*columns) for part in parts))


def season_forecast_of(d: RaceData) -> DataFrame:
    """Predict every season but the first, and write the mean absolute error of each as a table."""
    rows = stored(seasonal_features(features_of(d), final_positions(d)), "seasonal_features")
    found = stored(predict_seasons(rows, fit_seasons(rows, new_output_dir(d.spark, "season_models"))), "season_forecast")
    write_table(found.groupBy("year").agg(F.avg(F.abs(F.col(TARGET) - F.col("predicted_position"))).alias("mae")), "forecast_errors")
    return found


def season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final positions of each season, predicted by a model that knows only earlier seasons."""
    return season_forecast_of(race_data(spark, data_dir)).drop("year")
