"""All analyses in one run: the data table behind each chart, from stored race tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans import attractiveness, drivers, modelling, transitions, tyres, weather
from pitwall.plans.ingest import run_full_load
from pitwall.sources import RaceData, race_data
from pitwall.sources.sinks import read_table, write_table
from pitwall.sources.store import StoredRaces

ANALYSES = {
    "top_races": attractiveness.top_races,
    "stint_stats": tyres.stint_stats,
    "stint_dist": tyres.stint_dist,
    "laptime_stats": tyres.laptime_stats,
    "iqr_filter": tyres.iqr_filter,
    "transition_pct": transitions.transition_pct,
    "transition_flag_pct": transitions.transition_flag_pct,
    "corr_weather": weather.corr_weather,
    "corr_tyre": weather.corr_tyre,
    "corr_circuit": weather.corr_circuit,
    "driver_cond_pivot": drivers.driver_cond_pivot,
    "driver_day_night": drivers.driver_day_night,
    "driver_city_regular": drivers.driver_city_regular,
    "driver_weather_pivot": drivers.driver_weather_pivot,
    "driver_rain_dry": drivers.driver_rain_dry,
    "driver_cold_hot": drivers.driver_cold_hot,
}
#: Tables made at once; each is a few short jobs, which leave executors free between them.
AT_ONCE = 4


def write_analyses(d: RaceData) -> dict[str, str]:
    """Write the table of every analysis; returns their folders.  An analysis without rows has an empty table."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return dict(zip(ANALYSES, pool.map(lambda name: write_table(ANALYSES[name](d.spark, d), name), ANALYSES), strict=True))


def write_models(d: RaceData) -> dict[str, str]:
    """Write the model comparison, the importances in the compared models, and the leaderboard made from that comparison."""
    compared, models = modelling.compare_models(d)
    comparison = write_table(compared, "ml_compare")
    return {"ml_compare": comparison, "ml_importance": write_table(modelling.importances_of(d.spark, models), "ml_importance"),
            "ml_leaderboard": write_table(modelling.leaderboard_of(read_table(d.spark, comparison)), "ml_leaderboard")}


def all_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the race tables, then write every analysis and the model tables from them; returns the rows of each analysis."""
    d = StoredRaces(run_full_load(race_data(spark, data_dir)))
    with ThreadPoolExecutor(1) as models:
        fitted = models.submit(write_models, d)
        written = write_analyses(d)
        fitted.result()
    return reduce(DataFrame.unionByName, (
        read_table(spark, path).agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, path in written.items()))
