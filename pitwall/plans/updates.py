"""Keep stored race metrics and scores up to date while races arrive.

Metrics of a race are computed once and stored.  After a delivery only those
races are computed again whose laps came with it or whose qualifying changed:
a race that is entered late moves the rounds of its season, and with them the
qualifying results of other races.  Scores compare all races, so they are made
anew from the stored metrics, which have one row per race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.attractiveness import race_metrics_of, scores_of
from pitwall.sources.sinks import stored
from pitwall.sources.store import RaceStore, StoredRaces, lap_delivery
from pitwall.sources.tables import RaceData


def stale_races(store: RaceStore, delivered: DataFrame | None = None) -> DataFrame:
    """Races whose stored metrics are missing or out of date: race_file and quali_state, a digest of their qualifying."""
    d = StoredRaces(store)
    state = d.qualifying.groupBy("race_file").agg(F.bit_xor(F.xxhash64("driver", "position", "qualify_id")).alias("quali_state"))
    races = d.race_files.select("race_file").join(state, "race_file", "left").fillna(0, "quali_state")
    if not store.deliveries("metrics"):
        return races
    known = store.read("metrics").select("race_file", "quali_state")
    if delivered is not None:
        known = known.join(delivered, "race_file", "left_anti")
    return races.join(known, ["race_file", "quali_state"], "left_anti")


def update_metrics(store: RaceStore, delivered: DataFrame | None = None) -> DataFrame:
    """Compute the metrics of stale races and store them; returns these races.

    ``delivered`` has the races (race_file) whose laps are new.  A race without
    leader events is stored without metrics, so it isn't tried again.
    """
    stale = stored(stale_races(store, delivered), "stale_races")
    metrics = race_metrics_of(StoredRaces(store, stale.select("race_file")))
    store.add({"metrics": stale.join(metrics, "race_file", "left")})
    return stale.select("race_file")


def current_scores(store: RaceStore) -> DataFrame:
    """Attractiveness scores of all races, from their stored metrics."""
    return scores_of(StoredRaces(store), store.read("metrics").where("lead_changes IS NOT NULL").drop("quali_state"))


def add_race_weekend(store: RaceStore, lap_log: DataFrame, quali_log: DataFrame) -> DataFrame:
    """Add the laps and qualifying rows of new races, update metrics and scores, and return the scores.

    Rows come in the form of the raw logs.  Races and qualifying sessions
    that were there before are replaced, so repeating a delivery changes nothing.
    """
    delivered = RaceData(store.spark, store.folder)
    delivered.lap_log = lap_log
    store.add(lap_delivery(delivered) | {"quali_log": quali_log})
    update_metrics(store, lap_log.select(F.col("file_name").alias("race_file")).distinct())
    store.add({"scores": current_scores(store)})
    return store.read("scores")
