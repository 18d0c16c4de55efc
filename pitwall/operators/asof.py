"""Give each row the latest reading of another series that isn't later than the row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_reading(rows: DataFrame, readings: DataFrame, keys: Sequence[str], time: str, values: Sequence[str],
                   ties: Sequence[str], width: float) -> DataFrame:
    """Add ``values`` of the latest reading with the same keys whose ``time`` isn't later than the row's.

    At equal times the reading with the greatest ``ties`` counts.  Rows without
    a reading, or without keys or time, get nulls.  Both series are put in one
    order per key and stretch of time (``width`` in units of ``time``), so a key
    with very many rows is spread over many tasks; the last reading of each
    stretch is handed on to the later ones.
    """
    stretch = F.floor(F.col(time) / F.lit(width)).alias("_stretch")
    found = readings.dropna(subset=[*keys, time]).select(
        *keys, time, stretch, F.struct(*ties).alias("_ties"), F.struct(*values).alias("_reading"), F.lit(False).alias("_is_row"))
    both = rows.select("*", stretch, F.lit(True).alias("_is_row")).unionByName(found, allowMissingColumns=True)
    within = Window.partitionBy(*keys, "_stretch").orderBy(time, "_is_row", "_ties")
    ranked = both.withColumn("_latest", F.last("_reading", ignorenulls=True).over(within)).where("_is_row")

    last = found.groupBy(*keys, "_stretch").agg(F.max_by("_reading", F.struct(time, "_ties")).alias("_last"))
    stretches = last.unionByName(rows.select(*keys, stretch).distinct(), allowMissingColumns=True).groupBy(*keys, "_stretch").agg(
        F.first("_last", ignorenulls=True).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = stretches.select(*keys, "_stretch", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    reading = F.coalesce("_latest", "_earlier")
    return ranked.join(earlier, [*keys, "_stretch"], "left").select(
        *rows.columns, *(F.when(F.col(time).isNotNull(), reading[x]).alias(x) for x in values))
