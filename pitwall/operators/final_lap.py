"""Final-lap rows: each driver's rows at the greatest lap number of a race.

Written as a partial aggregate (max lap per race and driver) joined back on
(race, driver, lap).  Unlike a window max partitioned by (race, driver), the
join key includes the lap, so a race or driver with very many rows is still
spread over many tasks, and the aggregate side is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def final_lap_rows(laps: DataFrame, race: str = "race_file", driver: str = "driver",
                   lap: str = "lap_number") -> DataFrame:
    """Rows whose lap equals the driver's greatest lap in the race (all rows count).

    Rows with a null driver or lap never count.  Adds ``last_lap``.
    """
    valid = laps.where(F.col(driver).isNotNull() & F.col(lap).isNotNull())
    last = valid.groupBy(race, driver).agg(F.max(lap).alias(lap))
    return valid.join(last, on=[race, driver, lap], how="inner").withColumn(
        "last_lap", F.col(lap))


def classified_final_laps(laps: DataFrame) -> DataFrame:
    """Final-lap rows that count for a classification: deleted is false.

    A null ``deleted`` does not count as false.
    """
    return final_lap_rows(laps).where(F.col("deleted") == F.lit(False))
