"""Parts of race file names.

Lap files are ``NNN-YYYY-<race name>-Race.csv`` and weather files
``NNN-YYYY-<race name>-Race-weather.csv``.  A race name may itself hold
dashes, so it is everything between the second dash and the suffix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_NAME_PATTERN = r"^(\d+)-(\d+)-(.*)-Race(-weather)?\.csv$"
LAP_FILE_SUFFIX = "-Race.csv"
WEATHER_FILE_SUFFIX = "-Race-weather.csv"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(c: Column | str, group: int) -> Column:
    c = _col(c)
    return F.when(c.rlike(FILE_NAME_PATTERN), F.regexp_extract(c, FILE_NAME_PATTERN, group))


def file_number(c: Column | str) -> Column:
    """Number before the first dash (BIGINT)."""
    return _part(c, 1).try_cast("bigint")


def season_of(c: Column | str) -> Column:
    """Season between the first and second dash (INT)."""
    return _part(c, 2).try_cast("int")


def race_name_of(c: Column | str) -> Column:
    """Race name: text after the second dash up to the file suffix."""
    return _part(c, 3)


def file_kind(c: Column | str) -> Column:
    """'laps', 'weather', or null for a file that is neither."""
    c = _col(c)
    return (
        F.when(~c.rlike(FILE_NAME_PATTERN), F.lit(None).cast("string"))
        .when(c.endswith(WEATHER_FILE_SUFFIX), F.lit("weather"))
        .otherwise(F.lit("laps"))
    )
