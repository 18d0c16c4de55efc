"""Duration text such as ``0 days 04:19:26.382000`` to numbers.

Spark cannot cast this text to an interval, so a regular expression checks it
once and the parts are cut out at their separators.  Microseconds are kept as
an exact BIGINT; seconds are that value divided by 10^6, the correctly rounded
double.  Text that does not match gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# days, hours, minutes, seconds with optional fraction; pandas writes
# negative durations as "-1 days +23:59:59.000000".
INTERVAL_PATTERN = r"^\s*(-?\d+) days \+?(\d+):(\d{1,2}):(\d{1,2}(?:\.\d{1,9})?)\s*$"

# ``$`` also matches before these at the end of a text; casts don't skip them.
_LINE_ENDS = "\u0085\u2028\u2029"


def interval_micros(text: Column | str) -> Column:
    """Exact microseconds of a duration text, null when unparseable."""
    c = F.col(text) if isinstance(text, str) else text
    clock = F.substring_index(c, " days ", -1)
    days = F.substring_index(c, " days ", 1).try_cast("bigint") * F.lit(86_400_000_000)
    hours = F.substring_index(clock, ":", 1).try_cast("bigint") * F.lit(3_600_000_000)
    minutes = F.split_part(clock, F.lit(":"), F.lit(2)).try_cast("bigint") * F.lit(60_000_000)
    seconds = F.translate(F.substring_index(clock, ":", -1), _LINE_ENDS, "").try_cast("decimal(20,9)")
    total = days + hours + minutes + F.round(seconds * F.lit(1_000_000), 0).cast("bigint")
    return F.when(c.rlike(INTERVAL_PATTERN), total)


def interval_seconds(text: Column | str) -> Column:
    """Seconds (double) of a duration text, null when unparseable."""
    return interval_micros(text) / F.lit(1_000_000.0)
