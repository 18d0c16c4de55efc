"""Text clean-up for external lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker the external CSV lists use for "no value".
NULL_MARKER = "\\N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Drop outer blanks and surrounding double quotes; keep inner text."""
    return F.regexp_replace(_col(c), r'^[\s"]+|[\s"]+$', "")


def null_if_marker(c: Column | str, empty_is_null: bool = False) -> Column:
    """Null for the no-value marker (and for empty text if asked)."""
    c = _col(c)
    cond = c == F.lit(NULL_MARKER)
    if empty_is_null:
        cond = cond | (c == F.lit(""))
    return F.when(~cond | c.isNull(), c)
