"""Column expressions shared by all plans (JVM-side, no Python UDFs)."""

from pitwall.functions.filenames import (
    file_kind,
    file_number,
    race_name_of,
    season_of,
)
from pitwall.functions.intervals import interval_micros, interval_seconds
from pitwall.functions.text import clean_text, null_if_marker

__all__ = [
    "clean_text",
    "file_kind",
    "file_number",
    "interval_micros",
    "interval_seconds",
    "null_if_marker",
    "race_name_of",
    "season_of",
]
