"""Readers for raw race logs and the cleaned tables built from them."""

from pitwall.sources.raw import read_raw, read_weather_log
from pitwall.sources.tables import RaceData, race_data

__all__ = ["RaceData", "race_data", "read_raw", "read_weather_log"]
