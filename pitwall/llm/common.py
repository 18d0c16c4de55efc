"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.sinks import read_table, write_table

#: Tables of at most this many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 20_000


def save(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and go on from its files, so lost executors cost no more than their tasks."""
    return read_table(df.sparkSession, write_table(df, name))


def join_small(rows: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join with a table that is usually small, which is counted first; ``small`` should be saved or cheap."""
    if len(small.head(BROADCAST_ROWS + 1)) <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return rows.join(small, on, how)
