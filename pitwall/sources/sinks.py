"""Table sinks.

Every write goes to a fresh folder (see ``pitwall.session.new_output_dir``),
so re-running a load replaces what readers see without deleting or
appending to an earlier run's files.  Writers return the folder; readers
take that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import new_output_dir


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                path: str | None = None) -> str:
    """Write ``df`` as Parquet under a new folder (or ``path``, which must be new)."""
    target = path or new_output_dir(df.sparkSession, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table and return what the table holds, in the same columns and types."""
    table = read_table(df.sparkSession, write_table(df, name, partition_by))
    return table.select(*[F.col(f.name).cast(f.dataType) for f in df.schema])
