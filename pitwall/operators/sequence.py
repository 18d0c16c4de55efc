"""Ordered-sequence operators that stay parallel when one group is huge.

A plain ``lag`` or running ``sum`` over ``Window.partitionBy(keys)`` puts a
whole group into one task.  When one race (or one season) holds a large
share of all rows that task becomes the job.  These operators split each
group into *segments* of its order (for example blocks of 32 laps or half
an hour of session time) and work in two levels:

1. the window runs per (keys, segment), so a hot group is spread over many
   tasks;
2. one summary row per (keys, segment) (last row, or segment total) is
   built with a partial aggregate; a window over these few summary rows
   gives each segment what came before it, and a join on (keys, segment)
   hands that to the first row of the segment.  The big side is already
   partitioned on (keys, segment) by step 1, so the join adds no shuffle of
   the row data.

With ``segment=None`` the operators run as one plain window per group: use
that when groups are bounded by nature (one driver's laps in one race, the
cars on one lap), where the extra summary stages would cost more than they
save.

The segment expression must be non-null and must not decrease along the
order inside a group.  Order columns sort ascending with nulls last and
must make the order total (add a unique tie-breaker).  Group keys are
compared null-safely, so a null key forms its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SEG = "_seq_segment"


def order_key(order: Sequence[str]) -> Column:
    """Struct that sorts like ``ORDER BY c1 ASC NULLS LAST, c2 ...``."""
    parts = []
    for c in order:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def _window(keys: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*keys, _SEG).orderBy(*[F.col(c).asc_nulls_last() for c in order])


def _join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on (keys, segment); keys null-safe."""
    renamed = summary
    cond = rows[_SEG] == F.col("_r_seg")
    renamed = renamed.withColumnRenamed(_SEG, "_r_seg")
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_r_key{i}")
        cond = cond & rows[k].eqNullSafe(F.col(f"_r_key{i}"))
    out = rows.join(renamed, cond, "left")
    return out.drop("_r_seg", *[f"_r_key{i}" for i in range(len(keys))])


def previous_in_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                         values: Sequence[str], segment: Column | None,
                         prefix: str = "prev_", flag: str = "has_prev") -> DataFrame:
    """Add ``<prefix><v>`` = value of the previous row of the group and ``flag``.

    ``flag`` is true when a previous row exists (its values may be null).
    """
    if segment is None:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
        return df.select("*", *[F.lag(v).over(w).alias(prefix + v) for v in values],
                         (F.row_number().over(w) > 1).alias(flag))
    rows = df.withColumn(_SEG, segment)
    w = _window(keys, order)
    rows = rows.withColumn("_seq_rn", F.row_number().over(w))
    for v in values:
        rows = rows.withColumn(prefix + v, F.lag(v).over(w))

    last = rows.groupBy(*keys, _SEG).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), order_key(order)).alias("_seq_last"))
    between = Window.partitionBy(*keys).orderBy(_SEG)
    boundary = last.select(*keys, _SEG, F.lag("_seq_last").over(between).alias("_seq_before"))

    out = _join_summary(rows, boundary, keys)
    first = F.col("_seq_rn") == 1
    for v in values:
        out = out.withColumn(
            prefix + v, F.when(first, F.col("_seq_before")[v]).otherwise(F.col(prefix + v)))
    out = out.withColumn(flag, ~first | F.col("_seq_before").isNotNull())
    return out.drop(_SEG, "_seq_rn", "_seq_before")


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  value: Column | str, segment: Column | None, out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the group's rows up to this row."""
    val = F.col(value) if isinstance(value, str) else value
    if segment is None:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order]) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.sum(val).over(w))
    rows = df.withColumn(_SEG, segment).withColumn("_seq_val", val)
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_seq_local", F.sum("_seq_val").over(w))

    totals = rows.groupBy(*keys, _SEG).agg(F.sum("_seq_val").alias("_seq_total"))
    before = Window.partitionBy(*keys).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, _SEG, F.coalesce(F.sum("_seq_total").over(before), F.lit(0)).alias("_seq_offset"))

    res = _join_summary(rows, offsets, keys)
    res = res.withColumn(out, F.col("_seq_local") + F.coalesce(F.col("_seq_offset"), F.lit(0)))
    return res.drop(_SEG, "_seq_val", "_seq_local", "_seq_offset")


def lap_segment(lap_col: str = "lap_number", width: int = 32) -> Column:
    """Blocks of ``width`` laps; null laps (ordered last) get the last block."""
    return F.coalesce(F.floor(F.col(lap_col) / F.lit(width)), F.lit(2**62)).cast("bigint")


def time_segment(seconds_col: str, width_s: float = 1800.0) -> Column:
    """Blocks of session time; null times (ordered last) get the last block."""
    return F.coalesce(F.floor(F.col(seconds_col) / F.lit(width_s)), F.lit(2**62)).cast("bigint")
