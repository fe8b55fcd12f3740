"""Merging overlapping intervals into islands per key.

Rows sharing a start day always fall in the same island, so the rows are first
reduced to one per (key, start day) with partial aggregation before the shuffle.
The per-key window then sorts at most one row per calendar day, however many
rows a single key owns, which keeps a hot key from becoming a straggler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(df: DataFrame, key: str, start: str, stop: str, sums=(),
                    start_out: str = "island_start", stop_out: str = "island_end") -> DataFrame:
    """Collapse overlapping or touching intervals of each key.

    A row opens a new island unless its start is on or before the greatest stop
    of all rows with an earlier start; rows with the same start share an island;
    a null stop extends nothing. Each island gets its least start, greatest
    non-null stop and the sum of each column in ``sums`` (null when all null).
    Rows with a null key or start are ignored.
    """
    daily = (df.where(F.col(key).isNotNull() & F.col(start).isNotNull())
               .groupBy(key, start)
               .agg(F.max(stop).alias(stop), *[F.sum(c).alias(c) for c in sums]))
    w = Window.partitionBy(key).orderBy(start)
    earlier_stop = F.max(stop).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col(start) <= earlier_stop, 0).otherwise(1)
    islands = (daily.withColumn("_opens", opens)
                    .withColumn("_island", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (islands.groupBy(key, "_island")
                   .agg(F.min(start).alias(start_out), F.max(stop).alias(stop_out),
                        *[F.sum(c).alias(c) for c in sums])
                   .drop("_island"))
