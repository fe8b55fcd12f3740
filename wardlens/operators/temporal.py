"""Point-in-time aggregates over per-key timelines.

Look-back counts, interval-activity counts and as-of lookups are all expressed
as one sweep: events are reduced to one row per (key, day) with partial
aggregation, unioned with the anchor rows, and range-framed window aggregates
over integer day numbers read off each anchor's value. This replaces a keyed
range join, which would compare every anchor with every event of its key, with
a sort over at most one row per key and calendar day plus the anchors.

A frame is ``(lo, hi)`` in days relative to the anchor day, inclusive, where
``None`` means unbounded: ``(None, -1)`` is "strictly before", ``(None, 0)``
"on or before", ``(-180, -1)`` "in the 180 days before".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ANCHOR = "_is_anchor"


def day_number(c) -> Column:
    """Days since 1970-01-01, the ordering key of range frames."""
    return F.unix_date(F.col(c) if isinstance(c, str) else c)


def _frame(key: str, day: str, lo, hi):
    w = Window.partitionBy(key).orderBy(day)
    return w.rangeBetween(Window.unboundedPreceding if lo is None else lo,
                          Window.unboundedFollowing if hi is None else hi)


def timeline_aggregates(anchors: DataFrame, events: DataFrame, key: str, day: str,
                        sums: dict | None = None, maxes: dict | None = None,
                        mins: dict | None = None) -> DataFrame:
    """Add window aggregates of ``events`` around each anchor row.

    ``anchors`` and ``events`` both have ``key`` and an integer ``day``.
    ``sums`` maps an output name to ``(measure, lo, hi)``: the sum of the event
    measure over the frame, 0 when nothing falls in it. ``maxes`` and ``mins``
    likewise give the greatest or least non-null measure, null when none; a
    struct measure whose first field is the day gives an as-of lookup.
    Measures may also be present on anchor rows (for instance to count the
    anchors themselves); there a missing value counts as nothing.
    Anchor rows with a null key or day get no events.
    """
    sums, maxes, mins = sums or {}, maxes or {}, mins or {}
    sum_measures = sorted({m for m, _, _ in sums.values()})
    max_measures = sorted({m for m, _, _ in maxes.values()})
    min_measures = sorted({m for m, _, _ in mins.values()})
    ev_cols = set(events.columns)
    agg = ([F.sum(m).alias(m) for m in sum_measures if m in ev_cols]
           + [F.max(m).alias(m) for m in max_measures if m in ev_cols]
           + [F.min(m).alias(m) for m in min_measures if m in ev_cols and m not in max_measures])
    daily = (events.where(F.col(key).isNotNull() & F.col(day).isNotNull())
                   .groupBy(key, day).agg(*agg)
                   .withColumn(_ANCHOR, F.lit(False)))
    placed = F.col(key).isNotNull() & F.col(day).isNotNull()
    timeline = (anchors.where(placed).withColumn(_ANCHOR, F.lit(True))
                       .unionByName(daily, allowMissingColumns=True))
    out = []
    for name, (m, lo, hi) in sums.items():
        out.append(F.coalesce(F.sum(m).over(_frame(key, day, lo, hi)), F.lit(0)).cast("bigint").alias(name))
    for name, (m, lo, hi) in maxes.items():
        out.append(F.max(m).over(_frame(key, day, lo, hi)).alias(name))
    for name, (m, lo, hi) in mins.items():
        out.append(F.min(m).over(_frame(key, day, lo, hi)).alias(name))
    measures = set(sum_measures) | set(max_measures) | set(min_measures)
    keep = [c for c in anchors.columns if c not in measures]
    swept = (timeline.select(*keep, _ANCHOR, *out)
                     .where(F.col(_ANCHOR))
                     .drop(_ANCHOR))
    types = dict(events.dtypes)
    unplaced = anchors.where(~placed).select(
        *keep,
        *[F.lit(0).cast("bigint").alias(n) for n in sums],
        *[F.lit(None).cast(types[m]).alias(n) for n, (m, _, _) in maxes.items()],
        *[F.lit(None).cast(types[m]).alias(n) for n, (m, _, _) in mins.items()])
    return swept.unionByName(unplaced)
