"""Exploratory profiling as tables: summaries, missingness, distributions, correlations.

Every statistic is a distributed aggregate; only fixed-size results (a few
numbers per column) are ever combined on one task. Wide per-column results are
computed in one pass and unpivoted to long form.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardlens.functions import ratio
from wardlens.operators.evaluation import exact_percentiles


def numeric_columns(df: DataFrame, exclude=()) -> list:
    """Numeric columns of ``df`` in order, without ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def long_values(df: DataFrame, cols, keep=(), name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` (as doubles) into (keep..., name, value) rows."""
    return (df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
              .unpivot(list(keep), list(cols), name, value))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null when undefined.

    Built from regression sums so a constant side gives null instead of an error,
    and clamped to [-1, 1] against rounding.
    """
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    # least/greatest skip nulls, so clamp only a defined value.
    return F.when((F.regr_count(y, x) >= 2) & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def describe(df: DataFrame, numeric=(), text=()) -> DataFrame:
    """One row per column: count, mean, stddev, min, quartiles, max, or distinct and mode for text."""
    spark = df.sparkSession
    parts = []
    if numeric:
        lv = long_values(df, numeric, name="column_name").where(F.col("value").isNotNull())
        basic = lv.groupBy("column_name").agg(
            F.count("value").alias("count"), F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"))
        q = exact_percentiles(lv, "value", [0.25, 0.5, 0.75], by=["column_name"])
        qw = q.groupBy("column_name").agg(*[F.max(F.when(F.col("fraction") == f, F.col("percentile"))).alias(n)
                                            for f, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
        names = spark.createDataFrame([(c,) for c in numeric], "column_name string")
        num = (names.join(basic, "column_name", "left").join(qw, "column_name", "left")
               .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
                       F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"), "min", "q25", "q50", "q75",
                       "max", F.lit(None).cast("bigint").alias("distinct"), F.lit(None).cast("string").alias("mode"),
                       F.lit(None).cast("bigint").alias("mode_count")))
        parts.append(num)
    if text:
        lt = (df.select(*[F.col(c).cast("string").alias(c) for c in text])
                .unpivot([], list(text), "column_name", "value").where(F.col("value").isNotNull()))
        freq = lt.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        per = freq.groupBy("column_name").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct"),
                                              F.max("n").alias("mode_count"))
        # One row per column in ``per``: broadcast it rather than shuffle each column's values together.
        mode = (freq.join(F.broadcast(per.select("column_name", "mode_count")), "column_name")
                    .where(F.col("n") == F.col("mode_count"))
                    .groupBy("column_name").agg(F.min("value").alias("mode")))
        names = spark.createDataFrame([(c,) for c in text], "column_name string")
        txt = (names.join(per, "column_name", "left").join(mode, "column_name", "left")
               .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                       *[F.lit(None).cast("double").alias(c) for c in
                         ("mean", "stddev", "min", "q25", "q50", "q75", "max")],
                       F.col("distinct").cast("bigint"), "mode", F.col("mode_count").cast("bigint")))
        parts.append(txt)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missingness(df: DataFrame) -> DataFrame:
    """Share of nulls per column, for columns with at least one null."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                      for i, c in enumerate(cols)])
    return (row.select("_rows", F.explode(cells).alias("c"))
               .where(F.col("c.nulls") > 0)
               .select(F.col("c.column_name").alias("column_name"),
                       (F.col("c.nulls") / F.col("_rows")).alias("pct_missing")))


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width counts of the non-null values; every bin kept, the last includes the maximum.

    The range comes back to the driver as two numbers; edges are computed once
    and each value is placed by comparing with them, so bins agree exactly with
    ``bin_start <= value < bin_end``.
    """
    spark = df.sparkSession
    v = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    r = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "bin int, bin_start double, bin_end double, stays bigint"
    if r is None or r["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(r["lo"]), float(r["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    edges = [lo + k * w for k in range(bins + 1)]
    inner = F.array(*[F.lit(e) for e in edges[1:bins]])
    b = (F.size(F.filter(inner, lambda e: e <= F.col("v"))) + 1).alias("bin")
    counts = v.groupBy(b).agg(F.count(F.lit(1)).alias("stays"))
    frame = spark.createDataFrame([(i, edges[i - 1], edges[i]) for i in range(1, bins + 1)],
                                  "bin int, bin_start double, bin_end double")
    return (frame.join(counts, "bin", "left")
                 .select("bin", "bin_start", "bin_end", F.coalesce("stays", F.lit(0)).cast("bigint").alias("stays")))


def flag_totals(df: DataFrame, cols) -> DataFrame:
    """Sum of each 0/1 flag column, one row per flag."""
    row = df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return row.unpivot([], list(cols), "flag", "total")


def box_stats(df: DataFrame, by: str, cols) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per feature and ``by`` value."""
    lv = long_values(df, cols, keep=[by]).where(F.col("value").isNotNull() & F.col(by).isNotNull())
    q = exact_percentiles(lv, "value", [0.25, 0.5, 0.75], by=["feature", by])
    qs = q.groupBy("feature", by).agg(*[F.max(F.when(F.col("fraction") == f, F.col("percentile"))).alias(n)
                                        for f, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    # One row of fences per (feature, outcome): a bounded table, broadcast.
    j = lv.join(F.broadcast(qs), ["feature", by])
    return j.groupBy("feature", by, "q1", "median", "q3", "iqr").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("value") >= lo_f, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_f, F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < lo_f) | (F.col("value") > hi_f)).alias("outliers")
    ).select("feature", F.col(by).cast("int").alias(by), "n", "q1", "median", "q3", "iqr",
             "lower_whisker", "upper_whisker", "outliers")


def means_by(df: DataFrame, by: str, cols) -> DataFrame:
    """Null-skipping mean of each column per ``by`` value."""
    lv = long_values(df, cols, keep=[by]).where(F.col(by).isNotNull())
    return lv.groupBy(F.col(by).cast("int").alias(by), "feature").agg(F.avg("value").alias("mean"))


def target_correlation(df: DataFrame, label: str, cols) -> DataFrame:
    """Pearson correlation of each column with ``label``, ranked by magnitude."""
    row = df.agg(*[pearson(F.col(c).cast("double"), F.col(label).cast("double")).alias(c) for c in cols])
    long = row.unpivot([], list(cols), "feature", "correlation")
    # At most one row per feature, so ranking them on one task is cheap.
    w = Window.orderBy(F.abs("correlation").desc_nulls_last(), F.col("feature").asc())
    return long.select("feature", "correlation", F.row_number().over(w).cast("int").alias("abs_rank"))


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, each over its complete rows.

    Each row is expanded to one (pair, x, y) row per pair where both values are
    present; a grouped aggregate with partial aggregation then reduces them, so
    the expansion is never materialized and four aggregates cover every pair.
    """
    spark = df.sparkSession
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    cells = F.array(*[F.struct(F.lit(k).alias("pair"), F.col(cols[i]).alias("x"), F.col(cols[j]).alias("y"))
                      for k, (i, j) in enumerate(pairs)])
    long = (d.select(F.explode(cells).alias("c")).select("c.*")
             .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    stats = long.groupBy("pair").agg(pearson(F.col("x"), F.col("y")).alias("correlation"))
    names = spark.createDataFrame(
        [(k, cols[i], cols[j]) for k, (i, j) in enumerate(pairs)]
        + [(k, cols[j], cols[i]) for k, (i, j) in enumerate(pairs) if i != j],
        "pair int, feature_a string, feature_b string")
    # The pair list is a fixed literal of len(cols)^2 rows.
    return (F.broadcast(names).join(stats, "pair", "left")
            .select("feature_a", "feature_b", "correlation"))


def approx_quantiles(df: DataFrame, cols, fractions, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy of n) of each column, long form."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(fractions), accuracy).alias(c) for c in cols])
    cells = [F.struct(F.lit(c).alias("column_name"), F.lit(float(f)).alias("fraction"),
                      F.col(c)[k].alias("value")) for c in cols for k, f in enumerate(fractions)]
    return row.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value (null included), share of all rows and the positive rate."""
    per = df.groupBy(F.col(label).cast("int").alias(label)).agg(F.count(F.lit(1)).alias("stays"))
    # One row per label value: a window over all of them is cheap.
    allw = Window.partitionBy()
    total = F.sum("stays").over(allw)
    pos = F.sum(F.when(F.col(label) == 1, F.col("stays"))).over(allw)
    known = F.sum(F.when(F.col(label).isNotNull(), F.col("stays"))).over(allw)
    return per.select(label, "stays", ratio("stays", total).alias("share"), ratio(pos, known).alias("positive_rate"))


def table_shapes(tables: dict) -> DataFrame:
    """Row count, column count and each column's position and type, per named table."""
    spark = next(iter(tables.values())).sparkSession
    meta = spark.createDataFrame(
        [(name, f.name, i + 1, f.dataType.simpleString(), len(df.schema.fields))
         for name, df in tables.items() for i, f in enumerate(df.schema.fields)],
        "table_name string, column_name string, position int, data_type string, column_count int")
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return meta.join(counts, "table_name").select("table_name", "column_name", "position", "data_type",
                                                  "row_count", "column_count")


def ordered(df: DataFrame, keys) -> DataFrame:
    """Sort a final, bounded output for reading: ``keys`` are names, '-name' for descending,
    or '|name|' / '-|name|' to sort by magnitude. Nulls always come last."""
    cols = []
    for k in keys:
        desc = k.startswith("-")
        name = k.lstrip("-")
        c = F.abs(F.col(name.strip("|"))) if name.startswith("|") else F.col(name)
        cols.append(c.desc_nulls_last() if desc else c.asc_nulls_last())
    return df.orderBy(*cols)
