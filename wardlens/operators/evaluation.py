"""Exact evaluation of binary scores at scale.

Two shapes carry every metric:

* The **score table**: one row per distinct score with its positive and
  negative counts and the running totals ``tp`` and ``fp`` of rows scoring at
  least that much. Exact ROC AUC, average precision, the precision-recall curve
  and exact score quantiles are sums over it. Its running totals are computed
  without a global window: rows are cut into buckets at approximate quantiles of
  the score, totals run inside each bucket, and each bucket adds the sum of the
  buckets above it. The number of buckets follows the number of rows.
* **Grid counts**: for a fixed list of thresholds, each row is assigned to the
  highest threshold it reaches, so one aggregate with partial aggregation gives
  at most ``len(grid) + 1`` rows per group; cumulating those tiny rows gives
  confusion counts and score sums at every threshold in a single scan.

Thresholds are given as integer hundredths so that 0.15 means exactly 15/100.
A row is flagged at threshold ``t`` when its score is at least ``t``.
Rows with a null or NaN score or a null label are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions import ratio, round_half_even


def clean_scores(scored: DataFrame, y: str, p: str) -> DataFrame:
    """Rows with a usable score and label."""
    return scored.where(F.col(p).isNotNull() & ~F.isnan(F.col(p)) & F.col(y).isNotNull())


BUCKET_ROWS = 100_000
FIRST_RANGES = 1024


def _cut_again(ranged: DataFrame, order_col: str, cuts: int) -> DataFrame:
    """Split every range of ``_bucket`` into ``cuts`` parts of about equal size, numbered in the same order."""
    quantiles = F.percentile_approx(order_col, [i / cuts for i in range(1, cuts)], 10000)
    # One row per first range, so the broadcast holds FIRST_RANGES rows at most.
    edges = F.broadcast(ranged.groupBy("_bucket").agg(quantiles.alias("_edges")))
    part = F.coalesce(F.size(F.filter("_edges", lambda e: e < F.col(order_col))), F.lit(0))
    return (ranged.join(edges, "_bucket").withColumn("_bucket", F.col("_bucket").cast("long") * cuts + part)
            .select(*ranged.columns))


def running_totals(df: DataFrame, order_col: str, measures, by=(), descending: bool = True,
                   bucket_rows: int = BUCKET_ROWS, keep_bucket: bool = False) -> DataFrame:
    """Add ``cum_<m>`` = sum of ``m`` over rows of the group ordered at or before this one.

    ``df`` must hold one row per (group, order value). The order column is cut
    at its approximate quantiles into ranges of about ``bucket_rows`` rows, totals
    run inside each range, and each range adds the totals of the ranges before
    it. The edges of up to ``FIRST_RANGES`` ranges reach the driver; where these
    would hold more rows, each is cut a second time at its own quantiles.
    """
    by = list(by)
    fractions = [i / FIRST_RANGES for i in range(1, FIRST_RANGES)]
    edges, n = df.agg(F.percentile_approx(order_col, fractions, 10000), F.count(order_col)).first()
    step = max(1, FIRST_RANGES * bucket_rows // max(n, 1))
    edges = sorted(set(float(e) for e in (edges or [])[step - 1::step]))
    bucket = F.size(F.filter(F.array(*[F.lit(e) for e in edges]) if edges else F.array().cast("array<double>"),
                             lambda e: e < F.col(order_col)))
    b = df.withColumn("_bucket", bucket)
    cuts = -(-n // (FIRST_RANGES * bucket_rows))
    if cuts > 1:
        b = _cut_again(b, order_col, cuts)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w_in = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    inner = b.select("*", *[F.sum(m).over(w_in).alias(f"_in_{m}") for m in measures])
    totals = b.groupBy(*by, "_bucket").agg(*[F.sum(m).alias(f"_tot_{m}") for m in measures])
    border = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    w_off = Window.partitionBy(*by).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket",
                            *[F.coalesce(F.sum(f"_tot_{m}").over(w_off), F.lit(0)).alias(f"_off_{m}")
                              for m in measures])
    out = inner.join(offsets, [*by, "_bucket"], "inner")
    return out.select(*df.columns, *(["_bucket"] if keep_bucket else []),
                      *[(F.col(f"_off_{m}") + F.col(f"_in_{m}")).alias(f"cum_{m}") for m in measures])


def score_table(scored: DataFrame, y: str = "label", p: str = "score", by=(), bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per distinct score: positives, negatives and running tp, fp from the top."""
    by = list(by)
    counts = (clean_scores(scored, y, p)
              .groupBy(*by, F.col(p).cast("double").alias("score"))
              .agg(F.count_if(F.col(y) == 1).alias("positives"), F.count_if(F.col(y) != 1).alias("negatives")))
    rt = running_totals(counts, "score", ["positives", "negatives"], by, descending=True, bucket_rows=bucket_rows)
    return rt.select(*by, "score", "positives", "negatives",
                     F.col("cum_positives").cast("bigint").alias("tp"),
                     F.col("cum_negatives").cast("bigint").alias("fp"))


def curve_metrics(table: DataFrame, by=()) -> DataFrame:
    """ROC AUC (ties count half) and average precision (step sum) from a score table."""
    by = list(by)
    P, N = F.sum("positives"), F.sum("negatives")
    auc_num = F.sum(F.col("negatives") * (F.col("tp") - F.col("positives") / 2.0))
    ap_num = F.sum(F.when(F.col("positives") > 0, F.col("positives") * F.col("tp") / (F.col("tp") + F.col("fp"))))
    return table.groupBy(*by).agg(
        F.when((P > 0) & (N > 0), auc_num / (P.cast("double") * N)).alias("auc_roc"),
        F.when(P > 0, F.coalesce(ap_num, F.lit(0.0)) / P).alias("auc_pr"),
        P.cast("bigint").alias("P"), N.cast("bigint").alias("N"))


def brier(scored: DataFrame, y: str = "label", p: str = "score", by=()) -> DataFrame:
    """Mean squared difference between score and label."""
    return (clean_scores(scored, y, p).groupBy(*by)
            .agg(F.avg(F.pow(F.col(p) - F.col(y), 2)).alias("brier_score")))


def _grid_bucket(p, grid):
    expr = None
    for i in sorted(grid, reverse=True):
        cond = F.col(p) >= F.lit(i / 100.0)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(-1))


def grid_counts(scored: DataFrame, grid, y: str = "label", p: str = "score", by=()) -> DataFrame:
    """Per threshold of ``grid`` (integer hundredths): confusion counts and flagged score sum.

    Columns: by..., threshold, true_positive, false_positive, false_negative,
    true_negative, flagged_count, flagged_score_sum, n.
    """
    by = list(by)
    s = clean_scores(scored, y, p)
    per_bucket = (s.groupBy(*by, _grid_bucket(p, grid).alias("_b"))
                   .agg(F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) != 1).alias("_neg"),
                        F.sum(F.col(p)).alias("_psum")))
    cells = []
    for i in grid:
        reach = F.col("_b") >= i
        cells.append(F.struct(F.lit(i).alias("i"),
                              F.coalesce(F.sum(F.when(reach, F.col("_pos"))), F.lit(0)).alias("tp"),
                              F.coalesce(F.sum(F.when(reach, F.col("_neg"))), F.lit(0)).alias("fp"),
                              F.coalesce(F.sum(F.when(reach, F.col("_psum"))), F.lit(0.0)).alias("s")))
    per_group = per_bucket.groupBy(*by).agg(F.coalesce(F.sum("_pos"), F.lit(0)).alias("_P"),
                                            F.coalesce(F.sum("_neg"), F.lit(0)).alias("_N"),
                                            F.array(*cells).alias("_cells"))
    c = per_group.select(*by, "_P", "_N", F.explode("_cells").alias("c"))
    tp, fp = F.col("c.tp"), F.col("c.fp")
    return c.select(
        *by, (F.col("c.i") / 100.0).alias("threshold"),
        tp.cast("bigint").alias("true_positive"), fp.cast("bigint").alias("false_positive"),
        (F.col("_P") - tp).cast("bigint").alias("false_negative"),
        (F.col("_N") - fp).cast("bigint").alias("true_negative"),
        (tp + fp).cast("bigint").alias("flagged_count"),
        F.col("c.s").cast("double").alias("flagged_score_sum"),
        (F.col("_P") + F.col("_N")).cast("bigint").alias("n"))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add unrounded precision, recall and F1 (null where undefined)."""
    tp, fp, fn = F.col("true_positive"), F.col("false_positive"), F.col("false_negative")
    prec = ratio(tp, tp + fp)
    rec = ratio(tp, tp + fn)
    f1 = F.when(tp > 0, 2 * prec * rec / (prec + rec))
    return counts.withColumn("precision", prec).withColumn("recall", rec).withColumn("f1", f1)


def threshold_sweep(scored: DataFrame, grid, y: str = "label", p: str = "score", by=()) -> DataFrame:
    """Per threshold: confusion counts, rounded precision, recall, F1, support and FP share of all rows."""
    c = with_rates(grid_counts(scored, grid, y, p, by))
    return c.select(*by, "threshold", "true_positive", "false_positive", "false_negative", "true_negative",
                    round_half_even("precision", 2).alias("precision"),
                    round_half_even("recall", 2).alias("recall"),
                    round_half_even("f1", 2).alias("f1"),
                    (F.col("true_positive") + F.col("false_negative")).alias("support"),
                    "flagged_count",
                    round_half_even(ratio(F.col("false_positive") * 100.0, "n"), 1).alias("false_positive_pct"))


def pr_curve(table: DataFrame, by=()) -> DataFrame:
    """Precision and recall at every distinct score, plus the closing point (1, 0)."""
    by = list(by)
    precision = (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision")
    if by:
        totals = table.groupBy(*by).agg(F.sum("positives").alias("_P"))
        # One row per group (a model or a cohort): broadcast, so no group is shuffled to one task.
        pts = table.join(F.broadcast(totals), by).select(*by, F.col("score").alias("threshold"), precision,
                                            ratio("tp", "_P").alias("recall"))
        closing = totals.select(*by, F.lit(None).cast("double").alias("threshold"),
                                F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
        return pts.unionByName(closing)
    P = table.agg(F.sum("positives").alias("P")).first()["P"] or 0
    pts = table.select(F.col("score").alias("threshold"), precision,
                       ratio("tp", F.lit(P)).alias("recall"))
    closing = table.sparkSession.createDataFrame([(None, 1.0, 0.0)],
                                                 "threshold double, precision double, recall double")
    return pts.unionByName(closing)


def exact_quantiles(table: DataFrame, parts: int) -> list:
    """The scores at fractions 0, 1/parts, ..., 1 behind a score table, interpolated linearly.

    The value at fraction i/parts sits at 0-based position i*(n-1)/parts of the
    sorted scores, kept in whole numbers; each of the (at most 2 * parts + 2)
    needed positions is found in the score table's running counts. Returns
    parts + 1 values (None when there are no rows).
    """
    spark = table.sparkSession
    n = table.agg(F.sum(F.col("positives") + F.col("negatives")).alias("n")).first()["n"] or 0
    if n == 0:
        return [None] * (parts + 1)
    wanted = []
    for i in range(parts + 1):
        lo, rest = divmod(i * (n - 1), parts)
        wanted.append((lo, min(lo + 1, n - 1), rest / parts))
    ks = sorted({k for lo, hi, _ in wanted for k in (lo, hi)})
    positions = spark.createDataFrame([(k,) for k in ks], "k long")
    cnt = F.col("positives") + F.col("negatives")
    below = F.lit(n) - (F.col("tp") + F.col("fp"))
    found = (table.select("score", below.alias("_lo"), (below + cnt).alias("_hi"))
             .join(F.broadcast(positions), (F.col("k") >= F.col("_lo")) & (F.col("k") < F.col("_hi")))
             .select("k", "score").collect())
    at = {r["k"]: r["score"] for r in found}
    return [at[lo] + (at[hi] - at[lo]) * g for lo, hi, g in wanted]


def calibration_table(scored: DataFrame, y: str = "label", p: str = "score", n_bins: int = 10,
                      table: DataFrame | None = None) -> DataFrame:
    """Mean score against observed rate in right-closed quantile bins of the score.

    Edges are the exact quantiles at 0, 1/n_bins, ..., 1, de-duplicated. A row's
    bin is the number of edges strictly below its score minus one, at least 0.
    With fewer than two distinct edges there is no bin and no row.
    """
    s = clean_scores(scored, y, p)
    table = table if table is not None else score_table(scored, y, p)
    edges = exact_quantiles(table, n_bins)
    edges = sorted(set(e for e in edges if e is not None))
    spark = scored.sparkSession
    schema = "decile int, predicted_mean double, actual_rate double, count bigint"
    if len(edges) < 2:
        return spark.createDataFrame([], schema)
    arr = F.array(*[F.lit(float(e)) for e in edges])
    decile = F.greatest(F.size(F.filter(arr, lambda e: e < F.col(p))) - 1, F.lit(0)).cast("int")
    return (s.groupBy(decile.alias("decile"))
             .agg(F.avg(F.col(p)).alias("predicted_mean"), F.avg(F.col(y).cast("double")).alias("actual_rate"),
                  F.count(F.lit(1)).alias("count")))


def exact_percentiles(df: DataFrame, value: str, fractions, by=(), bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Exact percentiles of ``value`` per group, interpolated linearly.

    The percentile at fraction f is the value at 0-based position f*(n-1) of the
    group's sorted non-null values, interpolated between its neighbours. Values
    are reduced to (value, count) pairs and their running counts taken with
    ``running_totals``; each wanted position is first placed in its bucket (a
    join of two tables of at most a few hundred rows per group) and then looked
    up inside that bucket only, so no task ever holds a whole group.
    Returns ``by..., fraction, percentile``; groups without values give no rows.
    """
    whole = not by
    by = list(by) or ["_all"]
    if whole:
        df = df.withColumn("_all", F.lit(0))
    counts = (df.where(F.col(value).isNotNull())
                .groupBy(*by, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    rt = running_totals(counts, "_v", ["_c"], by, descending=False, bucket_rows=bucket_rows, keep_bucket=True)
    ranges = rt.groupBy(*by, "_bucket").agg(F.min(F.col("cum__c") - F.col("_c")).alias("_from"),
                                            F.max("cum__c").alias("_to"))
    sizes = ranges.groupBy(*by).agg(F.max("_to").alias("_n"))
    fr = F.array(*[F.lit(float(f)) for f in fractions])
    pos = F.col("fraction") * (F.col("_n") - 1)
    wanted = (sizes.select(*by, "_n", F.explode(fr).alias("fraction"))
                   .select(*by, "fraction", (pos - F.floor(pos)).alias("_g"),
                           F.explode(F.array(
                               F.struct(F.lit(0).alias("side"), F.floor(pos).cast("long").alias("k")),
                               F.struct(F.lit(1).alias("side"),
                                        F.least(F.floor(pos) + 1, F.col("_n") - 1).cast("long").alias("k"))
                           )).alias("_k"))
                   .select(*by, "fraction", "_g", F.col("_k.side").alias("_side"), F.col("_k.k").alias("_pos")))
    in_range = (F.col("_pos") >= F.col("_from")) & (F.col("_pos") < F.col("_to"))
    placed = wanted.join(ranges, by, "inner").where(in_range).select(*by, "_bucket", "fraction", "_g", "_side", "_pos")
    cover = (F.col("_pos") >= F.col("cum__c") - F.col("_c")) & (F.col("_pos") < F.col("cum__c"))
    # At most 2 * len(fractions) positions per group: a bounded table to broadcast.
    hits = rt.join(F.broadcast(placed), [*by, "_bucket"], "inner").where(cover)
    vals = hits.groupBy(*by, "fraction", "_g").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_vhi"))
    out = vals.select(*by, "fraction",
                      (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_g")).alias("percentile"))
    return out.drop("_all") if whole else out
