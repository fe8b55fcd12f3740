"""Model report tables: evaluation, calibration, predictions and cost-benefit.

Every report reads one narrow score table ``(stay_id, label, score, year)``.
Its score is either a fitted model's probability or, where no model is given,
the transparent rule score below, which stands in for a model so reports can
be checked end to end with exact arithmetic:

    score = least(990, 30 + 90*prior_admissions_180d + 60*ed_visits_180d
                       + 7*active_conditions + 3*los) / 1000
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens import config
from wardlens.functions import count_with_pct, ratio, risk_tier, round_half_even
from wardlens.operators import economics as eco
from wardlens.operators import evaluation as ev
from wardlens.operators.profiling import ordered
from wardlens.plans.features import ClinicalTables, dated_model_features
from wardlens.session import stored_once


def rule_score() -> F.Column:
    """The rule score, as a double; null when an input is null."""
    raw = (F.lit(30) + 90 * F.col("prior_admissions_180d") + 60 * F.col("ed_visits_180d")
           + 7 * F.col("active_conditions") + 3 * F.col("los"))
    return (F.least(F.lit(990), raw) / F.lit(1000)).cast("double")


def scored_stays(dated: DataFrame) -> DataFrame:
    """(stay_id, patient_id, label, score, year) from the model-ready table with admission year, rule-scored."""
    return (dated.select("stay_id", "patient_id", F.col("readmit_30d").alias("label"), rule_score().alias("score"),
                         F.col("year").cast("int").alias("year"))
                 .where(F.col("score").isNotNull() & F.col("label").isNotNull()))


def _scores(spark: SparkSession, root: str, passes: int = 1) -> DataFrame:
    """The narrow score table; stored once in the checkpoint folder when a report reads it in several passes."""
    scored = scored_stays(dated_model_features(ClinicalTables(spark, root)))
    if passes > 1:
        scored = stored_once(scored)
    return scored


# Builders over a score table -------------------------------------------------

def summary_metrics_of(scored: DataFrame, threshold: int = 10) -> DataFrame:
    """One unrounded row: AUC-ROC, average precision, Brier and the confusion at ``threshold``/100.

    Everything is a sum over the score table, so the row comes from one
    aggregate over at most one row per distinct score.
    """
    t = ev.score_table(scored)
    pos, neg, sc = F.col("positives"), F.col("negatives"), F.col("score")
    P, N = F.sum(pos), F.sum(neg)
    flagged = sc >= F.lit(threshold / 100.0)
    tp = F.coalesce(F.sum(F.when(flagged, pos)), F.lit(0))
    fp = F.coalesce(F.sum(F.when(flagged, neg)), F.lit(0))
    row = t.agg(
        F.when((P > 0) & (N > 0), F.sum(neg * (F.col("tp") - pos / 2.0)) / (P.cast("double") * N)).alias("auc_roc"),
        F.when(P > 0, F.coalesce(F.sum(F.when(pos > 0, pos * F.col("tp") / (F.col("tp") + F.col("fp")))),
                                 F.lit(0.0)) / P).alias("auc_pr"),
        ratio(F.sum(pos * F.pow(F.lit(1.0) - sc, 2) + neg * F.pow(sc, 2)), P + N).alias("brier_score"),
        tp.alias("tp"), fp.alias("fp"), P.alias("P"), N.alias("N"))
    return row.select(
        "auc_roc", "auc_pr", "brier_score", F.lit(threshold / 100.0).alias("threshold"),
        ratio("tp", F.col("tp") + F.col("fp")).alias("precision_at_threshold"),
        ratio("tp", "P").alias("recall_at_threshold"),
        (F.col("tp") + F.col("fp")).cast("bigint").alias("flagged_count"),
        F.col("tp").cast("bigint").alias("true_positive"), F.col("fp").cast("bigint").alias("false_positive"),
        F.coalesce(F.col("P") - F.col("tp"), F.lit(0)).cast("bigint").alias("false_negative"),
        F.coalesce(F.col("N") - F.col("fp"), F.lit(0)).cast("bigint").alias("true_negative"))


def threshold_report_of(scored: DataFrame, grid=config.REPORT_GRID) -> DataFrame:
    """Display table: rounded rates with undefined ones as 0, false positives as 'n (x.x%)'."""
    c = ev.with_rates(ev.grid_counts(scored, grid))

    def z(col):
        return round_half_even(F.coalesce(F.col(col), F.lit(0.0)), 2)

    return c.select("threshold", z("precision").alias("precision"), z("recall").alias("recall"),
                    z("f1").alias("f1"), (F.col("true_positive") + F.col("false_negative")).alias("support"),
                    count_with_pct("false_positive", "n").alias("false_pos"))


def predictions_of(scored: DataFrame, threshold: float = config.OPERATING_THRESHOLD) -> DataFrame:
    """Per stay: label, score, predicted label, risk tier and admission year."""
    return scored.select(F.col("stay_id").alias("encounter_id"), F.col("label").cast("int").alias("actual_label"),
                         F.col("score").alias("predicted_proba"),
                         (F.col("score") >= F.lit(threshold)).cast("int").alias("predicted_label"),
                         risk_tier("score").alias("risk_tier"), F.col("year").cast("int").alias("year"))


def risk_tiers_of(scored: DataFrame) -> DataFrame:
    """Stays, share, observed rate and mean score per risk tier."""
    per = scored.groupBy(risk_tier("score").alias("risk_tier")).agg(
        F.count(F.lit(1)).alias("stays"), F.avg(F.col("label").cast("double")).alias("observed_rate"),
        F.avg("score").alias("mean_score"))
    # At most three rows, so a window over all of them is cheap.
    total = F.sum("stays").over(Window.partitionBy())
    return per.select("risk_tier", "stays", ratio("stays", total).alias("share"), "observed_rate", "mean_score")


def cost_tables_of(scored: DataFrame):
    """(cost table at 450 a month, monthly projection at 500 a month) on the cost grid."""
    counts = ev.grid_counts(scored, config.COST_GRID)
    cost = eco.cost_table(counts, config.INTERVENTION_COST, config.READMISSION_COST, config.EFFICACY,
                          config.MONTHLY_VOLUME_COST_TABLE)
    proj = eco.monthly_projection(counts, config.INTERVENTION_COST, config.READMISSION_COST, config.EFFICACY,
                                  config.MONTHLY_VOLUME_PROJECTION)
    return cost, proj


def best_thresholds_of(scored: DataFrame) -> DataFrame:
    cost, proj = cost_tables_of(scored)
    a = eco.best_row(cost, "net_savings").select(F.lit("threshold_cost_analysis").alias("source"), "threshold",
                                                 "net_savings")
    b = eco.best_row(proj, "monthly_net_savings").select(F.lit("monthly_savings_projection").alias("source"),
                                                         "threshold",
                                                         F.col("monthly_net_savings").alias("net_savings"))
    return a.unionByName(b)


def year_range_cost_of(scored: DataFrame, start_year: int = 2021, end_year: int = 2025) -> DataFrame:
    cost, _ = cost_tables_of(scored)
    best = eco.best_row(cost, "net_savings").first()
    t = best["threshold"] if best else config.OPERATING_THRESHOLD
    return eco.range_cost(scored, t, config.INTERVENTION_COST, config.READMISSION_COST, config.EFFICACY,
                          start_year, end_year)


def report_tables(scored: DataFrame, attribution_ranking: DataFrame | None = None) -> dict:
    """The report tables for one score table, as lazy plans keyed by file name."""
    cost, proj = cost_tables_of(scored)
    table = ev.score_table(scored)
    out = {
        "summary_metrics": summary_metrics_of(scored),
        "threshold_sweep": ev.threshold_sweep(scored, config.SWEEP_GRID),
        "pr_curve": ev.pr_curve(table),
        "calibration": ev.calibration_table(scored, table=table),
        "predictions": predictions_of(scored),
        "threshold_cost_analysis": cost,
        "threshold_monthly_projection": proj,
        "cost_analysis_2021_2025": year_range_cost_of(scored),
    }
    if attribution_ranking is not None:
        out["shap_importance"] = attribution_ranking
    return out


# Reading order of the bounded report files (the per-stay predictions stay unsorted).
REPORT_ORDER = {
    "threshold_sweep": ["threshold"], "pr_curve": ["threshold"], "shap_importance": ["rank"],
    "calibration": ["decile"], "threshold_cost_analysis": ["threshold"],
    "threshold_monthly_projection": ["threshold"],
}


GROWING = ("predictions", "pr_curve")


def export_reports(tables: dict, root: str) -> dict:
    """Write each report table as CSV with a header under ``root/<name>``.

    Small tables go to one file, in reading order, for dashboards. The per-stay
    predictions and the curve's points grow with the data, so they are written in
    parallel; the curve's files follow each other in threshold order.
    """
    written = {}
    for name, df in tables.items():
        if name in REPORT_ORDER:
            df = ordered(df, REPORT_ORDER[name])
        out = df if name in GROWING else df.coalesce(1)
        path = f"{root.rstrip('/')}/{name}"
        out.write.mode("overwrite").option("header", True).csv(path)
        written[name] = path
    return written


# Jobs over the rule score --------------------------------------------------------

def score_table(spark: SparkSession, root: str) -> DataFrame:
    """Job: one row per distinct score with class counts and running tp, fp."""
    return ev.score_table(_scores(spark, root, passes=2))


def confusion_at_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Job: confusion counts at the operating threshold 0.10."""
    return ev.grid_counts(_scores(spark, root), [10]).select(
        "threshold", "true_positive", "false_positive", "false_negative", "true_negative")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Job: exact ROC AUC, ties counting half."""
    return ev.curve_metrics(ev.score_table(_scores(spark, root, passes=2))).select("auc_roc")


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Job: average precision as a step sum over distinct scores."""
    return ev.curve_metrics(ev.score_table(_scores(spark, root, passes=2))).select("auc_pr")


def brier_score(spark: SparkSession, root: str) -> DataFrame:
    """Job: mean squared difference between score and label."""
    return ev.brier(_scores(spark, root))


def summary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Job: one-row model summary at threshold 0.10."""
    return summary_metrics_of(_scores(spark, root, passes=2))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Job: confusion counts and rates for thresholds 0.05 to 0.90."""
    return ev.threshold_sweep(_scores(spark, root), config.SWEEP_GRID)


def threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """Job: display table for thresholds 0.10 to 0.50."""
    return threshold_report_of(_scores(spark, root))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Job: precision-recall points at every distinct score plus the closing point."""
    return ev.pr_curve(ev.score_table(_scores(spark, root, passes=2)))


def calibration_table(spark: SparkSession, root: str) -> DataFrame:
    """Job: mean score against observed rate in ten quantile bins."""
    return ev.calibration_table(_scores(spark, root, passes=2))


def predictions_table(spark: SparkSession, root: str) -> DataFrame:
    """Job: per-stay prediction rows for dashboards."""
    return predictions_of(_scores(spark, root))


def threshold_cost_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Job: cost-benefit per threshold 0.05 to 0.50."""
    return cost_tables_of(_scores(spark, root))[0]


def monthly_savings_projection(spark: SparkSession, root: str) -> DataFrame:
    """Job: savings scaled to 500 admissions a month, per threshold."""
    return cost_tables_of(_scores(spark, root))[1]


def best_threshold_by_savings(spark: SparkSession, root: str) -> DataFrame:
    """Job: the threshold with the highest net savings in both cost tables."""
    return best_thresholds_of(_scores(spark, root))


def cost_for_year_range(spark: SparkSession, root: str) -> DataFrame:
    """Job: one cost row for stays admitted in 2021 to 2025 at the best threshold."""
    return year_range_cost_of(_scores(spark, root, passes=2))


def risk_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Job: stays, share, observed rate and mean score per risk tier."""
    return risk_tiers_of(_scores(spark, root))
