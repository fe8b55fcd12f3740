"""Watching a model over the years: input and score drift, and a walk-forward backtest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import config
from wardlens.operators.evaluation import exact_percentiles
from wardlens.plans.modeling import GBT_PARAMS, LABEL, ModelingRun, score_with, test_metrics
from wardlens.plans.profile import MODEL_INPUTS
from wardlens.sources import materialize

QUANTILES = {"score_q10": 0.1, "score_q50": 0.5, "score_q90": 0.9}


def drift_by_year(dated: DataFrame, inputs=MODEL_INPUTS, threshold: float = config.OPERATING_THRESHOLD) -> DataFrame:
    """Per year: stays, mean of each input (nulls skipped), and mean, quantiles and flagged share of the score."""
    per_year = dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("stays"), *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in inputs],
        F.avg("score").alias("score_mean"), F.avg((F.col("score") >= threshold).cast("double")).alias("flagged_share"))
    spread = exact_percentiles(dated, "score", list(QUANTILES.values()), by=["year"]).groupBy("year").agg(
        *[F.max(F.when(F.col("fraction") == f, F.col("percentile"))).alias(name) for name, f in QUANTILES.items()])
    return per_year.join(spread, "year").select("year", "stays", *[f"mean_{c}" for c in inputs], "score_mean",
                                                *QUANTILES, "flagged_share")


def drift_by_admission_year(spark: SparkSession, root: str, out: str | None = None,
                            model_path: str | None = None) -> DataFrame:
    """Job: inputs and scores of one saved model per year of admission.

    ``model_path`` names a model saved by the boosted-trees job; without it one is trained first.
    """
    run = ModelingRun(spark, root, out)
    if model_path is None:
        run.train_and_record("boosted_trees", GBT_PARAMS)
        model_path = f"{run.out}/models/boosted_trees"
    scores = score_with(PipelineModel.load(model_path), run.design).select("stay_id", "score")
    years = run.features["cohort"].select("stay_id", F.year("stay_start").alias("year"))
    dated = run.features["model_features"].join(scores, "stay_id").join(years, "stay_id")
    return drift_by_year(materialize(dated, f"{run.out}/dated_scores"))


def backtest(run: ModelingRun, dated: DataFrame) -> DataFrame:
    """One row per year with test stays and earlier train stays of both labels.

    ``dated`` is the design matrix with stay_start and stay_end. A train stay
    counts for a year only if its 30-day label was known before the year began.
    One model is fitted per calendar year.
    """
    spark, began = run.spark, F.year("stay_start")
    years = sorted(r[0] for r in dated.where("split = 'test'").select(began).distinct().collect() if r[0] is not None)
    rows = []
    for year in years:
        first = F.lit(f"{year}-01-01").cast("date")
        train = dated.where((F.col("split") == "train") & (F.col("stay_start") < first)
                            & (F.date_add("stay_end", config.READMIT_DAYS) < first))
        n, positives = train.agg(F.count(F.lit(1)), F.coalesce(F.sum(LABEL), F.lit(0))).first()
        if not 0 < positives < n:
            continue
        test = dated.where((F.col("split") == "test") & (began == year))
        scores = materialize(score_with(run.fit("boosted_trees", GBT_PARAMS, design=train), test), f"{run.out}/backtest/{year}")
        m = test_metrics(scores).first()
        rows.append((year, n, positives, m["test_stays"], scores.agg(F.sum(LABEL)).first()[0], m["auc_roc"], m["auc_pr"],
                     m["brier_score"]))
    return spark.createDataFrame(rows, "year int, train_stays bigint, train_positives bigint, test_stays bigint,"
                                       " test_positives bigint, auc_roc double, auc_pr double, brier_score double")


def yearly_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: for each year, train on what was known before it and measure on that year's admissions."""
    run = ModelingRun(spark, root, out)
    dates = run.features["cohort"].select("stay_id", "stay_start", "stay_end")
    return backtest(run, materialize(run.design.join(dates, "stay_id"), f"{run.out}/dated_design"))
