"""How well one saved model serves each group of patients.

A model that ranks patients well overall may still miss most readmissions of
one group. Every test-side stay counts once for each attribute of its patient;
all measures of a group come from its distinct scores and their class counts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import config
from wardlens.functions import age_band, norm_id, ratio
from wardlens.operators.evaluation import curve_metrics, score_table
from wardlens.plans.modeling import LABEL, ModelingRun, score_with
from wardlens.session import work_dir
from wardlens.sources import materialize, read_clinical

PATIENT_ATTRIBUTES = ("gender", "race", "ethnicity")
UNKNOWN = "unknown"


def subgroup_metrics(scored: DataFrame, attributes, threshold: float = config.OPERATING_THRESHOLD) -> DataFrame:
    """Counts and quality of ``score`` against ``label`` for all rows and per value of each attribute.

    Null and blank values form the group 'unknown'. Measures without a denominator are null.
    """
    groups = [F.struct(F.lit("all").alias("attribute"), F.lit("all").alias("group_value"))]
    for a in attributes:
        known = F.when(F.trim(a) != "", F.col(a))
        groups.append(F.struct(F.lit(a).alias("attribute"), F.coalesce(known, F.lit(UNKNOWN)).alias("group_value")))
    by = ["attribute", "group_value"]
    table = score_table(scored.select("label", "score", F.inline(F.array(*groups))), by=by)
    rows, hits, score = F.col("positives") + F.col("negatives"), F.col("positives"), F.col("score")
    flagged = score >= threshold

    def total(value, condition=None):
        return F.sum(value if condition is None else F.when(condition, value).otherwise(0))

    measures = table.groupBy(*by).agg(
        ratio(total(score * rows), total(rows)).alias("mean_score"),
        ratio(total(hits * F.pow(1 - score, 2) + F.col("negatives") * F.pow(score, 2)), total(rows)).alias("brier_score"),
        ratio(total(rows, flagged), total(rows)).alias("flagged_share"),
        ratio(total(hits, flagged), total(hits)).alias("recall"),
        ratio(total(hits, flagged), total(rows, flagged)).alias("precision"))
    return curve_metrics(table, by).join(measures, by).select(
        *by, (F.col("P") + F.col("N")).alias("stays"), F.col("P").alias("readmissions"), "mean_score", "auc_roc", "auc_pr",
        "brier_score", "flagged_share", "recall", "precision")


def subgroup_performance(spark: SparkSession, root: str, model_path: str, out: str | None = None) -> DataFrame:
    """Job: the model saved at ``model_path`` measured per gender, race, ethnicity and age band of test-side stays."""
    out = (out or work_dir(spark, "subgroup_performance")).rstrip("/")
    run = ModelingRun(spark, root, f"{out}/run")
    scores = score_with(PipelineModel.load(model_path), run.design.where("split = 'test'"))
    people = read_clinical(spark, root, "patients").select(
        norm_id("id").alias("patient_id"), *[F.lower(F.trim(a)).alias(a) for a in PATIENT_ATTRIBUTES])
    stays = run.features["cohort"].select("stay_id", "patient_id", age_band("age").alias("age_band")).join(people, "patient_id")
    scored = materialize(scores.join(stays, "stay_id").select(
        "stay_id", F.col(LABEL).alias("label"), "score", *PATIENT_ATTRIBUTES, "age_band"), f"{out}/scored")
    return materialize(subgroup_metrics(scored, [*PATIENT_ATTRIBUTES, "age_band"]), f"{out}/subgroups")
