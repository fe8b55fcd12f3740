"""The outreach worklist: who to call after discharge, in which order, and why."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens import config
from wardlens.functions import norm_id
from wardlens.operators.evaluation import running_totals
from wardlens.plans import attribution
from wardlens.plans.modeling import score_with
from wardlens.session import work_dir
from wardlens.sources import materialize, read_clinical

REASONS = 3


def main_reasons(attributions: DataFrame, most: int = REASONS) -> DataFrame:
    """Per stay the names of the inputs that raise its score most, greatest first, ties by name."""
    raising = F.when(F.col("attribution") > 0, F.struct((-F.col("attribution")).alias("a"), "feature"))
    return attributions.groupBy("stay_id").agg(
        F.transform(F.slice(F.sort_array(F.collect_list(raising)), 1, most), lambda x: x.feature).alias("reasons"))


def with_priority(listed: DataFrame) -> DataFrame:
    """Add ``priority``: 1, 2, ... within ``discharge_month`` by score from the top, ties by stay_id.

    Rows are only sorted within shelves of equal month, score and first two
    characters of the stay_id; counts of the shelves before give each its start,
    so neither a month nor a very common score lands in one task.
    """
    shelf = ["discharge_month", "score", "_shelf"]
    listed = listed.withColumn("_shelf", F.substring("stay_id", 1, 2))
    sizes = listed.groupBy(*shelf).agg(F.count(F.lit(1)).alias("_n"))
    upto = running_totals(sizes.groupBy("discharge_month", "score").agg(F.sum("_n").alias("_n")), "score", ["_n"],
                          ["discharge_month"])
    earlier = Window.partitionBy("discharge_month", "score").orderBy("_shelf").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
              .join(upto, ["discharge_month", "score"])
              .select(*shelf, (F.col("cum__n") - F.col("_n") + F.col("_earlier")).alias("_start")))
    place = F.row_number().over(Window.partitionBy(*shelf).orderBy("stay_id"))
    return (listed.withColumn("_place", place).join(starts, shelf)
            .withColumn("priority", (F.col("_start") + F.col("_place")).cast("int")).drop("_shelf", "_start", "_place"))


def worklist(scored: DataFrame, reasons: DataFrame, threshold: float = config.OPERATING_THRESHOLD) -> DataFrame:
    """Flagged stays (stay_id, patient_id, stay_end, death_date, score) ranked within their month of discharge.

    Patients who died by the day of discharge and stays without a discharge date are left out.
    """
    alive = F.col("death_date").isNull() | (F.col("death_date") > F.col("stay_end"))
    listed = scored.where((F.col("score") >= threshold) & F.col("stay_end").isNotNull() & alive)
    listed = listed.withColumn("discharge_month", F.trunc("stay_end", "month"))
    return with_priority(listed).join(reasons, "stay_id", "left").select(
        "stay_id", "patient_id", "discharge_month", "priority", "score",
        F.when(F.col("score") < config.TIER_HIGH_CUTOFF, "Medium").otherwise("High").alias("risk_tier"),
        (config.EFFICACY * config.READMISSION_COST * F.col("score") - config.INTERVENTION_COST).alias("expected_net_savings"),
        F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"))


def outreach_worklist(spark: SparkSession, root: str, out: str | None = None, model_path: str | None = None) -> DataFrame:
    """Job: the ranked worklist over the test-side stays, scored and explained by one saved model.

    Only flagged stays are explained. ``model_path`` names a model saved by the
    boosted-trees job; without it one is fitted.
    """
    out = (out or work_dir(spark, "worklist")).rstrip("/")
    run, path, test = attribution._fitted(spark, root, f"{out}/run", model_path)
    scores = score_with(PipelineModel.load(path), test).select("stay_id", "score")
    people = read_clinical(spark, root, "patients").select(norm_id("id").alias("patient_id"), "death_date")
    stays = run.features["cohort"].select("stay_id", "patient_id", "stay_end").join(people, "patient_id", "left")
    scored = materialize(scores.join(stays, "stay_id"), f"{out}/scored")
    flagged = scored.where(F.col("score") >= config.OPERATING_THRESHOLD).select("stay_id")
    reasons = main_reasons(attribution.attributions(test.join(flagged, "stay_id", "left_semi"), path))
    return materialize(worklist(scored, reasons), f"{out}/worklist")
