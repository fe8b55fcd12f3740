"""Hospitals compared by unplanned readmissions, allowing for how ill their patients are.

A hospital with sicker patients has more readmissions without being worse. A
model trained on other patients says how many readmissions each hospital's
patients would have anywhere; the ratio of observed to expected is what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens import config
from wardlens.functions import hash_fraction, norm_id, ratio
from wardlens.plans.cohort import distinct_encounters
from wardlens.plans.modeling import GBT_PARAMS, ModelingRun, score_with
from wardlens.plans.unplanned import unplanned_labels
from wardlens.session import work_dir
from wardlens.sources import materialize, read_clinical
from wardlens.sources.raw import read_table

LABEL = "unplanned_readmit_30d"
FOLDS = 3


def stay_organizations(cohort: DataFrame, encounters: DataFrame) -> DataFrame:
    """The organization each stay was discharged from: (stay_id, organization_id).

    That of the visit with the latest stop date; open visits come last, ties go
    to the greatest encounter id. Visits find their stay in one sweep per patient.
    """
    visits = distinct_encounters(encounters, config.INPATIENT, ("start_date", "stop_date", "organization_id"))
    last = F.max(F.struct("stop_date", norm_id("id").alias("id"), norm_id("organization_id").alias("organization_id")))
    days = visits.groupBy("patient_id", F.col("start_date").alias("_day")).agg(last.alias("_last"))
    opened = cohort.select("patient_id", F.col("stay_start").alias("_day"), F.col("stay_start").alias("_opened"), "stay_id")
    upto = Window.partitionBy("patient_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, 0)
    placed = opened.unionByName(days, allowMissingColumns=True).withColumn("_opened", F.max("_opened").over(upto))
    return (placed.where(F.col("_opened").isNotNull()).groupBy("patient_id", "_opened")
            .agg(F.max("stay_id").alias("stay_id"), F.max("_last").alias("_last"))
            .select("stay_id", F.col("_last.organization_id").alias("organization_id")))


def cross_fitted_scores(run: ModelingRun, labelled: DataFrame, folds: int = FOLDS, params: dict | None = None) -> DataFrame:
    """Score every stay with a model that never saw its patient: (stay_id, fold, label, score).

    ``labelled`` is the design matrix with the label column. Patients are dealt
    into folds by a hash of their id; each fold is scored by a model fitted on
    the others. Where the others hold one class only, their rate is the score.
    """
    fold = F.floor(hash_fraction("patient_id", config.SPLIT_SEED + 1) * folds).cast("int")
    dealt = materialize(labelled.withColumn("fold", fold), f"{run.out}/dealt")
    scored = None
    for k in range(folds):
        sides = dealt.withColumn("split", F.when(F.col("fold") == k, "test").otherwise("train"))
        n, positives = sides.where("split = 'train'").agg(F.count(F.lit(1)), F.coalesce(F.sum(LABEL), F.lit(0))).first()
        own = sides.where("split = 'test'")
        if 0 < positives < n:
            scores = score_with(run.fit("boosted_trees", params or GBT_PARAMS, design=sides, label_col=LABEL), own)
            scores = scores.select("stay_id", "score")
        else:
            scores = own.select("stay_id", F.lit(positives / n if n else 0.0).alias("score"))
        part = own.select("stay_id", "patient_id", "fold", F.col(LABEL).alias("label")).join(scores, "stay_id")
        scored = part if scored is None else scored.unionByName(part)
    return materialize(scored, f"{run.out}/cross_fitted_scores")


def readmission_ratios(scored: DataFrame) -> DataFrame:
    """Per organization: stays, readmissions, the number expected from the scores, and observed by expected.

    Expected numbers are scaled so that both totals agree over all organizations.
    """
    readmitted, expected = scored.agg(F.sum("label"), F.sum("score")).first()
    scale = readmitted / expected if expected else 0.0
    return (scored.groupBy("organization_id")
            .agg(F.count(F.lit(1)).alias("stays"), F.sum("label").cast("bigint").alias("readmissions"),
                 (F.sum("score") * F.lit(scale)).alias("expected_readmissions"))
            .withColumn("ratio", ratio("readmissions", "expected_readmissions")))


def hospital_readmission_ratio(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: observed against expected unplanned readmissions per organization; scores per stay are stored too."""
    out = (out or work_dir(spark, "hospital_readmission_ratio")).rstrip("/")
    run = ModelingRun(spark, root, out)
    encounters = read_clinical(spark, root, "encounters")
    labels = unplanned_labels(run.features["cohort"], encounters, read_table(spark, root, "admissions"))
    scores = cross_fitted_scores(run, run.design.join(labels.select("stay_id", LABEL), "stay_id"))
    scored = scores.join(stay_organizations(run.features["cohort"], encounters), "stay_id", "left")
    return materialize(readmission_ratios(materialize(scored, f"{out}/scored_stays")), f"{out}/ratios")
