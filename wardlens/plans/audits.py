"""Leakage audits as repeatable jobs.

* The label audit recomputes the 30-day label from discharge (the definition)
  and from admission (a tempting mistake) and counts disagreements.
* The look-ahead audit finds stays whose diagnosis flags or latest A1c would
  change if records dated after discharge were allowed in.

Both read per-patient aggregates joined to stays on the patient key, one row
per patient on the joined side, so no stay is paired with a patient's records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens import config
from wardlens.functions import flag, norm_id
from wardlens.plans.features import ClinicalTables, a1c_readings, build_conditions


def label_anchor_audit(cohort: DataFrame, days: int = config.READMIT_DAYS) -> DataFrame:
    """One row: stays, positives by each anchor and stays where the two labels differ."""
    w = Window.partitionBy("patient_id").orderBy("stay_start")
    nxt = F.lead("stay_start").over(w)
    s = cohort.select(
        flag(F.datediff(nxt, "stay_end") <= days).alias("from_discharge"),
        flag(F.col("stay_end").isNotNull() & (F.datediff(nxt, "stay_start") <= days)).alias("from_admission"))
    return s.agg(F.count(F.lit(1)).alias("stays"),
                 F.coalesce(F.sum("from_discharge"), F.lit(0)).cast("bigint").alias("positives_from_discharge"),
                 F.coalesce(F.sum("from_admission"), F.lit(0)).cast("bigint").alias("positives_from_admission"),
                 F.count_if(F.col("from_discharge") != F.col("from_admission")).alias("disagreements"))


def future_records_audit(cohort: DataFrame, conditions: DataFrame, observations: DataFrame) -> DataFrame:
    """(stay_id, feature, bounded_value, unbounded_value) where dropping the discharge bound changes a feature."""
    bounded = build_conditions(cohort, conditions, observations)
    codes = (conditions.where(F.col("start_date").isNotNull() & F.col("patient_id").isNotNull())
             .groupBy(norm_id("patient_id").alias("patient_id"))
             .agg(F.max(flag(F.col("code").isin(*config.DIABETES_CODES))).alias("u_dm"),
                  F.max(flag(F.col("code").isin(*config.HEART_FAILURE_CODES))).alias("u_hf")))
    a1c = (a1c_readings(observations).groupBy("patient_id", "d").agg(F.max("_a1c").alias("_a1c"))
           .groupBy("patient_id").agg(F.max("_a1c").alias("_latest")))
    stays = (cohort.where(F.col("stay_end").isNotNull()).select("stay_id", "patient_id")
             .join(bounded, "stay_id")
             .join(codes, "patient_id", "left").join(a1c, "patient_id", "left"))
    pairs = F.array(
        F.struct(F.lit("has_diabetes").alias("feature"), F.col("has_diabetes").cast("double").alias("b"),
                 F.coalesce(F.col("u_dm"), F.lit(0)).cast("double").alias("u")),
        F.struct(F.lit("has_heart_failure").alias("feature"), F.col("has_heart_failure").cast("double").alias("b"),
                 F.coalesce(F.col("u_hf"), F.lit(0)).cast("double").alias("u")),
        F.struct(F.lit("latest_a1c").alias("feature"), F.col("latest_a1c").cast("double").alias("b"),
                 F.col("_latest").v.cast("decimal(18,6)").cast("double").alias("u")))
    long = stays.select("stay_id", F.explode(pairs).alias("p"))
    return (long.where(~F.col("p.b").eqNullSafe(F.col("p.u")))
                .select("stay_id", F.col("p.feature").alias("feature"), F.col("p.b").alias("bounded_value"),
                        F.col("p.u").alias("unbounded_value")))


def audit_label_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Job: label from discharge against label from admission."""
    return label_anchor_audit(ClinicalTables(spark, root).cohort())


def audit_future_records(spark: SparkSession, root: str) -> DataFrame:
    """Job: stays whose diagnosis flags or latest A1c would change with look-ahead."""
    t = ClinicalTables(spark, root)
    return future_records_audit(t.cohort(), t["conditions"], t["observations"])
