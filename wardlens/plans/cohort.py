"""The readmission cohort: merged inpatient stays with their 30-day label.

Inpatient encounters (class exactly 'inpatient') are merged per patient into
stays: overlapping or touching visits form one stay. Each stay gets its cost,
length, the patient's age at discharge and gender flags, the gap to the same
patient's next admission and the label ``readmit_30d`` (gap of at most 30 days).
``stay_id`` is the MD5 of patient and admission day, so rebuilding the cohort
gives the same ids. The label counts every readmission, planned or not, and a
death before a readmission is not treated specially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens import config
from wardlens.functions import age_at, days_between, flag, norm_id, stable_id
from wardlens.operators.intervals import merge_intervals
from wardlens.session import work_dir
from wardlens.sources import materialize, read_clinical

COHORT_COLUMNS = ["stay_id", "gender_male", "gender_female", "age", "patient_id", "stay_start", "stay_end",
                  "days_til_next_admission", "total_stay_cost", "los", "readmit_30d"]


def distinct_encounters(encounters: DataFrame, encounter_class: str, cols=("start_date", "stop_date")) -> DataFrame:
    """Encounters of one class, exact repeats counted once, ids normalized.

    Rows sharing an id are copies of one record, so keeping one row per
    (id, kept columns) drops exactly the repeated rows.
    """
    return (encounters
            .where((F.col("encounter_class") == encounter_class) & F.col("start_date").isNotNull()
                   & F.col("patient_id").isNotNull())
            .select(F.col("id"), norm_id("patient_id").alias("patient_id"), *cols)
            .dropDuplicates())


def build_cohort(patients: DataFrame, encounters: DataFrame, readmit_days: int = config.READMIT_DAYS) -> DataFrame:
    """Labelled, merged inpatient stays; one row per stay."""
    visits = distinct_encounters(encounters, config.INPATIENT, ("start_date", "stop_date", "total_claim_cost"))
    stays = merge_intervals(visits, "patient_id", "start_date", "stop_date", sums=("total_claim_cost",),
                            start_out="stay_start", stop_out="stay_end")
    w = Window.partitionBy("patient_id").orderBy("stay_start")
    stays = stays.withColumn("days_til_next_admission",
                             days_between(F.lead("stay_start").over(w), "stay_end").cast("int"))
    people = patients.select(norm_id("id").alias("patient_id"), "gender", "birthdate")
    return (stays.join(people, "patient_id", "inner")
            .select(
                stable_id("patient_id", F.date_format("stay_start", "yyyy-MM-dd")).alias("stay_id"),
                flag(F.col("gender") == "M").alias("gender_male"),
                flag(F.col("gender") == "F").alias("gender_female"),
                age_at("birthdate", "stay_end").alias("age"),
                "patient_id", "stay_start", "stay_end", "days_til_next_admission",
                F.col("total_claim_cost").cast("decimal(18,2)").alias("total_stay_cost"),
                days_between("stay_end", "stay_start").cast("int").alias("los"),
                flag(F.col("days_til_next_admission") <= readmit_days).alias("readmit_30d")))


def readmission_cohort(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: the cohort from the raw patients and encounters tables under ``root``.

    The cohort is written to ``out`` (overwrite), by default under the work folder, and read back.
    """
    cohort = build_cohort(read_clinical(spark, root, "patients"), read_clinical(spark, root, "encounters"))
    return materialize(cohort, out or work_dir(spark, "readmission_cohort"))
