"""The unplanned readmission label.

Hospitals are measured on unplanned returns. The admission desk knows which
visits were elective and which ended in death; joined to the merged stays, a
planned next stay no longer counts as a readmission, and stays that ended in
death leave the table, since nobody can return from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens import config
from wardlens.functions import flag, norm_id
from wardlens.plans.cohort import build_cohort, distinct_encounters
from wardlens.plans.reference_sql import COHORT_CTES
from wardlens.session import work_dir
from wardlens.sources import materialize, read_clinical
from wardlens.sources.raw import read_table

ELECTIVE, UNPLANNED, DIED = "elective", ("emergency", "urgent"), "expired"


def unplanned_labels(cohort: DataFrame, encounters: DataFrame, admissions: DataFrame) -> DataFrame:
    """Stays that didn't end in death, with ``planned`` and the unplanned 30-day label.

    A stay is planned if a visit of its first day is elective and none of that
    day is an emergency or urgent. Visits find their stay in one sweep per
    patient, without joining stays to visits by range.
    """
    def said(column: str):
        return F.lower(F.trim(F.col(column)))

    desk = admissions.groupBy(norm_id("encounter_id").alias("_visit")).agg(
        F.max(said("admission_type") == ELECTIVE).alias("_elective"),
        F.max(said("admission_type").isin(*UNPLANNED)).alias("_unplanned"),
        F.max(said("discharge_disposition") == DIED).alias("_died"))
    visits = (distinct_encounters(encounters, config.INPATIENT).select(norm_id("id").alias("_visit"), "patient_id", "start_date")
              .join(desk, "_visit").select("patient_id", F.col("start_date").alias("_day"), "_elective", "_unplanned", "_died"))
    days = visits.groupBy("patient_id", "_day").agg(F.max("_elective").alias("_elective"),
                                                    F.max("_unplanned").alias("_unplanned"), F.max("_died").alias("_died"))
    stays = cohort.select("patient_id", F.col("stay_start").alias("_day"), F.col("stay_start").alias("_opened"),
                          "stay_id", "stay_end", "readmit_30d")
    timeline = stays.unionByName(days, allowMissingColumns=True)
    upto = Window.partitionBy("patient_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, 0)
    first_day = F.col("_day") == F.col("stay_start")
    per_stay = (timeline.withColumn("stay_start", F.max("_opened").over(upto)).where(F.col("stay_start").isNotNull())
                .groupBy("patient_id", "stay_start").agg(
                    F.max("stay_id").alias("stay_id"), F.max("stay_end").alias("stay_end"),
                    F.max("readmit_30d").alias("readmit_30d"),
                    flag(F.coalesce(F.max(first_day & F.col("_elective")), F.lit(False))
                         & ~F.coalesce(F.max(first_day & F.col("_unplanned")), F.lit(False))).alias("planned"),
                    F.coalesce(F.max("_died"), F.lit(False)).alias("_ended_in_death")))
    following = Window.partitionBy("patient_id").orderBy("stay_start")
    labelled = per_stay.withColumn("_next_planned", F.lead("planned").over(following))
    return labelled.where(~F.col("_ended_in_death")).select(
        "stay_id", "patient_id", "stay_start", "stay_end", "planned", "readmit_30d",
        flag((F.col("readmit_30d") == 1) & (F.col("_next_planned") == 0)).alias("unplanned_readmit_30d"))


def unplanned_readmission_cohort(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: the unplanned label per stay, written to ``out`` so that a model can be trained on it."""
    encounters = read_clinical(spark, root, "encounters")
    labelled = unplanned_labels(build_cohort(read_clinical(spark, root, "patients"), encounters), encounters,
                                read_table(spark, root, "admissions"))
    return materialize(labelled, out or work_dir(spark, "unplanned_readmission_cohort"))


UNPLANNED_READMISSION_COHORT_SQL = f"""WITH {COHORT_CTES},
desk AS (
  SELECT DISTINCT lower(trim(encounter_id)) AS visit, lower(trim(admission_type)) AS kind,
         lower(trim(discharge_disposition)) AS ended
  FROM admissions
),
seen AS (
  SELECT p.patient_id, p.stay_start, p.start_date, d.kind, d.ended
  FROM placed p JOIN desk d ON d.visit = lower(trim(p.id))
),
marked AS (
  SELECT c.*,
    CASE WHEN EXISTS (FROM seen s WHERE s.patient_id = c.patient_id AND s.start_date = c.stay_start AND s.kind = 'elective')
          AND NOT EXISTS (FROM seen s WHERE s.patient_id = c.patient_id AND s.start_date = c.stay_start
                          AND s.kind IN ('emergency', 'urgent')) THEN 1 ELSE 0 END AS planned,
    EXISTS (FROM seen s WHERE s.patient_id = c.patient_id AND s.stay_start = c.stay_start AND s.ended = 'expired') AS died
  FROM cohort c
)
SELECT m.stay_id, m.patient_id, m.stay_start, m.stay_end, m.planned, m.readmit_30d,
  CASE WHEN m.readmit_30d = 1 AND (SELECT n.planned FROM marked n WHERE n.patient_id = m.patient_id
       AND n.stay_start > m.stay_start ORDER BY n.stay_start LIMIT 1) = 0 THEN 1 ELSE 0 END AS unplanned_readmit_30d
FROM marked m WHERE NOT died"""
