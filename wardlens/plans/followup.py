"""Time from discharge to readmission, with and without a care plan.

A share of readmitted patients by day needs care with stays that nobody could
follow to the end: patients die, and the records stop somewhere. Each stay
counts as at risk until its readmission, death or the end of follow-up, and the
share is the product-limit (Kaplan-Meier) estimate over the days.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions import days_between, norm_id
from wardlens.plans.features import ClinicalTables, build_utilization
from wardlens.plans.reference_sql import FEATURE_CTES
from wardlens.session import work_dir
from wardlens.sources import materialize

FOLLOWED_UNTIL = datetime.date(2025, 12, 31)
DAYS = 365


def followed_stays(stays: DataFrame, followed_until: datetime.date = FOLLOWED_UNTIL) -> DataFrame:
    """Add ``time``, the days a stay was followed, and ``returned``: whether a readmission ended them.

    ``stays`` has stay_end, days_til_next_admission and death_date. Stays without
    a discharge date, those that ended in death and those discharged on or after
    the end of follow-up are left out.
    """
    last = F.lit(followed_until)
    alive = F.col("death_date").isNull() | (F.col("death_date") > F.col("stay_end"))
    followed = stays.where((F.col("stay_end") < last) & alive).withColumn("time", F.least(
        "days_til_next_admission", days_between("death_date", "stay_end"), days_between(last, "stay_end")))
    return followed.withColumn("returned", F.coalesce(F.col("time") == F.col("days_til_next_admission"), F.lit(False)))


def readmission_curve(followed: DataFrame, by: str, days: int = DAYS) -> DataFrame:
    """Per value of ``by`` and day: stays at risk, readmitted that day, and the share readmitted so far.

    One aggregate leaves at most ``days + 1`` rows per group; everything after it runs on those.
    """
    capped = F.least(F.col("time"), F.lit(days + 1))
    ended = followed.groupBy(by, capped.alias("day")).agg(
        F.count(F.lit(1)).alias("_ended"), F.count_if("returned").alias("readmitted"))
    every_day = ended.select(by).distinct().withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(days + 1))))
    filled = every_day.join(ended, [by, "day"], "left").fillna(0, ["_ended", "readmitted"])
    in_order = Window.partitionBy(by).orderBy("day")
    at_risk = filled.withColumn("at_risk", F.sum("_ended").over(
        in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    stayed_away = F.when(F.col("at_risk") > 0, 1 - F.col("readmitted") / F.col("at_risk")).otherwise(1.0)
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (at_risk.withColumn("_away", F.product(stayed_away).over(upto)).where(F.col("day") <= days)
            .select(by, "day", "at_risk", "readmitted", (1 - F.col("_away")).alias("readmitted_share")))


def time_to_readmission(spark: SparkSession, root: str, out: str | None = None,
                        followed_until: datetime.date = FOLLOWED_UNTIL) -> DataFrame:
    """Job: the readmission curve of the first year after discharge, by post-discharge care plan."""
    t = ClinicalTables(spark, root)
    cohort = t.cohort()
    plans = build_utilization(cohort, t["encounters"], t["careplans"]).select("stay_id", "has_post_discharge_careplan")
    people = t["patients"].select(norm_id("id").alias("patient_id"), "death_date")
    stays = cohort.select("stay_id", "patient_id", "stay_end", "days_til_next_admission").join(plans, "stay_id") \
        .join(people, "patient_id")
    curve = readmission_curve(followed_stays(stays, followed_until), "has_post_discharge_careplan")
    return materialize(curve, out or work_dir(spark, "time_to_readmission"))


TIME_TO_READMISSION_SQL = f"""WITH {FEATURE_CTES},
followed AS (
  SELECT u.has_post_discharge_careplan AS planned, c.days_til_next_admission AS back,
         least(c.days_til_next_admission, p.death_date - c.stay_end, DATE '2025-12-31' - c.stay_end) AS days
  FROM cohort c JOIN utilization_features u USING (stay_id) JOIN patients p ON c.patient_id = lower(trim(p.id))
  WHERE c.stay_end < DATE '2025-12-31' AND (p.death_date IS NULL OR p.death_date > c.stay_end)
),
daily AS (
  SELECT g.planned, CAST(d.day AS INTEGER) AS day,
         (SELECT count(*) FROM followed f WHERE f.planned = g.planned AND f.days >= d.day) AS at_risk,
         (SELECT count(*) FROM followed f WHERE f.planned = g.planned AND f.days = d.day AND f.back = d.day) AS readmitted
  FROM (SELECT DISTINCT planned FROM followed) g, range(1, 366) d(day)
)
SELECT planned AS has_post_discharge_careplan, day, at_risk, readmitted,
       1 - product(CASE WHEN at_risk > 0 THEN 1 - readmitted / at_risk ELSE 1 END)
           OVER (PARTITION BY planned ORDER BY day) AS readmitted_share
FROM daily"""
