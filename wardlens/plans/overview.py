"""Cohort-level summaries behind the financial dashboard and volume planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions import age_band, ratio
from wardlens.plans.features import ClinicalTables, build_utilization


def readmission_overview_of(cohort: DataFrame, utilization: DataFrame) -> DataFrame:
    """Per discharge year: stays, readmissions, rate, stay cost and readmission cost."""
    j = cohort.join(utilization.select("stay_id", "cost_of_readmission"), "stay_id", "left")
    readm = F.count_if(F.col("readmit_30d") == 1)
    return j.groupBy(F.year("stay_end").alias("year")).agg(
        F.count(F.lit(1)).alias("stays"), readm.alias("readmissions"),
        ratio(readm, F.count(F.lit(1))).alias("readmission_rate"),
        F.sum("total_stay_cost").cast("decimal(28,2)").alias("total_stay_cost"),
        F.sum("cost_of_readmission").cast("decimal(28,2)").alias("readmission_cost"))


def avg_monthly_admissions_of(cohort: DataFrame, date_col: str = "stay_start") -> DataFrame:
    """Mean admissions per calendar month over the months that have any."""
    d = cohort.where(F.col(date_col).isNotNull())
    months = F.count_distinct(F.trunc(date_col, "month"))
    return d.agg(months.alias("months"), F.count(F.lit(1)).alias("admissions")).select(
        F.col("months").cast("bigint"), F.col("admissions").cast("bigint"),
        ratio("admissions", "months").alias("avg_monthly_admissions"))


def avg_monthly_admissions_by_years_of(cohort: DataFrame, start_year: int = 2021, end_year: int = 2025,
                                       date_col: str = "stay_end") -> DataFrame:
    """Stays discharged in the year range over all months of the range, empty ones included."""
    lo, hi = F.lit(f"{start_year}-01-01").cast("date"), F.lit(f"{end_year}-12-31").cast("date")
    months = 12 * (end_year - start_year + 1)
    return cohort.agg(F.count_if(F.col(date_col).between(lo, hi)).alias("admissions")).select(
        F.lit(start_year).alias("start_year"), F.lit(end_year).alias("end_year"),
        F.col("admissions").cast("bigint"), (F.col("admissions") / F.lit(float(months))).alias("avg_monthly_admissions"))


def readmission_overview(spark: SparkSession, root: str) -> DataFrame:
    """Job: per discharge year stays, readmissions, rate and costs."""
    t = ClinicalTables(spark, root)
    return readmission_overview_of(t.cohort(), build_utilization(t.cohort(), t["encounters"], t["careplans"]))


def avg_monthly_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Job: mean admissions per month with any admission."""
    return avg_monthly_admissions_of(ClinicalTables(spark, root).cohort())


def avg_monthly_admissions_by_years(spark: SparkSession, root: str) -> DataFrame:
    """Job: stays discharged in 2021 to 2025 per month of that range."""
    return avg_monthly_admissions_by_years_of(ClinicalTables(spark, root).cohort())


def readmission_by_age_band_of(cohort: DataFrame) -> DataFrame:
    """Per age band at discharge (null band for unknown or out-of-range ages): stays, readmissions, rate,
    mean length of stay and mean stay cost."""
    readm = F.count_if(F.col("readmit_30d") == 1)
    return cohort.groupBy(age_band("age").alias("age_band")).agg(
        F.count(F.lit(1)).alias("stays"), readm.alias("readmissions"),
        ratio(readm, F.count(F.lit(1))).alias("readmission_rate"),
        F.avg(F.col("los").cast("double")).alias("mean_los"),
        F.avg(F.col("total_stay_cost").cast("double")).alias("mean_stay_cost"))


def readmission_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Job: readmission rate, length of stay and cost per age band, the bands the models use."""
    return readmission_by_age_band_of(ClinicalTables(spark, root).cohort())
