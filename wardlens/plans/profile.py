"""Exploratory profile of the feature tables, as report tables.

Each job reads the raw tables, builds the feature tables and returns one
profile table; ``feature_profile_report`` writes all of them at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import profiling as pr
from wardlens.plans.features import (
    ClinicalTables,
    all_feature_tables,
    build_conditions,
    build_horizons,
)
from wardlens.session import stored_once, work_dir
from wardlens.sources import materialize

MODEL_INPUTS = ["age", "prior_admissions_180d", "ed_visits_180d", "days_since_last_admit", "had_prior_admission",
                "los", "has_post_discharge_careplan", "active_conditions", "has_diabetes", "has_heart_failure",
                "latest_a1c", "has_recent_a1c", "active_medications"]
BOX_FEATURES = ["los", "total_stay_cost", "prior_admissions_180d", "ed_visits_180d", "active_conditions",
                "latest_a1c", "active_medications"]
OUTCOME_MEANS = ["prior_admissions_90d", "prior_admissions_180d", "prior_admissions_365d", "ed_visits_90d",
                 "ed_visits_120d", "ed_visits_180d", "ed_visits_365d", "has_diabetes", "has_heart_failure"]
QUANTILE_FRACTIONS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _features(spark, root):
    return all_feature_tables(ClinicalTables(spark, root))


def _stored_model_features(spark, root) -> DataFrame:
    """The model-ready table stored once, for profiles that read it in several passes."""
    return stored_once(_features(spark, root)["model_features"])


def describe_of(mf: DataFrame) -> DataFrame:
    numeric = [c for c in mf.columns if c not in ("stay_id", "patient_id")]
    return pr.describe(mf, numeric=numeric, text=["stay_id", "patient_id"])


def box_stats_of(f: dict) -> DataFrame:
    mf = f["model_features"].drop("los")
    stays = f["cohort"].select("stay_id", "readmit_30d", "los", "total_stay_cost").join(
        mf.drop("readmit_30d"), "stay_id", "left")
    return pr.box_stats(stays, "readmit_30d", BOX_FEATURES)


def means_of(f: dict, horizons: DataFrame) -> DataFrame:
    stays = (f["cohort"].select("stay_id", "readmit_30d").join(horizons, "stay_id", "left")
                   .join(f["condition_features"].select("stay_id", "has_diabetes", "has_heart_failure"),
                         "stay_id", "left"))
    return pr.means_by(stays, "readmit_30d", OUTCOME_MEANS)


def shapes_of(f: dict) -> DataFrame:
    return pr.table_shapes({"readmission_cohort": f["cohort"], "utilization_features": f["utilization_features"],
                            "condition_features": f["condition_features"],
                            "medication_features": f["medication_features"], "model_features": f["model_features"]})


def profile_tables(spark: SparkSession, root: str) -> dict:
    """Every profile table for the raw tables under ``root``, as lazy plans."""
    t = ClinicalTables(spark, root)
    f = all_feature_tables(t)
    # Nine of the tables read the model-ready table: store it once.
    f["model_features"] = stored_once(f["model_features"])
    return profile_of(f, build_horizons(f["cohort"], t["encounters"]))


def profile_of(f: dict, horizons: DataFrame) -> dict:
    """Every profile table from the feature tables and the look-back horizons, as lazy plans."""
    mf = f["model_features"]
    return {
        "table_shapes": shapes_of(f),
        "describe_features": describe_of(mf),
        "class_balance": pr.class_balance(mf, "readmit_30d"),
        "feature_missingness": pr.missingness(mf),
        "age_histogram": pr.histogram(mf, "age", 30),
        "gender_flag_totals": pr.flag_totals(f["cohort"], ["gender_male", "gender_female"]),
        "box_stats_by_outcome": box_stats_of(f),
        "means_by_outcome": means_of(f, horizons),
        "target_correlation": pr.target_correlation(mf, "readmit_30d", MODEL_INPUTS),
        "correlation_matrix": pr.correlation_matrix(mf, MODEL_INPUTS + ["readmit_30d"]),
        "approx_feature_quantiles": pr.approx_quantiles(mf, MODEL_INPUTS, QUANTILE_FRACTIONS),
    }


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    """Job: summary statistics for every column of the model-ready table."""
    return describe_of(_stored_model_features(spark, root))


def feature_missingness(spark: SparkSession, root: str) -> DataFrame:
    """Job: share of nulls per column of the model-ready table, where any."""
    return pr.missingness(_features(spark, root)["model_features"])


def age_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Job: thirty equal-width bins of age at discharge, empty bins kept."""
    return pr.histogram(_stored_model_features(spark, root), "age", 30)


def gender_flag_totals(spark: SparkSession, root: str) -> DataFrame:
    """Job: totals of the gender flags over stays."""
    return pr.flag_totals(ClinicalTables(spark, root).cohort(), ["gender_male", "gender_female"])


def box_stats_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Job: box-plot statistics by readmission outcome."""
    f = _features(spark, root)
    f["model_features"] = stored_once(f["model_features"])
    return box_stats_of(f)


def means_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Job: mean utilization over several horizons and disease prevalence by outcome."""
    t = ClinicalTables(spark, root)
    cohort = t.cohort()
    f = {"cohort": cohort, "condition_features": build_conditions(cohort, t["conditions"], t["observations"])}
    return means_of(f, build_horizons(cohort, t["encounters"]))


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Job: Pearson correlation of each model input with the label."""
    return pr.target_correlation(_features(spark, root)["model_features"], "readmit_30d", MODEL_INPUTS)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Job: Pearson correlation of every pair of numeric model columns."""
    return pr.correlation_matrix(_features(spark, root)["model_features"], MODEL_INPUTS + ["readmit_30d"])


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Job: approximate percentiles of every model input."""
    return pr.approx_quantiles(_features(spark, root)["model_features"], MODEL_INPUTS, QUANTILE_FRACTIONS)


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Job: rows, columns and column types of the five feature tables."""
    return shapes_of(_features(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Job: stays per label value with the positive rate."""
    return pr.class_balance(_features(spark, root)["model_features"], "readmit_30d")


# Reading order of the profile files; every profile table is bounded by the column count.
PROFILE_ORDER = {
    "table_shapes": ["table_name", "position"], "describe_features": ["column_name"],
    "class_balance": ["readmit_30d"], "feature_missingness": ["-pct_missing", "column_name"],
    "age_histogram": ["bin"], "gender_flag_totals": ["flag"], "box_stats_by_outcome": ["feature", "readmit_30d"],
    "means_by_outcome": ["readmit_30d", "feature"], "target_correlation": ["abs_rank"],
    "correlation_matrix": ["feature_a", "feature_b"], "approx_feature_quantiles": ["column_name", "fraction"],
}


def write_profile(tables: dict, out: str) -> DataFrame:
    """Write each profile table as CSV under ``out/<name>``, in reading order, and list what was written."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        path = f"{out.rstrip('/')}/{name}"
        pr.ordered(df, PROFILE_ORDER.get(name, [])).coalesce(1).write.mode("overwrite").option("header", True).csv(path)
        rows.append((name, path))
    listing = spark.createDataFrame(rows, "report string, path string")
    counts = None
    for name, path in rows:
        c = (spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("report"), "rows"))
        counts = c if counts is None else counts.unionByName(c)
    return listing.join(counts, "report")


def feature_profile_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: write the full exploratory profile as CSV report tables; returns the listing."""
    return write_profile(profile_tables(spark, root), out or work_dir(spark, "feature_profile"))


STORED_TABLES = ("readmission_cohort", "utilization_features", "utilization_horizons", "condition_features",
                 "medication_features", "model_features")
# What tells the rows of each report apart.
REPORT_KEYS = {
    "table_shapes": ["table_name", "column_name"], "class_balance": ["readmit_30d"], "feature_missingness": ["column_name"],
    "describe_features": ["column_name"], "age_histogram": ["bin"], "gender_flag_totals": ["flag"],
    "box_stats_by_outcome": ["feature", "readmit_30d"], "means_by_outcome": ["readmit_30d", "feature"],
    "target_correlation": ["feature"], "correlation_matrix": ["feature_a", "feature_b"],
}


def listed_numbers(tables: dict, keys: dict) -> DataFrame:
    """(report, item, metric, value): every number of the reports, with each row's key as text."""
    flat = None
    for report, key in keys.items():
        df = tables[report]
        metrics = [c for c, kind in df.dtypes if c not in key and kind != "string"]
        item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in key])
        rows = df.select(item.alias("item"), *[F.col(c).cast("double").alias(c) for c in metrics]) \
            .unpivot(["item"], metrics, "metric", "value").select(F.lit(report).alias("report"), "item", "metric", "value")
        flat = rows if flat is None else flat.unionByName(rows)
    return flat


def stored_feature_profile(spark: SparkSession, stored: str, out: str | None = None) -> DataFrame:
    """Job: the profile from the feature tables stored under ``stored``, never from raw records.

    Each report is written as a table under ``out``; the result lists their numbers.
    """
    f = {name: spark.read.parquet(f"{stored.rstrip('/')}/{name}") for name in STORED_TABLES}
    f["cohort"] = f["readmission_cohort"]
    tables = {name: df for name, df in profile_of(f, f["utilization_horizons"]).items() if name in REPORT_KEYS}
    out = (out or work_dir(spark, "stored_feature_profile")).rstrip("/")
    return listed_numbers({name: materialize(df, f"{out}/{name}") for name, df in tables.items()}, REPORT_KEYS)
