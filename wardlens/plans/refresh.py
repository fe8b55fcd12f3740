"""Bringing stored feature tables up to date after a delivery of new raw records.

A new record can change earlier stays of its patient, and no others. So only
patients named in the delivery are computed again, from all their records; the
rows of everybody else are taken over from the stored tables. Each update is a
new version folder whose last table completes it: a run that stopped is simply
started again, and readers never see half an update.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions import norm_id
from wardlens.operators.quality import with_keys
from wardlens.plans.export import FEATURE_TABLES
from wardlens.plans.features import ClinicalTables, written_feature_tables
from wardlens.sources import is_complete, materialize


def _latest(spark: SparkSession, stored: str) -> int:
    n = 0
    while is_complete(spark, f"{stored}/version={n + 1}/model_features"):
        n += 1
    return n


def store_features(spark: SparkSession, raw: dict, stored: str) -> DataFrame:
    """The first version of the feature tables, from raw tables by name."""
    return written_feature_tables(ClinicalTables(spark, "", raw), f"{stored.rstrip('/')}/version=0")["model_features"]


def refresh_features(spark: SparkSession, stored: str, earlier: dict, delivery: dict) -> DataFrame:
    """Write the next version and return its model-ready rows with ``change``: new, changed or same.

    ``earlier`` holds the raw tables that the stored features were made from,
    ``delivery`` the new rows of any of them. A delivery given again changes nothing.
    What was computed again stays apart under ``recomputed`` in the version's folder.
    """
    stored = stored.rstrip("/")
    n = _latest(spark, stored)
    old = {name: spark.read.parquet(f"{stored}/version={n}/{name}") for name in FEATURE_TABLES}
    version = f"{stored}/version={n + 1}"
    named = [df.select(norm_id("patient_id").alias("patient_id")) for df in delivery.values()]
    touched = materialize(reduce(DataFrame.unionByName, named).distinct(), f"{version}/delivered")
    raw = {name: df if name == "patients" else with_keys(
        df.unionByName(delivery[name]) if name in delivery else df, "patient_id", touched, "patient_id")
        for name, df in earlier.items()}
    fresh = written_feature_tables(ClinicalTables(spark, "", raw), f"{version}/recomputed")
    replaced = materialize(with_keys(old["cohort"], "patient_id", touched, "patient_id").select("stay_id"), f"{version}/replaced")
    # The model-ready table comes last, since it completes the version.
    updated = [materialize(old[name].join(replaced, "stay_id", "left_anti").unionByName(fresh[name]), f"{version}/{name}")
               for name in FEATURE_TABLES][-1]
    columns = updated.columns
    before = old["model_features"].select(F.col("stay_id").alias("_id"), F.struct(*columns).alias("_before"))
    same = F.struct(*columns).eqNullSafe(F.col("_before"))
    change = F.when(F.col("_id").isNull(), "new").when(same, "same").otherwise("changed")
    return updated.join(before, F.col("stay_id") == F.col("_id"), "left").select(*columns, change.alias("change"))
