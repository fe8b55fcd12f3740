"""Clinical and feature tables stored by patient, so that a delivery rewrites only what it touches.

Patients are dealt to a fixed number of buckets. Each delivery becomes a version
that holds new files for the buckets of its patients and a list that says which
version holds each bucket. The list is written last: a run that stopped is simply
started again, readers never see half a delivery, and the buckets of everybody
else stay where they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions import norm_id
from wardlens.operators.quality import with_keys, without_keys
from wardlens.plans.export import FEATURE_TABLES
from wardlens.plans.features import ClinicalTables, all_feature_tables, written_feature_tables
from wardlens.sources import CLINICAL_TABLES, is_complete, materialize
from wardlens.sources.schemas import RAW_SCHEMAS

BUCKETS = 16


def patient_column(table: str) -> str:
    """The column of a clinical table that names the patient."""
    return "id" if table == "patients" else "patient_id"


def bucket_of(patient: str) -> Column:
    """The bucket of a patient; rows of nobody share one."""
    return F.pmod(F.xxhash64(norm_id(patient)), F.lit(BUCKETS)).cast("int")


def feature_tables(spark: SparkSession, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The feature tables as plans over clinical tables by name."""
    tables = ClinicalTables(spark, "")
    tables._cache.update(raw)
    return all_feature_tables(tables)


def latest_version(spark: SparkSession, stored: str) -> int:
    """The number of the last finished version, -1 if there is none."""
    n = -1
    while is_complete(spark, f"{stored}/version={n + 1}/buckets"):
        n += 1
    return n


def stored_table(spark: SparkSession, stored: str, name: str, version: int | None = None) -> DataFrame:
    """One table as of a version (the latest by default), with the column ``bucket``."""
    version = latest_version(spark, stored) if version is None else version
    held: dict[int, list[int]] = {}
    for row in spark.read.parquet(f"{stored}/version={version}/buckets").collect():  # one row per bucket
        held.setdefault(row.version, []).append(row.bucket)
    if name in RAW_SCHEMAS:
        schema = RAW_SCHEMAS[name]
    else:
        schema = feature_tables(spark, {t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in CLINICAL_TABLES})[name].schema
    read = spark.read.schema(f"{schema.toDDL()}, bucket int")
    return reduce(DataFrame.unionByName, [read.parquet(f"{stored}/version={v}/{name}").filter(F.col("bucket").isin(b))
                                          for v, b in sorted(held.items())])


def _write_version(spark: SparkSession, stored: str, version: int, tables: dict[str, DataFrame], buckets: dict[int, int]) -> None:
    """Write ``tables`` (with a column bucket), then the list of buckets that completes the version."""
    for name, df in tables.items():
        df.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{stored}/version={version}/{name}")
    materialize(spark.createDataFrame(sorted(buckets.items()), "bucket int, version int").coalesce(1), f"{stored}/version={version}/buckets")


def _dealt(raw: dict[str, DataFrame], features: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All tables with the bucket of each row's patient."""
    place = features["cohort"].select("stay_id", bucket_of("patient_id").alias("bucket"))
    return {t: df.withColumn("bucket", bucket_of(patient_column(t))) for t, df in raw.items()} | {
        t: features[t].join(place, "stay_id") for t in FEATURE_TABLES}


def store_patients(spark: SparkSession, raw: dict[str, DataFrame], stored: str) -> None:
    """The first version: the six clinical tables of ``raw`` and the feature tables made from them."""
    stored = stored.rstrip("/")
    features = written_feature_tables(ClinicalTables(spark, "", raw), f"{stored}/version=0/computed")
    _write_version(spark, stored, 0, _dealt(raw, features), {b: 0 for b in range(BUCKETS)})


def merge_delivery(spark: SparkSession, stored: str, delivery: dict[str, DataFrame]) -> DataFrame:
    """Replace everything stored about the patients of ``delivery`` and show per patient what changed.

    ``delivery`` holds the six clinical tables with all records of its patients,
    new or known. A stored record that it no longer holds is gone. Features are
    computed for its patients alone. Returns patient_id, is_new, and the stays and
    readmissions before and after. The same delivery again changes no stored row.
    """
    stored = stored.rstrip("/")
    n = latest_version(spark, stored)
    named = [df.select(norm_id(patient_column(t)).alias("patient_id")) for t, df in delivery.items()]
    folder = f"{stored}/version={n + 1}"
    touched = materialize(reduce(DataFrame.unionByName, named).filter("patient_id IS NOT NULL").distinct(), f"{folder}/delivered")
    moved = [r.bucket for r in touched.select(bucket_of("patient_id").alias("bucket")).distinct().collect()]  # at most all buckets
    before = {t: stored_table(spark, stored, t, n) for t in (*CLINICAL_TABLES, *FEATURE_TABLES)}
    beside = {t: df.filter(F.col("bucket").isin(moved)) for t, df in before.items()}
    fresh = _dealt(delivery, written_feature_tables(ClinicalTables(spark, "", delivery), f"{folder}/computed"))

    known = materialize(with_keys(before["cohort"], "patient_id", touched, "patient_id"), f"{folder}/replaced")
    gone = known.select("stay_id")
    kept = {t: without_keys(beside[t], patient_column(t), touched, "patient_id") for t in CLINICAL_TABLES} | {
        t: beside[t].join(gone, "stay_id", "left_anti") for t in FEATURE_TABLES}
    places = {r.bucket: r.version for r in spark.read.parquet(f"{stored}/version={n}/buckets").collect()}
    _write_version(spark, stored, n + 1, {t: kept[t].unionByName(fresh[t].select(kept[t].columns)) for t in kept},
                   places | {b: n + 1 for b in moved})

    def counts(cohort: DataFrame, when: str) -> DataFrame:
        return cohort.groupBy("patient_id").agg(F.count(F.lit(1)).alias(f"stays_{when}"),
                                                F.count_if(F.col("readmit_30d") == 1).alias(f"readmissions_{when}"))

    after = with_keys(stored_table(spark, stored, "cohort", n + 1), "patient_id", touched, "patient_id")
    old = before["patients"].select(norm_id("id").alias("patient_id"), F.lit(0).alias("_new")).distinct()
    people = delivery["patients"].select(norm_id("id").alias("patient_id")).filter("patient_id IS NOT NULL").distinct()
    joined = people.join(old, "patient_id", "left").join(counts(known, "before"), "patient_id", "left").join(
        counts(after, "after"), "patient_id", "left")
    return joined.select("patient_id", F.coalesce("_new", F.lit(1)).alias("is_new"), *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stays_before", "stays_after", "readmissions_before", "readmissions_after")])
