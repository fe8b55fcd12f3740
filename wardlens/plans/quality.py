"""Data-quality jobs over the raw clinical tables, and the patient cascade delete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions import norm_id
from wardlens.operators import quality as q
from wardlens.sources import CLINICAL_TABLES, materialize, read_clinical
from wardlens.sources.schemas import RAW_KEYS, REFERENCES
from wardlens.session import work_dir

CHILD_TABLES = ("conditions", "careplans", "medications", "observations")


def _union(dfs):
    out = None
    for d in dfs:
        out = d if out is None else out.unionByName(d)
    return out


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Job: null or shared keys of the keyed raw tables."""
    return _union([q.key_violations(read_clinical(spark, root, t), k, t) for t, k in RAW_KEYS.items()])


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Job: non-null patient and encounter references that name no existing row."""
    tables = {t: read_clinical(spark, root, t) for t in CLINICAL_TABLES}
    return _union([q.orphan_values(tables[c], col, tables[p], "id", c) for c, col, p in REFERENCES])


def lab_value_violations(spark: SparkSession, root: str) -> DataFrame:
    """Job: numeric observations whose value is missing or not a plain decimal."""
    obs = read_clinical(spark, root, "observations")
    return q.invalid_numbers(obs, "value", by=["code"]).select("code", "value", F.col("row_count").cast("bigint"))


def cascade_delete(tables: dict, patient_ids: DataFrame, out: str) -> DataFrame:
    """Remove patients, their encounters and every dependent row; write the kept rows.

    ``patient_ids`` has one column ``id`` (normalized on use). Child rows go
    when their patient is removed or their encounter is. The kept rows are
    written unchanged as a new snapshot under ``out/<table>.parquet`` (readable
    by the same reader as the raw tables); the input tables
    are never touched, so the previous snapshot stays readable throughout.
    Returns rows before, removed and after per table.
    """
    spark = patient_ids.sparkSession
    ids = patient_ids.select(norm_id("id").alias("id")).where(F.col("id").isNotNull()).distinct()
    enc = tables["encounters"]
    gone_enc = q.with_keys(enc, "patient_id", ids, "id").select(norm_id("id").alias("id")).distinct()
    kept = {
        "patients": q.without_keys(tables["patients"], "id", ids, "id"),
        "encounters": q.without_keys(enc, "patient_id", ids, "id"),
    }
    for t in CHILD_TABLES:
        kept[t] = q.without_keys(q.without_keys(tables[t], "patient_id", ids, "id"), "encounter_id", gone_enc, "id")
    rows = []
    for t in CLINICAL_TABLES:
        before = tables[t].count()
        after = materialize(kept[t], f"{out.rstrip('/')}/{t}.parquet").count()
        rows.append((t, before, before - after, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def patient_cascade_delete(spark: SparkSession, root: str, out: str | None = None,
                           died_before: str = "2018-01-01") -> DataFrame:
    """Job: remove every patient who died before ``died_before``, with all their records."""
    tables = {t: read_clinical(spark, root, t) for t in CLINICAL_TABLES}
    ids = tables["patients"].where(F.col("death_date") < F.lit(died_before).cast("date")).select("id")
    return cascade_delete(tables, ids, out or work_dir(spark, "cascade_delete"))
