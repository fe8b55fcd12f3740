"""Model-ready snapshots and the restartable raw-to-features pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.plans.csv_ingest import typed_export
from wardlens.plans.features import ClinicalTables, all_feature_tables, build_model_features
from wardlens.plans.ingest import INGEST_ORDER, ingest
from wardlens.session import work_dir
from wardlens.sources import export_snapshot, file_listing, is_complete, materialize, read_clinical, read_snapshot

FEATURE_TABLES = ("cohort", "utilization_features", "condition_features", "medication_features", "model_features")


def snapshot_schema(model_features: DataFrame) -> StructType:
    """Declared types of the exported columns, to read the CSV text back exactly."""
    return model_features.schema


def export_model_features(model_features: DataFrame, root: str, year: int, month: int) -> DataFrame:
    """Write the snapshot for one run label and return that folder read back."""
    export_snapshot(model_features, root, year, month)
    return read_snapshot(model_features.sparkSession, root, snapshot_schema(model_features), year, month)


def model_features_export(spark: SparkSession, root: str, out: str | None = None,
                          year: int = 2026, month: int = 6) -> DataFrame:
    """Job: export the model-ready table as CSV under year=YYYY/month=MM and read it back."""
    mf = all_feature_tables(ClinicalTables(spark, root))["model_features"]
    return export_model_features(mf, out or work_dir(spark, "model_features_export"), year, month)


class _Conformed(ClinicalTables):
    """The conformed tables written by ingestion, read like raw tables."""

    def __getitem__(self, name):
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.root}/conformed/{name}")
        return self._cache[name]


def run_model_features(spark: SparkSession, root: str, out: str, year: int, month: int) -> DataFrame:
    """Ingest, cohort, domain features, assembly and export, restartable step by step.

    Each step writes its tables under ``out`` with overwrite. A step whose
    outputs all committed (a _SUCCESS marker) is skipped on a rerun; a step cut
    short is redone from scratch, so a stopped run started again ends with the
    same tables as one clean run. Finished steps count only while the raw files
    are the ones they were made from. Every step is deterministic, including the
    stay ids. Returns model_features as written.
    """
    out = out.rstrip("/")
    files = file_listing(spark, [f"{root.rstrip('/')}/{t}.parquet" for t in INGEST_ORDER])
    same_input = (is_complete(spark, f"{out}/input")
                  and spark.read.parquet(f"{out}/input").first()["files"] == files)
    conformed = [f"{out}/conformed/{t}" for t in INGEST_ORDER] + [f"{out}/quarantine/{t}" for t in INGEST_ORDER]
    if not (same_input and all(is_complete(spark, p) for p in conformed + [f"{out}/ingest_summary"])):
        summary = ingest({t: read_clinical(spark, root, t) for t in INGEST_ORDER}, out)
        materialize(summary, f"{out}/ingest_summary")
    t = _Conformed(spark, out)
    plans = all_feature_tables(t)
    written = {}
    for name in FEATURE_TABLES:
        path = f"{out}/features/{name}"
        if name == "model_features":
            # Assembled from the domain tables already written, instead of sweeping again.
            plans[name] = build_model_features(*(written[n] for n in FEATURE_TABLES[:4]))
        if not (same_input and is_complete(spark, path)):
            materialize(plans[name], path)
        written[name] = spark.read.parquet(path)
        if name == "cohort":
            # Later steps read the stored cohort instead of recomputing it.
            t._cache["_cohort"] = written[name]
            plans = all_feature_tables(t)
    # Written last: a run stopped half-way through new input starts over.
    materialize(spark.createDataFrame([(files,)], "files string"), f"{out}/input")
    export_root = f"{out}/export"
    export_snapshot(written["model_features"], export_root, year, month)
    return written["model_features"]


def raw_to_model_features(spark: SparkSession, root: str, out: str | None = None,
                          year: int = 2026, month: int = 6, csv: bool = False) -> DataFrame:
    """Job: the whole raw-to-model-features run; returns the model-ready rows.

    With ``csv`` the raw tables are the records system's CSV files under ``root``.
    """
    out = out or work_dir(spark, "raw_to_model_features")
    return run_model_features(spark, typed_export(spark, root, out) if csv else root, out, year, month)
