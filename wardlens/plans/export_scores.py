"""Scoring a CSV feature export from elsewhere, whose column types nobody declared."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.plans.modeling import LABEL, RAW_FEATURES, design_matrix, score_with
from wardlens.session import work_dir
from wardlens.sources import materialize, read_inferred_csv

KINDS = {"int": "whole number", "bigint": "whole number", "double": "decimal number"}
NEEDED = ("age", *RAW_FEATURES)


def inferred_kinds(export: DataFrame) -> dict[str, str]:
    """What each column of an export read with inferred types holds: whole number, decimal number or text."""
    return {c: "decimal number" if kind.startswith("decimal") else KINDS.get(kind, "text") for c, kind in export.dtypes}


def checked_inputs(export: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """``export`` with all model inputs as numbers; one without any value counts as null in every row.

    A missing input, or one that holds text, raises an error that names it.
    """
    missing = [c for c in NEEDED if c not in kinds]
    if missing:
        raise ValueError(f"the export lacks the columns {', '.join(missing)}")
    textual = [c for c in NEEDED if kinds[c] == "text"]
    if textual:
        filled = export.agg(*[F.count(c).alias(c) for c in textual]).first()
        wrong = [c for c in textual if filled[c]]
        if wrong:
            raise ValueError(f"not all values are numbers in the columns {', '.join(wrong)}")
    return export.withColumns({c: F.lit(None).cast("double") for c in textual})


def feature_export_scores(spark: SparkSession, export_path: str, model_path: str, out: str | None = None) -> DataFrame:
    """Job: score every row of the CSV export at ``export_path`` with the saved model: stay_id, label and score.

    Columns are found by their names. Their inferred types are written as the
    table ``column_types``, the scores as ``scores``.
    """
    out = (out or work_dir(spark, "feature_export_scores")).rstrip("/")
    guessed = read_inferred_csv(spark, export_path)
    kinds = inferred_kinds(guessed)
    materialize(spark.createDataFrame(list(kinds.items()), "column_name string, inferred_type string"), f"{out}/column_types")
    # Ids stay text, even if all of them look like numbers.
    declared = ", ".join(f"`{c}` {'string' if c in ('stay_id', 'patient_id') else kind}" for c, kind in guessed.dtypes)
    rows = checked_inputs(spark.read.schema(declared).csv(export_path, header=True), kinds)
    if "patient_id" not in rows.columns:
        rows = rows.withColumn("patient_id", F.lit(None).cast("string"))
    scores = score_with(PipelineModel.load(model_path), design_matrix(rows).withColumn("split", F.lit("export")))
    return materialize(scores.select("stay_id", LABEL, "score"), f"{out}/scores")
