"""Clinical tables for outside researchers, without direct identifiers.

Ids become keyed digests, so records of a patient still belong together, and all
dates of a patient move back by the same number of days, so stay lengths, gaps
and look-back windows survive. Whoever lacks the secret can undo neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from wardlens.plans.features import ClinicalTables, all_feature_tables
from wardlens.plans.ingest import INGEST_ORDER, ingest, read_conformed
from wardlens.session import work_dir
from wardlens.sources import materialize, read_clinical

# Columns of patients that name a person or a place they live in.
IDENTIFYING = ("ssn", "drivers", "passport", "prefix", "first_name", "middle_name", "last_name", "suffix", "maiden",
               "birthplace", "address", "city", "county", "fips", "zip", "lat", "lon")
# Tables whose own id stands for a patient, a visit or a care plan; other row ids carry nothing.
KEYED = ("patients", "encounters", "careplans")


def pseudonym(secret: str, identifier: str) -> Column:
    """Lower-case hex SHA-256 of the secret, a colon and the id; null stays null."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), F.col(identifier)), 256)


def shift_days(secret: str, patient: str) -> Column:
    """1 to 365 days, the same for all records of a patient."""
    digest = F.sha2(F.concat(F.lit(f"{secret}:shift:"), F.col(patient)), 256)
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 365 + 1).cast("int")


def released(name: str, table: DataFrame, secret: str) -> DataFrame:
    """One conformed table as it may leave the house; rows without a patient are left out."""
    patient = "id" if name == "patients" else "patient_id"
    ids = {"patient_id", "encounter_id"} | ({"id"} if name in KEYED else set())
    columns = []
    for field in table.schema.fields:
        if name == "patients" and field.name in IDENTIFYING:
            continue
        value = F.col(field.name)
        if field.name in ids:
            value = pseudonym(secret, field.name)
        elif isinstance(field.dataType, DateType):
            value = F.date_sub(value, shift_days(secret, patient))
        columns.append(value.alias(field.name))
    return table.where(F.col(patient).isNotNull()).select(*columns)


def deidentified_release(spark: SparkSession, root: str, secret: str, out: str | None = None) -> DataFrame:
    """Job: write the six released tables to ``out`` and return the model-ready table computed from them alone.

    The conformed tables they are made from keep their ids and stay in the work folder, apart from ``out``.
    """
    out = (out or work_dir(spark, "deidentified_release")).rstrip("/")
    inside = work_dir(spark, "before_release")
    ingest({t: read_clinical(spark, root, t) for t in INGEST_ORDER}, inside)
    tables = {t: materialize(released(t, read_conformed(spark, inside, t), secret), f"{out}/{t}") for t in INGEST_ORDER}
    features = all_feature_tables(ClinicalTables(spark, out, tables))["model_features"]
    return materialize(features, work_dir(spark, "released_model_features"))
