"""Reading raw clinical tables.

Parquet is read with the fixed schema's column names and checked against its
types, so a drifted file fails at load rather than deep inside a job. CSV is
bound by position with FAILFAST, as the records system exports it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources.csv_records import csv_records
from wardlens.sources.schemas import RAW_SCHEMAS

CLINICAL_TABLES = ("patients", "encounters", "conditions", "careplans", "medications", "observations")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet`` as stored."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_clinical(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw clinical table in its fixed schema; fails on a missing or mistyped column."""
    schema = RAW_SCHEMAS[name]
    df = read_table(spark, root, name)
    have = dict(df.dtypes)
    bad = [f.name for f in schema.fields
           if f.name not in have or have[f.name] != f.dataType.simpleString()]
    if bad:
        raise ValueError(f"{name}: columns missing or of the wrong type: {bad}")
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_typed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A raw CSV export bound by position to the table's fixed schema.

    The header is skipped, a value that does not fit its type fails the read,
    doubled quotes inside a quoted value are unescaped, and quoted values may
    hold line breaks. An empty field is null, "" is an empty text. A large file is
    read by many tasks.
    """
    options = {"mode": "FAILFAST", "escape": '"', "nullValue": "\u0000"}  # what an unquoted empty field is read as, unlike ""
    return csv_records(spark, path).select(F.from_csv("record", RAW_SCHEMAS[name].toDDL(), options).alias("row")).select("row.*")


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header, its types inferred from the data."""
    return spark.read.csv(path, header=True, inferSchema=True)
