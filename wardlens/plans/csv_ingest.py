"""Loading the records system's CSV export into typed tables, with control totals.

The totals are simple sums per column, so they can be compared with the
sender's own counts: they show at once whether rows or values were lost or
altered on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from wardlens.session import work_dir
from wardlens.sources import CLINICAL_TABLES, file_listing, is_complete, materialize, read_typed_csv

TOTAL = "decimal(38,16)"


def control_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Per column: rows, non-null values and their sum (characters for text, days since 1970 for dates)."""
    def amount(field):
        if isinstance(field.dataType, StringType):
            return F.char_length(field.name)
        if isinstance(field.dataType, DateType):
            return F.datediff(field.name, F.lit("1970-01-01").cast("date"))
        return F.col(field.name)

    rows = F.count(F.lit(1)).alias("row_count")
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.count(f.name).alias("non_null"),
                      F.sum(amount(f)).cast(TOTAL).alias("control_total")) for f in df.schema.fields]
    return df.agg(rows, F.array(*cells).alias("_cells")).select("row_count", F.explode("_cells").alias("_c")).select(
        F.lit(table_name).alias("table_name"), "_c.column_name", "row_count", "_c.non_null", "_c.control_total")


def raw_csv_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Job: load ``folder/<table>.csv`` (a file or a folder of files) for all six tables and return the control totals.

    Typed tables are written under ``out``, named so that every other job can
    start from there. A value that doesn't fit its column stops the load, and
    the table in question isn't written.
    """
    out = (out or work_dir(spark, "raw_csv_ingest")).rstrip("/")
    totals = None
    for name in CLINICAL_TABLES:
        table = materialize(read_typed_csv(spark, f"{folder.rstrip('/')}/{name}.csv", name), f"{out}/{name}.parquet")
        mine = control_totals(name, table)
        totals = mine if totals is None else totals.unionByName(mine)
    return totals


def typed_export(spark: SparkSession, folder: str, out: str) -> str:
    """Load the CSV export into ``out/typed`` and return that folder, for jobs that start from typed tables.

    A finished load of the same files is used again.
    """
    typed, files = f"{out.rstrip('/')}/typed", file_listing(spark, [f"{folder.rstrip('/')}/{t}.csv" for t in CLINICAL_TABLES])
    done = f"{typed}/loaded"
    if not (is_complete(spark, done) and spark.read.parquet(done).first()["files"] == files):
        raw_csv_ingest(spark, folder, typed)
        materialize(spark.createDataFrame([(files,)], "files string"), done)
    return typed
