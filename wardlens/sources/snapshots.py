"""Written tables and partitioned CSV snapshots.

A snapshot folder is labelled ``year=YYYY/month=MM`` by the export run, not by
the data. A rerun for one month replaces that folder and leaves every other
month untouched. Reading filters on
the partition columns, so Spark lists and scans only the requested folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job committed (a _SUCCESS marker)."""
    fs, p = _fs_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(p))


def file_listing(spark: SparkSession, paths) -> str:
    """Names, sizes and times of the files behind ``paths``, as text: equal only while no file changes."""
    found = []
    for path in paths:
        fs, p = _fs_path(spark, path)
        found += [f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(p)]
    return "\n".join(sorted(found))


def materialize(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` and return the stored table.

    Overwrite replaces any partial output of an interrupted earlier attempt, so a
    rerun never doubles rows; reading the table back cuts the lineage.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def export_snapshot(df: DataFrame, root: str, year: int, month: int) -> str:
    """Write ``df`` as CSV with a header under ``root/year=YYYY/month=MM``.

    Returns the folder written. A rerun replaces that folder, also by an empty
    table, and leaves every other month untouched.
    """
    folder = f"{root.rstrip('/')}/year={int(year):04d}/month={int(month):02d}"
    df.drop("year", "month").write.mode("overwrite").option("header", True).csv(folder)
    return folder


def read_snapshot(spark: SparkSession, root: str, schema: StructType, year: int, month: int) -> DataFrame:
    """Rows of one export month, columns under ``schema``, year and month from the folders.

    The filter on the partition columns prunes every other folder before any file
    is opened. A month with no folder gives no rows.
    """
    full = StructType(list(schema.fields) + [StructField("year", IntegerType()),
                                             StructField("month", IntegerType())])
    fs, p = _fs_path(spark, root)
    if not fs.exists(p):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("header", True).csv(root)
    return df.where((F.col("year") == int(year)) & (F.col("month") == int(month)))


def read_partitioned(spark: SparkSession, root: str, fmt: str = "parquet", schema: StructType | None = None,
                     **keys) -> DataFrame:
    """A Hive-partitioned folder, filtered on partition keys so only they are scanned."""
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    if fmt == "csv":
        r = r.option("header", True)
    df = r.load(root)
    for k, v in keys.items():
        df = df.where(F.col(k) == F.lit(v))
    return df
