"""Continuous ingestion of encounter rows as raw files land.

The stream is read from a landing folder in the raw encounter schema and
conformed (ids trimmed and lower-cased, payer and provider columns dropped).
Each row gets a SHA-256 digest of its whole raw content with ids normalized.
Spark's state store remembers every (id, digest), so a row delivered again,
however late, is dropped at the cost of the batch alone. Rows without an id go
to the quarantine; the rest are appended to the conformed table.

An id with two different rows is a conflict. Conflicts are found when the table
is read, as ids with more than one remembered row, so the result does not
depend on batch sizes, arrival order or restarts.

Each batch writes its own ``batch_id=N`` folders with overwrite, so a batch
replayed after a restart replaces its own output instead of doubling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions import norm_id
from wardlens.session import work_dir
from wardlens.sources.schemas import CONFORM_DROPS, ENCOUNTERS

KEPT = [f.name for f in ENCOUNTERS.fields if f.name not in CONFORM_DROPS["encounters"]]


def conform_stream(raw: DataFrame) -> DataFrame:
    """Conformed encounter columns plus ``_digest``, a SHA-256 of the whole raw row with ids normalized."""
    whole = raw.select(*[norm_id(f.name).alias(f.name) if f.name in ("id", "patient_id") else F.col(f.name)
                         for f in ENCOUNTERS.fields])
    parts = [F.coalesce(F.col(f.name).cast("string"), F.lit("\u0000")) for f in ENCOUNTERS.fields]
    return whole.select(*KEPT, F.sha2(F.concat_ws("\u0001", *parts), 256).alias("_digest"))


def write_batch(out: str):
    """The ``foreachBatch`` function writing one classified micro-batch under ``out``.

    Each batch replaces its own ``batch_id=N`` folders, so a replayed batch
    never doubles rows.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        rows.where(F.col("id").isNotNull()).write.mode("overwrite").parquet(f"{out}/conformed/batch_id={batch_id}")
        rows.where(F.col("id").isNull()).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        rows.unpersist()

    return handle


def start_encounter_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingestion query; with ``available_now`` it stops once the landing folder is drained."""
    reader = spark.readStream.schema(ENCOUNTERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fresh = conform_stream(reader.parquet(landing)).dropDuplicates(["id", "_digest"])
    writer = (fresh.writeStream.foreachBatch(write_batch(out.rstrip("/")))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _conflicting(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("id")


def ingested_encounters(spark: SparkSession, out: str) -> DataFrame:
    """The conformed encounters so far: one row per id, conflicting ids left out."""
    rows = spark.read.parquet(f"{out}/conformed").select(*KEPT)
    return rows.join(_conflicting(rows), "id", "left_anti")


def quarantined_encounters(spark: SparkSession, out: str) -> DataFrame:
    """Rows kept out of the table so far, with the reason: a null id, or an id that different rows share."""
    rows = spark.read.parquet(f"{out}/conformed").select(*KEPT)
    unnamed = spark.read.parquet(f"{out}/quarantine").select(*KEPT, F.lit("null id").alias("reason"))
    return rows.join(_conflicting(rows), "id", "left_semi").withColumn("reason", F.lit("conflicting id")) \
        .unionByName(unnamed)


def encounter_stream_ingest(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Job: stream the encounter files under ``root`` into the conformed table and return it."""
    out = (out or work_dir(spark, "encounter_stream")).rstrip("/")
    landing = f"{root.rstrip('/')}/encounters*.parquet"
    q = start_encounter_stream(spark, landing, out, f"{out}/_checkpoint", max_files_per_trigger)
    q.awaitTermination()
    return ingested_encounters(spark, out)
