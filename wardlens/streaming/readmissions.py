"""The list of 30-day readmissions, kept current while encounter rows stream in.

Rows may arrive years late or again, and a late row can lengthen a stay, join
two or add one in between. Spark's state store therefore remembers, for each
patient, every day on which a visit began and the latest stop of those visits.
That is all that merging visits into stays needs, it takes a few bytes a day,
and repeated rows don't change it. A batch costs the patients it names only.

Whenever the returns of a patient change, the batch writes them all, none
included, to its own ``batch_id=N`` folder. The current list is the newest entry
of each patient, so disproved returns vanish, and a batch replayed after a
restart replaces its own folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import config
from wardlens.functions import norm_id, stable_id
from wardlens.plans.reference_sql import COHORT_CTES
from wardlens.session import work_dir
from wardlens.sources import materialize, read_clinical
from wardlens.sources.schemas import ENCOUNTERS

OPEN = -(1 << 31)  # stands for the missing stop of an open visit; earlier than every day
STATE = "starts array<int>, stops array<int>"
CHANGES = "patient_id string, stay_starts array<int>, previous_starts array<int>, previous_ends array<int>"


def returns_of(days: dict, within: int = config.READMIT_DAYS) -> list:
    """(start, start of the stay before, its end) of every stay that began at most ``within`` days after another.

    ``days`` maps each day on which visits began to their latest stop; all days are numbers.
    """
    stays, reach = [], OPEN
    for start in sorted(days):
        if start > reach:
            stays.append([start, OPEN])
        stays[-1][1] = max(stays[-1][1], days[start])
        reach = max(reach, days[start])
    return [(later[0], *earlier) for earlier, later in zip(stays, stays[1:])
            if earlier[1] != OPEN and later[0] - earlier[1] <= within]


def update_patient(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Add a batch's visits to the patient's state; yields all returns if they changed."""
    days = dict(zip(*state.get)) if state.exists else {}
    before = returns_of(days)
    for chunk in chunks:
        for start, stop in chunk.groupby("start")["stop"].max().items():
            days[int(start)] = max(int(stop), days.get(int(start), OPEN))
    state.update((list(days.keys()), list(days.values())))
    now = returns_of(days)
    if now != before:
        columns = [list(c) for c in zip(*now)] or [[], [], []]
        yield pd.DataFrame({"patient_id": [key[0]], "stay_starts": [columns[0]], "previous_starts": [columns[1]],
                            "previous_ends": [columns[2]]})


def start_readmission_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the query; with ``available_now`` it stops once the landing folder is drained."""
    reader = spark.readStream.schema(ENCOUNTERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    visits = (reader.parquet(landing)
              .where((F.col("encounter_class") == config.INPATIENT) & F.col("start_date").isNotNull()
                     & F.col("patient_id").isNotNull())
              .select(norm_id("patient_id").alias("patient_id"), F.unix_date("start_date").alias("start"),
                      F.coalesce(F.unix_date("stop_date"), F.lit(OPEN)).alias("stop")))
    changes = visits.groupBy("patient_id").applyInPandasWithState(update_patient, CHANGES, STATE, "update", "NoTimeout")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")

    writer = changes.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_readmissions(patients: DataFrame, out: str) -> DataFrame:
    """The readmissions of known patients, as of the last finished batch."""
    changes = patients.sparkSession.read.schema(f"{CHANGES}, batch_id long").parquet(f"{out}/changes")
    newest = changes.groupBy("patient_id").agg(
        F.max_by(F.arrays_zip("stay_starts", "previous_starts", "previous_ends"), "batch_id").alias("_returns"))
    listed = newest.select("patient_id", F.inline("_returns")).select("patient_id", *[
        F.date_from_unix_date(number).alias(day) for number, day in
        (("stay_starts", "stay_start"), ("previous_starts", "_previous_start"), ("previous_ends", "previous_stay_end"))])
    known = patients.select(norm_id("id").alias("patient_id"))
    return listed.join(known, "patient_id", "left_semi").select(
        stable_id("patient_id", "stay_start").alias("stay_id"), "patient_id", "stay_start",
        stable_id("patient_id", "_previous_start").alias("previous_stay_id"), "previous_stay_end",
        F.datediff("stay_start", "previous_stay_end").alias("days_since_discharge"))


def readmission_stream(spark: SparkSession, root: str, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Job: stream the encounter files under ``root`` and return the list of readmissions they end with."""
    out = (out or work_dir(spark, "readmission_stream")).rstrip("/")
    start_readmission_stream(spark, f"{root.rstrip('/')}/encounters*.parquet", out, f"{out}/_checkpoint",
                             max_files_per_trigger).awaitTermination()
    return materialize(current_readmissions(read_clinical(spark, root, "patients"), out), f"{out}/readmissions")


READMISSION_STREAM_SQL = f"""WITH {COHORT_CTES},
ordered AS (
  SELECT *, lag(stay_id) OVER w AS previous_stay_id, lag(stay_end) OVER w AS previous_stay_end,
         lag(readmit_30d) OVER w AS returned
  FROM cohort WINDOW w AS (PARTITION BY patient_id ORDER BY stay_start)
)
SELECT stay_id, patient_id, stay_start, previous_stay_id, previous_stay_end,
       CAST(stay_start - previous_stay_end AS INTEGER) AS days_since_discharge
FROM ordered WHERE returned = 1"""
