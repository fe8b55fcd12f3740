"""Point-in-time feature tables, one row per cohort stay.

Every feature is computed from what was recorded up to the stay's anchor day
(admission ``A`` or discharge ``Z``), with the boundaries below; they differ
per domain on purpose.

=============================  ===========================  ==================
feature                        record start or date         record stop
=============================  ===========================  ==================
prior_admissions_{h}d          A-h <= stay_start <= A-1     ignored
ed_visits_{h}d                 A-h <= start < A             ignored
active_conditions              start < Z                    null or >= Z
active_medications             start <= Z                   null or > Z
has_diabetes, has_heart_fail.  start < Z                    ignored
latest_a1c                     date <= Z                    --
has_post_discharge_careplan    A <= start <= Z              null or > Z
=============================  ===========================  ==================

All of them come from per-patient timeline sweeps (see
``wardlens.operators.temporal``): events are reduced to one row per patient and
day, then range-framed windows read the counts at each stay. Interval activity
is "opened before minus closed before", so no stay is ever joined to all of a
patient's records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens import config
from wardlens.functions import flag, mentions, norm_id, parse_plain_decimal
from wardlens.operators.temporal import day_number, timeline_aggregates
from wardlens.plans.cohort import build_cohort
from wardlens.session import work_dir
from wardlens.sources import materialize, read_clinical

_FOREVER = 1 << 30  # day number standing for an open-ended stop

UTILIZATION_COLUMNS = ["stay_id", "prior_admissions_180d", "ed_visits_180d", "days_since_last_admit",
                       "had_prior_admission", "has_post_discharge_careplan", "cost_of_readmission"]
CONDITION_COLUMNS = ["stay_id", "active_conditions", "has_heart_failure", "has_diabetes", "latest_a1c",
                     "has_recent_a1c"]
MEDICATION_COLUMNS = ["stay_id", "active_medications"]
MODEL_FEATURE_COLUMNS = ["stay_id", "patient_id", "age", "prior_admissions_180d", "ed_visits_180d",
                         "days_since_last_admit", "had_prior_admission", "los", "has_post_discharge_careplan",
                         "active_conditions", "has_diabetes", "has_heart_failure", "latest_a1c",
                         "has_recent_a1c", "active_medications", "readmit_30d"]
HORIZON_COLUMNS = (["stay_id"] + [f"prior_admissions_{h}d" for h in config.ADMISSION_HORIZONS]
                   + [f"ed_visits_{h}d" for h in config.ED_HORIZONS] + ["los"])


def emergency_visits_daily(encounters: DataFrame) -> DataFrame:
    """Emergency visits per patient and day; repeated rows of one visit count once.

    Rows sharing an id are copies, so counting distinct ids per day counts
    visits; Spark removes repeats map-side before the shuffle on (patient, day).
    """
    ed = (encounters.where((F.col("encounter_class") == config.EMERGENCY) & F.col("start_date").isNotNull()
                           & F.col("patient_id").isNotNull())
                    .select("id", norm_id("patient_id").alias("patient_id"), day_number("start_date").alias("d")))
    return ed.groupBy("patient_id", "d").agg(F.count_distinct("id").alias("_ed"))


def _stay_rows(cohort: DataFrame) -> DataFrame:
    return cohort.select("stay_id", "patient_id", "stay_start", "stay_end", "readmit_30d",
                         "days_til_next_admission", "total_stay_cost", "los",
                         day_number("stay_start").alias("d"), day_number("stay_end").alias("zd"))


def build_utilization(cohort: DataFrame, encounters: DataFrame, careplans: DataFrame,
                      lookback_days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Prior admissions and ED visits before admission, recency, care plan and readmission cost."""
    stays = _stay_rows(cohort)
    following = Window.partitionBy("patient_id").orderBy("d")
    anchors = stays.select(
        "stay_id", "patient_id", "d", "zd", "readmit_30d",
        F.lit(1).alias("_stay"),
        F.struct(F.col("d"), F.col("days_til_next_admission").alias("v")).alias("_prev"),
        F.lead("total_stay_cost").over(following).alias("_next_cost"),
        F.struct(F.col("d").alias("a"), F.col("zd").alias("z")).alias("_own"))
    ed = emergency_visits_daily(encounters)
    plans = (careplans.where(mentions("description", config.PLAN_WORD) & F.col("start_date").isNotNull()
                             & F.col("patient_id").isNotNull())
                      .select(norm_id("patient_id").alias("patient_id"), day_number("start_date").alias("d"),
                              F.coalesce(day_number("stop_date"), F.lit(_FOREVER)).alias("_cp_stop"))
                      .groupBy("patient_id", "d").agg(F.max("_cp_stop").alias("_cp_stop")))
    timeline = (anchors.unionByName(ed, allowMissingColumns=True)
                       .unionByName(plans, allowMissingColumns=True))
    w = Window.partitionBy("patient_id").orderBy("d")
    back = w.rangeBetween(-lookback_days, -1)
    swept = timeline.select(
        "*",
        F.coalesce(F.sum("_stay").over(back), F.lit(0)).cast("bigint").alias("prior_admissions_180d"),
        F.coalesce(F.sum("_ed").over(back), F.lit(0)).cast("bigint").alias("ed_visits_180d"),
        F.max("_prev").over(w.rangeBetween(Window.unboundedPreceding, -1)).alias("_prev_stay"),
        F.max("_own").over(w.rangeBetween(Window.unboundedPreceding, 0)).alias("_owner"))
    # A care plan belongs to the latest stay admitted on or before its start;
    # stays of a patient are disjoint, so that is the only stay it can start in.
    owner = F.col("_owner")
    cp_flag = F.when(F.col("_cp_stop").isNotNull() & owner.z.isNotNull() & (F.col("d") <= owner.z)
                     & (F.col("_cp_stop") > owner.z), 1)
    swept = swept.withColumn(
        "has_post_discharge_careplan",
        F.coalesce(F.max(cp_flag).over(Window.partitionBy("patient_id", owner.a)), F.lit(0)).cast("int"))
    prev_gap = F.col("_prev_stay").v
    return (swept.where(F.col("_stay") == 1)
            .select("stay_id", "prior_admissions_180d", "ed_visits_180d",
                    prev_gap.cast("int").alias("days_since_last_admit"),
                    flag(prev_gap.isNotNull()).alias("had_prior_admission"),
                    "has_post_discharge_careplan",
                    F.when(F.col("readmit_30d") == 1, F.col("_next_cost"))
                     .otherwise(F.lit(0)).cast("decimal(18,2)").alias("cost_of_readmission")))


def build_horizons(cohort: DataFrame, encounters: DataFrame,
                   admission_horizons=config.ADMISSION_HORIZONS, ed_horizons=config.ED_HORIZONS) -> DataFrame:
    """Prior admissions and ED visits over several look-back horizons, plus length of stay."""
    stays = _stay_rows(cohort).select("stay_id", "patient_id", "d", "los", F.lit(1).alias("_stay"))
    ed = emergency_visits_daily(encounters)
    sums = {f"prior_admissions_{h}d": ("_stay", -h, -1) for h in admission_horizons}
    sums.update({f"ed_visits_{h}d": ("_ed", -h, -1) for h in ed_horizons})
    out = timeline_aggregates(stays, ed, "patient_id", "d", sums=sums)
    return out.select("stay_id", *sums.keys(), "los")


def a1c_readings(observations: DataFrame, code: str = config.A1C_CODE) -> DataFrame:
    """Dated A1c readings as (patient_id, d, _a1c) where _a1c = struct(d, value).

    Values are trimmed and parsed as plain decimals; an unparseable value stays
    as a reading with a null value, so it still marks its date as the latest.
    """
    return (observations.where((F.col("code") == code) & F.col("date").isNotNull() & F.col("patient_id").isNotNull())
            .select(norm_id("patient_id").alias("patient_id"), day_number("date").alias("d"),
                    parse_plain_decimal("value").alias("_v"))
            .select("patient_id", "d", F.struct(F.col("d"), F.col("_v").alias("v")).alias("_a1c")))


def condition_events(conditions: DataFrame) -> DataFrame:
    """Opening and closing events of diagnoses, dated the day after they take effect.

    A diagnosis counts at discharge Z when it started strictly before Z, so its
    opening event sits on start+1 and the sweep can read everything on or
    before Z. A disorder stops counting once its stop is before Z; its closing
    event sits on greatest(start, stop)+1.
    """
    c = (conditions.where(F.col("start_date").isNotNull() & F.col("patient_id").isNotNull())
         .select(norm_id("patient_id").alias("patient_id"), day_number("start_date").alias("s"),
                 day_number("stop_date").alias("e"), "code",
                 F.coalesce(mentions("description", config.DISORDER_WORD), F.lit(False)).alias("dis")))
    opens = c.select("patient_id", (F.col("s") + 1).alias("d"),
                     flag(F.col("dis")).alias("_open"), F.lit(0).alias("_close"),
                     flag(F.col("code").isin(*config.DIABETES_CODES)).alias("_dm"),
                     flag(F.col("code").isin(*config.HEART_FAILURE_CODES)).alias("_hf"))
    closes = (c.where(F.col("dis") & F.col("e").isNotNull())
               .select("patient_id", (F.greatest("s", "e") + 1).alias("d"), F.lit(0).alias("_open"),
                       F.lit(1).alias("_close"), F.lit(0).alias("_dm"), F.lit(0).alias("_hf")))
    return opens.unionByName(closes)


def build_conditions(cohort: DataFrame, conditions: DataFrame, observations: DataFrame) -> DataFrame:
    """Active disorders at discharge, ever-diagnosed diabetes and heart failure, latest A1c."""
    anchors = _stay_rows(cohort).select("stay_id", "patient_id", F.col("zd").alias("d"))
    events = condition_events(conditions).unionByName(a1c_readings(observations), allowMissingColumns=True)
    upto = (None, 0)
    out = timeline_aggregates(
        anchors, events, "patient_id", "d",
        sums={"_opened": ("_open", *upto), "_closed": ("_close", *upto),
              "_dm_n": ("_dm", *upto), "_hf_n": ("_hf", *upto)},
        maxes={"_latest": ("_a1c", *upto)})
    latest = F.col("_latest").v.cast("decimal(18,6)")
    return out.select(
        "stay_id",
        (F.col("_opened") - F.col("_closed")).cast("bigint").alias("active_conditions"),
        flag(F.col("_hf_n") > 0).alias("has_heart_failure"),
        flag(F.col("_dm_n") > 0).alias("has_diabetes"),
        latest.alias("latest_a1c"),
        flag(latest.isNotNull()).alias("has_recent_a1c"))


def build_medications(cohort: DataFrame, medications: DataFrame) -> DataFrame:
    """Medication rows active on the day of discharge (repeats count each time)."""
    anchors = _stay_rows(cohort).select("stay_id", "patient_id", F.col("zd").alias("d"))
    m = (medications.where(F.col("code").isNotNull() & F.col("start_date").isNotNull()
                           & F.col("patient_id").isNotNull())
         .select(norm_id("patient_id").alias("patient_id"), day_number("start_date").alias("s"),
                 day_number("stop_date").alias("e")))
    opens = m.select("patient_id", F.col("s").alias("d"), F.lit(1).alias("_open"), F.lit(0).alias("_close"))
    closes = (m.where(F.col("e").isNotNull())
               .select("patient_id", F.greatest("s", "e").alias("d"), F.lit(0).alias("_open"),
                       F.lit(1).alias("_close")))
    out = timeline_aggregates(anchors, opens.unionByName(closes), "patient_id", "d",
                              sums={"_opened": ("_open", None, 0), "_closed": ("_close", None, 0)})
    return out.select("stay_id", (F.col("_opened") - F.col("_closed")).cast("bigint").alias("active_medications"))


def build_model_features(cohort: DataFrame, utilization: DataFrame, conditions: DataFrame,
                         medications: DataFrame) -> DataFrame:
    """The model-ready table: an allow-list of columns, one row per stay.

    The domain tables are narrow (one row per stay), so assembling them costs
    shuffles of stay-sized data only; each event table was already shuffled
    once, pre-aggregated, by its own sweep. Measured locally this beats one
    combined sweep of all event kinds, whose single window stage does all the
    sorting.

    ``days_til_next_admission`` and ``cost_of_readmission`` reveal the label and
    are never selected.
    """
    base = cohort.select("stay_id", "patient_id", "age", "los", "readmit_30d")
    joined = (base.join(utilization, "stay_id", "left")
                  .join(conditions, "stay_id", "left")
                  .join(medications, "stay_id", "left"))
    return joined.select(*MODEL_FEATURE_COLUMNS)


class ClinicalTables:
    """The six raw tables of one folder, read lazily once each; ``tables`` replaces those it names."""

    def __init__(self, spark: SparkSession, root: str, tables: dict | None = None):
        self.spark, self.root, self._cache = spark, root, dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_clinical(self.spark, self.root, name)
        return self._cache[name]

    def cohort(self) -> DataFrame:
        """The cohort plan, shared by every feature table of this folder.

        It is not stored: within one query adaptive execution reuses its
        identical shuffle stages, and storing it first would serialize work
        that otherwise overlaps with the event aggregations.
        """
        if "_cohort" not in self._cache:
            self._cache["_cohort"] = build_cohort(self["patients"], self["encounters"])
        return self._cache["_cohort"]


def all_feature_tables(t: ClinicalTables) -> dict:
    """Cohort, the three domain tables and the model-ready table, as lazy plans."""
    cohort = t.cohort()
    util = build_utilization(cohort, t["encounters"], t["careplans"])
    cond = build_conditions(cohort, t["conditions"], t["observations"])
    meds = build_medications(cohort, t["medications"])
    return {"cohort": cohort, "utilization_features": util, "condition_features": cond,
            "medication_features": meds, "model_features": build_model_features(cohort, util, cond, meds)}


def written_feature_tables(t: ClinicalTables, folder: str) -> dict:
    """The tables of ``all_feature_tables``, written under ``folder`` one after the other, the model-ready one last.

    Each is made from the written ones it rests on, so the cohort is merged and every event table swept only once.
    """
    cohort = t._cache["_cohort"] = materialize(t.cohort(), f"{folder}/cohort")
    written = {"cohort": cohort}
    plans = all_feature_tables(t)
    for name in ("utilization_features", "condition_features", "medication_features"):
        written[name] = materialize(plans[name], f"{folder}/{name}")
    written["model_features"] = materialize(build_model_features(*written.values()), f"{folder}/model_features")
    return written


def dated_model_features(t: "ClinicalTables") -> DataFrame:
    """The model-ready table plus ``year``, the calendar year of admission."""
    f = all_feature_tables(t)
    years = f["cohort"].select("stay_id", F.year("stay_start").alias("year"))
    return f["model_features"].join(years, "stay_id", "left")


def utilization_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: utilization features per stay from the raw tables under ``root``, written to ``out``."""
    t = ClinicalTables(spark, root)
    return materialize(build_utilization(t.cohort(), t["encounters"], t["careplans"]),
                       out or work_dir(spark, "utilization_features"))


def condition_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: condition features per stay from the raw tables under ``root``."""
    t = ClinicalTables(spark, root)
    return materialize(build_conditions(t.cohort(), t["conditions"], t["observations"]),
                       out or work_dir(spark, "condition_features"))


def medication_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: medication features per stay from the raw tables under ``root``."""
    t = ClinicalTables(spark, root)
    return materialize(build_medications(t.cohort(), t["medications"]), out or work_dir(spark, "medication_features"))


def utilization_horizons(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: look-back counts over several horizons per stay."""
    t = ClinicalTables(spark, root)
    return materialize(build_horizons(t.cohort(), t["encounters"]), out or work_dir(spark, "utilization_horizons"))


def model_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: the 16-column model-ready table from the raw tables under ``root``."""
    return materialize(all_feature_tables(ClinicalTables(spark, root))["model_features"],
                       out or work_dir(spark, "model_features"))
