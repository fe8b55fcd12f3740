import datetime as dt
from decimal import Decimal

import pytest

from helpers import assert_matches_sql, data_dir, duck
from wardlens.plans import features as fe
from wardlens.plans import reference_sql as R
from wardlens.sources.schemas import RAW_SCHEMAS


def D(m, d, y=2021):
    return dt.date(y, m, d)


def _rows(schema, rows):
    names = [f.name for f in schema.fields]
    return [tuple(r.get(n) for n in names) for r in rows]


@pytest.fixture(scope="module")
def worked(spark):
    """Two made-up patients: A with merging, touching and 30/31-day gaps, B born on a leap day."""
    P = RAW_SCHEMAS["patients"]
    patients = spark.createDataFrame(_rows(P, [
        {"id": "A", "birthdate": dt.date(1950, 3, 15), "gender": "M"},
        {"id": "B", "birthdate": dt.date(2000, 2, 29), "gender": "f"}]), P)
    E = RAW_SCHEMAS["encounters"]
    enc = [("e1", D(1, 1), D(1, 10), "A", 100), ("e2", D(1, 2), D(1, 3), "A", 10), ("e3", D(1, 5), D(1, 12), "A", 20),
           ("e4", D(1, 12), D(1, 15), "A", 30), ("e5", D(2, 14), D(2, 16), "A", 200), ("e6", D(3, 19), D(3, 20), "A", 400),
           ("e7", D(2, 1), D(2, 28), "B", 999)]
    rows = [{"id": i, "start_date": s, "stop_date": e, "patient_id": p, "encounter_class": "inpatient",
             "total_claim_cost": Decimal(c)} for i, s, e, p, c in enc]
    rows.append(dict(rows[0]))  # an exact repeat counts once
    rows += [{"id": f"ed{i}", "start_date": d, "stop_date": d, "patient_id": "a", "encounter_class": "emergency"}
             for i, d in enumerate([dt.date(2020, 7, 4), dt.date(2020, 7, 5), D(1, 1)])]
    encounters = spark.createDataFrame(_rows(E, rows), E)
    C = RAW_SCHEMAS["conditions"]
    spans = [(dt.date(2020, 12, 31), None), (D(1, 1), D(1, 16)), (D(1, 5), D(1, 14)), (D(1, 5), D(1, 15)),
             (D(1, 15), None), (D(1, 16), None)]
    conditions = spark.createDataFrame(_rows(C, [
        {"start_date": s, "stop_date": e, "patient_id": "A", "code": "44054006", "description": "Diabetes (Disorder)"}
        for s, e in spans]), C)
    M = RAW_SCHEMAS["medications"]
    medications = spark.createDataFrame(_rows(M, [
        {"start_date": s, "stop_date": e, "patient_id": "A", "code": "123"} for s, e in spans]), M)
    CP = RAW_SCHEMAS["careplans"]
    careplans = spark.createDataFrame(_rows(CP, [
        {"id": f"c{i}", "start_date": s, "stop_date": e, "patient_id": "A", "description": "Care PLAN"}
        for i, (s, e) in enumerate(spans)]), CP)
    O = RAW_SCHEMAS["observations"]
    obs = [(dt.date(2015, 1, 1), "6.1"), (D(1, 15), "6.5"), (D(1, 15), "7.2"), (D(1, 16), "9.9")]
    observations = spark.createDataFrame(_rows(O, [
        {"date": d, "patient_id": "A", "code": "4548-4", "value": v, "type": "numeric"} for d, v in obs]), O)
    cohort = fe.build_cohort(patients, encounters)
    return {"cohort": cohort, "encounters": encounters, "conditions": conditions, "medications": medications,
            "careplans": careplans, "observations": observations}


def test_merging_and_labels(worked):
    rows = {(r.patient_id, r.stay_start): r for r in worked["cohort"].collect()}
    a1 = rows[("a", D(1, 1))]
    assert (a1.stay_end, a1.total_stay_cost, a1.los, a1.age, a1.days_til_next_admission, a1.readmit_30d) == \
        (D(1, 15), Decimal("160.00"), 14, 70, 30, 1)
    a2 = rows[("a", D(2, 14))]
    assert (a2.total_stay_cost, a2.los, a2.days_til_next_admission, a2.readmit_30d) == (Decimal("200.00"), 2, 31, 0)
    a3 = rows[("a", D(3, 19))]
    assert (a3.age, a3.days_til_next_admission, a3.readmit_30d) == (71, None, 0)
    b = rows[("b", D(2, 1))]
    assert (b.age, b.los, b.gender_male, b.gender_female) == (20, 27, 0, 0)
    assert len(rows) == 4


def test_utilization_example(worked):
    u = {r.stay_id: r for r in fe.build_utilization(worked["cohort"], worked["encounters"], worked["careplans"]).collect()}
    c = {(r.patient_id, r.stay_start): r.stay_id for r in worked["cohort"].collect()}
    a1, a2, a3, b = (u[c[k]] for k in [("a", D(1, 1)), ("a", D(2, 14)), ("a", D(3, 19)), ("b", D(2, 1))])
    assert (a1.prior_admissions_180d, a1.days_since_last_admit, a1.cost_of_readmission) == (0, None, Decimal("200.00"))
    assert (a2.prior_admissions_180d, a2.days_since_last_admit, a2.had_prior_admission) == (1, 30, 1)
    assert (a3.prior_admissions_180d, a3.days_since_last_admit, a3.cost_of_readmission) == (2, 31, Decimal("0.00"))
    assert (b.prior_admissions_180d, b.cost_of_readmission) == (0, Decimal("0.00"))
    # ED visits 181, 180 and 0 days before admission: only the 180-day one counts.
    assert a1.ed_visits_180d == 1
    # Care plans starting 01-01 (stop 01-16) and 01-15 (open) qualify for the first stay.
    assert a1.has_post_discharge_careplan == 1


def test_boundaries_and_latest_lab(worked):
    first = worked["cohort"].where("stay_start = DATE'2021-01-01'").select("stay_id").first().stay_id
    k = {r.stay_id: r for r in fe.build_conditions(worked["cohort"], worked["conditions"],
                                                    worked["observations"]).collect()}[first]
    m = {r.stay_id: r for r in fe.build_medications(worked["cohort"], worked["medications"]).collect()}[first]
    assert k.active_conditions == 3 and m.active_medications == 3
    assert k.has_diabetes == 1
    assert k.latest_a1c == Decimal("7.200000") and k.has_recent_a1c == 1


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("cohort", R.READMISSION_COHORT_SQL), ("utilization_features", R.UTILIZATION_FEATURES_SQL),
    ("condition_features", R.CONDITION_FEATURES_SQL), ("medication_features", R.MEDICATION_FEATURES_SQL),
    ("model_features", R.MODEL_FEATURES_SQL)])
def test_tables_match_reference_sql(spark, sf, name, sql):
    root = data_dir(sf)
    tables = fe.all_feature_tables(fe.ClinicalTables(spark, root))
    assert_matches_sql(tables[name], duck(root), sql)


def test_horizons_match_and_nest(spark):
    root = data_dir("odd")
    t = fe.ClinicalTables(spark, root)
    h = fe.build_horizons(t.cohort(), t["encounters"])
    assert_matches_sql(h, duck(root), R.UTILIZATION_HORIZONS_SQL)
    bad = h.where("prior_admissions_90d > prior_admissions_180d OR prior_admissions_180d > prior_admissions_365d "
                  "OR ed_visits_90d > ed_visits_120d OR ed_visits_120d > ed_visits_180d "
                  "OR ed_visits_180d > ed_visits_365d")
    assert bad.count() == 0


def test_partition_count_does_not_change_results(spark):
    root = data_dir("sf0.001")
    t = fe.ClinicalTables(spark, root)
    a = fe.all_feature_tables(t)["model_features"]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = fe.all_feature_tables(fe.ClinicalTables(spark, root))["model_features"]
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_records_after_discharge_never_change_that_stay(spark):
    """Made-up records dated after each patient's last discharge leave those stays' inputs unchanged."""
    from pyspark.sql import functions as F

    root = data_dir("odd")
    t = fe.ClinicalTables(spark, root)
    before = fe.all_feature_tables(t)["model_features"]
    cohort = t.cohort()
    last = (cohort.where(F.col("stay_end").isNotNull()).groupBy("patient_id")
            .agg(F.max("stay_end").alias("z")))
    later = last.select(F.col("patient_id"), F.date_add("z", 1).alias("day"))

    def extra(name, **cols):
        schema = RAW_SCHEMAS[name]
        exprs = []
        for f in schema.fields:
            v = cols.get(f.name)
            exprs.append((v if v is not None else F.lit(None)).cast(f.dataType).alias(f.name))
        return later.select(*exprs)

    plus = {
        "conditions": t["conditions"].unionByName(extra(
            "conditions", start_date=F.col("day"), patient_id=F.col("patient_id"), code=F.lit("44054006"),
            description=F.lit("Late disorder"))),
        "medications": t["medications"].unionByName(extra(
            "medications", start_date=F.col("day"), patient_id=F.col("patient_id"), code=F.lit("1"))),
        "observations": t["observations"].unionByName(extra(
            "observations", date=F.col("day"), patient_id=F.col("patient_id"), code=F.lit("4548-4"),
            value=F.lit("99.9"), type=F.lit("numeric"))),
        "careplans": t["careplans"].unionByName(extra(
            "careplans", id=F.concat(F.lit("late-"), F.col("patient_id")), start_date=F.col("day"),
            patient_id=F.col("patient_id"), description=F.lit("late plan"))),
        "encounters": t["encounters"].unionByName(extra(
            "encounters", id=F.concat(F.lit("late-"), F.col("patient_id")), start_date=F.col("day"),
            stop_date=F.col("day"), patient_id=F.col("patient_id"), encounter_class=F.lit("emergency"))),
    }
    t2 = fe.ClinicalTables(spark, root)
    t2._cache.update(plus)
    after = fe.all_feature_tables(t2)["model_features"]
    last_ids = cohort.join(last, (cohort.patient_id == last.patient_id) & (cohort.stay_end == last.z), "left_semi")
    a = before.join(last_ids.select("stay_id"), "stay_id", "left_semi")
    b = after.join(last_ids.select("stay_id"), "stay_id", "left_semi")
    assert a.count() > 0
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_merging_is_idempotent_and_conserves_cost(spark):
    from pyspark.sql import functions as F

    from wardlens.operators.intervals import merge_intervals
    from wardlens.plans.cohort import distinct_encounters

    root = data_dir("odd")
    t = fe.ClinicalTables(spark, root)
    visits = distinct_encounters(t["encounters"], "inpatient", ("start_date", "stop_date", "total_claim_cost"))
    stays = merge_intervals(visits, "patient_id", "start_date", "stop_date", sums=("total_claim_cost",))
    again = merge_intervals(stays.withColumnRenamed("island_start", "start_date")
                                 .withColumnRenamed("island_end", "stop_date"),
                            "patient_id", "start_date", "stop_date", sums=("total_claim_cost",))
    assert sorted(map(tuple, stays.collect())) == sorted(map(tuple, again.collect()))
    def total(d):
        return d.agg(F.sum("total_claim_cost")).first()[0]

    assert total(stays) == total(visits)


BOUNDARY_ROWS = [
    # start, stop, active condition, active medication, chronic flag, care plan
    (dt.date(2020, 12, 31), None, 1, 1, 1, 0),
    (D(1, 1), D(1, 16), 1, 1, 1, 1),
    (D(1, 5), D(1, 14), 0, 0, 1, 0),
    (D(1, 5), D(1, 15), 1, 0, 1, 0),
    (D(1, 15), None, 0, 1, 0, 1),
    (D(1, 16), None, 0, 0, 0, 0),
]


@pytest.mark.parametrize("start,stop,cond,med,chronic,plan", BOUNDARY_ROWS)
def test_boundary_table_one_record_at_a_time(spark, worked, start, stop, cond, med, chronic, plan):
    """Each record alone, against the first stay of patient A (01-01 to 01-15)."""
    cohort = worked["cohort"].where("patient_id = 'a' AND stay_start = DATE'2021-01-01'")
    C, M, CP = RAW_SCHEMAS["conditions"], RAW_SCHEMAS["medications"], RAW_SCHEMAS["careplans"]
    conditions = spark.createDataFrame(_rows(C, [{"start_date": start, "stop_date": stop, "patient_id": "A",
                                                  "code": "88805009", "description": "Heart failure (disorder)"}]), C)
    medications = spark.createDataFrame(_rows(M, [{"start_date": start, "stop_date": stop, "patient_id": "A",
                                                   "code": "9"}]), M)
    careplans = spark.createDataFrame(_rows(CP, [{"id": "c", "start_date": start, "stop_date": stop,
                                                  "patient_id": "A", "description": "care plan"}]), CP)
    k = fe.build_conditions(cohort, conditions, worked["observations"].limit(0)).first()
    m = fe.build_medications(cohort, medications).first()
    u = fe.build_utilization(cohort, worked["encounters"].limit(0), careplans).first()
    assert (k.active_conditions, m.active_medications, k.has_heart_failure, u.has_post_discharge_careplan) == \
        (cond, med, chronic, plan)
