"""Reports on outcomes: follow-up after discharge, patient groups, hospitals, and tables for outside researchers."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_same_rows, data_dir, duck
from wardlens.operators import evaluation as ev
from wardlens.plans import export, followup, hospitals, release, subgroups, worklist
from wardlens.plans import modeling as md


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_readmission_curve_matches_reference(spark, tmp_path, sf):
    got = followup.time_to_readmission(spark, data_dir(sf), str(tmp_path / "out"))
    assert_matches_sql(got, duck(data_dir(sf)), followup.TIME_TO_READMISSION_SQL)


def test_curve_counts_deaths_and_unfinished_follow_up_as_at_risk_only(spark):
    d = dt.date
    rows = [(1, d(2025, 1, 1), 2, None), (1, d(2025, 1, 1), 2, d(2025, 1, 2)), (1, d(2025, 12, 28), None, None),
            (1, d(2025, 1, 1), None, d(2025, 1, 1)), (1, None, None, None), (1, d(2025, 12, 31), None, None)]
    stays = spark.createDataFrame(rows, "g int, stay_end date, days_til_next_admission int, death_date date")
    got = followup.readmission_curve(followup.followed_stays(stays), "g", days=4).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 3, 0, 0.0), (2, 2, 1, 0.5), (3, 1, 0, 0.5), (4, 0, 0, 0.5)]
    assert followup.readmission_curve(followup.followed_stays(stays.limit(0)), "g").count() == 0


def test_totals_are_the_same_when_ranges_are_cut_twice(spark, monkeypatch):
    rng = np.random.default_rng(5)
    values = sorted(set(rng.exponential(size=3000).tolist()))
    rows = [(int(i % 3 == 0), v, int(i % 7)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g int, v double, m int")
    monkeypatch.setattr(ev, "FIRST_RANGES", 4)
    got = ev.running_totals(df, "v", ["m"], ["g"], bucket_rows=50, keep_bucket=True)
    assert got.groupBy("_bucket").count().agg(F.max("count")).first()[0] <= 100
    totals = {0: 0, 1: 0}
    expected = []
    for g, v, m in reversed(rows):
        totals[g] += m
        expected.append((g, v, m, totals[g]))
    assert_same_rows(got.drop("_bucket"), expected)


def test_priorities_follow_score_and_id_without_gaps(spark):
    rng = np.random.default_rng(6)
    rows = [(f"{rng.integers(1 << 40):010x}", dt.date(2024, int(rng.integers(1, 4)), 1), float(rng.choice([0.2, 0.3, 0.35])))
            for _ in range(2000)] + [("", dt.date(2024, 1, 1), 0.3), ("a", dt.date(2024, 1, 1), 0.3)]
    got = worklist.with_priority(spark.createDataFrame(rows, "stay_id string, discharge_month date, score double"))
    expected = []
    for month in {r[1] for r in rows}:
        ranked = sorted((r for r in rows if r[1] == month), key=lambda r: (-r[2], r[0]))
        expected += [(*r, i + 1) for i, r in enumerate(ranked)]
    assert_same_rows(got.select("stay_id", "discharge_month", "score", "priority"), expected)


def test_groups_are_measured_like_plain_loops(spark):
    rng = np.random.default_rng(7)
    rows = [(int(rng.random() < s), float(s), str(rng.choice(["f", "m", " "])), None)
            for s in np.round(rng.random(300) * 0.4, 2)]
    got = {(r.attribute, r.group_value): r for r in subgroups.subgroup_metrics(
        spark.createDataFrame(rows, "label int, score double, gender string, race string"), ["gender", "race"]).collect()}
    assert set(got) == {("all", "all"), ("gender", "f"), ("gender", "m"), ("gender", "unknown"), ("race", "unknown")}
    for (attribute, value), r in got.items():
        own = [x for x in rows if attribute != "gender" or (x[2].strip() or "unknown") == value]
        y, s = np.array([x[0] for x in own]), np.array([x[1] for x in own])
        above = (s[y == 1][:, None] > s[y == 0]) + 0.5 * (s[y == 1][:, None] == s[y == 0])
        ap = sum((s[y == 1] == t).sum() / y.sum() * y[s >= t].mean() for t in set(s))
        flagged = s >= 0.1
        assert (r.stays, r.readmissions) == (len(own), y.sum())
        want = (s.mean(), above.mean(), ap, ((s - y) ** 2).mean(), flagged.mean(), y[flagged].sum() / y.sum(), y[flagged].mean())
        assert tuple(r)[4:] == pytest.approx(want)


def test_a_stay_belongs_to_the_organization_of_its_last_visit(spark):
    d = dt.date
    visits = [("a", "p", d(2024, 1, 1), d(2024, 1, 5), "One"), ("b", "P ", d(2024, 1, 3), d(2024, 1, 5), " TWO"),
              ("c", "p", d(2024, 1, 4), None, "three"), ("d", "p", d(2024, 3, 1), None, None), ("e", "q", d(2024, 1, 1), None, "one")]
    encounters = spark.createDataFrame(
        [(*v, "inpatient") for v in visits], "id string, patient_id string, start_date date, stop_date date, organization_id string, encounter_class string")
    cohort = spark.createDataFrame([("s1", "p", d(2024, 1, 1)), ("s2", "p", d(2024, 3, 1))], "stay_id string, patient_id string, stay_start date")
    assert_same_rows(hospitals.stay_organizations(cohort, encounters), [("s1", "two"), ("s2", None)])


def test_expected_readmissions_add_up_to_those_observed(spark, tmp_path):
    rows = hospitals.hospital_readmission_ratio(spark, data_dir("odd"), str(tmp_path)).collect()
    assert sum(r.expected_readmissions for r in rows) == pytest.approx(sum(r.readmissions for r in rows))
    scored = spark.read.parquet(str(tmp_path / "scored_stays"))
    assert sum(r.stays for r in rows) == scored.count() == scored.select("stay_id").distinct().count()
    assert scored.groupBy("patient_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    none = spark.createDataFrame([], "organization_id string, label int, score double")
    assert hospitals.readmission_ratios(none).count() == 0


def test_released_tables_yield_the_same_features_without_any_id(spark, tmp_path):
    """The secret is made up for the test."""
    root, out = data_dir("odd"), tmp_path / "released"
    got = release.deidentified_release(spark, root, "demo", str(out))
    want = export.raw_to_model_features(spark, root, str(tmp_path / "inside"))
    hidden = ("stay_id", "patient_id", "age")
    assert_same_rows(got.drop(*hidden), [tuple(r) for r in want.drop(*hidden).collect()])
    ids = {v for t in ("patients", "encounters", "careplans") for v, in
           spark.read.parquet(f"{tmp_path}/inside/conformed/{t}").select("id").collect()}
    for t in release.INGEST_ORDER:
        table = spark.read.parquet(f"{out}/{t}")
        assert not set(table.columns) & set(release.IDENTIFYING) or t != "patients"
        for column in (c for c, kind in table.dtypes if kind == "string"):
            assert not ids & {r[0] for r in table.select(column).distinct().collect()}
