import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, data_dir, duck
from wardlens.operators import profiling as pr
from wardlens.operators import quality as q
from wardlens.plans import overview as ov
from wardlens.plans import profile as pf
from wardlens.plans import quality as ql
from wardlens.plans import quality_sql as QS
from wardlens.plans import report_sql as RS
from wardlens.plans.features import ClinicalTables, all_feature_tables


@pytest.fixture(scope="module")
def mf_pdf(spark):
    mf = all_feature_tables(ClinicalTables(spark, data_dir("odd")))["model_features"]
    return mf, mf.toPandas()


def test_describe_matches_pandas(mf_pdf):
    mf, pdf = mf_pdf
    d = {r.column_name: r for r in pf.describe_of(mf).collect()}
    for c in ["age", "los", "latest_a1c", "active_medications"]:
        s = pdf[c].astype(float).dropna()
        r = d[c]
        assert r["count"] == len(s)
        assert r.mean == pytest.approx(s.mean()) and r.stddev == pytest.approx(s.std(ddof=1))
        for f, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q == pytest.approx(s.quantile(f))
    vc = pdf["patient_id"].value_counts()
    top = sorted(vc[vc == vc.max()].index)[0]
    assert (d["patient_id"].distinct, d["patient_id"].mode, d["patient_id"].mode_count) == (len(vc), top, vc.max())


def test_missingness_and_histogram(mf_pdf):
    mf, pdf = mf_pdf
    miss = {r.column_name: r.pct_missing for r in pr.missingness(mf).collect()}
    expect = {c: v for c, v in pdf.isna().mean().items() if v > 0}
    assert miss == pytest.approx(expect)
    h = pr.histogram(mf, "age", 30).collect()
    assert [r.bin for r in sorted(h)] == list(range(1, 31))
    assert sum(r.stays for r in h) == pdf["age"].notna().sum()


def test_correlations_match_numpy(mf_pdf):
    mf, pdf = mf_pdf
    got = {r.feature: r.correlation for r in pr.target_correlation(mf, "readmit_30d", pf.MODEL_INPUTS).collect()}
    for c in ["age", "los", "latest_a1c", "days_since_last_admit"]:
        sub = pdf[[c, "readmit_30d"]].astype(float).dropna()
        assert got[c] == pytest.approx(np.corrcoef(sub[c], sub["readmit_30d"])[0, 1])
    m = pr.correlation_matrix(mf, pf.MODEL_INPUTS + ["readmit_30d"]).collect()
    assert len(m) == 196
    cells = {(r.feature_a, r.feature_b): r.correlation for r in m}
    assert all(cells[(a, b)] == cells[(b, a)] for a, b in cells)


def test_approx_quantiles_rank_error(mf_pdf):
    mf, pdf = mf_pdf
    for r in pr.approx_quantiles(mf, ["los", "active_medications"], pf.QUANTILE_FRACTIONS).collect():
        s = pdf[r.column_name].astype(float).dropna()
        n = len(s)
        assert (s < r.value).sum() <= r.fraction * n + 0.01 * n
        assert (s <= r.value).sum() >= r.fraction * n - 0.01 * n


def test_class_balance_and_shapes(spark, mf_pdf):
    mf, pdf = mf_pdf
    cb = pr.class_balance(mf, "readmit_30d").collect()
    assert sum(r.share for r in cb) == pytest.approx(1.0)
    shapes = pf.table_shapes(spark, data_dir("sf0.001")).collect()
    assert len({r.row_count for r in shapes}) == 1
    assert {(r.table_name, r.column_count) for r in shapes} == {
        ("readmission_cohort", 11), ("utilization_features", 7), ("condition_features", 6),
        ("medication_features", 2), ("model_features", 16)}


@pytest.mark.parametrize("job,sql", [(ql.primary_key_violations, QS.PRIMARY_KEY_VIOLATIONS_SQL),
                                     (ql.orphan_references, QS.ORPHAN_REFERENCES_SQL),
                                     (ql.lab_value_violations, QS.LAB_VALUE_VIOLATIONS_SQL),
                                     (ov.readmission_overview, RS.READMISSION_OVERVIEW_SQL),
                                     (ov.avg_monthly_admissions, RS.AVG_MONTHLY_ADMISSIONS_SQL),
                                     (ov.readmission_by_age_band, RS.READMISSION_BY_AGE_BAND_SQL)])
def test_quality_and_overview_match_sql(spark, job, sql):
    root = data_dir("odd")
    assert_matches_sql(job(spark, root), duck(root), sql)


def test_cascade_delete_is_complete_and_idempotent(spark, tmp_path):
    root = data_dir("odd")
    first_df = ql.patient_cascade_delete(spark, root, str(tmp_path / "a"))
    assert_matches_sql(first_df, duck(root), QS.PATIENT_CASCADE_DELETE_SQL)
    first = {r.table_name: r for r in first_df.collect()}
    assert all(r.rows_before == r.rows_removed + r.rows_after for r in first.values())
    assert first["patients"].rows_removed > 0
    second = ql.patient_cascade_delete(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    assert all(r.rows_removed == 0 for r in second.collect())


@pytest.mark.parametrize("job,name", [(pf.gender_flag_totals, "GENDER_FLAG_TOTALS"), (pf.class_balance, "CLASS_BALANCE"),
                                      (pf.feature_missingness, "FEATURE_MISSINGNESS"),
                                      (pf.means_by_outcome, "MEANS_BY_OUTCOME"),
                                      (pf.target_correlation, "TARGET_CORRELATION"),
                                      (pf.age_histogram, "AGE_HISTOGRAM"),
                                      (pf.describe_features, "DESCRIBE_FEATURES"),
                                      (pf.box_stats_by_outcome, "BOX_STATS_BY_OUTCOME"),
                                      (pf.correlation_matrix, "CORRELATION_MATRIX"),
                                      (pf.table_shapes, "TABLE_SHAPES")])
def test_profile_matches_sql(spark, job, name):
    from wardlens.plans import profile_sql as PS
    root = data_dir("odd")
    assert_matches_sql(job(spark, root), duck(root), getattr(PS, f"{name}_SQL"))


def test_splits_and_audits_match_sql(spark):
    from wardlens.plans import audits as au
    from wardlens.plans import modeling as md
    from wardlens.plans import profile_sql as PS
    from wardlens.plans import reference_sql as R
    root = data_dir("odd")
    con = duck(root)
    assert_matches_sql(md.patient_group_split(spark, root), con, PS.PATIENT_GROUP_SPLIT_SQL)
    assert_matches_sql(md.audit_split_overlap(spark, root), con, PS.AUDIT_SPLIT_OVERLAP_SQL)
    assert_matches_sql(md.feature_imputation(spark, root), con, PS.FEATURE_IMPUTATION_SQL)
    assert_matches_sql(au.audit_label_anchor(spark, root), con, R.AUDIT_LABEL_ANCHOR_SQL)
    assert_matches_sql(au.audit_future_records(spark, root), con, R.AUDIT_FUTURE_RECORDS_SQL)


def test_box_stats_match_numpy(spark):
    f = all_feature_tables(ClinicalTables(spark, data_dir("odd")))
    got = {(r.feature, r.readmit_30d): r for r in pf.box_stats_of(f).collect()}
    stays = (f["cohort"].select("stay_id", "readmit_30d", "los", "total_stay_cost")
             .join(f["model_features"].select("stay_id", "active_medications", "latest_a1c"), "stay_id").toPandas())
    for feat in ["los", "total_stay_cost", "active_medications", "latest_a1c"]:
        for label in (0, 1):
            v = stays.loc[stays.readmit_30d == label, feat].dropna().astype(float).to_numpy()
            r = got[(feat, label)]
            q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            assert r.n == len(v)
            assert (r.q1, r.median, r.q3) == (pytest.approx(q1), pytest.approx(med), pytest.approx(q3))
            assert r.lower_whisker == pytest.approx(v[v >= lo].min())
            assert r.upper_whisker == pytest.approx(v[v <= hi].max())
            assert r.outliers == int(((v < lo) | (v > hi)).sum())


def test_ordered_puts_nulls_last_and_sorts_by_magnitude(spark):
    df = spark.createDataFrame([("a", -0.9), ("b", 0.2), ("c", None), ("d", 0.5)], "f string, c double")
    assert [r.f for r in pr.ordered(df, ["-|c|"]).collect()] == ["a", "d", "b", "c"]
    assert [r.f for r in pr.ordered(df, ["c"]).collect()] == ["a", "b", "d", "c"]


def test_correlation_of_a_constant_side_is_null(spark):
    # Made-up values: y is constant wherever x is present.
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0), (None, 0.0)], "x double, y double")
    assert df.agg(pr.pearson(F.col("x"), F.col("y")).alias("r")).first().r is None
    cells = {(r.feature_a, r.feature_b): r.correlation for r in pr.correlation_matrix(df, ["x", "y"]).collect()}
    assert cells[("x", "y")] is None and cells[("x", "x")] == 1.0


def test_orphans_are_found_without_sorting_or_joining_keys(spark):
    child = spark.createDataFrame([(" A ",), ("a",), ("b",), ("B",), (None,), ("c",)], "ref string")
    parent = spark.createDataFrame([("A",), ("a",), (None,), ("d",)], "id string")
    found = q.orphan_values(child, "ref", parent, "id", "visits")
    assert sorted(map(tuple, found.collect())) == [("visits", "ref", "b", 2), ("visits", "ref", "c", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Sort" not in plan
