import random

import numpy as np
import pytest

from helpers import assert_matches_sql, data_dir, duck
from wardlens import config
from wardlens.operators import evaluation as ev
from wardlens.plans import report_sql as RS
from wardlens.plans import reports as rp


@pytest.fixture(scope="module")
def four(spark):
    # Four made-up stays with labels and scores, small enough to check by hand.
    return spark.createDataFrame([("s1", 0, 0.10, 2021), ("s2", 0, 0.40, 2022), ("s3", 1, 0.35, 2023),
                                  ("s4", 1, 0.80, 2024)], "stay_id string, label int, score double, year int")


def test_curve_metrics_example(four):
    r = ev.curve_metrics(ev.score_table(four)).first()
    assert r.auc_roc == pytest.approx(0.75)
    assert r.auc_pr == pytest.approx(0.8333333333)
    assert ev.brier(four).first().brier_score == pytest.approx(0.158125)
    s = rp.summary_metrics_of(four).first()
    assert (s.auc_roc, round(s.brier_score, 6)) == (pytest.approx(0.75), 0.158125)


def test_pr_points_example(four):
    pts = {r.threshold: (r.precision, r.recall) for r in ev.pr_curve(ev.score_table(four)).collect()}
    assert pts == {0.10: (0.5, 1.0), 0.35: (pytest.approx(2 / 3), 1.0), 0.40: (0.5, 0.5), 0.80: (1.0, 0.5),
                   None: (1.0, 0.0)}


def test_best_threshold_is_lowest_on_ties(four):
    best = {r.source: r.threshold for r in rp.best_thresholds_of(four).collect()}
    assert best == {"threshold_cost_analysis": 0.05, "monthly_savings_projection": 0.05}


def test_tiers_and_calibration_examples(spark, four):
    tiers = [r.risk_tier for r in rp.predictions_of(four).orderBy("encounter_id").collect()]
    assert tiers == ["Medium", "High", "High", "High"]
    scores = [0.1] * 6 + [0.2, 0.3, 0.4, 0.9]
    df = spark.createDataFrame([(0, s) for s in scores], "label int, score double")
    got = {r.decile: r["count"] for r in ev.calibration_table(df).collect()}
    assert got == {0: 6, 1: 1, 2: 1, 3: 1, 4: 1}
    const = spark.createDataFrame([(0, 0.5), (1, 0.5)], "label int, score double")
    assert ev.calibration_table(const).count() == 0


def _brute_auc(ys, ps):
    pos = [p for y, p in zip(ys, ps) if y == 1]
    neg = [p for y, p in zip(ys, ps) if y == 0]
    tot = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return tot / (len(pos) * len(neg))


def _brute_ap(ys, ps):
    P = sum(ys)
    ap, prev = 0.0, 0.0
    for s in sorted(set(ps), reverse=True):
        tp = sum(1 for y, p in zip(ys, ps) if p >= s and y == 1)
        fl = sum(1 for p in ps if p >= s)
        rec = tp / P
        ap += (rec - prev) * tp / fl
        prev = rec
    return ap


def test_bucketed_totals_match_brute_force(spark):
    # Made-up labels and two-decimal scores, so that many scores tie.
    rng = random.Random(7)
    ys = [rng.randint(0, 1) for _ in range(400)]
    ps = [round(rng.random(), 2) for _ in range(400)]  # many ties
    df = spark.createDataFrame(list(zip(ys, ps)), "label int, score double")
    table = ev.score_table(df, bucket_rows=7)
    for r in table.collect():
        assert r.tp == sum(1 for y, p in zip(ys, ps) if p >= r.score and y == 1)
        assert r.fp == sum(1 for y, p in zip(ys, ps) if p >= r.score and y == 0)
    m = ev.curve_metrics(table).first()
    assert m.auc_roc == pytest.approx(_brute_auc(ys, ps))
    assert m.auc_pr == pytest.approx(_brute_ap(ys, ps))


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 50)) if rng.random() > 0.1 else None) for g in "abc" for _ in range(77)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.fraction): r.percentile for r in
           ev.exact_percentiles(df, "v", [0.0, 0.25, 0.5, 0.9, 1.0], by=["g"], bucket_rows=50).collect()}
    for g in "abc":
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for f in (0.0, 0.25, 0.5, 0.9, 1.0):
            assert got[(g, f)] == pytest.approx(float(np.quantile(vals, f)))


@pytest.mark.parametrize("name", ["SCORE_TABLE", "CONFUSION_AT_THRESHOLD", "ROC_AUC", "AVERAGE_PRECISION",
                                  "BRIER_SCORE", "SUMMARY_METRICS", "THRESHOLD_SWEEP", "THRESHOLD_REPORT",
                                  "PR_CURVE", "CALIBRATION_TABLE", "PREDICTIONS_TABLE", "RISK_TIER_SUMMARY",
                                  "THRESHOLD_COST_ANALYSIS", "MONTHLY_SAVINGS_PROJECTION",
                                  "BEST_THRESHOLD_BY_SAVINGS", "COST_FOR_YEAR_RANGE"])
def test_reports_match_reference_sql(spark, name):
    root = data_dir("odd")
    job = getattr(rp, name.lower())
    assert_matches_sql(job(spark, root), duck(root), getattr(RS, f"{name}_SQL"))


def test_best_threshold_invariant(spark):
    root = data_dir("sf0.001")
    got = [r.threshold for r in rp.best_threshold_by_savings(spark, root).collect()]
    # A flagged row pays off only above c/(e*R), about 0.092, so only 0.05 or 0.10 can win.
    assert all(t in (0.05, 0.10) for t in got)
    assert config.INTERVENTION_COST / (config.EFFICACY * config.READMISSION_COST) < 0.1
