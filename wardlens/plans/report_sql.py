"""Reference SQL for the report tables over the rule score, in DuckDB's dialect.

Each query is self-contained over the six raw tables. They restate the report
definitions directly (global windows, per-threshold scans) so that tests can
check the bucketed and grid-based Spark jobs against them.
"""

from wardlens.plans.reference_sql import COHORT_CTES, FEATURE_CTES

SCORED_CTES = FEATURE_CTES + r""",
scored AS (
  SELECT * FROM (
    SELECT m.stay_id, m.readmit_30d AS y,
           CAST(least(990, 30 + 90 * m.prior_admissions_180d + 60 * m.ed_visits_180d
                           + 7 * m.active_conditions + 3 * m.los) AS DOUBLE) / 1000.0 AS p,
           year(c.stay_start) AS year
    FROM model_features m JOIN cohort c USING (stay_id)
  ) WHERE p IS NOT NULL AND y IS NOT NULL
),
st AS (
  SELECT p AS score, count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y <> 1) AS negatives
  FROM scored GROUP BY p
),
score_table AS (
  SELECT score, positives, negatives,
         CAST(sum(positives) OVER (ORDER BY score DESC) AS BIGINT) AS tp,
         CAST(sum(negatives) OVER (ORDER BY score DESC) AS BIGINT) AS fp
  FROM st
),
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y <> 1) AS N FROM scored),
curve AS (
  SELECT CASE WHEN sum(positives) > 0 AND sum(negatives) > 0
              THEN sum(negatives * (tp - positives / 2.0)) / (sum(positives) * sum(negatives)) END AS auc_roc,
         CASE WHEN sum(positives) > 0
              THEN sum(CASE WHEN positives > 0 THEN positives * (tp * 1.0 / (tp + fp)) ELSE 0 END) / sum(positives)
         END AS auc_pr
  FROM score_table
),
grid AS (SELECT i, CAST(i AS DOUBLE) / 100.0 AS threshold FROM range(5, 95, 5) r(i)),
counts AS (
  SELECT g.i, g.threshold,
         count(s.y) FILTER (WHERE s.p >= g.threshold AND s.y = 1) AS tp,
         count(s.y) FILTER (WHERE s.p >= g.threshold AND s.y <> 1) AS fp,
         count(s.y) FILTER (WHERE s.p < g.threshold AND s.y = 1) AS fn,
         count(s.y) FILTER (WHERE s.p < g.threshold AND s.y <> 1) AS tn,
         coalesce(sum(s.p) FILTER (WHERE s.p >= g.threshold), 0.0) AS s,
         count(s.y) AS n
  FROM grid g LEFT JOIN scored s ON TRUE
  GROUP BY g.i, g.threshold
),
rates AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp * 1.0 / (tp + fp) END AS prec,
            CASE WHEN tp + fn > 0 THEN tp * 1.0 / (tp + fn) END AS rec
  FROM counts
),
rates_f1 AS (SELECT *, CASE WHEN tp > 0 THEN 2 * prec * rec / (prec + rec) END AS f1 FROM rates),
cost AS (
  SELECT threshold, tp, fp, fn, tn, tp + fp AS k, s, n,
         0.2 * 16300.0 * s AS value, (tp + fp) * 300.0 AS icost
  FROM counts WHERE i <= 50
)"""


def _q(body: str) -> str:
    return f"WITH {SCORED_CTES}\n{body}"


SCORE_TABLE_SQL = _q("SELECT score, positives, negatives, tp, fp FROM score_table")

CONFUSION_AT_THRESHOLD_SQL = _q(
    "SELECT threshold, tp AS true_positive, fp AS false_positive, fn AS false_negative, tn AS true_negative "
    "FROM counts WHERE i = 10")

ROC_AUC_SQL = _q("SELECT auc_roc FROM curve")
AVERAGE_PRECISION_SQL = _q("SELECT auc_pr FROM curve")
BRIER_SCORE_SQL = _q("SELECT avg((p - y) * (p - y)) AS brier_score FROM scored")

SUMMARY_METRICS_SQL = _q("""
SELECT c.auc_roc, c.auc_pr, (SELECT avg((p - y) * (p - y)) FROM scored) AS brier_score, r.threshold,
       r.prec AS precision_at_threshold, r.rec AS recall_at_threshold, r.tp + r.fp AS flagged_count,
       r.tp AS true_positive, r.fp AS false_positive, r.fn AS false_negative, r.tn AS true_negative
FROM curve c, rates r WHERE r.i = 10""")

THRESHOLD_SWEEP_SQL = _q("""
SELECT threshold, tp AS true_positive, fp AS false_positive, fn AS false_negative, tn AS true_negative,
       round_even(prec * 100, 0) / 100 AS precision, round_even(rec * 100, 0) / 100 AS recall,
       round_even(f1 * 100, 0) / 100 AS f1, tp + fn AS support, tp + fp AS flagged_count,
       round_even(fp * 100.0 / n * 10, 0) / 10 AS false_positive_pct
FROM rates_f1""")

THRESHOLD_REPORT_SQL = _q("""
SELECT threshold, round_even(coalesce(prec, 0) * 100, 0) / 100 AS precision,
       round_even(coalesce(rec, 0) * 100, 0) / 100 AS recall,
       round_even(coalesce(f1, 0) * 100, 0) / 100 AS f1, tp + fn AS support,
       CAST(fp AS VARCHAR) || ' (' || printf('%.1f', round_even(fp * 100.0 / n * 10, 0) / 10) || '%)' AS false_pos
FROM rates_f1 WHERE i BETWEEN 10 AND 50""")

PR_CURVE_SQL = _q("""
SELECT score AS threshold, tp * 1.0 / (tp + fp) AS precision,
       CASE WHEN (SELECT P FROM totals) > 0 THEN tp * 1.0 / (SELECT P FROM totals) END AS recall
FROM score_table
UNION ALL SELECT NULL, 1.0, 0.0""")

PREDICTIONS_TABLE_SQL = _q("""
SELECT stay_id AS encounter_id, y AS actual_label, p AS predicted_proba,
       CASE WHEN p >= 0.1 THEN 1 ELSE 0 END AS predicted_label,
       CASE WHEN p < 0.1 THEN 'Low' WHEN p < 0.2 THEN 'Medium' ELSE 'High' END AS risk_tier,
       year
FROM scored""")

RISK_TIER_SUMMARY_SQL = _q("""
SELECT risk_tier, count(*) AS stays, count(*) * 1.0 / (SELECT n FROM totals) AS share,
       avg(y) AS observed_rate, avg(p) AS mean_score
FROM (SELECT *, CASE WHEN p < 0.1 THEN 'Low' WHEN p < 0.2 THEN 'Medium' ELSE 'High' END AS risk_tier FROM scored)
GROUP BY risk_tier""")

THRESHOLD_COST_ANALYSIS_SQL = _q("""
SELECT threshold, tp AS true_positive, fp AS false_positive, fn AS false_negative, tn AS true_negative,
       k AS flagged_count, value AS expected_prevented_value, icost AS intervention_cost,
       value - icost AS net_savings, round_even(0.2 * s * 10, 0) / 10 AS expected_admissions_prevented,
       CASE WHEN s <> 0 THEN icost / (0.2 * s) END AS cost_per_saved_admission,
       round_even(0.2 * s / n * 450 * 10, 0) / 10 AS monthly_expected_admissions_prevented
FROM cost""")

MONTHLY_SAVINGS_PROJECTION_SQL = _q("""
SELECT threshold, round_even(k * 1.0 / n * 500 * 10, 0) / 10 AS monthly_flagged_count,
       value / n * 500 AS monthly_prevented_value, (k * 1.0 / n * 500) * 300 AS monthly_intervention_cost,
       value / n * 500 - (k * 1.0 / n * 500) * 300 AS monthly_net_savings,
       12 * (value / n * 500 - (k * 1.0 / n * 500) * 300) AS annualized_net_savings
FROM cost""")

BEST_THRESHOLD_BY_SAVINGS_SQL = _q("""
SELECT * FROM (SELECT 'threshold_cost_analysis' AS source, threshold, value - icost AS net_savings
               FROM cost ORDER BY value - icost DESC, threshold LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'monthly_savings_projection' AS source, threshold,
                      value / n * 500 - (k * 1.0 / n * 500) * 300 AS net_savings
               FROM cost ORDER BY net_savings DESC, threshold LIMIT 1)""")

COST_FOR_YEAR_RANGE_SQL = _q("""
, best AS (SELECT threshold FROM cost ORDER BY value - icost DESC, threshold LIMIT 1),
inr AS (SELECT s.* FROM scored s WHERE s.year BETWEEN 2021 AND 2025),
agg AS (
  SELECT (SELECT threshold FROM best) AS t, count(*) AS rows,
         count(*) FILTER (WHERE p >= (SELECT threshold FROM best)) AS k,
         coalesce(sum(p) FILTER (WHERE p >= (SELECT threshold FROM best)), 0.0) AS s
  FROM inr)
SELECT '2021-2025' AS year_range, t AS threshold, rows AS patient_count, k AS flagged_count,
       k * 300.0 AS intervention_cost, 0.2 * 16300.0 * s AS expected_prevented_value,
       round_even(0.2 * s * 10, 0) / 10 AS expected_admissions_prevented,
       CASE WHEN s <> 0 THEN k * 300.0 / (0.2 * s) END AS cost_per_saved_admission
FROM agg""")

CALIBRATION_TABLE_SQL = _q("""
, edges AS (
  SELECT list_sort(list_distinct(quantile_cont(p, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
  FROM scored)
SELECT CAST(greatest(len(list_filter(e, lambda x: x < p)) - 1, 0) AS INTEGER) AS decile,
       avg(p) AS predicted_mean, avg(y) AS actual_rate, count(*) AS count
FROM scored, edges WHERE len(e) >= 2
GROUP BY 1""")

READMISSION_OVERVIEW_SQL = _q("""
SELECT year(c.stay_end) AS year, count(*) AS stays, count(*) FILTER (WHERE c.readmit_30d = 1) AS readmissions,
       count(*) FILTER (WHERE c.readmit_30d = 1) * 1.0 / count(*) AS readmission_rate,
       CAST(sum(c.total_stay_cost) AS DECIMAL(28,2)) AS total_stay_cost,
       CAST(sum(u.cost_of_readmission) AS DECIMAL(28,2)) AS readmission_cost
FROM cohort c JOIN utilization_features u USING (stay_id)
GROUP BY 1""")

AVG_MONTHLY_ADMISSIONS_SQL = f"""WITH {COHORT_CTES}
SELECT count(DISTINCT date_trunc('month', stay_start)) AS months, count(stay_start) AS admissions,
       CASE WHEN count(DISTINCT date_trunc('month', stay_start)) > 0
            THEN count(stay_start) * 1.0 / count(DISTINCT date_trunc('month', stay_start)) END
         AS avg_monthly_admissions
FROM cohort"""

AVG_MONTHLY_ADMISSIONS_BY_YEARS_SQL = f"""WITH {COHORT_CTES}
SELECT 2021 AS start_year, 2025 AS end_year, count(*) AS admissions, count(*) / 60.0 AS avg_monthly_admissions
FROM cohort WHERE year(stay_end) BETWEEN 2021 AND 2025"""

READMISSION_BY_AGE_BAND_SQL = f"""WITH {COHORT_CTES}
SELECT CASE WHEN age >= 0 AND age <= 12 THEN '0-12' WHEN age > 12 AND age <= 19 THEN '13-19'
            WHEN age > 19 AND age <= 29 THEN '20-29' WHEN age > 29 AND age <= 39 THEN '30-39'
            WHEN age > 39 AND age <= 49 THEN '40-49' WHEN age > 49 AND age <= 59 THEN '50-59'
            WHEN age > 59 AND age <= 69 THEN '60-69' WHEN age > 69 AND age <= 120 THEN '70+' END AS age_band,
       count(*) AS stays, count(*) FILTER (WHERE readmit_30d = 1) AS readmissions,
       count(*) FILTER (WHERE readmit_30d = 1) * 1.0 / count(*) AS readmission_rate,
       avg(CAST(los AS DOUBLE)) AS mean_los, avg(CAST(total_stay_cost AS DOUBLE)) AS mean_stay_cost
FROM cohort GROUP BY 1"""
