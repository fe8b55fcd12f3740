"""Reference SQL for the profile and split jobs, in DuckDB's dialect."""

from wardlens.plans.reference_sql import FEATURE_CTES

_INPUTS = ["age", "prior_admissions_180d", "ed_visits_180d", "days_since_last_admit", "had_prior_admission", "los",
           "has_post_discharge_careplan", "active_conditions", "has_diabetes", "has_heart_failure", "latest_a1c",
           "has_recent_a1c", "active_medications"]
_MF_COLUMNS = ["stay_id", "patient_id"] + _INPUTS[:1] + ["prior_admissions_180d", "ed_visits_180d",
               "days_since_last_admit", "had_prior_admission", "los", "has_post_discharge_careplan",
               "active_conditions", "has_diabetes", "has_heart_failure", "latest_a1c", "has_recent_a1c",
               "active_medications", "readmit_30d"]

GENDER_FLAG_TOTALS_SQL = f"""WITH {FEATURE_CTES}
SELECT 'gender_male' AS flag, CAST(coalesce(sum(gender_male), 0) AS BIGINT) AS total FROM cohort
UNION ALL SELECT 'gender_female', CAST(coalesce(sum(gender_female), 0) AS BIGINT) FROM cohort"""

CLASS_BALANCE_SQL = f"""WITH {FEATURE_CTES}
SELECT readmit_30d, count(*) AS stays, count(*) * 1.0 / (SELECT count(*) FROM model_features) AS share,
       (SELECT count(*) FILTER (WHERE readmit_30d = 1) * 1.0 / nullif(count(readmit_30d), 0) FROM model_features)
         AS positive_rate
FROM model_features GROUP BY readmit_30d"""

FEATURE_MISSINGNESS_SQL = f"""WITH {FEATURE_CTES},
m AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) * 1.0 / count(*) AS pct_missing "
    f"FROM model_features" for c in _MF_COLUMNS)})
SELECT * FROM m WHERE pct_missing > 0"""

_MEANS = ["prior_admissions_90d", "prior_admissions_180d", "prior_admissions_365d", "ed_visits_90d",
          "ed_visits_120d", "ed_visits_180d", "ed_visits_365d"]

MEANS_BY_OUTCOME_SQL = f"""WITH {FEATURE_CTES},
h AS (
  SELECT c.stay_id, c.readmit_30d,
    {", ".join(f'''(SELECT count(*) FROM cohort o WHERE o.patient_id = c.patient_id
       AND o.stay_start BETWEEN c.stay_start - {h} AND c.stay_start - 1) AS prior_admissions_{h}d'''
               for h in (90, 180, 365))},
    {", ".join(f'''(SELECT count(*) FROM ed e WHERE e.patient_id = c.patient_id
       AND e.start_date >= c.stay_start - {h} AND e.start_date < c.stay_start) AS ed_visits_{h}d'''
               for h in (90, 120, 180, 365))},
    k.has_diabetes, k.has_heart_failure
  FROM cohort c JOIN condition_features k USING (stay_id)
)
{" UNION ALL ".join(f"SELECT readmit_30d, '{c}' AS feature, avg({c}) AS mean FROM h GROUP BY readmit_30d"
                    for c in _MEANS + ["has_diabetes", "has_heart_failure"])}"""

TARGET_CORRELATION_SQL = f"""WITH {FEATURE_CTES},
c AS ({" UNION ALL ".join(
    f'''SELECT '{c}' AS feature,
       CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND readmit_30d IS NOT NULL) >= 2
             AND var_samp(CAST({c} AS DOUBLE)) FILTER (WHERE readmit_30d IS NOT NULL) > 0
             AND var_samp(CAST(readmit_30d AS DOUBLE)) FILTER (WHERE {c} IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(CAST({c} AS DOUBLE), CAST(readmit_30d AS DOUBLE)))) END
         AS correlation
    FROM model_features''' for c in _INPUTS)})
SELECT feature, correlation,
       CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature) AS INTEGER) AS abs_rank
FROM c"""

AGE_HISTOGRAM_SQL = f"""WITH {FEATURE_CTES},
r AS (SELECT CAST(min(age) AS DOUBLE) AS lo0, CAST(max(age) AS DOUBLE) AS hi0 FROM model_features),
rr AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r WHERE lo0 IS NOT NULL),
bins AS (SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 30) AS bin_start,
                lo + b * ((hi - lo) / 30) AS bin_end FROM rr, range(1, 31) t(b))
SELECT bin, bin_start, bin_end,
       (SELECT count(*) FROM model_features m WHERE m.age IS NOT NULL
          AND CAST(m.age AS DOUBLE) >= bins.bin_start
          AND (CAST(m.age AS DOUBLE) < bins.bin_end OR (bins.bin = 30))) AS stays
FROM bins"""

_SPLIT = "CASE WHEN CAST(('0x' || substr(md5('42:' || patient_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2 " \
         "THEN 'test' ELSE 'train' END"

PATIENT_GROUP_SPLIT_SQL = f"""WITH {FEATURE_CTES}
SELECT stay_id, patient_id, {_SPLIT} AS split FROM model_features"""

AUDIT_SPLIT_OVERLAP_SQL = f"""WITH {FEATURE_CTES},
s AS (SELECT patient_id, CASE WHEN CAST(('0x' || substr(md5('42:' || stay_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
                              THEN 'test' ELSE 'train' END AS split FROM model_features)
SELECT patient_id, count(*) FILTER (WHERE split = 'train') AS train_stays,
       count(*) FILTER (WHERE split = 'test') AS test_stays
FROM s GROUP BY patient_id
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0"""

_RAW = ["prior_admissions_180d", "ed_visits_180d", "days_since_last_admit", "had_prior_admission", "los",
        "has_post_discharge_careplan", "active_conditions", "has_diabetes", "has_heart_failure", "latest_a1c",
        "has_recent_a1c", "active_medications"]

FEATURE_IMPUTATION_SQL = f"""WITH {FEATURE_CTES},
d AS (SELECT *, {_SPLIT} AS split FROM model_features)
{" UNION ALL ".join(
    f"SELECT '{c}' AS feature, (SELECT median(CAST({c} AS DOUBLE)) FROM d WHERE split = 'train') AS train_median, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS rows_filled FROM d" for c in _RAW)}"""

_NUMERIC = [c for c in _MF_COLUMNS if c not in ("stay_id", "patient_id")]


def _describe_numeric(c):
    x = f"CAST({c} AS DOUBLE)"
    return (f"SELECT '{c}' AS column_name, count({c}) AS count, avg({x}) AS mean, "
            f"CASE WHEN count({c}) >= 2 THEN stddev_samp({x}) END AS stddev, min({x}) AS min, "
            f"quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, quantile_cont({x}, 0.75) AS q75, "
            f"max({x}) AS max, CAST(NULL AS BIGINT) AS distinct, CAST(NULL AS VARCHAR) AS mode, "
            f"CAST(NULL AS BIGINT) AS mode_count FROM model_features")


def _describe_text(c):
    freq = f"(SELECT {c} AS v, count(*) AS n FROM model_features WHERE {c} IS NOT NULL GROUP BY 1)"
    return (f"SELECT '{c}' AS column_name, count({c}) AS count, NULL, NULL, NULL, NULL, NULL, NULL, NULL, "
            f"count(DISTINCT {c}), (SELECT v FROM {freq} ORDER BY n DESC, v LIMIT 1), "
            f"(SELECT max(n) FROM {freq}) FROM model_features")


DESCRIBE_FEATURES_SQL = f"""WITH {FEATURE_CTES}
{" UNION ALL ".join([_describe_numeric(c) for c in _NUMERIC] + [_describe_text(c) for c in ("stay_id", "patient_id")])}"""

_BOX = ["los", "total_stay_cost", "prior_admissions_180d", "ed_visits_180d", "active_conditions", "latest_a1c",
        "active_medications"]

BOX_STATS_BY_OUTCOME_SQL = f"""WITH {FEATURE_CTES},
s AS (
  SELECT c.readmit_30d, c.los, c.total_stay_cost, m.prior_admissions_180d, m.ed_visits_180d, m.active_conditions,
         m.latest_a1c, m.active_medications
  FROM cohort c LEFT JOIN model_features m USING (stay_id)
),
long AS ({" UNION ALL ".join(f"SELECT readmit_30d, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM s"
                             for c in _BOX)}),
vals AS (SELECT * FROM long WHERE value IS NOT NULL AND readmit_30d IS NOT NULL),
q AS (
  SELECT feature, readmit_30d, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM vals GROUP BY 1, 2
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.feature, f.readmit_30d, f.n, f.q1, f.median, f.q3, f.iqr,
       min(v.value) FILTER (WHERE v.value >= f.lo) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS outliers
FROM f JOIN vals v ON v.feature = f.feature AND v.readmit_30d = f.readmit_30d
GROUP BY f.feature, f.readmit_30d, f.n, f.q1, f.median, f.q3, f.iqr"""

_CORR = _INPUTS + ["readmit_30d"]


def _pair(a, b):
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_samp({x}) FILTER (WHERE {both}) > 0 "
            f"AND var_samp({y}) FILTER (WHERE {both}) > 0 THEN greatest(-1.0, least(1.0, corr({x}, {y}))) END "
            f"AS correlation FROM model_features")


CORRELATION_MATRIX_SQL = f"""WITH {FEATURE_CTES}
{" UNION ALL ".join(_pair(a, b) for a in _CORR for b in _CORR)}"""

# Expected columns and Spark types of the five feature tables, in order.
_SHAPES = {
    "readmission_cohort": [("stay_id", "string"), ("gender_male", "int"), ("gender_female", "int"), ("age", "int"),
                           ("patient_id", "string"), ("stay_start", "date"), ("stay_end", "date"),
                           ("days_til_next_admission", "int"), ("total_stay_cost", "decimal(18,2)"),
                           ("los", "int"), ("readmit_30d", "int")],
    "utilization_features": [("stay_id", "string"), ("prior_admissions_180d", "bigint"), ("ed_visits_180d", "bigint"),
                             ("days_since_last_admit", "int"), ("had_prior_admission", "int"),
                             ("has_post_discharge_careplan", "int"), ("cost_of_readmission", "decimal(18,2)")],
    "condition_features": [("stay_id", "string"), ("active_conditions", "bigint"), ("has_heart_failure", "int"),
                           ("has_diabetes", "int"), ("latest_a1c", "decimal(18,6)"), ("has_recent_a1c", "int")],
    "medication_features": [("stay_id", "string"), ("active_medications", "bigint")],
    "model_features": [("stay_id", "string"), ("patient_id", "string"), ("age", "int"),
                       ("prior_admissions_180d", "bigint"), ("ed_visits_180d", "bigint"),
                       ("days_since_last_admit", "int"), ("had_prior_admission", "int"), ("los", "int"),
                       ("has_post_discharge_careplan", "int"), ("active_conditions", "bigint"),
                       ("has_diabetes", "int"), ("has_heart_failure", "int"), ("latest_a1c", "decimal(18,6)"),
                       ("has_recent_a1c", "int"), ("active_medications", "bigint"), ("readmit_30d", "int")],
}

TABLE_SHAPES_SQL = f"""WITH {FEATURE_CTES},
cols(table_name, column_name, position, data_type, column_count) AS (VALUES {", ".join(
    f"('{t}', '{c}', {i + 1}, '{ty}', {len(cs)})" for t, cs in _SHAPES.items() for i, (c, ty) in enumerate(cs))})
SELECT table_name, column_name, CAST(position AS INTEGER) AS position, data_type,
       (SELECT count(*) FROM cohort) AS row_count, CAST(column_count AS INTEGER) AS column_count
FROM cols"""
