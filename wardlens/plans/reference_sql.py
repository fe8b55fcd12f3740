"""Reference SQL for the cohort and feature tables, in DuckDB's dialect.

These state the features the plain way, as correlated range look-ups over the
raw tables, so tests can check the sweep-based Spark jobs against an
independent formulation. Each constant is a complete query over the six raw
tables registered as views under their names.
"""

# Shared CTEs: the cohort and the normalized event tables.
COHORT_CTES = r"""
visits AS (
  SELECT DISTINCT id, lower(trim(patient_id)) AS patient_id, start_date, stop_date, total_claim_cost
  FROM encounters
  WHERE encounter_class = 'inpatient' AND start_date IS NOT NULL AND patient_id IS NOT NULL
),
-- A day opens a stay when no visit that began earlier reaches it.
openings AS (
  SELECT DISTINCT patient_id, start_date AS opened FROM visits v
  WHERE NOT EXISTS (SELECT 1 FROM visits e WHERE e.patient_id = v.patient_id
                    AND e.start_date < v.start_date AND e.stop_date >= v.start_date)
),
-- A visit belongs to the latest opening on or before its start.
placed AS (
  SELECT v.*, (SELECT max(o.opened) FROM openings o
               WHERE o.patient_id = v.patient_id AND o.opened <= v.start_date) AS stay_start
  FROM visits v
),
stays AS (
  SELECT patient_id, stay_start, max(stop_date) AS stay_end, sum(total_claim_cost) AS total_stay_cost
  FROM placed GROUP BY patient_id, stay_start
),
gapped AS (
  SELECT s.*, CAST((SELECT min(n.stay_start) FROM stays n WHERE n.patient_id = s.patient_id
                    AND n.stay_start > s.stay_start) - s.stay_end AS INTEGER) AS days_til_next_admission
  FROM stays s
),
cohort AS (
  SELECT md5(g.patient_id || ':' || strftime(g.stay_start, '%Y-%m-%d')) AS stay_id,
         CASE WHEN p.gender = 'M' THEN 1 ELSE 0 END AS gender_male,
         CASE WHEN p.gender = 'F' THEN 1 ELSE 0 END AS gender_female,
         CAST(date_sub('year', p.birthdate, g.stay_end) AS INTEGER) AS age,
         g.patient_id, g.stay_start, g.stay_end, g.days_til_next_admission,
         CAST(g.total_stay_cost AS DECIMAL(18,2)) AS total_stay_cost,
         CAST(date_diff('day', g.stay_start, g.stay_end) AS INTEGER) AS los,
         CASE WHEN g.days_til_next_admission <= 30 THEN 1 ELSE 0 END AS readmit_30d
  FROM gapped g JOIN patients p ON g.patient_id = lower(trim(p.id))
)"""

FEATURE_CTES = COHORT_CTES + r""",
ed AS (
  SELECT DISTINCT id, lower(trim(patient_id)) AS patient_id, start_date
  FROM encounters
  WHERE encounter_class = 'emergency' AND start_date IS NOT NULL AND patient_id IS NOT NULL
),
plans AS (
  SELECT lower(trim(patient_id)) AS patient_id, start_date, stop_date
  FROM careplans WHERE description ILIKE '%plan%' AND start_date IS NOT NULL
),
conds AS (
  SELECT lower(trim(patient_id)) AS patient_id, start_date, stop_date, code, description
  FROM conditions WHERE start_date IS NOT NULL
),
meds AS (
  SELECT lower(trim(patient_id)) AS patient_id, start_date, stop_date
  FROM medications WHERE code IS NOT NULL AND start_date IS NOT NULL
),
a1c AS (
  SELECT lower(trim(patient_id)) AS patient_id, date,
         max(CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                  THEN TRY_CAST(trim(value) AS DECIMAL(18,6)) END) AS v
  FROM observations WHERE code = '4548-4' AND date IS NOT NULL AND patient_id IS NOT NULL
  GROUP BY 1, 2
),
utilization_features AS (
  SELECT c.stay_id,
    (SELECT count(*) FROM cohort o WHERE o.patient_id = c.patient_id
       AND o.stay_start BETWEEN c.stay_start - 180 AND c.stay_start - 1)::BIGINT AS prior_admissions_180d,
    (SELECT count(*) FROM ed e WHERE e.patient_id = c.patient_id
       AND e.start_date >= c.stay_start - 180 AND e.start_date < c.stay_start)::BIGINT AS ed_visits_180d,
    (lag(c.days_til_next_admission) OVER (PARTITION BY c.patient_id ORDER BY c.stay_start))::INTEGER
       AS days_since_last_admit,
    CASE WHEN lag(c.days_til_next_admission) OVER (PARTITION BY c.patient_id ORDER BY c.stay_start)
              IS NOT NULL THEN 1 ELSE 0 END AS had_prior_admission,
    CASE WHEN EXISTS (SELECT 1 FROM plans cp WHERE cp.patient_id = c.patient_id
              AND cp.start_date BETWEEN c.stay_start AND c.stay_end
              AND (cp.stop_date IS NULL OR cp.stop_date > c.stay_end)) THEN 1 ELSE 0 END
       AS has_post_discharge_careplan,
    CAST(CASE WHEN c.readmit_30d = 1 THEN lead(c.total_stay_cost) OVER (
              PARTITION BY c.patient_id ORDER BY c.stay_start) ELSE 0 END AS DECIMAL(18,2)) AS cost_of_readmission
  FROM cohort c
),
a1c_ranked AS (
  SELECT c.stay_id, a.v, row_number() OVER (PARTITION BY c.stay_id ORDER BY a.date DESC) AS rn
  FROM cohort c JOIN a1c a ON a.patient_id = c.patient_id AND a.date <= c.stay_end
),
condition_features AS (
  SELECT c.stay_id,
    (SELECT count(*) FROM conds d WHERE d.patient_id = c.patient_id AND d.description ILIKE '%disorder%'
       AND d.start_date < c.stay_end AND (d.stop_date IS NULL OR d.stop_date >= c.stay_end))::BIGINT
       AS active_conditions,
    CASE WHEN EXISTS (SELECT 1 FROM conds d WHERE d.patient_id = c.patient_id
       AND d.code IN ('88805009', '84114007') AND d.start_date < c.stay_end) THEN 1 ELSE 0 END AS has_heart_failure,
    CASE WHEN EXISTS (SELECT 1 FROM conds d WHERE d.patient_id = c.patient_id
       AND d.code = '44054006' AND d.start_date < c.stay_end) THEN 1 ELSE 0 END AS has_diabetes,
    r.v AS latest_a1c,
    CASE WHEN r.v IS NOT NULL THEN 1 ELSE 0 END AS has_recent_a1c
  FROM cohort c LEFT JOIN a1c_ranked r ON r.stay_id = c.stay_id AND r.rn = 1
),
medication_features AS (
  SELECT c.stay_id,
    (SELECT count(*) FROM meds m WHERE m.patient_id = c.patient_id AND m.start_date <= c.stay_end
       AND (m.stop_date IS NULL OR m.stop_date > c.stay_end))::BIGINT AS active_medications
  FROM cohort c
),
model_features AS (
  SELECT c.stay_id, c.patient_id, c.age, u.prior_admissions_180d, u.ed_visits_180d, u.days_since_last_admit,
         u.had_prior_admission, c.los, u.has_post_discharge_careplan, k.active_conditions, k.has_diabetes,
         k.has_heart_failure, k.latest_a1c, k.has_recent_a1c, m.active_medications, c.readmit_30d
  FROM cohort c JOIN utilization_features u USING (stay_id) JOIN condition_features k USING (stay_id)
       JOIN medication_features m USING (stay_id)
)"""

READMISSION_COHORT_SQL = f"WITH {COHORT_CTES}\nSELECT * FROM cohort"
UTILIZATION_FEATURES_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM utilization_features"
CONDITION_FEATURES_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM condition_features"
MEDICATION_FEATURES_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM medication_features"
MODEL_FEATURES_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM model_features"

UTILIZATION_HORIZONS_SQL = f"""WITH {FEATURE_CTES}
SELECT c.stay_id,
  {", ".join(f'''(SELECT count(*) FROM cohort o WHERE o.patient_id = c.patient_id
     AND o.stay_start BETWEEN c.stay_start - {h} AND c.stay_start - 1)::BIGINT AS prior_admissions_{h}d'''
             for h in (90, 180, 365))},
  {", ".join(f'''(SELECT count(*) FROM ed e WHERE e.patient_id = c.patient_id
     AND e.start_date >= c.stay_start - {h} AND e.start_date < c.stay_start)::BIGINT AS ed_visits_{h}d'''
             for h in (90, 120, 180, 365))},
  c.los
FROM cohort c"""

AUDIT_LABEL_ANCHOR_SQL = f"""WITH {COHORT_CTES},
nx AS (SELECT *, lead(stay_start) OVER (PARTITION BY patient_id ORDER BY stay_start) AS next_start FROM cohort),
lb AS (SELECT CASE WHEN date_diff('day', stay_end, next_start) <= 30 THEN 1 ELSE 0 END AS d,
              CASE WHEN date_diff('day', stay_start, next_start) <= 30 THEN 1 ELSE 0 END AS a FROM nx)
SELECT count(*) AS stays, sum(d)::BIGINT AS positives_from_discharge, sum(a)::BIGINT AS positives_from_admission,
       count(*) FILTER (WHERE d <> a) AS disagreements
FROM lb"""

AUDIT_FUTURE_RECORDS_SQL = f"""WITH {FEATURE_CTES},
unb AS (
  SELECT c.stay_id,
    CASE WHEN EXISTS (SELECT 1 FROM conds d WHERE d.patient_id = c.patient_id AND d.code = '44054006')
         THEN 1 ELSE 0 END AS u_dm,
    CASE WHEN EXISTS (SELECT 1 FROM conds d WHERE d.patient_id = c.patient_id
                      AND d.code IN ('88805009', '84114007')) THEN 1 ELSE 0 END AS u_hf,
    (SELECT a.v FROM a1c a WHERE a.patient_id = c.patient_id ORDER BY a.date DESC LIMIT 1) AS u_a1c
  FROM cohort c WHERE c.stay_end IS NOT NULL
),
pairs AS (
  SELECT u.stay_id, 'has_diabetes' AS feature, CAST(k.has_diabetes AS DOUBLE) AS b, CAST(u.u_dm AS DOUBLE) AS u
  FROM unb u JOIN condition_features k USING (stay_id)
  UNION ALL
  SELECT u.stay_id, 'has_heart_failure', CAST(k.has_heart_failure AS DOUBLE), CAST(u.u_hf AS DOUBLE)
  FROM unb u JOIN condition_features k USING (stay_id)
  UNION ALL
  SELECT u.stay_id, 'latest_a1c', CAST(k.latest_a1c AS DOUBLE), CAST(u.u_a1c AS DOUBLE)
  FROM unb u JOIN condition_features k USING (stay_id)
)
SELECT stay_id, feature, b AS bounded_value, u AS unbounded_value FROM pairs WHERE b IS DISTINCT FROM u"""

MODEL_FEATURES_EXPORT_SQL = f"WITH {FEATURE_CTES}\nSELECT *, 2026 AS year, 6 AS month FROM model_features"
