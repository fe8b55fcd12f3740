"""Reference SQL for the data-quality jobs, in DuckDB's dialect."""

PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, lower(trim(id)) AS key_value, count(*) AS row_count,
       count(DISTINCT {t}) AS distinct_rows
FROM {t} GROUP BY lower(trim(id)) HAVING lower(trim(id)) IS NULL OR count(*) > 1"""
    for t in ("patients", "encounters", "careplans"))

_REFS = [("encounters", "patient_id", "patients"), ("conditions", "patient_id", "patients"),
         ("conditions", "encounter_id", "encounters"), ("careplans", "patient_id", "patients"),
         ("careplans", "encounter_id", "encounters"), ("medications", "patient_id", "patients"),
         ("medications", "encounter_id", "encounters"), ("observations", "patient_id", "patients"),
         ("observations", "encounter_id", "encounters")]

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS table_name, '{col}' AS column_name, lower(trim({col})) AS key_value, count(*) AS row_count
FROM {c} WHERE {col} IS NOT NULL
  AND lower(trim({col})) NOT IN (SELECT lower(trim(id)) FROM {p} WHERE id IS NOT NULL)
GROUP BY 3"""
    for c, col, p in _REFS)

LAB_VALUE_VIOLATIONS_SQL = r"""
SELECT code, value, count(*) AS row_count FROM observations
WHERE type = 'numeric' AND (value IS NULL OR NOT regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?'))
GROUP BY code, value"""

_GONE = """gone AS (SELECT DISTINCT lower(trim(id)) AS id FROM patients
         WHERE death_date < DATE '2018-01-01' AND id IS NOT NULL),
gone_enc AS (SELECT DISTINCT lower(trim(id)) AS id FROM encounters
             WHERE lower(trim(patient_id)) IN (SELECT id FROM gone) AND id IS NOT NULL)"""


def _removed(t):
    if t == "patients":
        cond = "lower(trim(id)) IN (SELECT id FROM gone)"
    elif t == "encounters":
        cond = "lower(trim(patient_id)) IN (SELECT id FROM gone)"
    else:
        cond = ("lower(trim(patient_id)) IN (SELECT id FROM gone) "
                "OR lower(trim(encounter_id)) IN (SELECT id FROM gone_enc)")
    return (f"SELECT '{t}' AS table_name, count(*) AS rows_before, "
            f"count(*) FILTER (WHERE coalesce({cond}, false)) AS rows_removed, "
            f"count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS rows_after FROM {t}")


PATIENT_CASCADE_DELETE_SQL = f"WITH {_GONE}\n" + "\nUNION ALL\n".join(
    _removed(t) for t in ("patients", "encounters", "conditions", "careplans", "medications", "observations"))
