"""Reference SQL for the ingest load summary, in DuckDB's dialect.

Ids are normalized first; keyed tables drop exact repeats and lose rows whose
key is null or held by differing rows; every table loses rows whose non-null
references name no written patient or encounter.
"""

_NORM = {
    "patients": "lower(trim(id)) AS id",
    "encounters": "lower(trim(id)) AS id, lower(trim(patient_id)) AS patient_id",
    "careplans": "lower(trim(id)) AS id, lower(trim(patient_id)) AS patient_id, "
                 "lower(trim(encounter_id)) AS encounter_id",
    "conditions": "lower(trim(patient_id)) AS patient_id, lower(trim(encounter_id)) AS encounter_id",
    "medications": "lower(trim(patient_id)) AS patient_id, lower(trim(encounter_id)) AS encounter_id",
    "observations": "lower(trim(patient_id)) AS patient_id, lower(trim(encounter_id)) AS encounter_id",
}
_KEYED = ("patients", "encounters", "careplans")


def _refs(t):
    conds = []
    if t != "patients":
        conds.append("(patient_id IS NULL OR patient_id IN (SELECT id FROM w_patients))")
    if t in ("careplans", "conditions", "medications", "observations"):
        conds.append("(encounter_id IS NULL OR encounter_id IN (SELECT id FROM w_encounters))")
    return " AND ".join(conds) or "TRUE"


def _ctes():
    parts = []
    for t, norm in _NORM.items():
        parts.append(f"n_{t} AS (SELECT * REPLACE ({norm}) FROM {t})")
        if t in _KEYED:
            parts.append(f"d_{t} AS (SELECT DISTINCT * FROM n_{t})")
            parts.append(f"v_{t} AS (SELECT *, count(*) OVER (PARTITION BY id) AS _v FROM d_{t})")
            parts.append(f"w_{t} AS (SELECT * FROM v_{t} WHERE id IS NOT NULL AND _v = 1 AND {_refs(t)})")
        else:
            parts.append(f"d_{t} AS (SELECT * FROM n_{t})")
            parts.append(f"w_{t} AS (SELECT * FROM n_{t} WHERE {_refs(t)})")
    return ",\n".join(parts)


CLINICAL_INGEST_SQL = f"""WITH {_ctes()}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM d_{t}) AS repeats_dropped,
       (SELECT count(*) FROM d_{t}) - (SELECT count(*) FROM w_{t}) AS rows_quarantined,
       (SELECT count(*) FROM w_{t}) AS rows_written""" for t in _NORM)
