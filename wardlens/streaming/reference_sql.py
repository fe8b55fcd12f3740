"""Reference SQL for the streamed encounter table, in DuckDB's dialect.

After the whole stream, the table holds one row per distinct conformed row
whose id is non-null and held by no differing row.
"""

_CONFORMED = """SELECT DISTINCT lower(trim(id)) AS id, start_date, stop_date, lower(trim(patient_id)) AS patient_id,
       encounter_class, code, description, base_encounter_cost, total_claim_cost, payer_coverage,
       reason_code, reason_description
FROM encounters"""

ENCOUNTER_STREAM_INGEST_SQL = f"""WITH conformed AS ({_CONFORMED})
SELECT * FROM conformed
WHERE id IS NOT NULL AND id IN (SELECT id FROM conformed GROUP BY id HAVING count(*) = 1)"""
