"""Fixed schemas of the six raw clinical tables, in file column order.

Raw files bind columns by position, so the order here is part of the file format.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)
COORD = DecimalType(20, 16)


def _schema(spec):
    return StructType([StructField(n, t, True) for n, t in spec])


S, D = StringType(), DateType()

PATIENTS = _schema([
    ("id", S), ("birthdate", D), ("death_date", D), ("ssn", S), ("drivers", S), ("passport", S),
    ("prefix", S), ("first_name", S), ("middle_name", S), ("last_name", S), ("suffix", S),
    ("maiden", S), ("marital", S), ("race", S), ("ethnicity", S), ("gender", S), ("birthplace", S),
    ("address", S), ("city", S), ("state", S), ("county", S), ("fips", S), ("zip", S),
    ("lat", COORD), ("lon", COORD), ("healthcare_expenses", MONEY), ("healthcare_coverage", MONEY),
    ("income", MONEY),
])

ENCOUNTERS = _schema([
    ("id", S), ("start_date", D), ("stop_date", D), ("patient_id", S), ("organization_id", S),
    ("provider_id", S), ("payer_id", S), ("encounter_class", S), ("code", S), ("description", S),
    ("base_encounter_cost", MONEY), ("total_claim_cost", MONEY), ("payer_coverage", MONEY),
    ("reason_code", S), ("reason_description", S),
])

CONDITIONS = _schema([
    ("start_date", D), ("stop_date", D), ("patient_id", S), ("encounter_id", S), ("system", S),
    ("code", S), ("description", S),
])

CAREPLANS = _schema([
    ("id", S), ("start_date", D), ("stop_date", D), ("patient_id", S), ("encounter_id", S),
    ("code", S), ("description", S), ("reason_code", S), ("reason_description", S),
])

MEDICATIONS = _schema([
    ("start_date", D), ("stop_date", D), ("patient_id", S), ("payer_id", S), ("encounter_id", S),
    ("code", S), ("description", S), ("base_cost", MONEY), ("payer_coverage", MONEY),
    ("dispenses", IntegerType()), ("total_cost", MONEY), ("reason_code", S), ("reason_description", S),
])

OBSERVATIONS = _schema([
    ("date", D), ("patient_id", S), ("encounter_id", S), ("category", S), ("code", S),
    ("description", S), ("value", S), ("units", S), ("type", S),
])

RAW_SCHEMAS = {
    "patients": PATIENTS,
    "encounters": ENCOUNTERS,
    "conditions": CONDITIONS,
    "careplans": CAREPLANS,
    "medications": MEDICATIONS,
    "observations": OBSERVATIONS,
}

# Columns dropped when a raw table is conformed.
CONFORM_DROPS = {
    "encounters": ("organization_id", "provider_id", "payer_id"),
    "medications": ("payer_id",),
}

# Primary key of the keyed raw tables.
RAW_KEYS = {"patients": "id", "encounters": "id", "careplans": "id"}

# References: (child table, column) -> parent table whose id it names.
REFERENCES = [
    ("encounters", "patient_id", "patients"),
    ("conditions", "patient_id", "patients"),
    ("conditions", "encounter_id", "encounters"),
    ("careplans", "patient_id", "patients"),
    ("careplans", "encounter_id", "encounters"),
    ("medications", "patient_id", "patients"),
    ("medications", "encounter_id", "encounters"),
    ("observations", "patient_id", "patients"),
    ("observations", "encounter_id", "encounters"),
]
