"""Domain constants: clinical codes, horizons, thresholds and cost assumptions.

Generic operators take these as parameters; only the clinical jobs read them.
"""

# Encounter classes, compared exactly (case and blanks matter).
INPATIENT = "inpatient"
EMERGENCY = "emergency"

# SNOMED codes: diabetes; heart failure (two codes).
DIABETES_CODES = ("44054006",)
HEART_FAILURE_CODES = ("88805009", "84114007")

# LOINC code of haemoglobin A1c.
A1C_CODE = "4548-4"

# Description words, matched case-insensitively.
DISORDER_WORD = "disorder"
PLAN_WORD = "plan"

READMIT_DAYS = 30
LOOKBACK_DAYS = 180
ADMISSION_HORIZONS = (90, 180, 365)
ED_HORIZONS = (90, 120, 180, 365)

# Operating threshold and risk-tier cutoffs (tiers ignore the threshold).
OPERATING_THRESHOLD = 0.10
TIER_LOW_CUTOFF = 0.10
TIER_HIGH_CUTOFF = 0.20

# Cost-benefit assumptions: intervention cost, readmission cost, efficacy.
INTERVENTION_COST = 300.0
READMISSION_COST = 16300.0
EFFICACY = 0.2
MONTHLY_VOLUME_COST_TABLE = 450
MONTHLY_VOLUME_PROJECTION = 500

# Threshold grids as integer hundredths, so 0.15 is exactly 15/100.
SWEEP_GRID = tuple(range(5, 95, 5))
REPORT_GRID = tuple(range(10, 55, 5))
COST_GRID = tuple(range(5, 55, 5))

# Age bands: right-closed edges 0, 12, 19, 29, 39, 49, 59, 69, 120.
AGE_EDGES = (0, 12, 19, 29, 39, 49, 59, 69, 120)
AGE_LABELS = ("0-12", "13-19", "20-29", "30-39", "40-49", "50-59", "60-69", "70+")

SPLIT_SEED = 42
TEST_FRACTION = 0.2
