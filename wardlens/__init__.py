"""wardlens: readmission analytics on Spark.

Loads raw clinical tables, merges inpatient encounters into labelled stays,
builds point-in-time features, trains and explains classifiers with MLlib and
turns scores into evaluation, calibration and cost-benefit tables. Every job is
a DataFrame-in, DataFrame-out function so Catalyst plans the whole chain.
"""

__all__ = ["config", "session"]
