"""Plan shapes: what the jobs must never do at scale."""

import pytest

from helpers import data_dir
from wardlens.plans import features as fe
from wardlens.plans import quality as ql
from wardlens.plans import reports as rp

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return fe.all_feature_tables(fe.ClinicalTables(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("name", ["utilization_features", "condition_features", "medication_features",
                                  "model_features"])
def test_feature_plans_stay_distributed(tables, name):
    plan = _plan(tables[name])
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_no_stay_is_joined_to_a_patients_records(tables):
    plan = _plan(tables["model_features"])
    # Joins are on stay_id (one row per stay each side) or attach patients to stays;
    # events reach stays only through the per-patient sweeps.
    for line in plan.splitlines():
        if "Join" in line and "[" in line:
            keys = line.split("[", 1)[1]
            assert "stay_id" in keys or "patient_id" in keys


def test_filters_and_columns_reach_the_scan(tables):
    plan = _plan(tables["condition_features"])
    assert "EqualTo(code,4548-4)" in plan
    obs_scans = [line for line in plan.splitlines() if "observations" in line and "ReadSchema" in line]
    assert obs_scans and all("units" not in line and "category" not in line for line in obs_scans)


@pytest.mark.parametrize("job", [rp.threshold_sweep, rp.summary_metrics, rp.pr_curve, ql.orphan_references,
                                 ql.primary_key_violations])
def test_report_and_quality_plans_have_no_python_or_cartesian(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
