from helpers import assert_matches_sql, assert_same_rows, data_dir
from wardlens.plans import export as ex
from wardlens.plans.features import ClinicalTables, all_feature_tables
from wardlens.sources import read_snapshot


def test_export_round_trip_and_month_replacement(spark, tmp_path):
    root = data_dir("sf0.001")
    mf = all_feature_tables(ClinicalTables(spark, root))["model_features"]
    exp_root = str(tmp_path / "export")
    back = ex.export_model_features(mf, exp_root, 2026, 6)
    assert_same_rows(back.drop("year", "month"), [tuple(r) for r in mf.collect()])
    assert back.select("year", "month").distinct().collect() == [(2026, 6)]
    ex.export_model_features(mf.limit(3), exp_root, 2026, 7)
    ex.export_model_features(mf, exp_root, 2026, 7)
    schema = ex.snapshot_schema(mf)
    assert read_snapshot(spark, exp_root, schema, 2026, 6).count() == mf.count()
    assert read_snapshot(spark, exp_root, schema, 2026, 7).count() == mf.count()
    assert read_snapshot(spark, exp_root, schema, 2030, 1).count() == 0
    plan = read_snapshot(spark, exp_root, schema, 2026, 7)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan
