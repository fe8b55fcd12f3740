from pyspark.sql import functions as F

from helpers import blank_tables, data_dir
from wardlens.plans import features, refresh
from wardlens.plans.features import ClinicalTables, all_feature_tables
from wardlens.sources import CLINICAL_TABLES, read_clinical


def test_refresh_equals_a_full_build_and_repeats_change_nothing(spark, tmp_path):
    raw = {t: read_clinical(spark, data_dir("odd"), t) for t in CLINICAL_TABLES}
    late = {t: F.coalesce(F.col("date" if t == "observations" else "start_date") >= "2019-07-01", F.lit(False))
            for t in CLINICAL_TABLES if t != "patients"}
    earlier = {t: df.where(~late[t]) if t in late else df for t, df in raw.items()}
    delivery = {t: raw[t].where(late[t]) for t in late}
    stored = str(tmp_path / "features")
    before = {r.stay_id: tuple(r) for r in refresh.store_features(spark, earlier, stored).collect()}
    got = refresh.refresh_features(spark, stored, earlier, delivery)
    whole = all_feature_tables(ClinicalTables(spark, data_dir("odd")))["model_features"]
    assert sorted(map(str, got.drop("change").collect())) == sorted(map(str, whole.collect()))
    kinds = {r.stay_id: r.change for r in got.collect()}
    now = {r.stay_id: tuple(r) for r in whole.collect()}
    assert kinds == {i: "new" if i not in before else "same" if before[i] == row else "changed" for i, row in now.items()}
    assert set(before) <= set(kinds) and set(kinds.values()) == {"new", "changed", "same"}
    again = refresh.refresh_features(spark, stored, earlier, delivery)
    assert [r.change for r in again.select("change").distinct().collect()] == ["same"]


def test_the_model_ready_table_is_assembled_from_written_tables(spark, tmp_path, monkeypatch):
    read = {}

    def recorded(df, path, keep=features.materialize):
        read[path.removeprefix(f"{tmp_path}/")] = {f.split("/")[-2 if "/part-" in f else -1] for f in df.inputFiles()}
        return keep(df, path)

    for module in (features, refresh):
        monkeypatch.setattr(module, "materialize", recorded)
    refresh.store_features(spark, blank_tables(spark, tmp_path / "raw"), str(tmp_path))
    assert read["version=0/model_features"] == {"cohort", "utilization_features", "condition_features", "medication_features"}
    assert [path for path, names in read.items() if "patients.parquet" in names] == ["version=0/cohort"]
