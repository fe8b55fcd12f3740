from pyspark.sql import functions as F

from helpers import blank_tables, data_dir
from wardlens.functions import norm_id
from wardlens.plans import patient_store as store
from wardlens.plans.export import FEATURE_TABLES
from wardlens.sources import CLINICAL_TABLES, read_clinical


def rows(df):
    return sorted(map(str, df.drop("bucket").collect()))


def test_a_delivery_replaces_its_patients_and_leaves_the_others(spark, tmp_path):
    raw = {t: read_clinical(spark, data_dir("odd"), t) for t in CLINICAL_TABLES}
    ids = sorted(r[0] for r in raw["patients"].select(norm_id("id")).collect() if r[0])
    new, changed = ids[:5], ids[5:12]

    def mine(t, people):
        return F.coalesce(norm_id(store.patient_column(t)).isin(people), F.lit(False))

    earlier = {t: df.where(~mine(t, new)) for t, df in raw.items()}
    # Known patients come back without their encounters of odd months: those records were withdrawn.
    whole = dict(raw, encounters=raw["encounters"].where(~mine("encounters", changed) | F.coalesce(F.month("start_date") % 2 == 0, F.lit(False))))
    delivery = {t: df.where(mine(t, new + changed)) for t, df in whole.items()}
    folder = str(tmp_path)
    store.store_patients(spark, earlier, folder)
    got = {r.patient_id: r for r in store.merge_delivery(spark, folder, delivery).collect()}

    want = store.feature_tables(spark, whole)
    for t in FEATURE_TABLES:
        assert rows(store.stored_table(spark, folder, t).select(want[t].columns)) == rows(want[t])
    for t in CLINICAL_TABLES:
        assert rows(store.stored_table(spark, folder, t)) == rows(whole[t])
    assert {i for i, r in got.items() if r.is_new} == set(new) and set(got) == set(new + changed)
    stays = [r.patient_id for r in want["cohort"].collect()]
    assert all(r.stays_after == stays.count(i) for i, r in got.items())

    moved = {r.bucket for r in spark.read.parquet(f"{folder}/version=1/buckets").where("version = 1").collect()}
    assert 0 < len(moved) <= 12 and {r.bucket for r in spark.read.parquet(f"{folder}/version=1/observations").select("bucket").distinct().collect()} <= moved
    before = {t: rows(store.stored_table(spark, folder, t)) for t in ("encounters", "model_features")}
    again = store.merge_delivery(spark, folder, delivery).collect()
    assert all(not r.is_new and r.stays_before == r.stays_after for r in again)
    assert before == {t: rows(store.stored_table(spark, folder, t)) for t in before}


def test_stored_features_are_dealt_from_written_tables(spark, tmp_path, monkeypatch):
    read = {}

    def recorded(spark, stored, version, tables, buckets):
        read.update({t: " ".join(tables[t].inputFiles()) for t in FEATURE_TABLES})

    monkeypatch.setattr(store, "_write_version", recorded)
    store.store_patients(spark, blank_tables(spark, tmp_path / "raw"), str(tmp_path))
    assert set(read) == set(FEATURE_TABLES) and not any(f"/{t}.parquet" in files for files in read.values() for t in CLINICAL_TABLES)
