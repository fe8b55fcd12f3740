"""Jobs that load a saved model, on a small copy of the tables with nulls and repeated rows."""

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from wardlens.plans import attribution, cohort, export, export_scores, overview
from wardlens.plans import modeling as md


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("model"))
    scores = md.train_boosted_trees(spark, data_dir("odd"), out)
    return f"{out}/models/boosted_trees", {r.stay_id: r.score for r in scores.collect()}


@pytest.fixture
def no_fitting(monkeypatch):
    def fail(*_, **__):
        raise AssertionError("this job must use the saved model")

    monkeypatch.setattr(md.ModelingRun, "fit", fail)


def test_scores_equal_those_of_the_training_job(spark, trained, no_fitting, tmp_path):
    path, want = trained
    got = md.score_stays(spark, data_dir("odd"), path, str(tmp_path)).collect()
    assert {r.stay_id: r.score for r in got} == want and len(got) == len(want)
    stays = {r.stay_id: r for r in cohort.readmission_cohort(spark, data_dir("odd"), str(tmp_path / "cohort")).collect()}
    assert any(r.stay_end is None for r in stays.values())
    assert all(r.year == stays[r.stay_id].stay_start.year for r in got)
    assert spark.read.parquet(f"{tmp_path}/scored_stays").count() == len(got)


def test_an_export_without_declared_types_gets_the_same_scores(spark, trained, no_fitting, tmp_path):
    path, want = trained
    features = export.model_features_export(spark, data_dir("odd"), str(tmp_path / "zone"), 2026, 6).drop("year", "month")
    shuffled = features.select(F.lit("x").alias("note"), *reversed(features.columns))
    shuffled.write.option("header", True).csv(str(tmp_path / "other"))
    for folder in (tmp_path / "zone" / "year=2026" / "month=06", tmp_path / "other"):
        got = export_scores.feature_export_scores(spark, str(folder), path, str(tmp_path / "out")).collect()
        assert {r.stay_id: r.score for r in got} == want
    kinds = {r.column_name: r.inferred_type for r in spark.read.parquet(str(tmp_path / "out" / "column_types")).collect()}
    assert (kinds["los"], kinds["latest_a1c"], kinds["stay_id"]) == ("whole number", "decimal number", "text")

    features.withColumn("latest_a1c", F.lit(None).cast("string")).write.option("header", True).csv(str(tmp_path / "empty"))
    got = export_scores.feature_export_scores(spark, str(tmp_path / "empty"), path, str(tmp_path / "out"))
    assert got.where("score BETWEEN 0 AND 1").count() == len(want)
    for name, broken in (("los", features.drop("los")), ("age", features.withColumn("age", F.lit("old")))):
        broken.write.option("header", True).csv(str(tmp_path / f"no-{name}"))
        with pytest.raises(ValueError, match=name):
            export_scores.feature_export_scores(spark, str(tmp_path / f"no-{name}"), path, str(tmp_path / "out"))


def test_importance_ranks_by_mean_size_and_tells_the_direction(spark):
    rows = [(f"s{i}", "los", 0.1 * i, float(i)) for i in range(5)] + [(f"s{i}", "age", -0.2 * i, float(i)) for i in range(5)]
    rows += [(f"s{i}", "flat", 0.01, 1.0) for i in range(5)] + [("s9", "age", 0.0, None)]
    attr = spark.createDataFrame(rows, "stay_id string, feature string, attribution double, value double")
    got = [(r.rank, r.feature, r.direction) for r in attribution.importance(attr).collect()]
    assert sorted(got) == [(1, "age", -1.0), (2, "los", 1.0), (3, "flat", None)]
    assert attribution.importance(attr, top_n=1).count() == 1


def test_monthly_averages_count_every_month_of_the_years_asked_for(spark):
    days = ["2020-12-31", "2021-01-01", "2021-01-31", "2022-12-31", "2023-01-01", None]
    stays = spark.createDataFrame([(d,) for d in days], "d string").select(F.col("d").cast("date").alias("stay_end"))
    assert tuple(overview.avg_monthly_admissions_by_years_of(stays, 2021, 2022).first()) == (2021, 2022, 3, 3 / 24)
    assert tuple(overview.avg_monthly_admissions_by_years_of(stays, 2024, 2024).first()) == (2024, 2024, 0, 0.0)
    by_month = overview.avg_monthly_admissions_of(stays, "stay_end").first()
    assert tuple(by_month) == (4, 5, 5 / 4)
