import datetime as dt

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F

from helpers import assert_matches_sql, data_dir, duck
from wardlens.plans import modeling as md
from wardlens.plans import monitoring, unplanned, worklist


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_unplanned_label_matches_reference(spark, tmp_path, sf):
    con = duck(data_dir(sf), ("patients", "encounters", "admissions"))
    got = unplanned.unplanned_readmission_cohort(spark, data_dir(sf), str(tmp_path / "out"))
    assert_matches_sql(got, con, unplanned.UNPLANNED_READMISSION_COHORT_SQL)


def test_worklist_ranks_months_and_leaves_out_the_dead(spark):
    d = dt.date
    rows = [("a", "p", d(2021, 1, 5), None, 0.5), ("b", "p", d(2021, 1, 30), None, 0.5), ("c", "q", d(2021, 1, 9), None, 0.15),
            ("d", "r", d(2021, 2, 1), d(2021, 2, 1), 0.9), ("e", "s", None, None, 0.9), ("f", "s", d(2021, 2, 3), None, 0.09)]
    scored = spark.createDataFrame(rows, "stay_id string, patient_id string, stay_end date, death_date date, score double")
    shares = [("a", "los", 0.2), ("a", "age", 0.2), ("a", "ed", 0.3), ("a", "x", 0.1), ("a", "y", -1.0), ("b", "los", -0.1)]
    reasons = worklist.main_reasons(spark.createDataFrame(shares, "stay_id string, feature string, attribution double"))
    got = {r.stay_id: r for r in worklist.worklist(scored, reasons).collect()}
    assert {k: (r.priority, r.risk_tier, r.reasons) for k, r in got.items()} == {
        "a": (1, "High", ["ed", "age", "los"]), "b": (2, "High", []), "c": (3, "Medium", [])}
    assert got["a"].expected_net_savings == pytest.approx(0.2 * 16300 * 0.5 - 300)


def test_drift_per_year_matches_plain_sums(spark):
    rows = [(2020, 0.1 * k, float(k) if k % 2 else None) for k in range(10)] + [(2021, 0.3, None)]
    df = spark.createDataFrame(rows, "year int, score double, los double")
    got = {r.year: r for r in monitoring.drift_by_year(df, ["los"]).collect()}
    assert got[2020].stays == 10 and got[2020].mean_los == 5.0 and got[2021].mean_los is None
    assert got[2020].score_q10 == pytest.approx(0.09) and got[2020].score_q50 == pytest.approx(0.45)
    assert got[2020].flagged_share == 0.9 and got[2021].score_q90 == 0.3


def _made_up_design(spark, n=6000):
    """Made-up stays whose label follows one input, so that a working model must beat chance."""
    def h(seed):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1000)) / 1000.0

    rows = spark.range(n).select(F.concat(F.lit("s"), "id").alias("stay_id"), F.concat(F.lit("p"), F.floor(F.col("id") / 2)).alias("patient_id"),
                                 h(1).alias("_u"), *[h(i + 2).alias(c) for i, c in enumerate(md.INPUTS)])
    rows = rows.withColumn(md.LABEL, (F.col("_u") < 0.1 + 0.6 * F.col("los")).cast("int")).drop("_u")
    return md.patient_split(rows.withColumn("latest_a1c", F.lit(None).cast("double")))


@pytest.fixture(scope="module")
def made_up_run(spark, tmp_path_factory):
    run = md.ModelingRun.__new__(md.ModelingRun)
    run.spark, run.out = spark, str(tmp_path_factory.mktemp("run"))
    run.history, run._medians = f"{run.out}/history", None
    run.design = md.materialize(_made_up_design(spark), f"{run.out}/design")
    return run


@pytest.mark.parametrize("kind", ["boosted_trees", "logistic", "random_forest"])
def test_models_beat_chance_with_an_input_that_is_always_null(made_up_run, kind):
    scores = made_up_run.train_and_record(kind, {"maxIter": 10} if kind == "boosted_trees" else None)
    assert scores.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    m = md.test_metrics(scores).first()
    assert m.test_stays > 1000 and m.auc_roc > 0.6


def test_search_tries_the_default_first_and_marks_one_winner(made_up_run):
    tried = md.random_search(made_up_run, settings=(1, 1), folds=2).collect()
    assert md.json.loads(tried[0].params) == md.GBT_PARAMS and [r.stage for r in tried] == [0, 1]
    assert [r.won for r in tried].count(True) == 1
    assert max(tried, key=lambda r: r.cv_average_precision).won


def test_search_deals_many_rows_evenly_to_tasks(spark, made_up_run, monkeypatch):
    monkeypatch.setattr(md, "SEARCH_TASK_ROWS", 1500)
    tried = md.random_search(made_up_run, settings=(1,), folds=2).collect()
    assert len(tried) == 1 and tried[0].won and tried[0].cv_average_precision > 0.4
    stored = spark.read.parquet(f"{made_up_run.out}/search_inputs")
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == made_up_run.design.where("split = 'train'").count()
    assert len(sizes) == -(-sum(sizes) // 1500) and max(sizes) < 1.3 * min(sizes)


def test_average_precision_scores_every_row_once(spark):
    scored = spark.sparkContext.accumulator(0)

    def probability(x):
        scored.add(1)
        return Vectors.dense(1 - x, x)

    rows = spark.createDataFrame([(int(k % 3 == 0), k / 100) for k in range(100)], f"{md.LABEL} int, x double")
    found = md.AveragePrecisionEvaluator().evaluate(
        rows.withColumn("probability", F.udf(probability, VectorUDT())("x")))
    ranks = [99 - k + 1 for k in range(99, -1, -3)]  # places of the positives, best score first
    assert found == pytest.approx(sum((i + 1) / r for i, r in enumerate(ranks)) / len(ranks))
    assert scored.value == 100


def test_search_begins_with_the_longest_fits(made_up_run, monkeypatch):
    begun, pipeline = [], md.boosted_trees_pipeline

    def noted(params=None):
        if params:
            begun.append(params["maxIter"] * params["maxDepth"])
        return pipeline(dict(params, maxIter=2) if params else None)

    class OneAtATime(md.ThreadPoolExecutor):
        def __init__(self, max_workers):
            super().__init__(1)

    monkeypatch.setattr(md, "boosted_trees_pipeline", noted)
    monkeypatch.setattr(md, "ThreadPoolExecutor", OneAtATime)
    tried = md.random_search(made_up_run, settings=(3,), folds=2).collect()
    assert md.json.loads(tried[0].params) == md.GBT_PARAMS
    assert len(begun) == 6 and begun == sorted(begun, reverse=True) and begun[0] > begun[-1]


def test_history_grows_from_run_to_run(spark, made_up_run):
    before = spark.read.parquet(made_up_run.history).count() if made_up_run.history else 0
    for run_id in ("first", "second"):
        md.append_history(spark, made_up_run.history, "logistic", run_id, {}, md.test_metrics(
            made_up_run.design.select("stay_id", "split", md.LABEL, F.col("los").alias("score"))))
    assert spark.read.parquet(made_up_run.history).count() == before + 2


def test_shuffled_labels_bring_the_model_down_to_chance(made_up_run):
    r = md.shuffled_label_metrics(made_up_run).first()
    assert r.auc_roc_real > 0.6 and abs(r.auc_roc_shuffled - 0.5) < 0.06


def test_holdout_agrees_with_the_test_cohort(made_up_run):
    rows = {r.cohort: r for r in md.holdout_metrics(made_up_run).collect()}
    assert set(rows) == {"test", "holdout"} and abs(rows["test"].auc_roc - rows["holdout"].auc_roc) < 0.1


def test_comparison_adds_its_rows_to_the_history_under_one_id(spark, made_up_run):
    first, second = (md.compared(made_up_run).collect() for _ in range(2))
    assert {r.model for r in first} == {"boosted_trees", "logistic", "random_forest"}
    ids = {r.run_id for r in first} | {r.run_id for r in second}
    assert len(ids) == 2
    assert spark.read.parquet(made_up_run.history).where(F.col("run_id").isin(*ids)).count() == 6
