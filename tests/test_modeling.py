import itertools
from math import factorial

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from helpers import data_dir
from wardlens.plans import attribution as at
from wardlens.plans import modeling as md


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    return md.ModelingRun(spark, data_dir("sf0.01"), str(tmp_path_factory.mktemp("modeling")))


def test_patient_split_is_disjoint(run):
    assert md.split_overlap(run.design).count() == 0
    share = run.design.groupBy("patient_id").agg(F.first("split").alias("s")).agg(
        F.avg((F.col("s") == "test").cast("double"))).first()[0]
    assert 0.05 < share < 0.4


def test_folds_balance_within_strata(run):
    train = run.design.where("split = 'train'").select("stay_id", "patient_id", md.LABEL)
    folds = md.stratified_folds(train, 5, 42)
    assert folds.groupBy("patient_id").agg(F.countDistinct("fold").alias("n")).where("n > 1").count() == 0
    per = (train.groupBy("patient_id").agg(F.least(F.sum(md.LABEL), F.lit(3)).alias("p"),
                                           F.least(F.count(F.lit(1)), F.lit(10)).alias("n"))
           .join(folds.select("patient_id", "fold").distinct(), "patient_id")
           .groupBy("p", "n", "fold").count())
    spread = per.groupBy("p", "n").agg((F.max("count") - F.min("count")).alias("d")).collect()
    assert all(r.d <= 1 for r in spread)
    again = md.stratified_folds(train, 5, 42)
    assert sorted(map(tuple, folds.collect())) == sorted(map(tuple, again.collect()))


def test_shuffled_labels_are_a_permutation(run):
    s = md.shuffled_labels(run.design)
    train = s.where("split = 'train'")
    assert train.agg(F.sum(md.LABEL)).first()[0] == train.agg(F.sum("shuffled_label")).first()[0]
    assert s.count() == run.design.count()


def test_imputation_medians_use_train_rows_only(run):
    med = {r.feature: r.train_median for r in md.train_medians(run.design).collect()}
    pdf = run.design.where("split = 'train'").select("days_since_last_admit").toPandas()
    assert med["days_since_last_admit"] == pytest.approx(pdf["days_since_last_admit"].dropna().median())


def test_models_reload_and_attributions_add_up(spark, run):
    scores = run.train_and_record("boosted_trees", dict(md.GBT_PARAMS, maxIter=10))
    path = f"{run.out}/models/boosted_trees"
    again = md.score_with(PipelineModel.load(path), run.design)
    joined = scores.join(again.select("stay_id", F.col("score").alias("s2")), "stay_id")
    assert joined.where(F.col("score") != F.col("s2")).count() == 0
    assert scores.where(F.col("score").isNull() | (F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    test = run.design.where("split = 'test'")
    seen = test.select("stay_id", *[F.coalesce(F.col(c), F.lit(md.SENTINEL)).alias(c) for c in md.INPUTS])
    attr = at.attributions(seen, path)
    total = attr.groupBy("stay_id").agg((F.sum("attribution") + F.first("base_value")).alias("t"))
    logit = scores.select("stay_id", F.log(F.col("score") / (1 - F.col("score"))).alias("l"))
    err = total.join(logit, "stay_id").agg(F.max(F.abs(F.col("t") - F.col("l")))).first()[0]
    assert err < 1e-6
    assert spark.read.parquet(f"{run.out}/history").where("model = 'boosted_trees'").count() >= 1


def _brute_shapley(tree, x, n_features):
    def expect(node, S):
        if tree["left"][node] < 0:
            return tree["value"][node]
        f, thr = tree["feature"][node], tree["threshold"][node]
        l, r = tree["left"][node], tree["right"][node]
        if f in S:
            return expect(l if x[f] <= thr else r, S)
        c = tree["cover"][node]
        return (tree["cover"][l] * expect(l, S) + tree["cover"][r] * expect(r, S)) / c

    phi = np.zeros(n_features)
    feats = list(range(n_features))
    for i in feats:
        others = [j for j in feats if j != i]
        for k in range(len(others) + 1):
            for S in itertools.combinations(others, k):
                w = factorial(k) * factorial(n_features - k - 1) / factorial(n_features)
                phi[i] += w * (expect(0, set(S) | {i}) - expect(0, set(S)))
    return phi


def test_tree_shap_matches_brute_force_on_a_tiny_tree():
    # A made-up depth-3 tree that splits twice on feature 0, once on 1 and once on 2.
    tree = {
        "left": np.array([1, 3, 5, -1, -1, -1, -1, -1, -1]),
        "right": np.array([2, 4, 6, -1, -1, -1, -1, -1, -1]),
        "feature": np.array([0, 1, 0, -1, -1, 2, -1, -1, -1]),
        "threshold": np.array([0.5, 1.5, 2.5, np.nan, np.nan, 3.0, np.nan, np.nan, np.nan]),
        "value": np.array([0.0, 0.0, 0.0, 1.0, -2.0, 0.0, 4.0, 0, 0]),
        "cover": np.array([100.0, 60.0, 40.0, 25.0, 35.0, 30.0, 10.0, 0, 0]),
    }
    tree["left"][5], tree["right"][5] = 7, 8
    tree["value"][7], tree["value"][8] = 3.0, -1.0
    tree["cover"][7], tree["cover"][8] = 12.0, 18.0
    prepared, base = at.prepare([tree], [1.0], scale=1.0)
    X = np.array([[0.2, 1.0, 9.0], [0.2, 2.0, 1.0], [1.0, 0.0, 2.0], [3.0, 5.0, 1.0], [1.0, 1.0, 4.0]])
    phi = at.shap_values(X, prepared)
    for row, p in zip(X, phi):
        assert np.allclose(p, _brute_shapley(tree, row, 3))
    assert base == pytest.approx((25 * 1 - 35 * 2 + 12 * 3 - 18 * 1 + 10 * 4) / 100)
