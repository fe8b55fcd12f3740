"""Exact Tree SHAP attributions of the boosted-tree model, computed on Spark.

MLlib has no SHAP, so the trees are read from the saved model (a few
thousand numbers that reach the driver and are broadcast) and attributions are
computed with ``mapInPandas`` over Arrow batches of the scored rows: the work is
split by Spark's partitions, never gathered on one machine.

The value explained is the model's log-odds, twice the weighted sum of its
regression trees. For path-dependent Tree SHAP (Lundberg, Erion and Lee,
2018), the expected tree output given a feature subset S is a sum over leaves
of ``value * prod_{j in S} o_j(x) * prod_{j not in S} z_j``, where, over the
distinct features j on the leaf's path, ``o_j(x)`` says whether x satisfies all
of the path's conditions on j and ``z_j`` is the product of the cover
fractions of those edges. Each leaf is therefore a product game whose Shapley
values have a closed form: feature i gets ``value * (o_i - z_i) * sum_k w_k
c_k``, with ``c_k`` the coefficients of ``prod_{j != i} (z_j + o_j t)`` and
``w_k = k! (d-k-1)! / d!``. That is evaluated with NumPy for a whole batch of
rows at once.
"""

from __future__ import annotations

import sys
from math import factorial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.operators.profiling import pearson
from wardlens.plans.modeling import GBT_PARAMS, INPUTS, SENTINEL, ModelingRun

ATTRIBUTION_SCHEMA = "stay_id string, feature string, attribution double, base_value double, value double"

# The batch function and its helpers travel with each task by value, so
# executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_trees(spark: SparkSession, model_path: str) -> tuple:
    """(trees, weights) of the boosted-tree stage of a saved pipeline.

    Each tree is a dict of NumPy arrays indexed by node id: left, right,
    feature, threshold, value and cover (weighted training count).
    """
    model = PipelineModel.load(model_path)
    idx, stage = next((i, s) for i, s in enumerate(model.stages) if isinstance(s, GBTClassificationModel))
    data = spark.read.parquet(f"{model_path.rstrip('/')}/stages/{idx}_{stage.uid}/data")
    rows = data.select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats",
                       "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
                       "nodeData.split.leftCategoriesOrThreshold").collect()
    by_tree = {}
    for r in rows:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        nodes = sorted(by_tree[tid], key=lambda r: r["id"])
        trees.append({
            "left": np.array([r["leftChild"] for r in nodes]),
            "right": np.array([r["rightChild"] for r in nodes]),
            "feature": np.array([r["featureIndex"] for r in nodes]),
            "threshold": np.array([(r["leftCategoriesOrThreshold"] or [np.nan])[0] for r in nodes], dtype=float),
            "value": np.array([r["prediction"] for r in nodes], dtype=float),
            "cover": np.array([r["impurityStats"][0] for r in nodes], dtype=float),
        })
    return trees, list(stage.treeWeights)


def leaf_paths(tree: dict) -> list:
    """Per leaf: (value, {feature: (z_j, [(threshold, goes_left), ...])}, cover fraction)."""
    out = []

    def walk(node, conds, frac):
        left, right = tree["left"][node], tree["right"][node]
        if left < 0:
            per = {}
            for f, thr, goes_left, edge_frac in conds:
                z, cs = per.get(f, (1.0, []))
                per[f] = (z * edge_frac, cs + [(thr, goes_left)])
            out.append((tree["value"][node], per, frac))
            return
        f, thr, cover = tree["feature"][node], tree["threshold"][node], tree["cover"][node]
        for child, goes_left in ((left, True), (right, False)):
            edge = tree["cover"][child] / cover if cover > 0 else 0.0
            walk(child, conds + [(f, thr, goes_left, edge)], frac * edge)

    walk(0, [], 1.0)
    return out


def prepare(trees: list, weights: list, scale: float = 2.0) -> tuple:
    """Leaf paths with their output scale, and the model's expected log-odds."""
    prepared, base = [], 0.0
    for tree, w in zip(trees, weights):
        for value, per, frac in leaf_paths(tree):
            prepared.append((scale * w * value, per))
            base += scale * w * value * frac
    return prepared, base


def shap_values(X: np.ndarray, prepared: list) -> np.ndarray:
    """Attributions (rows x features) of the prepared leaves for inputs ``X``."""
    n = X.shape[0]
    phi = np.zeros_like(X, dtype=float)
    for value, per in prepared:
        feats = list(per)
        d = len(feats)
        if d == 0 or value == 0.0:
            continue
        z = np.array([per[f][0] for f in feats])
        o = np.ones((d, n))
        for a, f in enumerate(feats):
            for thr, goes_left in per[f][1]:
                o[a] *= (X[:, f] <= thr) if goes_left else (X[:, f] > thr)
        w = np.array([factorial(k) * factorial(d - k - 1) / factorial(d) for k in range(d)])
        for a in range(d):
            coef = np.zeros((d, n))
            coef[0] = 1.0
            for b in range(d):
                if b == a:
                    continue
                shifted = np.vstack([np.zeros((1, n)), coef[:-1]])
                coef = coef * z[b] + shifted * o[b]
            phi[:, feats[a]] += value * (o[a] - z[a]) * (w @ coef)
    return phi


def attributions(rows: DataFrame, model_path: str, features=INPUTS, key: str = "stay_id") -> DataFrame:
    """Long table (key, feature, attribution, base_value, value) for every row of ``rows``.

    ``value`` is the input as given; a null one is explained as the model sees it.
    """
    spark = rows.sparkSession
    trees, weights = read_trees(spark, model_path)
    prepared, base = prepare(trees, weights)
    shared = spark.sparkContext.broadcast((prepared, base, list(features)))
    missing = SENTINEL

    def explain(batches):
        leaves, base_value, names = shared.value
        for pdf in batches:
            X = pdf[names].to_numpy(dtype=float)
            phi = shap_values(np.where(np.isnan(X), missing, X), leaves)
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), len(names)),
                "feature": np.tile(np.array(names, dtype=object), len(pdf)),
                "attribution": phi.reshape(-1),
                "base_value": base_value,
                "value": X.reshape(-1),
            })

    return rows.select(key, *features).mapInPandas(explain, ATTRIBUTION_SCHEMA)


def importance(attr: DataFrame, top_n: int = 15) -> DataFrame:
    """Top features by mean absolute attribution, with the sign of value-attribution correlation.

    The correlation skips rows where the input is null.
    """
    per = attr.groupBy("feature").agg(
        F.avg(F.abs("attribution")).alias("mean_abs_shap"),
        F.signum(pearson(F.col("value"), F.col("attribution"))).alias("direction"))
    # One row per feature: ranking them together is cheap.
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n)
               .select("feature", "mean_abs_shap", "direction", "rank"))


def _fitted(spark: SparkSession, root: str, out: str | None, model_path: str | None = None):
    """The modeling run, a saved boosted-tree model (fitted here unless given) and the test rows."""
    run = ModelingRun(spark, root, out)
    path = model_path
    if path is None:
        path = f"{run.out}/models/boosted_trees"
        run.fit("boosted_trees", GBT_PARAMS).write().overwrite().save(path)
    return run, path, run.design.where(F.col("split") == "test")


def shap_attributions(spark: SparkSession, root: str, out: str | None = None,
                      model_path: str | None = None) -> DataFrame:
    """Job: Tree SHAP attribution per test stay and input of the boosted-tree model.

    ``model_path`` names a model saved by the boosted-trees job; without it one is fitted.
    """
    _, path, test = _fitted(spark, root, out, model_path)
    return attributions(test, path).drop("value")


def shap_importance(spark: SparkSession, root: str, out: str | None = None,
                    model_path: str | None = None) -> DataFrame:
    """Job: the fifteen inputs with the highest mean absolute attribution, with direction."""
    _, path, test = _fitted(spark, root, out, model_path)
    return importance(attributions(test, path))
