"""Training, scoring and checking readmission classifiers with MLlib.

Inputs are the 19 columns of the design matrix: 12 raw features and seven age
band indicators. Splits are by patient, from a hash of the patient id, so all
stays of a patient fall on one side and adding data never moves a patient.
Tree models see missing values as -1 (both routinely missing inputs are
positive and have indicator columns, so nothing is lost); the linear model sees
training medians, then standardized inputs. Models are saved as
``PipelineModel`` folders and every training run appends its parameters and
test metrics to an experiment history table.
"""

from __future__ import annotations

import itertools
import json
import math
from concurrent.futures import ThreadPoolExecutor
import random
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import config
from wardlens.functions import age_band, flag, hash_fraction
from wardlens.operators import evaluation as ev
from wardlens.operators.evaluation import exact_percentiles, running_totals
from wardlens.operators.profiling import long_values
from wardlens.plans.features import ClinicalTables, all_feature_tables
from wardlens.session import shared_folder, stored_once, work_dir
from wardlens.sources import materialize

RAW_FEATURES = ["prior_admissions_180d", "ed_visits_180d", "days_since_last_admit", "had_prior_admission", "los",
                "has_post_discharge_careplan", "active_conditions", "has_diabetes", "has_heart_failure",
                "latest_a1c", "has_recent_a1c", "active_medications"]
AGE_DUMMIES = [f"age_group_{label}" for label in config.AGE_LABELS[1:]]
INPUTS = RAW_FEATURES + AGE_DUMMIES
LABEL = "readmit_30d"
SENTINEL = -1.0

GBT_PARAMS = {"maxIter": 40, "maxDepth": 4, "stepSize": 0.1, "subsamplingRate": 1.0, "seed": 42}
RF_PARAMS = {"numTrees": 60, "maxDepth": 6, "seed": 42}
LR_PARAMS = {"maxIter": 100, "regParam": 0.01, "elasticNetParam": 0.0}
SEARCH_TASK_ROWS = 300_000  # rows that one task of a fit in the search passes over, about


# Design matrix and splits ------------------------------------------------------------

def design_matrix(model_features: DataFrame) -> DataFrame:
    """ids, label, 12 raw features (doubles, nulls kept) and 7 age-band indicators."""
    band = age_band("age")
    return model_features.select(
        "stay_id", "patient_id", F.col(LABEL).cast("int").alias(LABEL),
        *[F.col(c).cast("double").alias(c) for c in RAW_FEATURES],
        *[flag(band == label).cast("double").alias(f"age_group_{label}") for label in config.AGE_LABELS[1:]])


def patient_split(df: DataFrame, test_fraction: float = config.TEST_FRACTION,
                  seed: int = config.SPLIT_SEED) -> DataFrame:
    """Add ``split``: 'test' when the patient's hash fraction is below ``test_fraction``."""
    return df.withColumn("split", F.when(hash_fraction("patient_id", seed) < test_fraction, "test")
                         .otherwise("train"))


def three_way_split(df: DataFrame, holdout: float = 0.1, test: float = 0.3, seed: int = config.SPLIT_SEED):
    """Add ``cohort``: holdout below ``holdout``, test below ``test``, else train (by patient)."""
    h = hash_fraction("patient_id", seed)
    return df.withColumn("cohort", F.when(h < holdout, "holdout").when(h < test, "test").otherwise("train"))


def _ordering_key(col: str, seed) -> F.Column:
    # 52 bits of md5, exact in a double, so ties between patients are negligible.
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(col).cast("string")))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double")


def global_rank(df: DataFrame, key: str, seed, by=()) -> DataFrame:
    """Add ``rank`` (1-based) in the order of a seeded hash of ``key``, within ``by`` groups.

    Ranks come from bucketed running counts, so no group is sorted on one task.
    """
    keyed = df.withColumn("_ord", _ordering_key(key, seed)).withColumn("_one", F.lit(1))
    rt = running_totals(keyed, "_ord", ["_one"], list(by), descending=False)
    return rt.withColumn("rank", F.col("cum__one").cast("long")).drop("_ord", "_one", "cum__one")


def stratified_folds(train: DataFrame, k: int = 5, seed: int = config.SPLIT_SEED) -> DataFrame:
    """Patient-disjoint folds 0..k-1 with similar readmission rates.

    Patients are grouped into strata by (positive stays capped at 3, stays
    capped at 10); within a stratum they are ranked by a seeded hash and dealt
    round robin, so fold sizes per stratum differ by at most one.
    """
    per_patient = train.groupBy("patient_id").agg(
        F.least(F.sum(F.col(LABEL)), F.lit(3)).alias("_pos"), F.least(F.count(F.lit(1)), F.lit(10)).alias("_n"))
    per_patient = per_patient.withColumn("_stratum", F.col("_pos") * 100 + F.col("_n"))
    ranked = global_rank(per_patient, "patient_id", seed, by=["_stratum"])
    offset = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("_stratum").cast("string"))), 1, 6),
                    16, 10).cast("long")
    folds = ranked.select("patient_id", ((F.col("rank") - 1 + offset) % k).cast("int").alias("fold"))
    return train.join(folds, "patient_id").select("stay_id", "patient_id", "fold")


def train_medians(design: DataFrame, cols=RAW_FEATURES) -> DataFrame:
    """Exact median of each column over train rows (nulls skipped): (feature, train_median)."""
    train = design.where(F.col("split") == "train")
    med = exact_percentiles(long_values(train, cols), "value", [0.5], by=["feature"])
    names = design.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(med.select("feature", F.col("percentile").alias("train_median")), "feature", "left")


def imputation_report(design: DataFrame, medians: DataFrame, cols=RAW_FEATURES) -> DataFrame:
    """Per feature: the train median and how many rows (both sides) it fills."""
    row = design.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    filled = row.unpivot([], list(cols), "feature", "rows_filled")
    return medians.join(filled, "feature").select("feature", "train_median",
                                                  F.col("rows_filled").cast("bigint"))


# Pipelines --------------------------------------------------------------------------------

def _fill_sql(values: dict) -> str:
    cols = ", ".join(f"coalesce(`{c}`, {float(v)!r}) AS `{c}`" for c, v in values.items())
    rest = ", ".join(f"`{c}`" for c in ("stay_id", "patient_id", LABEL, "split"))
    return f"SELECT {rest}, {cols} FROM __THIS__"


def sentinel_stage() -> SQLTransformer:
    return SQLTransformer(statement=_fill_sql({c: SENTINEL for c in INPUTS}))


def boosted_trees_pipeline(params: dict | None = None) -> Pipeline:
    p = dict(GBT_PARAMS, **(params or {}))
    return Pipeline(stages=[sentinel_stage(), VectorAssembler(inputCols=INPUTS, outputCol="features"),
                            GBTClassifier(featuresCol="features", labelCol=LABEL, **p)])


def random_forest_pipeline(params: dict | None = None) -> Pipeline:
    p = dict(RF_PARAMS, **(params or {}))
    return Pipeline(stages=[sentinel_stage(), VectorAssembler(inputCols=INPUTS, outputCol="features"),
                            RandomForestClassifier(featuresCol="features", labelCol=LABEL, **p)])


def logistic_pipeline(medians: dict, params: dict | None = None) -> Pipeline:
    p = dict(LR_PARAMS, **(params or {}))
    # An input that is null on every train row has no median and carries nothing: a constant stands in.
    fill = {c: 0.0 if medians.get(c) is None else medians[c] for c in RAW_FEATURES}
    fill.update({c: 0.0 for c in AGE_DUMMIES})
    return Pipeline(stages=[SQLTransformer(statement=_fill_sql(fill)),
                            VectorAssembler(inputCols=INPUTS, outputCol="raw_features"),
                            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True,
                                           withStd=True),
                            LogisticRegression(featuresCol="features", labelCol=LABEL, **p)])


def score_with(model: PipelineModel, design: DataFrame) -> DataFrame:
    """Positive-class probability per stay, keyed by stay_id."""
    out = model.transform(design)
    return out.select("stay_id", "split", LABEL, vector_to_array("probability")[1].alias("score"))


def test_metrics(scores: DataFrame, by=()) -> DataFrame:
    """Test-side stays, AUC-ROC, average precision and Brier score."""
    test = scores.where(F.col("split") == "test").withColumnRenamed(LABEL, "label")
    curve = ev.curve_metrics(ev.score_table(test, by=by), by=by)
    b = ev.brier(test, by=by)
    n = test.groupBy(*by).agg(F.count(F.lit(1)).alias("test_stays"))
    if by:
        return n.join(curve, list(by), "left").join(b, list(by), "left")
    return _one_row(n, curve, b)


def _one_row(*dfs: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row (each is collected: a few numbers)."""
    spark = dfs[0].sparkSession
    values, fields = [], []
    for d in dfs:
        r = d.first()
        for f in d.schema.fields:
            values.append(r[f.name] if r else None)
            fields.append(f"{f.name} {f.dataType.simpleString()}")
    return spark.createDataFrame([tuple(values)], ", ".join(fields))


def append_history(spark: SparkSession, history: str, model: str, run_id: str, params: dict,
                   metrics: DataFrame) -> DataFrame:
    """Append one row per model run to the experiment history (Parquet, append only)."""
    row = metrics.select(F.lit(model).alias("model"), F.lit(run_id).alias("run_id"),
                         F.lit(json.dumps(params, sort_keys=True)).alias("params"),
                         F.current_timestamp().alias("recorded_at"), "test_stays", "auc_roc", "auc_pr",
                         "brier_score")
    row.write.mode("append").parquet(history)
    return row


# Jobs ---------------------------------------------------------------------------------------

class ModelingRun:
    """The design matrix of one data folder with its patient split, built once."""

    def __init__(self, spark: SparkSession, root: str, out: str | None = None):
        self.spark, self.root = spark, root
        self.out = (out or work_dir(spark, "modeling")).rstrip("/")
        # Runs without a folder of their own share one history, so it grows from run to run.
        self.history = f"{self.out}/history" if out else shared_folder(spark, "experiment_history")
        self.features = all_feature_tables(ClinicalTables(spark, root))
        design = patient_split(design_matrix(self.features["model_features"]))
        # Stored once: every model, report and audit below reads the same rows.
        self.design = materialize(design, f"{self.out}/design_matrix")
        self._medians = None

    def medians(self) -> dict:
        if self._medians is None:
            self._medians = {r["feature"]: r["train_median"] for r in train_medians(self.design).collect()}
        return self._medians

    def fit(self, kind: str, params: dict | None = None, design: DataFrame | None = None,
            label_col: str | None = None) -> PipelineModel:
        d = design if design is not None else self.design
        train = d.where(F.col("split") == "train")
        if label_col:
            train = train.drop(LABEL).withColumnRenamed(label_col, LABEL)
        pipe = {"boosted_trees": lambda: boosted_trees_pipeline(params),
                "random_forest": lambda: random_forest_pipeline(params),
                "logistic": lambda: logistic_pipeline(self.medians(), params)}[kind]()
        return pipe.fit(train)

    def train_and_record(self, kind: str, params: dict | None = None, run_id: str | None = None) -> DataFrame:
        model = self.fit(kind, params)
        path = f"{self.out}/models/{kind}"
        model.write().overwrite().save(path)
        scores = materialize(score_with(PipelineModel.load(path), self.design), f"{self.out}/scores/{kind}")
        append_history(self.spark, self.history, kind, run_id or uuid.uuid4().hex, params or {}, test_metrics(scores))
        return scores


def train_boosted_trees(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: fit the boosted trees on train stays, save them and score every stay."""
    return ModelingRun(spark, root, out).train_and_record("boosted_trees", GBT_PARAMS)


def train_logistic_baseline(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: fit the median-imputed, standardized logistic regression and score every stay."""
    return ModelingRun(spark, root, out).train_and_record("logistic", LR_PARAMS)


def train_random_forest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: fit the sentinel-imputed random forest and score every stay."""
    return ModelingRun(spark, root, out).train_and_record("random_forest", RF_PARAMS)


def score_stays(spark: SparkSession, root: str, model_path: str, out: str | None = None) -> DataFrame:
    """Job: load the boosted trees saved at ``model_path`` and score every stay; the narrow score table is stored.

    ``year`` is the year of admission, which every stay has.
    """
    run = ModelingRun(spark, root, out)
    scores = score_with(PipelineModel.load(model_path), run.design)
    years = run.features["cohort"].select("stay_id", F.year("stay_start").alias("year"))
    narrow = scores.join(years, "stay_id", "left").select("stay_id", LABEL, "score", F.col("year").cast("int"))
    return materialize(narrow, f"{run.out}/scored_stays")


def compare_models(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: train the three classifiers under one run id; returns the rows that this run added to the history."""
    return compared(ModelingRun(spark, root, out))


def compared(run: ModelingRun) -> DataFrame:
    """Test metrics of the three classifiers of one run, as added to the history."""
    run_id = uuid.uuid4().hex
    for kind, params in (("boosted_trees", GBT_PARAMS), ("logistic", LR_PARAMS), ("random_forest", RF_PARAMS)):
        run.train_and_record(kind, params, run_id)
    return run.spark.read.parquet(run.history).where(F.col("run_id") == run_id).select(
        "model", "run_id", F.col("test_stays").cast("bigint").alias("test_stays"), "auc_roc", "auc_pr", "brier_score")


def feature_imputation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: train medians per raw feature and how many rows each fills."""
    run = ModelingRun(spark, root, out)
    medians = train_medians(run.design)
    values = {r["feature"]: r["train_median"] for r in medians.collect()}
    # Both sides get the train medians (linear model) and, separately, the -1 sentinel (tree models).
    filled = run.design.select("stay_id", "patient_id", LABEL, "split",
                               *[F.coalesce(F.col(c), F.lit(values.get(c))).alias(c) if values.get(c) is not None
                                 else F.col(c) for c in RAW_FEATURES], *AGE_DUMMIES)
    sentinel = run.design.select("stay_id", "patient_id", LABEL, "split",
                                 *[F.coalesce(F.col(c), F.lit(SENTINEL)).alias(c) for c in INPUTS])
    materialize(filled, f"{run.out}/inputs_median_imputed")
    materialize(sentinel, f"{run.out}/inputs_sentinel_imputed")
    return imputation_report(run.design, medians)


def patient_group_split(spark: SparkSession, root: str) -> DataFrame:
    """Job: train or test per stay, all stays of a patient on one side."""
    mf = all_feature_tables(ClinicalTables(spark, root))["model_features"]
    return patient_split(mf.select("stay_id", "patient_id")).select("stay_id", "patient_id", "split")


def stratified_patient_folds(spark: SparkSession, root: str) -> DataFrame:
    """Job: five patient-disjoint folds of the train stays with similar readmission rates."""
    mf = all_feature_tables(ClinicalTables(spark, root))["model_features"]
    train = patient_split(mf.select("stay_id", "patient_id", LABEL)).where(F.col("split") == "train")
    return stratified_folds(train, 5, config.SPLIT_SEED)


def audit_split_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Job: patients with stays on both sides of a naive stay-level split."""
    mf = all_feature_tables(ClinicalTables(spark, root))["model_features"]
    return split_overlap(mf.withColumn("split", F.when(hash_fraction("stay_id") < config.TEST_FRACTION, "test")
                                       .otherwise("train")))


def split_overlap(df: DataFrame) -> DataFrame:
    """Patients with at least one stay on each side of ``split``."""
    per = df.groupBy("patient_id").agg(F.count_if(F.col("split") == "train").alias("train_stays"),
                                       F.count_if(F.col("split") == "test").alias("test_stays"))
    return per.where((F.col("train_stays") > 0) & (F.col("test_stays") > 0))


def shuffled_labels(design: DataFrame, seed: int = config.SPLIT_SEED) -> DataFrame:
    """Add ``shuffled_label``: train labels permuted among train rows; test rows keep theirs.

    Two independent hash orders of the train rows are ranked without a global
    window, and each row takes the label of the row holding its rank in the
    other order.
    """
    train = design.where(F.col("split") == "train")
    a = global_rank(train.select("stay_id"), "stay_id", f"{seed}a")
    b = global_rank(train.select("stay_id", F.col(LABEL).alias("shuffled_label")), "stay_id", f"{seed}b")
    perm = a.join(b.select("rank", "shuffled_label"), "rank").select("stay_id", "shuffled_label")
    test = design.where(F.col("split") == "test").withColumn("shuffled_label", F.col(LABEL))
    return train.join(perm, "stay_id").unionByName(test)


def shuffled_label_test(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: boosted trees on real and on shuffled train labels, compared on the test stays."""
    return shuffled_label_metrics(ModelingRun(spark, root, out))


def shuffled_label_metrics(run: ModelingRun) -> DataFrame:
    """One row: the test metrics with real and with shuffled train labels."""
    shuffled = shuffled_labels(run.design)
    real = score_with(run.fit("boosted_trees"), run.design)
    fake = score_with(run.fit("boosted_trees", design=shuffled, label_col="shuffled_label"), run.design)
    mr = test_metrics(real).first()
    mf = test_metrics(fake).first()
    base = run.design.where(F.col("split") == "test").agg(F.avg(F.col(LABEL).cast("double")).alias("b")).first()
    return run.spark.createDataFrame(
        [(mr["test_stays"], base["b"], mr["auc_roc"], mr["auc_pr"], mf["auc_roc"], mf["auc_pr"])],
        "test_stays bigint, base_rate double, auc_roc_real double, auc_pr_real double, "
        "auc_roc_shuffled double, auc_pr_shuffled double")


def holdout_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: metrics on the test cohort and on a holdout cohort never used for fitting."""
    return holdout_metrics(ModelingRun(spark, root, out))


def holdout_metrics(run: ModelingRun) -> DataFrame:
    """Metrics per cohort, test and holdout, of a model fitted on neither."""
    d = three_way_split(run.design.drop("split")).withColumn(
        "split", F.when(F.col("cohort") == "train", "train").otherwise("test"))
    model = run.fit("boosted_trees", design=d)
    scores = (score_with(model, d).join(d.select("stay_id", "cohort"), "stay_id")
              .select("cohort", F.col(LABEL).alias("label"), "score"))
    scored = scores.where(F.col("cohort") != "train")
    curve = ev.curve_metrics(ev.score_table(scored, by=["cohort"]), by=["cohort"])
    b = ev.brier(scored, by=["cohort"])
    n = scored.groupBy("cohort").agg(F.count(F.lit(1)).alias("stays"))
    return n.join(curve, "cohort", "left").join(b, "cohort", "left").select(
        "cohort", F.col("stays").cast("bigint"), "auc_roc", "auc_pr", "brier_score")


class AveragePrecisionEvaluator(Evaluator):
    """Exact average precision (step sum over distinct scores) for model selection.

    MLlib's areaUnderPR is a trapezoid over binned thresholds; this one is the
    metric the reports use, computed from the distributed score table.
    """

    def __init__(self, labelCol: str = LABEL, probabilityCol: str = "probability"):
        super().__init__()
        self.labelCol, self.probabilityCol = labelCol, probabilityCol

    def _evaluate(self, dataset):
        s = dataset.select(F.col(self.labelCol).alias("label"),
                           vector_to_array(self.probabilityCol)[1].alias("score"))
        # The score table reads its rows several times; the model scores them only once.
        r = ev.curve_metrics(ev.score_table(stored_once(s))).first()
        return float(r["auc_pr"] or 0.0)

    def isLargerBetter(self):
        return True


# Values that the search draws from, in order, so that neighbours are close settings.
SEARCH_SPACE = {"maxDepth": [2, 3, 4, 5, 6], "stepSize": [0.05, 0.1, 0.15, 0.2, 0.3], "maxIter": [20, 30, 40, 60]}


def search_stage(stage: int, n: int, best: dict, tried: list[dict], rng: random.Random) -> list[dict]:
    """Up to ``n`` new settings: anywhere in the space at first, then one step from ``best`` at most per parameter."""
    def near(name: str) -> list:
        values = SEARCH_SPACE[name]
        at = min(range(len(values)), key=lambda i: abs(values[i] - best[name]))
        return values if stage == 0 else values[max(0, at - 1):at + 2]

    new = [dict(best, **dict(zip(SEARCH_SPACE, pick))) for pick in itertools.product(*map(near, SEARCH_SPACE))]
    new = [p for p in new if p not in tried]
    return rng.sample(new, min(n, len(new)))


def random_search(run: ModelingRun, settings=(3, 2), folds: int = 5, seed: int = config.SPLIT_SEED) -> DataFrame:
    """Staged random search over boosted-tree settings, judged by patient-disjoint average precision.

    ``settings`` gives the number of settings tried per stage; the first stage
    begins with the default one, later stages stay near the best so far. Each
    setting is fitted once per fold of the train stays and judged by the mean over
    the folds. The fits of a stage run side by side, as many as keep all cores busy,
    and the longest begin first, so that none is left to run alone at the end.
    One row per setting, in the order tried: stage, params, cv_average_precision,
    won (the highest, earliest on a tie).
    """
    train = run.design.where(F.col("split") == "train")
    dealt = stratified_folds(train.select("stay_id", "patient_id", LABEL), folds, seed).select("stay_id", "fold")
    data = materialize(train.join(dealt, "stay_id"), f"{run.out}/search_folds")
    tasks = max(1, math.ceil(data.count() / SEARCH_TASK_ROWS))
    even = data if tasks == 1 else data.repartition(tasks, "stay_id")
    # The pipeline keeps ``split``, which names the fold here.
    even = even.withColumn("split", F.col("fold"))
    prepare = Pipeline(stages=boosted_trees_pipeline().getStages()[:-1])
    inputs = materialize(prepare.fit(even).transform(even).select("split", LABEL, "features"), f"{run.out}/search_inputs")
    at_once = math.ceil(2 * run.spark.sparkContext.defaultParallelism / tasks)
    evaluator = AveragePrecisionEvaluator()

    def fold_score(params: dict, fold: int) -> float:
        rows = inputs.where(F.col("split") != fold)
        # A fit passes over its rows for every level of every tree: few rows are not worth several tasks each time.
        model = boosted_trees_pipeline(params).getStages()[-1].fit(rows.coalesce(1) if tasks == 1 else rows)
        return evaluator.evaluate(model.transform(inputs.where(F.col("split") == fold)))

    rng, best, results = random.Random(seed), dict(GBT_PARAMS), []
    for stage, n in enumerate(settings):
        tried = [params for _, params, _ in results]
        picks = search_stage(stage, n, best, tried, rng) if stage else \
            [best, *search_stage(0, n - 1, best, [best], rng)]
        longest_first = sorted(range(len(picks)), key=lambda i: -picks[i]["maxIter"] * picks[i]["maxDepth"])
        with ThreadPoolExecutor(max_workers=at_once) as pool:
            scores = {i: [pool.submit(fold_score, picks[i], fold) for fold in range(folds)] for i in longest_first}
        results += [(stage, params, sum(s.result() for s in scores[i]) / folds) for i, params in enumerate(picks)]
        best = max(results, key=lambda r: r[2])[1]
    return run.spark.createDataFrame(
        [(stage, json.dumps(params, sort_keys=True), score, params == best) for stage, params, score in results],
        "stage int, params string, cv_average_precision double, won boolean")


def random_search_tuning(spark: SparkSession, root: str, out: str | None = None, settings=(3, 2),
                         folds: int = 5) -> DataFrame:
    """Job: staged random search of boosted-tree settings with patient-disjoint folds."""
    return random_search(ModelingRun(spark, root, out), settings, folds)


def tuned_boosted_trees(spark: SparkSession, root: str, out: str | None = None, settings=(3, 2),
                        folds: int = 5) -> DataFrame:
    """Job: search for the best boosted-tree setting, fit it on all train stays, save it and score every stay.

    The settings tried are written under ``out/search``.
    """
    run = ModelingRun(spark, root, out)
    tried = materialize(random_search(run, settings, folds), f"{run.out}/search")
    best = json.loads(tried.where("won").first()["params"])
    return run.train_and_record("boosted_trees", best).select("stay_id", "split", LABEL, "score")
