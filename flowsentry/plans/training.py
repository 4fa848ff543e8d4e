"""Model training jobs: feature preparation, the detector bundle (boosted trees plus an
isolation forest), the six compared classifiers and cross-validated AUC.

Preparation is one pipeline of DataFrame stages: distinct flows, binary label, fitted
category codes, an exact stratified split, null features counted as 0 and z-scores from
the training part. Only model parameters (codes, means and deviations, tree nodes) are
brought to the driver. A fitted bundle is saved under the session's shared work folder
and reloaded by every scoring job on the same tables, so the detector is trained once.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.operators import evaluation as E
from flowsentry.operators import iforest as IF
from flowsentry.operators import prepare as PR
from flowsentry.operators import trees as TR
from flowsentry.operators.boosting import fit_boosted
from flowsentry.operators.frames import global_rank
from flowsentry.schemas import FLOW_FEATURES
from flowsentry.session import work_dir
from flowsentry.sources.flows import distinct_flows, read_flow_table
from flowsentry.sources.sinks import written

SEED = 42
TEST_FRACTION = 0.2
# Boosted-tree presets: one that draws rows and features for each tree, and one with an L1 penalty.
MAIN_PRESET = dict(rounds=200, depth=6, step=0.1, row_share=0.8, feature_share=0.8)
ALTERNATE_PRESET = dict(rounds=600, depth=4, step=1.0, l1=10.0)
FOREST_TREES = 100
CONTAMINATION = 0.1
# Rows for which a task of its own is worthwhile in a fit.
TASK_ROWS = 25_000
SCALED = [f"z_{c}" for c in FLOW_FEATURES]


@dataclass
class Prepared:
    """Labelled, coded, split and scaled flows plus the fitted preparation parameters."""

    flows: DataFrame  # id, raw features, label, part, z_<feature> columns, features vector
    codes: dict
    scaler: dict
    train: DataFrame = field(init=False)
    test: DataFrame = field(init=False)

    def __post_init__(self):
        self.train = self.flows.filter(F.col("part") == "train")
        self.test = self.flows.filter(F.col("part") == "test")


def _key(spark: SparkSession, base: str) -> str:
    """Names the models of a table folder; changes with its path, with any row of its flows and with the settings.

    Hashes of rows are summed, so that equal changes to several copies of a row don't cancel out.
    """
    flows = read_flow_table(spark, base)
    rows = flows.agg(F.count("*"), F.sum(F.xxhash64(*flows.columns).cast("decimal(20,0)"))).first()
    settings = (SEED, TEST_FRACTION, MAIN_PRESET, ALTERNATE_PRESET, FOREST_TREES, CONTAMINATION)
    return hashlib.sha1(repr((os.path.abspath(base), *rows, settings)).encode()).hexdigest()[:16]


_PREPARED: dict[str, Prepared] = {}


def prepare(spark: SparkSession, base: str) -> Prepared:
    """Prepare the flow table under `base` for training (memoised while the table stays the same)."""
    key = _key(spark, base)
    if key in _PREPARED:
        return _PREPARED[key]
    # Only what models need is shuffled, once, and stored; every later pass reads the stored rows.
    flows = distinct_flows(read_flow_table(spark, base).select("id", "attack_cat", *FLOW_FEATURES)).where("id is not null")
    labelled = PR.binarize_label(flows).withColumnRenamed("is_attack", "label")
    labelled = written(spark, labelled, "labelled-flows")
    codes = PR.collect_codes(PR.encode_categories(labelled))
    part = F.when(PR.in_test_part(labelled, TEST_FRACTION, SEED), "test").otherwise("train")
    _PREPARED[key] = _scaled(PR.model_inputs(labelled, codes).withColumn("part", part), codes)
    return _PREPARED[key]


def _scaled(with_part: DataFrame, codes: dict) -> Prepared:
    """Scale the flows, in few partitions: a fit runs thousands of short jobs, each with a task per partition.

    The scaled columns follow from the stored flows in every pass. Kept in memory, they would take ten times the room
    of what a fit keeps of its own.
    """
    scaler = PR.fit_scaler(with_part.filter(F.col("part") == "train"), FLOW_FEATURES)
    rows = with_part.count()
    tasks = max(1, min(rows // TASK_ROWS, with_part.sparkSession.sparkContext.defaultParallelism), rows // (10 * TASK_ROWS))
    with_part = with_part.coalesce(tasks)
    return Prepared(assemble(with_part, scaler), codes, scaler)


def prepare_by_time(flows: DataFrame, test_fraction: float = TEST_FRACTION) -> Prepared:
    """Prepare flows for a test on the future: the last to arrive are the test part.

    Codes and scaling come from the earlier flows alone; a category value first seen later gets the code of
    unknown ones. Flows that arrive at the same instant are ordered by id.
    """
    flows = distinct_flows(flows)
    labelled = PR.binarize_label(flows).withColumn("label", F.col("is_attack")).drop("is_attack")
    ranked = global_rank(labelled.select("id", "received_at"), ["received_at", "id"])
    n_test = int(test_fraction * labelled.count() + 0.5)
    parts = ranked.select("id", F.when(F.col("rank") <= n_test, "test").otherwise("train").alias("part"))
    labelled = written(flows.sparkSession, labelled.join(parts, "id"), "flows-by-time")
    codes = PR.collect_codes(PR.encode_categories(labelled.where("part = 'train'")))
    return _scaled(PR.model_inputs(labelled, codes), codes)


def assemble(df: DataFrame, scaler: dict, out: str = "features") -> DataFrame:
    """Add z_<feature> columns and the assembled model vector (no nominal metadata)."""
    scaled = df.withColumns({f"z_{c}": (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in scaler.items()})
    return VectorAssembler(inputCols=SCALED, outputCol=out, handleInvalid="keep").transform(scaled)


def with_vote(scored: DataFrame) -> DataFrame:
    """Class probabilities, vote (Attack on p_attack > p_normal) and confidence."""
    prob = vector_to_array("probability")
    return scored.withColumns(
        {"p_normal": prob[0], "p_attack": prob[1]}
    ).withColumns(
        {
            "prediction": F.when(F.col("p_attack") > F.col("p_normal"), F.lit(1)).otherwise(F.lit(0)),
            "confidence": F.greatest("p_normal", "p_attack"),
        }
    )


def metrics_row(scored: DataFrame, name: str, name_col: str = "model") -> DataFrame:
    m = E.classification_metrics(scored, "label", "prediction")
    return m.select(
        F.lit(name).alias(name_col), F.col("rows").alias("test_rows"), "accuracy", "precision", "recall", "f1"
    )


# ---- the detector bundle ------------------------------------------------------------------


@dataclass
class Bundle:
    path: str
    codes: dict
    scaler: dict
    gbt: GBTClassificationModel | None  # None where only the isolation forest was asked for
    forest: IF.Forest
    threshold: float
    features: list = field(default_factory=lambda: list(FLOW_FEATURES))

    @property
    def gbt_path(self) -> str:
        return f"{self.path}/gbt"


def _bundle_dir(spark: SparkSession, base: str) -> str:
    return f"{work_dir(spark)}/bundles/{_key(spark, base)}"


def _write_small(spark: SparkSession, rows: list, schema: str, path: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)


def save_forest(spark: SparkSession, b: Bundle, forest_nodes: DataFrame) -> None:
    """Write codes, scaler, feature order and the isolation forest; its threshold goes last and marks them complete."""
    _write_small(
        spark,
        [(c, v, int(k)) for c, m in b.codes.items() for v, k in m.items()],
        "column_name string, value string, code int",
        f"{b.path}/codes",
    )
    _write_small(spark, [(c, float(m), float(s)) for c, (m, s) in b.scaler.items()], "feature string, mean double, std double", f"{b.path}/scaler")
    _write_small(spark, [(i, f) for i, f in enumerate(b.features)], "position int, feature string", f"{b.path}/features")
    forest_nodes.coalesce(1).write.mode("errorifexists").parquet(f"{b.path}/forest")
    _write_small(spark, [(b.forest.psi, b.threshold)], "psi int, threshold double", f"{b.path}/forest_meta")


def save_bundle(spark: SparkSession, b: Bundle, forest_nodes: DataFrame, metrics: DataFrame) -> None:
    """Write codes, scaler, feature order, both models and the metrics; metrics go last and
    mark the bundle complete."""
    b.gbt.write().save(b.gbt_path)
    save_forest(spark, b, forest_nodes)
    metrics.coalesce(1).write.mode("errorifexists").parquet(f"{b.path}/metrics")


def load_bundle(spark: SparkSession, path: str, trees: bool = True) -> Bundle:
    """A saved bundle, with or without its boosted trees."""
    codes: dict = {}
    for r in spark.read.parquet(f"{path}/codes").collect():
        codes.setdefault(r["column_name"], {})[r["value"]] = r["code"]
    scaler_rows = {r["feature"]: (r["mean"], r["std"]) for r in spark.read.parquet(f"{path}/scaler").collect()}
    order = [r["feature"] for r in spark.read.parquet(f"{path}/features").orderBy("position").collect()]
    scaler = {f: scaler_rows[f] for f in order}
    meta = spark.read.parquet(f"{path}/forest_meta").first()
    forest = IF.Forest(spark.read.parquet(f"{path}/forest").toPandas(), meta["psi"])
    gbt = GBTClassificationModel.load(f"{path}/gbt") if trees else None
    return Bundle(path, codes, scaler, gbt, forest, float(meta["threshold"]), order)


def _latest_complete(spark: SparkSession, folder: str, last: str = "metrics") -> str | None:
    """The newest bundle under `folder` whose part `last`, which is written last, exists, if any."""
    from pyspark.errors import AnalysisException

    try:
        files = spark.read.parquet(f"{folder}/*/{last}").select(F.input_file_name().alias("f")).distinct().collect()
    except AnalysisException:
        return None
    paths = sorted({r["f"].rsplit(f"/{last}/", 1)[0] for r in files})
    return paths[-1] if paths else None


_BUNDLES: dict[str, Bundle] = {}
_FORESTS: dict[str, Bundle] = {}


def training_frame(train: DataFrame, features_col: str = "features") -> DataFrame:
    """The columns a fit needs, with a double label."""
    return train.select("id", features_col, F.col("label").cast("double").alias("label"))


def fit_gbt(train: DataFrame, preset: dict) -> GBTClassificationModel:
    return fit_boosted(training_frame(train), seed=SEED, **preset)


def fit_forest(prep: Prepared) -> tuple[DataFrame, IF.Forest, float]:
    """An isolation forest of the training part: its nodes, the forest, and the score below which a flow is an outlier."""
    nodes, psi = IF.fit_forest(prep.train.select("id", *SCALED), SCALED, FOREST_TREES, 256, SEED)
    nodes = nodes.persist(StorageLevel.MEMORY_AND_DISK)
    forest = IF.collect_forest(nodes, psi)
    # Finding the threshold takes several passes, which read the stored scores.
    train_scores = written(prep.train.sparkSession, IF.score_rows(prep.train.select(*SCALED), forest, SCALED).select("anomaly_score"), "training-scores")
    return nodes, forest, IF.outlier_threshold(train_scores, CONTAMINATION)


def anomaly_detector(spark: SparkSession, base: str) -> Bundle:
    """The detector's isolation forest for the flows under `base`, with what it needs to score: loaded if saved, else fitted.

    Scoring anomalies doesn't wait for the boosted trees, which take far longer to train.
    """
    key = _key(spark, base)
    known = _BUNDLES.get(key) or _FORESTS.get(key)
    if known is not None:
        return known
    folder = f"{work_dir(spark)}/forests/{key}"
    saved = _latest_complete(spark, folder, "forest_meta") or _latest_complete(spark, f"{work_dir(spark)}/bundles/{key}")
    if saved is not None:
        _FORESTS[key] = load_bundle(spark, saved, trees=False)
    else:
        prep = prepare(spark, base)
        nodes, forest, threshold = fit_forest(prep)
        path = f"{folder}/{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
        fitted = Bundle(path, prep.codes, prep.scaler, None, forest, threshold)
        save_forest(spark, fitted, nodes)
        nodes.unpersist()
        _FORESTS[key] = fitted
    return _FORESTS[key]


def fit_detector(spark: SparkSession, base: str, path: str) -> tuple[Bundle, DataFrame]:
    """Fit boosted trees and the isolation forest, evaluate both on the test part, save."""
    from concurrent.futures import ThreadPoolExecutor

    prep = prepare(spark, base)

    # The two models are independent, so their jobs are submitted from two driver threads.
    with ThreadPoolExecutor(max_workers=2) as pool:
        gbt_job = pool.submit(fit_gbt, prep.train, MAIN_PRESET)
        forest_job = pool.submit(anomaly_detector, spark, base)
        gbt = gbt_job.result()
        outliers = forest_job.result()
    forest, threshold = outliers.forest, outliers.threshold
    bundle = Bundle(path, prep.codes, prep.scaler, gbt, forest, threshold)
    gbt_eval = with_vote(gbt.transform(prep.test))
    forest_eval = IF.score_rows(prep.test.select("id", "label", *SCALED), forest, SCALED).withColumn(
        "prediction", F.when(F.col("anomaly_score") < F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
    )
    metrics = metrics_row(gbt_eval, "XGBoost", "model_name").unionByName(
        metrics_row(forest_eval, "Isolation Forest", "model_name")
    )
    metrics = spark.createDataFrame(metrics.collect(), metrics.schema)
    save_bundle(spark, bundle, spark.read.parquet(f"{outliers.path}/forest"), metrics)
    return bundle, metrics


def detector(spark: SparkSession, base: str) -> Bundle:
    """The detector bundle for the flows under `base`: loaded if saved, else trained."""
    key = _key(spark, base)
    if key in _BUNDLES:
        return _BUNDLES[key]
    folder = f"{work_dir(spark)}/bundles/{key}"
    saved = _latest_complete(spark, folder)
    if saved is not None:
        _BUNDLES[key] = load_bundle(spark, saved)
    else:
        path = f"{folder}/{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
        _BUNDLES[key], metrics = fit_detector(spark, base, path)
        append_model_metrics(spark, metrics.withColumnRenamed("model_name", "model"))
    return _BUNDLES[key]


def train_detector(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out metrics of the detector, which is trained unless a bundle for these very flows is saved.

    Training appends the metrics to the model-metrics store; reading them again does not.
    """
    return spark.read.parquet(f"{detector(spark, base).path}/metrics")


def append_model_metrics(spark: SparkSession, metrics: DataFrame) -> str:
    """Append evaluation rows to the model-metrics store under the work folder."""
    path = f"{work_dir(spark)}/model_metrics"
    now = datetime.now(timezone.utc).replace(microsecond=0)
    rows = metrics.select(
        F.col("model").alias("model_name"),
        "accuracy",
        F.col("precision").alias("precision_score"),
        F.col("recall").alias("recall_score"),
        F.col("f1").alias("f1_score"),
        F.lit(now).alias("evaluation_date"),
    )
    rows.write.mode("append").parquet(path)
    return path


# ---- the six compared classifiers ------------------------------------------------------------

_MODELS: dict[tuple[str, str], object] = {}


def _model_class(name: str):
    from pyspark.ml.classification import (
        DecisionTreeClassificationModel,
        LogisticRegressionModel,
        NaiveBayesModel,
        RandomForestClassificationModel,
    )

    return {
        "logistic": LogisticRegressionModel,
        "naive_bayes": NaiveBayesModel,
        "decision_tree": DecisionTreeClassificationModel,
        "random_forest": RandomForestClassificationModel,
        "boosted_trees_alternate": GBTClassificationModel,
    }[name]


def _latest_saved_model(spark: SparkSession, folder: str) -> str | None:
    """The newest saved model under `folder` (MLlib writes its metadata last)."""
    from pyspark.errors import AnalysisException

    try:
        files = spark.read.text(f"{folder}/*/metadata").select(F.input_file_name().alias("f")).distinct().collect()
    except AnalysisException:
        return None
    paths = sorted({r["f"].rsplit("/metadata/", 1)[0] for r in files})
    return paths[-1] if paths else None


def _cached_fit(spark: SparkSession, base: str, name: str, fit):
    """Fit once per table folder and model name; the model is saved under the work folder
    and reloaded by later sessions instead of being refitted."""
    key = (_key(spark, base), name)
    if key not in _MODELS:
        folder = f"{work_dir(spark)}/models/{_key(spark, base)}/{name}"
        saved = _latest_saved_model(spark, folder)
        if saved is not None:
            _MODELS[key] = _model_class(name).load(saved)
        else:
            model = fit()
            model.write().save(f"{folder}/{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}")
            _MODELS[key] = model
    return _MODELS[key]


def logistic_model(spark, base):
    prep = prepare(spark, base)
    n = prep.train.count()
    est = LogisticRegression(maxIter=1000, regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False)
    return _cached_fit(spark, base, "logistic", lambda: est.fit(training_frame(prep.train)))


def naive_bayes_model(spark, base):
    prep = prepare(spark, base)
    est = NaiveBayes(modelType="gaussian")
    return _cached_fit(spark, base, "naive_bayes", lambda: est.fit(training_frame(prep.train)))


def decision_tree_model(spark, base):
    prep = prepare(spark, base)
    est = DecisionTreeClassifier(maxDepth=30, impurity="gini", seed=SEED)
    return _cached_fit(spark, base, "decision_tree", lambda: est.fit(training_frame(prep.train)))


def random_forest_model(spark, base):
    prep = prepare(spark, base)
    est = RandomForestClassifier(numTrees=100, featureSubsetStrategy="sqrt", impurity="gini", maxDepth=30, seed=SEED)
    return _cached_fit(spark, base, "random_forest", lambda: est.fit(training_frame(prep.train)))


def _evaluate(spark, base, model, name) -> DataFrame:
    prep = prepare(spark, base)
    return metrics_row(with_vote(model.transform(prep.test)), name)


def fit_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out quality of L2 logistic regression (C = 1, up to 1000 iterations)."""
    return _evaluate(spark, base, logistic_model(spark, base), "logistic_regression")


def fit_decision_tree(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out quality of one Gini tree grown to the deepest depth MLlib allows."""
    return _evaluate(spark, base, decision_tree_model(spark, base), "decision_tree")


def fit_random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out quality of a 100-tree random forest with square-root feature sampling."""
    return _evaluate(spark, base, random_forest_model(spark, base), "random_forest")


def fit_boosted_trees(spark: SparkSession, base: str, preset: str = "main") -> DataFrame:
    """Hold-out quality of boosted trees.

    The main preset is the detector's classifier. The alternate preset boosts up to 600 trees of
    depth 4 at step 1.0 with an L1 penalty of 10. Scaling a feature doesn't change how trees split it, so
    both presets take the scaled inputs.
    """
    prep = prepare(spark, base)
    if preset == "main":
        b = detector(spark, base)
        return metrics_row(with_vote(b.gbt.transform(prep.test)), "boosted_trees")
    model = _cached_fit(spark, base, "boosted_trees_alternate", lambda: fit_gbt(prep.train, ALTERNATE_PRESET))
    return metrics_row(with_vote(model.transform(prep.test)), "boosted_trees_alternate")


def backtest_detector(spark: SparkSession, base: str) -> DataFrame:
    """Train both boosted-tree presets on earlier flows, test them on later ones, and save the better as a bundle.

    The bundle holds the promoted trees, an isolation forest and the preparation, all from the earlier flows;
    `promoted_detector` loads it. Both presets' metrics are appended to the model-metrics store.
    """
    from concurrent.futures import ThreadPoolExecutor

    prep = prepare_by_time(read_flow_table(spark, base))
    with ThreadPoolExecutor(max_workers=3) as pool:
        main = pool.submit(fit_gbt, prep.train, MAIN_PRESET)
        alternate = pool.submit(fit_gbt, prep.train, ALTERNATE_PRESET)
        forest_job = pool.submit(fit_forest, prep)
        models = {"main": main.result(), "alternate": alternate.result()}
        nodes, forest, threshold = forest_job.result()
    rows = [metrics_row(with_vote(m.transform(prep.test)), name, "preset").first() for name, m in models.items()]
    best = max(rows, key=lambda r: r["accuracy"])["preset"]
    metrics = spark.createDataFrame([(*r, r["preset"] == best) for r in rows],
                                    "preset string, test_rows long, accuracy double, precision double, recall double, f1 double, promoted boolean")
    path = f"{_promoted_dir(spark, base)}/{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
    save_bundle(spark, Bundle(path, prep.codes, prep.scaler, models[best], forest, threshold), nodes, metrics)
    append_model_metrics(spark, metrics.withColumn("model", F.concat(F.lit("boosted_trees_"), "preset")))
    nodes.unpersist()
    return metrics


def _promoted_dir(spark: SparkSession, base: str) -> str:
    return f"{work_dir(spark)}/promoted/{_key(spark, base)}"


def promoted_detector(spark: SparkSession, base: str) -> Bundle | None:
    """The bundle that the last backtest on these flows promoted, if any."""
    saved = _latest_complete(spark, _promoted_dir(spark, base))
    return None if saved is None else load_bundle(spark, saved)


def fit_naive_bayes(spark: SparkSession, base: str) -> DataFrame:
    """Per label and feature: prior, mean and population variance of the scaled feature,
    with the hold-out accuracy of the Gaussian naive Bayes classifier."""
    prep = prepare(spark, base)
    train = prep.train
    stats = train.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f"z_{c}").alias(f"m_{c}") for c in FLOW_FEATURES],
        *[F.var_pop(f"z_{c}").alias(f"v_{c}") for c in FLOW_FEATURES],
    )
    total = train.agg(F.count(F.lit(1)).alias("__total"))
    from flowsentry.operators.frames import attach_scalars

    rows = attach_scalars(stats, total).select(
        F.col("label").cast("int").alias("label"),
        (F.col("n") / F.col("__total")).alias("prior"),
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"), F.col(f"v_{c}").alias("variance")) for c in FLOW_FEATURES])
        ),
    )
    acc = E.classification_metrics(with_vote(naive_bayes_model(spark, base).transform(prep.test)), "label", "prediction")
    return attach_scalars(rows, acc.select("accuracy")).select("label", "feature", "prior", "mean", "variance", "accuracy")


def fit_isolation_forest(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly score and outlier flag of every training flow under the detector's forest."""
    b = anomaly_detector(spark, base)
    prep = prepare(spark, base)
    scored = IF.score_rows(prep.train.select("id", *SCALED), b.forest, SCALED)
    return scored.select("id", "anomaly_score", (F.col("anomaly_score") < F.lit(b.threshold)).alias("is_outlier"))


COMPARED = ["Logistic Regression", "Naive Bayes", "Decision Tree", "Random Forest", "XGBoost", "Isolation Forest"]


def compare_fitted(spark: SparkSession, scored: list[tuple[str, DataFrame]]) -> DataFrame:
    """Tabulate accuracy and weighted precision, recall and F1 for any number of scored
    test sets (each with `label` and `prediction`); is_best marks the most accurate, the
    first listed on ties. Only one metrics row per model reaches the driver."""
    parts = [metrics_row(df, name) for name, df in scored]
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    rows = table.collect()
    order = {name: i for i, (name, _) in enumerate(scored)}
    rows.sort(key=lambda r: order[r["model"]])
    best = max(range(len(rows)), key=lambda i: (rows[i]["accuracy"], -i))
    return spark.createDataFrame(
        [(r["model"], r["accuracy"], r["precision"], r["recall"], r["f1"], i == best) for i, r in enumerate(rows)],
        "model string, accuracy double, precision double, recall double, f1_score double, is_best boolean",
    )


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """The six classifiers on one split: hold-out metrics and the most accurate model.

    Any fitted MLlib classifier can join the comparison through `compare_fitted`.
    """
    from concurrent.futures import ThreadPoolExecutor

    prep = prepare(spark, base)
    b = detector(spark, base)
    fits = [
        ("Logistic Regression", logistic_model),
        ("Naive Bayes", naive_bayes_model),
        ("Decision Tree", decision_tree_model),
        ("Random Forest", random_forest_model),
    ]
    # Independent fits are submitted from concurrent driver threads (as CrossValidator's
    # parallelism does), so their small jobs overlap.
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        fitted = list(pool.map(lambda nf: (nf[0], nf[1](spark, base)), fits))
    models = fitted + [("XGBoost", b.gbt)]
    scored = [(name, with_vote(m.transform(prep.test))) for name, m in models]
    forest_eval = IF.score_rows(prep.test.select("id", "label", *SCALED), b.forest, SCALED).withColumn(
        "prediction", F.when(F.col("anomaly_score") < F.lit(b.threshold), F.lit(1)).otherwise(F.lit(0))
    )
    scored.append(("Isolation Forest", forest_eval))
    out = compare_fitted(spark, scored)
    write_metrics_csv(spark, out)
    append_model_metrics(spark, out.withColumnRenamed("f1_score", "f1"))
    return out


def write_metrics_csv(spark: SparkSession, table: DataFrame) -> str:
    """Write the comparison as CSV with header Model, Accuracy, Precision, Recall, F1-Score."""
    path = f"{work_dir(spark)}/model_results-{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
    table.select(
        F.col("model").alias("Model"),
        F.col("accuracy").alias("Accuracy"),
        F.col("precision").alias("Precision"),
        F.col("recall").alias("Recall"),
        F.col("f1_score").alias("F1-Score"),
    ).coalesce(1).write.option("header", True).csv(path)
    return path


# ---- cross-validated AUC per boosting round ----------------------------------------------------


def stratified_folds(df: DataFrame, folds: int, seed: int, label: str = "label") -> DataFrame:
    """(id, fold): rows ranked per label by a seeded hash, dealt round-robin to folds.

    The rank within a label is the bucket offset (from a small table of bucket sizes)
    plus the row number inside its hash bucket, so no window spans a whole label.
    """
    from pyspark.sql import Window

    h = F.xxhash64(F.col("id"), F.lit(seed))
    keyed = df.select("id", label, h.alias("__h")).withColumn("__b", F.shiftrightunsigned("__h", 48))
    sizes = keyed.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__n"))
    offs = sizes.withColumn(
        "__off", F.sum("__n").over(Window.partitionBy(label).orderBy("__b")) - F.col("__n")
    ).select(label, "__b", "__off")
    ranked = keyed.join(F.broadcast(offs), [label, "__b"]).withColumn(
        "__r", F.col("__off") + F.row_number().over(Window.partitionBy(label, "__b").orderBy("__h", "id")) - 1
    )
    return ranked.select("id", (F.col("__r") % F.lit(folds)).cast("int").alias("fold"))


def cross_validate_auc(
    spark: SparkSession, base: str, folds: int = 5, rounds: int = 100, patience: int = 10, parallelism: int = 5
) -> DataFrame:
    """Mean and deviation over folds of train and test AUC after each boosting round,
    cut at early stopping (no test-mean improvement for `patience` rounds)."""
    prep = prepare(spark, base)
    rows = prep.train.unionByName(prep.test)
    assignment = stratified_folds(rows, folds, SEED)
    data = rows.join(assignment, "id").select("id", "label", "fold", "features", *SCALED).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    preset = dict(MAIN_PRESET, rounds=rounds)

    def fit_fold(f: int):
        model = fit_gbt(data.filter(F.col("fold") != f), preset)
        path = f"{_bundle_dir(spark, base)}-cv-{f}-{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
        model.write().save(path)
        return TR.collect_ensemble(spark, path)

    # The fold fits are independent; like CrossValidator(parallelism=...), they are
    # submitted from concurrent driver threads so their jobs share the cluster.
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(folds, parallelism)) as pool:
        ensembles = list(pool.map(fit_fold, range(folds)))
    curves = None
    for f in range(folds):
        ens = ensembles[f]
        part = F.when(F.col("fold") == f, F.lit("test")).otherwise(F.lit("train"))
        margins = TR.round_margins(data.withColumn("part", part), ens, SCALED, ["id", "label", "part"])
        auc = E.auc_by_group(margins, ["part", "round"], "margin", "label").withColumn("fold", F.lit(f))
        curves = auc if curves is None else curves.unionByName(auc)
    per_round = curves.groupBy("round").agg(
        F.avg(F.when(F.col("part") == "train", F.col("auc"))).alias("train_auc_mean"),
        F.stddev_pop(F.when(F.col("part") == "train", F.col("auc"))).alias("train_auc_std"),
        F.avg(F.when(F.col("part") == "test", F.col("auc"))).alias("test_auc_mean"),
        F.stddev_pop(F.when(F.col("part") == "test", F.col("auc"))).alias("test_auc_std"),
    )
    table = per_round.orderBy("round").collect()  # one row per round
    data.unpersist()
    best, best_auc, last = 1, -1.0, len(table)
    for r in table:
        if r["test_auc_mean"] is not None and r["test_auc_mean"] > best_auc:
            best, best_auc = r["round"], r["test_auc_mean"]
        if r["round"] - best >= patience:
            last = r["round"]
            break
    kept = [
        (int(r["round"]), r["train_auc_mean"], r["train_auc_std"], r["test_auc_mean"], r["test_auc_std"], int(best))
        for r in table
        if r["round"] <= last
    ]
    return spark.createDataFrame(
        kept,
        "round int, train_auc_mean double, train_auc_std double, test_auc_mean double, test_auc_std double, best_round int",
    )
