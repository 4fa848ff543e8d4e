"""Jobs that use a trained detector, over the smallest tables with one detector for all tests."""

import glob
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowsentry.plans import scoring, training
from flowsentry.session import work_dir
from flowsentry.sources import tables


@pytest.fixture(scope="module")
def folder(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    training.detector(spark, base)
    return base


def _written(spark, name):
    """The newest output folder whose name starts with `name`."""
    found = glob.glob(f"{work_dir(spark).removeprefix('file:')}/{name}-*")
    return max(found, key=os.path.getmtime)


def test_flow_batch_is_scored_and_logged(spark, folder):
    scored = scoring.score_flow_batch(spark, folder)
    log = spark.read.parquet(f"{_written(spark, 'flow-log')}/predictions")
    alerts = spark.read.parquet(f"{_written(spark, 'flow-log')}/alerts")
    assert log.count() == scored.count() == spark.read.parquet(f"{folder}/flow_records.parquet").select("id").distinct().count()
    assert alerts.count() == scored.where("prediction = 'Attack'").count() > 0


def test_requests_are_logged_with_their_user(spark, folder):
    scored = scoring.score_json_requests(spark, folder)
    log = spark.read.parquet(_written(spark, "request-log"))
    assert log.count() == scored.count() and log.where("user_id is not null").count() > 0
    vectors = scoring.RQ.request_vectors(tables.flow_requests(spark, folder))
    wrong = scored.join(vectors, ["request_id", "vector_index"]).where((F.col("prediction") == "Error") == F.col("valid"))
    assert wrong.count() == 0


def test_uploads_are_summarised_and_logged(spark, folder):
    rows = scoring.analyze_uploads(spark, folder).collect()
    log = _written(spark, "upload-log")
    assert len(rows) == tables.upload_lines(spark, folder).select("file_path").distinct().count()
    assert sum(r["valid_rows"] for r in rows if r["kind"] == "features") == spark.read.parquet(f"{log}/predictions").count()
    assert sum(r["rejected_rows"] for r in rows) == spark.read.parquet(f"{log}/rejected").count()
    assert sum(r["attacks"] for r in rows if r["kind"] == "features") == spark.read.parquet(f"{log}/alerts").count()


def test_history_is_rescored(spark, folder):
    log = tables.predictions(spark, folder)
    again = scoring.rescore_history(spark, folder)
    assert again.count() == log.count()
    unusable = log.where(F.coalesce(F.size(F.from_json("features_data", "array<double>")), F.lit(0)) != 42)
    errors = again.where("new_result = 'Error'")
    assert unusable.select("id").exceptAll(errors.select("id")).count() == 0
    assert errors.where("confidence <> 0 or risk_score <> 0 or attack_type <> 'N/A'").count() == 0
    assert again.where("changed = (old_result <=> new_result)").count() == 0


def test_importance_is_the_mean_gain_of_splits(spark, folder):
    bundle = training.detector(spark, folder)
    gains = defaultdict(list)
    for node in scoring.TR.node_table(spark, bundle.gbt_path).where("left >= 0").collect():
        gains[bundle.features[node["feature"]]].append(node["gain"] * node["raw_count"])
    means = {name: sum(own) / len(own) for name, own in gains.items()}
    rows = scoring.feature_importance(spark, folder).orderBy("rank").collect()
    assert [r["feature"] for r in rows] == sorted(means, key=lambda name: (-means[name], name))[:10]
    assert [r["value"] for r in rows] == pytest.approx([means[r["feature"]] / sum(means.values()) for r in rows])
    splits = scoring.feature_importance(spark, folder, "splits").collect()
    assert all(r["value"] == len(gains[r["feature"]]) for r in splits)


def test_naive_bayes_statistics(spark, folder):
    train = training.prepare(spark, folder).train.select("label", *training.SCALED).toPandas()
    rows = training.fit_naive_bayes(spark, folder).collect()
    assert len(rows) == 2 * len(training.SCALED)
    for r in rows:
        own = train.loc[train["label"] == r["label"], f"z_{r['feature']}"]
        want = [len(own) / len(train), own.mean(), own.var(ddof=0)]
        assert [r["prior"], r["mean"], r["variance"]] == pytest.approx(want, rel=1e-6, abs=1e-9)
        assert 0.5 < r["accuracy"] <= 1


def test_shap_summary_describes_the_shap_values(spark, folder):
    rows = scoring.shap_values(spark, folder)
    means = {r["feature"]: r["m"] for r in rows.groupBy("feature").agg(F.avg(F.abs("shap")).alias("m")).collect()}
    summary = scoring.shap_summary(spark, folder).collect()
    assert [r["rank"] for r in summary] == list(range(1, len(means) + 1))
    assert all(abs(r["mean_abs"] - means[r["feature"]]) < 1e-9 and r["shap_q05"] <= r["shap_q95"] for r in summary)


def test_new_flows_mean_another_detector(spark, folder, tmp_path):
    flows = spark.read.parquet(f"{folder}/flow_records.parquet")
    keys = set()
    for rows in (500, 501):
        flows.orderBy("id").limit(rows).write.mode("overwrite").parquet(str(tmp_path / "flow_records.parquet"))
        keys.add(training._key(spark, str(tmp_path)))
    assert len(keys) == 2


def test_thresholds_count_the_test_part(spark, folder):
    rows = scoring.tune_alert_threshold(spark, folder).orderBy("threshold").collect()
    size = training.prepare(spark, folder).test.count()
    assert all(r["hits"] + r["false_alarms"] + r["missed"] + r["quiet"] == size for r in rows)
    assert all(a["hits"] >= b["hits"] and a["false_alarms"] >= b["false_alarms"] for a, b in zip(rows, rows[1:]))


def test_anomalies_are_scored_without_training_boosted_trees(spark, folder, tmp_path, monkeypatch):
    def unwanted(*_):
        raise AssertionError("boosted trees were trained")

    monkeypatch.setattr(training, "fit_gbt", unwanted)
    base = str(tmp_path)
    spark.read.parquet(f"{folder}/flow_records.parquet").orderBy("id").limit(600).write.parquet(f"{base}/flow_records.parquet")
    fitted = {r["id"]: (r["anomaly_score"], r["is_outlier"]) for r in training.fit_isolation_forest(spark, base).collect()}
    assert 0.09 <= sum(outlier for _, outlier in fitted.values()) / len(fitted) <= 0.11
    training._FORESTS.clear()  # what follows takes the saved forest
    monkeypatch.setattr(training, "fit_forest", unwanted)
    scored = {r["id"]: (r["anomaly_score"], r["vote"] == "Attack") for r in scoring.score_anomaly(spark, base).collect()}
    both = scored.keys() & fitted.keys()
    assert both and all(scored[k] == pytest.approx(fitted[k]) for k in both)


def test_the_detector_holds_the_forest_that_is_fitted_on_its_own(spark, folder):
    bundle = training.detector(spark, folder)
    nodes, forest, threshold = training.fit_forest(training.prepare(spark, folder))
    nodes.unpersist()
    saved = training.load_bundle(spark, bundle.path)
    assert saved.threshold == threshold and all((a == b).all() for own, other in zip(saved.forest.trees, forest.trees) for a, b in zip(own[:4], other[:4]))
