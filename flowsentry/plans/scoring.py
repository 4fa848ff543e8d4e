"""Scoring jobs: the detector applied to flows, JSON requests and uploaded files, plus
model explanations (TreeSHAP, feature importance).

Detection is one narrow pipeline per row: validity check, scaling, the boosted-tree
transform, one Arrow exchange for the isolation forest, then the fusion, typing,
severity and risk expressions. Nothing shuffles except the per-file summaries.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.common import round_half_up, utc_date
from flowsentry.functions.rules import ATTACK, NORMAL, NOT_APPLICABLE, SEVERITY_BY_TYPE
from flowsentry.operators import detection as D
from flowsentry.operators import evaluation as E
from flowsentry.operators import iforest as IF
from flowsentry.operators import prepare as PR
from flowsentry.operators import trees as TR
from flowsentry.operators.quantiles import exact_quantiles
from flowsentry.plans import training as T
from flowsentry.schemas import CATEGORY_FEATURES, FLOW_FEATURES
from flowsentry.session import new_folder
from flowsentry.sources import requests as RQ
from flowsentry.sources import sinks, tables
from flowsentry.sources import uploads as U
from flowsentry.sources.flows import distinct_flows, read_flow_table

LOG = logging.getLogger(__name__)


def severity_map(catalog: DataFrame | None) -> dict:
    """Severity of each attack type that the typing rules can give, as the catalog has it."""
    if catalog is None:
        return dict(SEVERITY_BY_TYPE)
    known = catalog.where(F.col("attack_type").isin(list(SEVERITY_BY_TYPE)))
    rows = known.groupBy("attack_type").agg(F.max("severity").alias("severity")).collect()
    return {r["attack_type"]: r["severity"] for r in rows}


def _finite(c: str):
    x = F.col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def numeric_flows(flows: DataFrame, codes: dict) -> DataFrame:
    """Flows with category columns coded; `valid` is false when any raw feature is null or
    not finite (categories only need to be present)."""
    valid = F.lit(True)
    for c in FLOW_FEATURES:
        valid = valid & (F.col(c).isNotNull() if c in CATEGORY_FEATURES else _finite(c))
    return PR.apply_codes(flows.withColumn("valid", valid), codes)


def vectors_to_columns(df: DataFrame, array_col: str = "features") -> DataFrame:
    """Spread a 42-element feature array into the named feature columns."""
    return df.withColumns({c: F.get(F.col(array_col), i) for i, c in enumerate(FLOW_FEATURES)}).drop(array_col)


def fused_votes(scaled: DataFrame, bundle: T.Bundle, keep: list[str]) -> DataFrame:
    """Both models' votes on scaled flows, and the verdict and confidence that follow from them."""
    clf = T.with_vote(bundle.gbt.transform(scaled)).withColumn(
        "classifier_vote", F.when(F.col("prediction") == 1, F.lit(ATTACK)).otherwise(F.lit(NORMAL))
    ).withColumnRenamed("confidence", "clf_confidence")
    clf = clf.select(*keep, *T.SCALED, "classifier_vote", "clf_confidence", "p_attack", "p_normal")
    scored = IF.score_rows(clf, bundle.forest, T.SCALED).withColumn(
        "forest_vote", F.when(F.col("anomaly_score") < F.lit(bundle.threshold), F.lit(ATTACK)).otherwise(F.lit(NORMAL))
    )
    return D.fuse_verdicts(scored)


def detect(rows: DataFrame, bundle: T.Bundle, severities: dict, keep: list[str]) -> DataFrame:
    """Detection results for rows holding `valid` and the 42 numeric feature columns.

    Invalid rows become verdict Error with zero scores and N/A type and severity.
    """
    filled = rows.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FLOW_FEATURES})
    scaled = T.assemble(filled, bundle.scaler)
    fused = fused_votes(scaled, bundle, [*keep, "valid", *FLOW_FEATURES])
    typed = D.classify_attacks(fused, "verdict", "dload")
    sev = D.assign_severity(typed, "verdict", severities)
    risked = D.score_risk(sev, "verdict", "confidence", "anomaly_score")
    ok = F.col("valid")
    return risked.select(
        *keep,
        F.when(ok, F.col("verdict")).otherwise(F.lit("Error")).alias("prediction"),
        F.when(ok, round_half_up("confidence", 4)).otherwise(F.lit(0.0)).alias("confidence"),
        F.when(ok, F.col("attack_type")).otherwise(F.lit(NOT_APPLICABLE)).alias("attack_type"),
        F.when(ok, F.col("severity")).otherwise(F.lit(NOT_APPLICABLE)).alias("severity"),
        F.when(ok, round_half_up("anomaly_score", 4)).otherwise(F.lit(0.0)).alias("anomaly_score"),
        F.when(ok, F.col("risk_score")).otherwise(F.lit(0.0)).alias("risk_score"),
        F.when(ok, F.col("classifier_vote")).alias("xgboost_result"),
        F.when(ok, F.col("forest_vote")).alias("isolation_forest_result"),
    )


def _flows(spark: SparkSession, base: str) -> DataFrame:
    return distinct_flows(read_flow_table(spark, base))


def scored_flows(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct flow scored by the detector, with its time and user."""
    bundle = T.detector(spark, base)
    rows = numeric_flows(_flows(spark, base).withColumn("protocol", F.col("proto")), bundle.codes)
    sev = severity_map(tables.catalog(spark, base))
    return detect(rows, bundle, sev, ["id", "event_time", "user_id", "source_ip", "destination_ip", "protocol"])


def score_flow_batch(spark: SparkSession, base: str) -> DataFrame:
    """Verdict, confidence, attack type, severity, anomaly and risk for every flow.

    The batch is also logged to a prediction store and an alert store of its own.
    """
    scored = sinks.written(spark, scored_flows(spark, base), "scored-flows")
    counts = log_scored(spark, scored, new_folder(spark, "flow-log"))
    LOG.info("%(predictions)d predictions logged, %(errors)d of them errors, and %(alerts)d alerts", counts)
    return scored.select("id", "prediction", "confidence", "attack_type", "severity", "anomaly_score", "risk_score")


def log_flow_batch(spark: SparkSession, base: str, store: str) -> dict:
    """Score the flows and log them to the stores under `store`; returns row counts."""
    return log_scored(spark, sinks.written(spark, scored_flows(spark, base), "scored-flows"), store)


def prediction_rows(scored: DataFrame) -> DataFrame:
    """Scored rows (id, user_id, event_time and the detector's columns) as the prediction store keeps them."""
    return scored.select(
        "id", "user_id", F.col("prediction").alias("prediction_result"), "attack_type", "severity", "confidence",
        "xgboost_result", "isolation_forest_result", "anomaly_score", "risk_score",
        F.lit("XGBoost + Isolation Forest").alias("model_used"), F.col("event_time").alias("prediction_time"),
    ).withColumn("prediction_date", utc_date("prediction_time"))


def alert_rows(scored: DataFrame) -> DataFrame:
    """The Attack rows of a scored batch as the alert store keeps them."""
    return scored.filter(F.col("prediction") == ATTACK).select(
        F.col("id").alias("alert_id"), "attack_type", "severity", "source_ip", "destination_ip", "protocol", "confidence",
        "risk_score", "anomaly_score", F.col("event_time").alias("detected_at"), F.lit("detected").alias("status"))


def log_scored(spark: SparkSession, scored: DataFrame, store: str) -> dict:
    """Append every row to the prediction store and Attack rows to the alert store, each id once."""
    errors = F.count_if(F.col("prediction_result") == "Error").alias("errors")
    written = sinks.append_once(spark, prediction_rows(scored), f"{store}/predictions", "id", "prediction_date", [errors])
    alerts = sinks.append_alerts(spark, alert_rows(scored), f"{store}/alerts")
    return {"predictions": written["rows"], "errors": written["errors"], "alerts": alerts["rows"]}


def tune_alert_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Hits and false alarms of the detector on its test part, for every confidence from which alerts could be raised."""
    bundle = T.detector(spark, base)
    return E.alert_thresholds(fused_votes(T.prepare(spark, base).test, bundle, ["label"]))


def score_supervised(spark: SparkSession, base: str) -> DataFrame:
    """Class probabilities, vote and confidence of the boosted trees for every valid flow."""
    bundle = T.detector(spark, base)
    rows = numeric_flows(_flows(spark, base), bundle.codes).filter("valid")
    scored = T.with_vote(bundle.gbt.transform(T.assemble(rows, bundle.scaler)))
    return scored.select(
        "id",
        F.when(F.col("prediction") == 1, F.lit(ATTACK)).otherwise(F.lit(NORMAL)).alias("vote"),
        "p_normal",
        "p_attack",
        "confidence",
    )


def score_anomaly(spark: SparkSession, base: str) -> DataFrame:
    """Isolation-forest anomaly score and outlier vote for every valid flow."""
    bundle = T.anomaly_detector(spark, base)
    rows = T.assemble(numeric_flows(_flows(spark, base), bundle.codes).filter("valid"), bundle.scaler)
    scored = IF.score_rows(rows.select("id", *T.SCALED), bundle.forest, T.SCALED)
    return scored.select(
        "id",
        "anomaly_score",
        F.when(F.col("anomaly_score") < F.lit(bundle.threshold), F.lit(ATTACK)).otherwise(F.lit(NORMAL)).alias("vote"),
    )


def shap_values(spark: SparkSession, base: str) -> DataFrame:
    """Exact TreeSHAP of the boosted trees for every distinct flow and feature.

    Contributions are computed on the model inputs (nulls counted as 0, then scaled);
    `value` reports the stored (coded) feature value, null where it was missing.
    """
    bundle = T.detector(spark, base)
    ens = TR.collect_ensemble(spark, bundle.gbt_path)
    coded = PR.apply_codes(_flows(spark, base), bundle.codes)
    raw = coded.select("id", *[F.col(c).cast("double").alias(f"raw_{c}") for c in FLOW_FEATURES], *FLOW_FEATURES)
    filled = raw.fillna(0.0, subset=FLOW_FEATURES)
    scaled = filled.withColumns({f"z_{c}": (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in bundle.scaler.items()})
    model_ready = scaled.select("id", *[F.col(f"z_{c}").alias(c) for c in FLOW_FEATURES], *[f"raw_{c}" for c in FLOW_FEATURES])
    return TR.shap_rows(model_ready, ens, FLOW_FEATURES, "id")


def shap_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per feature: mean |SHAP|, exact 5th and 95th SHAP percentiles and the covariance of
    SHAP with the feature value."""
    from flowsentry.operators.frames import top_k

    # Several passes read the SHAP rows: moments, then the quantile selection.
    shap = sinks.written(spark, shap_values(spark, base), "shap-values")
    stats = shap.groupBy("feature").agg(
        F.avg(F.abs("shap")).alias("mean_abs"),
        F.covar_pop(F.when(F.col("value").isNotNull(), F.col("shap")), F.col("value")).alias("value_cov"),
    )
    qs = exact_quantiles(shap.select("feature", F.col("shap").alias("value")), [0.05, 0.95])
    wide = qs.groupBy("feature").agg(
        F.max(F.when(F.col("prob") == 0.05, F.col("value"))).alias("shap_q05"),
        F.max(F.when(F.col("prob") == 0.95, F.col("value"))).alias("shap_q95"),
    )
    ranked = top_k(stats.join(wide, "feature"), 2**31 - 1, [F.col("mean_abs").desc(), F.col("feature").asc()])
    return ranked.select(F.col("rank").cast("int"), "feature", "mean_abs", "shap_q05", "shap_q95", "value_cov")


def feature_importance(spark: SparkSession, base: str, kind: str = "gain", k: int = 10) -> DataFrame:
    """Top features of the detector's boosted trees by normalised mean gain (or splits)."""
    bundle = T.detector(spark, base)
    return TR.feature_importance(TR.node_table(spark, bundle.gbt_path), bundle.features, kind, k)


def score_json_requests(spark: SparkSession, base: str) -> DataFrame:
    """Detection for every vector of every JSON request; malformed ones are Error.

    Each vector is logged to a prediction store with the user who sent it and the time it arrived.
    """
    bundle = T.detector(spark, base)
    requests = tables.flow_requests(spark, base)
    vectors = RQ.request_vectors(requests)
    rows = vectors_to_columns(vectors.withColumn("features", F.coalesce("features", F.array_repeat(F.lit(None).cast("double"), 42))))
    sev = severity_map(tables.catalog(spark, base))
    scored = sinks.written(spark, detect(rows, bundle, sev, ["request_id", "vector_index", "user_id"]), "scored-requests")
    timed = scored.join(requests.select("request_id", F.col("received_at").alias("event_time")), "request_id")
    logged = prediction_rows(timed.withColumn("id", F.concat_ws("-", "request_id", "vector_index")))
    sinks.append_once(spark, logged, new_folder(spark, "request-log"), "id", "prediction_date")
    return scored.select("request_id", "vector_index", "prediction", "confidence", "attack_type", "severity")


def rescore_history(spark: SparkSession, base: str) -> DataFrame:
    """Score every logged prediction again with the current bundle and tell whose verdict changes.

    The new results are written as a table of their own, partitioned by prediction date; the log
    itself is only read. Features that are not a JSON array of 42 finite numbers become Error.
    """
    bundle = T.detector(spark, base)
    log = tables.predictions(spark, base).select(
        "id", F.col("prediction_result").alias("old_result"), utc_date("prediction_time").alias("prediction_date"), "features_data")
    numbers = RQ.logged_vector("features_data")
    nothing = F.array_repeat(F.lit(None).cast("double"), len(FLOW_FEATURES))
    rows = vectors_to_columns(log.select("id", "old_result", "prediction_date", numbers.isNotNull().alias("valid"),
                                         F.coalesce(numbers, nothing).alias("features")))
    scored = detect(rows, bundle, severity_map(tables.catalog(spark, base)), ["id", "old_result", "prediction_date"])
    target = new_folder(spark, "rescored")
    scored.withColumnRenamed("prediction", "new_result").withColumn(
        "changed", ~F.col("old_result").eqNullSafe(F.col("new_result"))).write.partitionBy("prediction_date").parquet(target)
    table = spark.read.parquet(target)
    for row in table.groupBy("old_result", "new_result").count().collect():
        LOG.info("%s -> %s: %d predictions", *row)
    return table.select("id", "old_result", "new_result", "confidence", "attack_type", "severity", "anomaly_score", "risk_score", "changed")


def analyze_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Per uploaded file: kind, valid and rejected rows, attacks and attack rate.

    Scored feature rows are logged like any others, to the prediction and alert stores of a new folder,
    with file and line as id; uploads tell no time, user or address. Rejected lines of both kinds are
    written as its table rejected, with the reason.
    """
    lines = tables.upload_lines(spark, base)
    kinds = U.file_kinds(lines)
    feature_lines = U.lines_of_kind(lines, kinds, "features")
    history_lines = U.lines_of_kind(lines, kinds, "history")
    bundle = T.detector(spark, base)
    sev = severity_map(tables.catalog(spark, base))
    rows = U.read_feature_rows(feature_lines)
    valid = vectors_to_columns(rows.filter("valid"))
    target = new_folder(spark, "upload-log")
    scored = sinks.written(spark, detect(valid, bundle, sev, ["file_path", "line_no"]), "scored-uploads")
    unknown = {"user_id": "long", "event_time": "timestamp", "source_ip": "string", "destination_ip": "string", "protocol": "string"}
    log_scored(spark, scored.withColumns({"id": F.concat_ws(":", "file_path", "line_no")} | {
        c: F.lit(None).cast(kind) for c, kind in unknown.items()}), target)
    rejected_lines = rows.filter(~F.col("valid")).select("file_path", "line_no", "reason")
    rejected_lines.unionByName(U.rejected_history_lines(history_lines)).write.parquet(f"{target}/rejected")
    feat = rows.groupBy("file_path").agg(
        F.count_if("valid").alias("valid_rows"), F.count_if(~F.col("valid")).alias("rejected_rows")
    ).join(
        scored.groupBy("file_path").agg(F.count_if(F.col("prediction") == ATTACK).alias("attacks")), "file_path", "left"
    )
    hist_ok = U.import_alerts(history_lines).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("valid_rows"), F.count_if(U.is_imported_attack(F.col("attack_type"))).alias("attacks")
    )
    hist_bad = U.rejected_history_lines(history_lines).groupBy("file_path").agg(F.count(F.lit(1)).alias("rejected_rows"))
    per_file = kinds.join(feat, "file_path", "left").join(
        hist_ok.withColumnRenamed("valid_rows", "h_valid").withColumnRenamed("attacks", "h_attacks"), "file_path", "left"
    ).join(hist_bad.withColumnRenamed("rejected_rows", "h_rejected"), "file_path", "left")
    is_hist = F.col("kind") == "history"
    valid_rows = F.coalesce(F.when(is_hist, F.col("h_valid")).otherwise(F.col("valid_rows")), F.lit(0)).cast("long")
    rejected = F.coalesce(F.when(is_hist, F.col("h_rejected")).otherwise(F.col("rejected_rows")), F.lit(0)).cast("long")
    attacks = F.coalesce(F.when(is_hist, F.col("h_attacks")).otherwise(F.col("attacks")), F.lit(0)).cast("long")
    return per_file.select(
        "file_path",
        "kind",
        valid_rows.alias("valid_rows"),
        rejected.alias("rejected_rows"),
        attacks.alias("attacks"),
        round_half_up(F.lit(100.0) * attacks / F.greatest(valid_rows, F.lit(1)), 2).alias("attack_rate"),
    )
