"""Prediction-log report jobs over a deployment folder, each with its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.common import DEFAULT_AS_OF
from flowsentry.operators import predictions as P
from flowsentry.plans.alert_jobs import _sql
from flowsentry.session import new_folder
from flowsentry.sources import sinks, tables

def traffic_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total, attack, normal and other predictions with the normal share."""
    return P.traffic_totals(tables.predictions(spark, base))

TRAFFIC_TOTALS_SQL = _sql("""
SELECT count(*) AS total, count(*) FILTER (WHERE prediction_result = 'Attack') AS attacks,
       count(*) FILTER (WHERE prediction_result = 'Normal') AS normal,
       count(*) - count(*) FILTER (WHERE prediction_result = 'Attack')
                - count(*) FILTER (WHERE prediction_result = 'Normal') AS other,
       floor(100.0::DOUBLE * count(*) FILTER (WHERE prediction_result = 'Normal') / greatest(count(*), 1)
             * 100.0::DOUBLE + 0.5::DOUBLE) / 100.0::DOUBLE AS normal_pct
FROM prediction_log
""")

def batch_summary(spark: SparkSession, base: str) -> DataFrame:
    """The whole prediction log summarised as one scored batch."""
    return P.batch_summary(tables.predictions(spark, base))

BATCH_SUMMARY_SQL = _sql("""
SELECT 'all' AS grouping, CAST(NULL AS VARCHAR) AS value, count(*) AS rows,
       count(*) FILTER (WHERE prediction_result = 'Attack') AS attacks,
       floor(100.0::DOUBLE * count(*) FILTER (WHERE prediction_result = 'Attack') / greatest(count(*), 1)
             * 100.0::DOUBLE + 0.5::DOUBLE) / 100.0::DOUBLE AS attack_rate
FROM prediction_log
UNION ALL
SELECT 'attack_type', attack_type, count(*), count(*), NULL FROM prediction_log
WHERE prediction_result = 'Attack' GROUP BY attack_type
UNION ALL
SELECT 'severity', severity, count(*), count(*), NULL FROM prediction_log
WHERE prediction_result = 'Attack' GROUP BY severity
""")

def daily_trend(spark: SparkSession, base: str) -> DataFrame:
    """Attack and normal counts for the seven days up to the default AS_OF."""
    return P.daily_trend(tables.predictions(spark, base), DEFAULT_AS_OF)

DAILY_TREND_SQL = _sql("""
WITH d AS (SELECT CAST(({A} AT TIME ZONE 'UTC') AS DATE) - 6 + CAST(i AS INTEGER) AS day FROM range(7) r(i)),
c AS (SELECT CAST(prediction_time AT TIME ZONE 'UTC' AS DATE) AS day,
             count(*) FILTER (WHERE prediction_result = 'Attack') AS attacks,
             count(*) FILTER (WHERE prediction_result = 'Normal') AS normal
      FROM prediction_log WHERE prediction_time <= {A} GROUP BY 1)
SELECT d.day, strftime(d.day, '%a') AS weekday, coalesce(c.attacks, 0) AS attacks, coalesce(c.normal, 0) AS normal
FROM d LEFT JOIN c USING (day)
""")

def explanation_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Predictions carrying a non-empty explanation."""
    return P.explanation_coverage(tables.predictions(spark, base))

EXPLANATION_COVERAGE_SQL = _sql("""
WITH e AS (SELECT CASE WHEN json_valid(shap_values) AND json_type(shap_values) = 'ARRAY'
                       THEN json_array_length(shap_values) END AS n FROM prediction_log)
SELECT count(*) AS total, count(*) FILTER (WHERE n > 0) AS explained,
       floor(100.0::DOUBLE * count(*) FILTER (WHERE n > 0) / greatest(count(*), 1) * 100.0::DOUBLE + 0.5::DOUBLE)
         / 100.0::DOUBLE AS pct
FROM e
""")

def decision_trace(spark: SparkSession, base: str) -> DataFrame:
    """Per prediction: model agreement and decision steps."""
    return P.decision_trace(tables.predictions(spark, base))

DECISION_TRACE_SQL = _sql("""
SELECT id, xgboost_result IS NOT DISTINCT FROM isolation_forest_result AS models_agree,
       CASE WHEN prediction_result = 'Attack' THEN ['scale', 'classify', 'anomaly', 'fuse', 'type']
            ELSE ['scale', 'classify', 'anomaly', 'fuse'] END AS steps,
       CAST(CASE WHEN prediction_result = 'Attack' THEN 5 ELSE 4 END AS INTEGER) AS step_count
FROM prediction_log
""")

def feature_contributions(spark: SparkSession, base: str) -> DataFrame:
    """Value and signed global importance of each prediction's top 15 features."""
    return P.feature_contributions(tables.predictions(spark, base), 15)

def predictions_with_users(spark: SparkSession, base: str) -> DataFrame:
    """Every logged prediction with its user's name."""
    return P.predictions_with_users(tables.predictions(spark, base), tables.users(spark, base))

PREDICTIONS_WITH_USERS_SQL = _sql("""
SELECT p.id, p.user_id, coalesce(u.username, 'Unknown') AS username, p.prediction_result, p.prediction_time
FROM prediction_log p LEFT JOIN app_users u ON u.id = p.user_id
""")

def latest_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The ten newest Attack predictions, then only the Critical ones, with user names."""
    return P.latest_predictions(tables.predictions(spark, base), tables.users(spark, base), 10, "Attack", "Critical")

LATEST_PREDICTIONS_SQL = _sql("""
WITH k AS (SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY prediction_time DESC, id DESC) AS INTEGER) AS rank, *
                          FROM prediction_log WHERE prediction_result = 'Attack') WHERE rank <= 10)
SELECT k.rank, k.id, k.prediction_time, k.prediction_result, k.attack_type, k.severity,
       coalesce(u.username, 'Unknown') AS username
FROM k LEFT JOIN app_users u ON u.id = k.user_id WHERE k.severity = 'Critical'
""")

def store_summary(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the three stores and the latest alert time."""
    return P.store_summary(tables.predictions(spark, base), tables.alerts(spark, base), tables.users(spark, base))

STORE_SUMMARY_SQL = _sql("""
SELECT (SELECT count(*) FROM prediction_log) AS predictions, (SELECT count(*) FROM alert_log) AS alerts,
       (SELECT count(*) FROM app_users) AS users, (SELECT max(detected_at) FROM alert_log) AS latest_alert
""")

def metrics_history(spark: SparkSession, base: str) -> DataFrame:
    """All saved model evaluations, newest first."""
    return P.metrics_history(tables.model_metrics(spark, base), latest=False)

METRICS_HISTORY_SQL = _sql("""
SELECT CAST(row_number() OVER (ORDER BY evaluation_date DESC, id DESC) AS INTEGER) AS rank, id, model_name,
       coalesce(accuracy, 0.0::DOUBLE) AS accuracy, coalesce(precision_score, 0.0::DOUBLE) AS precision_score,
       coalesce(recall_score, 0.0::DOUBLE) AS recall_score, coalesce(f1_score, 0.0::DOUBLE) AS f1_score,
       evaluation_date
FROM model_metrics
""")

def assign_severity(spark: SparkSession, base: str) -> DataFrame:
    """Severity of every logged prediction from the attack catalog."""
    return P.assign_severity(tables.predictions(spark, base), tables.catalog(spark, base))

ASSIGN_SEVERITY_SQL = _sql("""
SELECT p.id, CASE WHEN p.prediction_result = 'Attack' THEN coalesce(c.severity, 'Low') ELSE 'N/A' END AS severity
FROM prediction_log p LEFT JOIN attack_catalog c ON c.attack_type = p.attack_type
""")

def score_risk(spark: SparkSession, base: str) -> DataFrame:
    """Recomputed risk score and band of every logged prediction."""
    return P.score_risk(tables.predictions(spark, base))

SCORE_RISK_SQL = _sql("""
WITH r AS (
  SELECT id, floor(CASE WHEN confidence IS NULL OR anomaly_score IS NULL THEN NULL
         WHEN prediction_result = 'Attack' THEN least(100.0::DOUBLE, 70.0::DOUBLE * confidence
              + 15.0::DOUBLE * greatest(0.0::DOUBLE, -anomaly_score) + 10.0::DOUBLE)
         WHEN prediction_result = 'Normal' THEN greatest(0.0::DOUBLE, 30.0::DOUBLE * (1.0::DOUBLE - confidence)
              + 10.0::DOUBLE * abs(anomaly_score)) END * 100.0::DOUBLE + 0.5::DOUBLE) / 100.0::DOUBLE AS risk_score
  FROM prediction_log)
SELECT id, risk_score, CASE WHEN risk_score > 70 THEN 'High' WHEN risk_score > 40 THEN 'Medium'
                            WHEN risk_score IS NOT NULL THEN 'Low' END AS band FROM r
""")

def append_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Append an alert for every logged Attack verdict to an alert store by date, and return what it holds."""
    rows = P.alerts_from_predictions(tables.predictions(spark, base))
    store = new_folder(spark, "alert-store")
    sinks.append_alerts(spark, rows, store)
    return _read_back(spark, store, rows)

APPEND_ALERTS_SQL = _sql("""
SELECT id AS alert_id, attack_type, severity, confidence, risk_score, anomaly_score, prediction_time AS detected_at,
       'detected' AS status,
       CAST(CASE WHEN json_valid(features_data) AND json_type(features_data) = 'ARRAY'
                 THEN json_array_length(features_data) END AS INTEGER) AS feature_count,
       CAST(NULL AS VARCHAR) AS source_ip, CAST(NULL AS VARCHAR) AS destination_ip
FROM prediction_log WHERE prediction_result = 'Attack'
""")

def append_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Append the prediction log to a store by UTC date, with parsed features, and return what it holds."""
    store = new_folder(spark, "prediction-store")
    sinks.append_predictions(spark, tables.predictions(spark, base), store)
    rows = P.parsed_predictions(tables.predictions(spark, base))
    return _read_back(spark, store, rows).select("id", "prediction_date", "prediction_result", "features", "top_features")

def export_scored(spark: SparkSession, base: str) -> DataFrame:
    """Write the detection results as CSV with a header, and return the exported rows."""
    rows = P.scored_export_rows(spark, tables.predictions(spark, base))
    sinks.write_scored_csv(rows, new_folder(spark, "scored-export"))
    return rows


def _read_back(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """A store's rows in the columns of `rows`; with nothing to append, no store was written."""
    return spark.read.parquet(store).select(rows.columns) if not rows.isEmpty() else rows

def monitoring_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard and monitor panels as one long table of (panel, item, metric, value) rows."""
    from flowsentry.plans.reports import monitoring_dashboard as build

    return build(spark, base, DEFAULT_AS_OF)

