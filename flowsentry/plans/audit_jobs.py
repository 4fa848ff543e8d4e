"""Audit of a deployment's logs, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentry.operators import audit
from flowsentry.sources import sinks, tables


def audit_logs(spark: SparkSession, base: str) -> DataFrame:
    """How many rows of the logs break each of the detector's rules; the rows' ids are written as a table."""
    logs = {name: tables.read_table(spark, base, name) for name in sorted(set(audit.RULES.values()))}
    found = audit.violations(logs["prediction_log"], tables.users(spark, base), logs["alert_log"], tables.catalog(spark, base),
                             logs["alert_resolutions"])
    found = sinks.written(spark, found, "log-violations")
    return audit.rule_counts(found, {name: log.count() for name, log in logs.items()})


_SCORES_SQL = ("confidence BETWEEN 0 AND 1 AND risk_score BETWEEN 0 AND 100 AND anomaly_score <= 0 AND isfinite(anomaly_score)")

AUDIT_LOGS_SQL = f"""
WITH p AS (SELECT *, coalesce(xgboost_result = 'Attack', false) OR coalesce(isolation_forest_result = 'Attack', false) AS attack,
                  coalesce(xgboost_result = 'Normal', false) OR coalesce(isolation_forest_result = 'Normal', false) AS normal
           FROM prediction_log),
t AS (SELECT attack_type, max(severity) AS usual FROM attack_catalog GROUP BY attack_type),
a AS (SELECT l.*, t.attack_type IS NOT NULL AS listed, t.usual FROM alert_log l LEFT JOIN t ON t.attack_type = l.attack_type),
d AS (SELECT id, min(detected_at) AS raised_at FROM alert_log GROUP BY id),
r AS (SELECT s.*, d.id IS NOT NULL AS stored, d.raised_at FROM alert_resolutions s LEFT JOIN d ON d.id = s.alert_id),
checked AS (
  SELECT 'verdict' AS rule, CASE WHEN attack THEN prediction_result = 'Attack' WHEN normal THEN prediction_result = 'Normal'
                                 ELSE prediction_result IN ('Error', 'Unknown') END AS ok FROM p
  UNION ALL SELECT 'user', user_id IS NULL OR user_id IN (SELECT id FROM app_users WHERE id IS NOT NULL) FROM p
  UNION ALL SELECT 'prediction_scores', {_SCORES_SQL} FROM p
  UNION ALL SELECT 'alert_scores', {_SCORES_SQL} FROM a
  UNION ALL SELECT 'type', listed FROM a
  UNION ALL SELECT 'severity', NOT listed OR severity = usual FROM a
  UNION ALL SELECT 'alert', stored FROM r
  UNION ALL SELECT 'time', NOT stored OR resolved_at >= raised_at FROM r)
SELECT rule, count(*) AS rows, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS violations FROM checked GROUP BY rule
"""
