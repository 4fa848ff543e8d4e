"""Audit of the stored logs: rows that contradict the detector's rules or another table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.rules import ATTACK, NORMAL
from flowsentry.operators.frames import bounded_broadcast

# Every rule and the log whose rows it checks.
RULES = {
    "verdict": "prediction_log", "user": "prediction_log", "prediction_scores": "prediction_log",
    "alert_scores": "alert_log", "type": "alert_log", "severity": "alert_log",
    "alert": "alert_resolutions", "time": "alert_resolutions",
}


def _sound_scores() -> Column:
    anomaly = F.col("anomaly_score")
    return F.col("confidence").between(0, 1) & F.col("risk_score").between(0, 100) & (anomaly <= 0) & (anomaly > float("-inf"))


def _broken(log: DataFrame, name: str, key: str, rules: dict[str, Column]) -> DataFrame:
    """One row (log, rule, id) per row of `log` and rule that it breaks; an undecided rule counts as broken."""
    broken = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(rule)) for rule, ok in rules.items()]))
    return log.select(F.lit(name).alias("log"), F.explode(broken).alias("rule"), F.col(key).alias("id"))


def violations(predictions: DataFrame, users: DataFrame, alerts: DataFrame, catalog: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Every violation in the three logs: log, rule and the row's id (for a resolution, that of its alert).

    * verdict: Attack if a model voted so, else Normal if one did, else Error or Unknown.
    * user: a prediction's user exists, if it names one.
    * prediction_scores, alert_scores: confidence within 0-1, risk within 0-100, a finite anomaly score of at most 0.
    * type, severity: the catalog lists the attack type, and with this severity.
    * alert, time: a resolution names a stored alert, and is not stamped before it.

    A missing value breaks the rule that needs it. Repeated rows are repeated violations.
    """
    def voted(vote: str) -> Column:
        return reduce(Column.__or__, [F.col(c).eqNullSafe(vote) for c in ("xgboost_result", "isolation_forest_result")])

    result = F.col("prediction_result")
    verdict = F.when(voted(ATTACK), result == ATTACK).when(voted(NORMAL), result == NORMAL).otherwise(result.isin("Error", "Unknown"))
    known_users = bounded_broadcast(users.select(F.col("id").alias("known_user")).distinct())
    judged = predictions.join(known_users, F.col("user_id") == F.col("known_user"), "left")
    of_predictions = _broken(judged, "prediction_log", "id", {
        "verdict": verdict, "user": F.col("user_id").isNull() | F.col("known_user").isNotNull(), "prediction_scores": _sound_scores()})

    types = catalog.groupBy(F.col("attack_type").alias("known_type")).agg(F.max("severity").alias("usual"))
    judged = alerts.join(bounded_broadcast(types), F.col("attack_type") == F.col("known_type"), "left")
    listed = F.col("known_type").isNotNull()
    of_alerts = _broken(judged, "alert_log", "id", {
        "alert_scores": _sound_scores(), "type": listed, "severity": ~listed | (F.col("severity") == F.col("usual"))})

    raised = alerts.groupBy(F.col("id").alias("known_alert")).agg(F.min("detected_at").alias("raised_at"))
    judged = resolutions.join(raised, F.col("alert_id") == F.col("known_alert"), "left")
    stored = F.col("known_alert").isNotNull()
    of_resolutions = _broken(judged, "alert_resolutions", "alert_id", {
        "alert": stored, "time": ~stored | (F.col("resolved_at") >= F.col("raised_at"))})
    return of_predictions.unionByName(of_alerts).unionByName(of_resolutions)


def rule_counts(found: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """One row per rule: the rows of its log, given in `sizes`, and the violations among them."""
    rules = found.sparkSession.createDataFrame([(rule, sizes[log]) for rule, log in RULES.items()], "rule string, rows long")
    counted = found.groupBy("rule").agg(F.count("*").alias("violations"))
    return rules.join(counted, "rule", "left").select("rule", "rows", F.coalesce("violations", F.lit(0)).alias("violations"))
