"""Prediction-log analytics: traffic counters, batch summaries, daily trends, explanations,
user attachment, newest predictions and saved model metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions.common import epoch_seconds, round_half_up, up_to, utc_date
from flowsentry.functions.rules import ATTACK, NORMAL, risk_band, risk_score
from flowsentry.operators.frames import attach_scalars, bounded_broadcast, global_rank, top_k
from flowsentry.schemas import FLOW_FEATURES, TOP_FEATURE_TYPE


def traffic_totals(predictions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Total, Attack, Normal and other verdicts with the normal share in percent."""
    by = list(by or [])
    grouped = predictions.groupBy(*by) if by else predictions
    agg = grouped.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction_result") == ATTACK).alias("attacks"),
        F.count_if(F.col("prediction_result") == NORMAL).alias("normal"),
    )
    return agg.select(
        *by,
        "total",
        "attacks",
        "normal",
        (F.col("total") - F.col("attacks") - F.col("normal")).alias("other"),
        round_half_up(F.lit(100.0) * F.col("normal") / F.greatest(F.col("total"), F.lit(1)), 2).alias("normal_pct"),
    )


def batch_summary(scored: DataFrame, verdict: str = "prediction_result") -> DataFrame:
    """Totals with attack rate, plus attack counts by type and by severity, in one pass.

    One Expand over three grouping sets feeds a single aggregation.
    """
    is_attack = F.col(verdict) == ATTACK
    prepared = scored.select(
        F.coalesce(is_attack, F.lit(False)).alias("is_attack"),
        F.col("attack_type").alias("t"),
        F.col("severity").alias("s"),
    )
    agg = prepared.groupingSets([[], ["t"], ["s"]], "t", "s").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_attack").alias("a"),
    )
    # Grouping-set rows for type and severity count attack rows only; a type group that
    # only non-attack rows reach has no attacks and is dropped.
    grouping = F.when(F.col("gid") == 3, F.lit("all")).when(F.col("gid") == 1, F.lit("attack_type")).otherwise(
        F.lit("severity")
    )
    value = F.when(F.col("gid") == 1, F.col("t")).when(F.col("gid") == 2, F.col("s"))
    rows = F.when(F.col("gid") == 3, F.col("n")).otherwise(F.col("a"))
    rate = F.when(
        F.col("gid") == 3, round_half_up(F.lit(100.0) * F.col("a") / F.greatest(F.col("n"), F.lit(1)), 2)
    )
    return agg.filter((F.col("gid") == 3) | (F.col("a") > 0)).select(
        grouping.alias("grouping"),
        value.alias("value"),
        rows.alias("rows"),
        F.col("a").alias("attacks"),
        rate.alias("attack_rate"),
    )


def daily_trend(predictions: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Attack and Normal counts for each of the last `days` UTC dates, zero-filled."""
    spark = predictions.sparkSession
    as_of_day = epoch_seconds(as_of) // 86400
    first = as_of_day - (days - 1)
    lo = F.timestamp_seconds(F.lit(first * 86400))
    live = predictions.filter(up_to("prediction_time", as_of) & (F.col("prediction_time") >= lo))
    daily = live.groupBy(utc_date("prediction_time").alias("day")).agg(
        F.count_if(F.col("prediction_result") == ATTACK).alias("attacks"),
        F.count_if(F.col("prediction_result") == NORMAL).alias("normal"),
    )
    spine = spark.range(days).select(F.date_from_unix_date(F.lit(first) + F.col("id").cast("int")).alias("day"))
    return spine.join(daily, "day", "left").select(
        "day",
        F.date_format("day", "EEE").alias("weekday"),
        F.coalesce(F.col("attacks"), F.lit(0)).cast("long").alias("attacks"),
        F.coalesce(F.col("normal"), F.lit(0)).cast("long").alias("normal"),
    )


def explanation_size(col: str = "shap_values"):
    """Number of elements when the text is a JSON array, else null."""
    return F.json_array_length(F.col(col))


def explanation_coverage(predictions: DataFrame) -> DataFrame:
    """All predictions and those carrying a non-empty explanation array."""
    agg = predictions.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(explanation_size() > 0, F.lit(False))).alias("explained"),
    )
    return agg.select(
        "total",
        "explained",
        round_half_up(F.lit(100.0) * F.col("explained") / F.greatest(F.col("total"), F.lit(1)), 2).alias("pct"),
    )


def decision_trace(predictions: DataFrame) -> DataFrame:
    """Whether the two models agreed, and the decision steps taken for each prediction."""
    base = F.array(*[F.lit(s) for s in ("scale", "classify", "anomaly", "fuse")])
    steps = F.when(
        F.coalesce(F.col("prediction_result") == ATTACK, F.lit(False)), F.concat(base, F.array(F.lit("type")))
    ).otherwise(base)
    return predictions.select(
        "id",
        F.col("xgboost_result").eqNullSafe(F.col("isolation_forest_result")).alias("models_agree"),
        steps.alias("steps"),
    ).withColumn("step_count", F.size("steps").cast("int"))


def feature_position_map():
    """Literal map from feature name to its 0-based position in the 42-feature order."""
    return F.create_map(*[x for i, name in enumerate(FLOW_FEATURES) for x in (F.lit(name), F.lit(i))])


def feature_contributions(predictions: DataFrame, k: int = 15) -> DataFrame:
    """Per Attack/Normal prediction: value and signed global importance of its top k features."""
    parsed = predictions.filter(F.col("prediction_result").isin(ATTACK, NORMAL)).select(
        "id",
        "prediction_result",
        F.from_json("shap_values", TOP_FEATURE_TYPE).alias("top"),
        F.from_json("features_data", "array<double>").alias("vec"),
    )
    exploded = parsed.filter(F.size("top") > 0).select(
        "id", "prediction_result", "vec", F.posexplode(F.slice("top", 1, k)).alias("pos", "entry")
    )
    idx = F.try_element_at(feature_position_map(), F.col("entry.feature"))
    value = F.when(
        idx.isNotNull() & (idx < F.size("vec")), F.try_element_at(F.col("vec"), (idx + 1).cast("int"))
    )
    imp = F.col("entry.importance")
    contribution = F.when(F.col("prediction_result") == ATTACK, imp).otherwise(-imp)
    return exploded.select(
        "id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("entry.feature").alias("feature"),
        value.alias("value"),
        contribution.alias("contribution"),
        F.when(contribution > 0, F.lit(ATTACK)).otherwise(F.lit(NORMAL)).alias("direction"),
    )


def with_usernames(predictions: DataFrame, users: DataFrame) -> DataFrame:
    """Attach app_users.username by user_id; 'Unknown' for null or unmatched ids."""
    u = users.select(F.col("id").alias("__uid"), F.col("username").alias("__uname"))
    j = predictions.join(u, predictions["user_id"] == u["__uid"], "left")
    return j.withColumn("username", F.coalesce(F.col("__uname"), F.lit("Unknown"))).drop("__uid", "__uname")


def predictions_with_users(predictions: DataFrame, users: DataFrame) -> DataFrame:
    """Every prediction with its user's name. Users follow a power law over predictions,
    so the user table is broadcast when its size allows (checked), keeping a heavy user
    out of a single shuffle partition; larger user tables fall back to a shuffled join
    that adaptive execution splits when skewed."""
    return with_usernames(predictions, bounded_broadcast(users.select("id", "username"))).select(
        "id", "user_id", "username", "prediction_result", "prediction_time"
    )


def latest_predictions(
    predictions: DataFrame,
    users: DataFrame,
    k: int = 10,
    verdict: str | None = ATTACK,
    severity: str | None = "Critical",
) -> DataFrame:
    """The k newest predictions (optionally one verdict), then an optional severity filter."""
    rows = predictions if verdict is None else predictions.filter(F.col("prediction_result") == verdict)
    ranked = top_k(rows, k, [F.col("prediction_time").desc(), F.col("id").desc()])
    if severity is not None:
        ranked = ranked.filter(F.col("severity") == severity)
    small_users = bounded_broadcast(users.select("id", "username"))
    return with_usernames(ranked, small_users).select(
        F.col("rank").cast("int"), "id", "prediction_time", "prediction_result", "attack_type", "severity", "username"
    )


def store_summary(predictions: DataFrame, alerts: DataFrame, users: DataFrame) -> DataFrame:
    """Row counts of the three stores and the latest alert time."""
    p = predictions.agg(F.count(F.lit(1)).alias("predictions"))
    a = alerts.agg(F.count(F.lit(1)).alias("alerts"), F.max("detected_at").alias("latest_alert"))
    u = users.agg(F.count(F.lit(1)).alias("users"))
    return attach_scalars(attach_scalars(p, a), u).select("predictions", "alerts", "users", "latest_alert")


METRIC_COLUMNS = ["accuracy", "precision_score", "recall_score", "f1_score"]


def metrics_history(metrics: DataFrame, latest: bool = False) -> DataFrame:
    """Saved evaluations newest first (nulls shown as 0), or each model's latest one."""
    rows = metrics.fillna(0.0, subset=METRIC_COLUMNS)
    if latest:
        w = Window.partitionBy("model_name").orderBy(F.col("evaluation_date").desc(), F.col("id").desc())
        rows = rows.withColumn("__n", F.row_number().over(w)).filter(F.col("__n") == 1).drop("__n")
    ranked = global_rank(rows, ["evaluation_date", "id"])
    return ranked.select(F.col("rank").cast("int"), "id", "model_name", *METRIC_COLUMNS, "evaluation_date")


def assign_severity(predictions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Severity from the catalog for Attack verdicts, Low for unlisted types, N/A otherwise."""
    cat = bounded_broadcast(catalog.select(F.col("attack_type").alias("__t"), F.col("severity").alias("__sev")))
    j = predictions.join(cat, predictions["attack_type"] == cat["__t"], "left")
    is_attack = F.coalesce(F.col("prediction_result") == ATTACK, F.lit(False))
    sev = F.when(is_attack, F.coalesce(F.col("__sev"), F.lit("Low"))).otherwise(F.lit("N/A"))
    return j.select("id", sev.alias("severity"))


def score_risk(predictions: DataFrame) -> DataFrame:
    """Recompute the 0-100 risk score from verdict, confidence and anomaly score, with its band."""
    risk = risk_score("prediction_result", "confidence", "anomaly_score")
    return predictions.select("id", risk.alias("risk_score")).withColumn("band", risk_band("risk_score"))


def alerts_from_predictions(predictions: DataFrame) -> DataFrame:
    """Alert rows for logged Attack verdicts (the log holds no addresses)."""
    return predictions.filter(F.col("prediction_result") == ATTACK).select(
        F.col("id").alias("alert_id"),
        "attack_type",
        "severity",
        "confidence",
        "risk_score",
        "anomaly_score",
        F.col("prediction_time").alias("detected_at"),
        F.lit("detected").alias("status"),
        F.json_array_length("features_data").cast("int").alias("feature_count"),
        F.lit(None).cast("string").alias("source_ip"),
        F.lit(None).cast("string").alias("destination_ip"),
    )


def parsed_predictions(predictions: DataFrame) -> DataFrame:
    """The prediction log with its JSON text columns parsed and a UTC date column."""
    return predictions.withColumn("prediction_date", utc_date("prediction_time")).withColumn(
        "features", F.from_json("features_data", "array<double>")
    ).withColumn("top_features", F.from_json("shap_values", TOP_FEATURE_TYPE))


def scored_export_rows(spark, predictions: DataFrame) -> DataFrame:
    """Detection results flattened for CSV: nested explanation re-serialised as compact JSON."""
    from flowsentry.functions.common import utc_iso

    parsed = F.from_json("shap_values", TOP_FEATURE_TYPE)
    top = F.coalesce(F.to_json(parsed), F.col("shap_values"))
    return predictions.select(
        "id",
        F.col("prediction_result").alias("prediction"),
        "confidence",
        "attack_type",
        "severity",
        "anomaly_score",
        "risk_score",
        top.alias("top_features"),
        utc_iso(spark, "prediction_time").alias("prediction_time"),
    )
