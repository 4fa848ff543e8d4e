"""Page-level reports assembled from the analytics operators for one AS_OF.

Each report is one long table (panel, item, metric, value, text) so that every panel's
lazy plan is unioned into a single job; nothing is collected between panels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.operators import alerts as A
from flowsentry.operators import graph as G
from flowsentry.operators import predictions as P
from flowsentry.sources import tables


def panel(df: DataFrame, name: str, item: Column, metrics: list[str], text: Column | None = None) -> DataFrame:
    """Unpivot `metrics` of `df` into (panel, item, metric, value, text) rows."""
    t = text if text is not None else F.lit(None).cast("string")
    return df.select(
        F.lit(name).alias("panel"),
        item.cast("string").alias("item"),
        t.cast("string").alias("text"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("kv"),
    ).select("panel", "item", "kv.metric", "kv.value", "text")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def threat_intelligence_report(spark: SparkSession, base: str, as_of) -> DataFrame:
    """Per-type breakdown, threat level, recommendations, forecast, heatmap and co-occurrence."""
    alerts = tables.alerts(spark, base)
    live = alerts.filter(F.col("detected_at") <= A.ts_lit(as_of))
    catalog = tables.catalog(spark, base)
    breakdown = A.attack_breakdown(live)
    level = A.threat_level(alerts, as_of)
    recs = A.recommendations(alerts, catalog, as_of)
    forecast = A.risk_forecast(alerts, as_of)
    heat = A.attack_heatmap(alerts, as_of)
    pairs = G.attack_cooccurrence(live, 3599, 20)
    return _union(
        [
            panel(breakdown, "breakdown", F.col("attack_type"), ["count", "avg_confidence", "avg_risk", "pct_of_max"]),
            panel(level, "threat_level", F.lit("overall"), ["h", "s", "o", "r", "score"], F.col("level")),
            panel(recs, "recommendations", F.col("attack_type"), ["rank", "count", "avg_risk"], F.col("priority")),
            panel(forecast, "forecast", F.col("day"), ["day_offset", "attacks", "risk", "confidence"]),
            panel(heat, "heatmap", F.concat_ws(" ", F.col("day").cast("string"), F.col("hour").cast("string")), ["count"]),
            panel(pairs, "cooccurrence", F.concat_ws("|", "type_a", "type_b"), ["rank", "count", "strength"]),
        ]
    )


def monitoring_dashboard(spark: SparkSession, base: str, as_of) -> DataFrame:
    """Traffic totals, attack distribution, threat level, daily trend, newest alerts and
    newest predictions with user names, all as they stood at AS_OF."""
    preds = tables.predictions(spark, base).filter(F.col("prediction_time") <= A.ts_lit(as_of))
    alerts = tables.alerts(spark, base)
    users = tables.users(spark, base)
    totals = P.traffic_totals(preds)
    dist = A.attack_distribution(alerts.filter(F.col("detected_at") <= A.ts_lit(as_of)))
    level = A.threat_level(alerts, as_of)
    trend = P.daily_trend(preds, as_of)
    newest = A.latest_alerts(alerts, 10, as_of)
    recent = P.latest_predictions(preds, users, 10, None, None)
    return _union(
        [
            panel(totals, "traffic", F.lit("all"), ["total", "attacks", "normal", "other", "normal_pct"]),
            panel(dist, "distribution", F.col("attack_type"), ["rank", "count"]),
            panel(level, "threat_level", F.lit("overall"), ["h", "s", "o", "r", "score"], F.col("level")),
            panel(trend, "daily_trend", F.col("day"), ["attacks", "normal"], F.col("weekday")),
            panel(newest, "latest_alerts", F.col("id"), ["rank"], F.col("attack_type")),
            panel(recent, "latest_predictions", F.col("id"), ["rank"], F.col("username")),
        ]
    )
