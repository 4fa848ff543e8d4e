"""Alert-log analytics: distributions, key figures, threat level, security score,
recommendations, calendars, forecasts and newest-alert lists.

Every operator takes the alert log as a DataFrame and returns a DataFrame. Time-bounded
operators take an explicit AS_OF instead of reading the clock and ignore later rows.
Each is one aggregation (map-side partial plus a final merge) over the log; ranking
windows only ever run over the small aggregated result or a top-k.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.common import (
    RANGE_SECONDS,
    epoch_seconds,
    round_half_up,
    since,
    ts_lit,
    up_to,
    utc_date,
    utc_hour,
)
from flowsentry.functions.rules import security_grade, threat_level_name
from flowsentry.operators.frames import attach_scalars, bounded_broadcast, global_rank, top_k

SEVERE = ["High", "Critical"]
GENERIC_MITIGATION = "Investigate the affected hosts and apply standard hardening"


def _severe(col: str = "severity"):
    return F.col(col).isin(*SEVERE)


def attack_distribution(alerts: DataFrame) -> DataFrame:
    """Alerts per stored attack type (null is one type), largest first."""
    counts = alerts.groupBy("attack_type").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k(counts, 2**31 - 1, [F.col("count").desc(), F.col("attack_type").asc_nulls_last()])
    return ranked.select(F.col("rank").cast("int"), "attack_type", "count")


def attack_breakdown(alerts: DataFrame) -> DataFrame:
    """Per type: count, mean confidence and risk, last seen, and percent of the busiest type."""
    per_type = alerts.groupBy("attack_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("confidence").alias("c"),
        F.avg("risk_score").alias("r"),
        F.max("detected_at").alias("last_seen"),
    )
    top = per_type.agg(F.max("count").alias("top"))
    return attach_scalars(per_type, top).select(
        "attack_type",
        "count",
        round_half_up("c", 4).alias("avg_confidence"),
        round_half_up("r", 2).alias("avg_risk"),
        "last_seen",
        F.floor(F.lit(100.0) * F.col("count") / F.col("top")).cast("int").alias("pct_of_max"),
    )


def alert_kpis(alerts: DataFrame, as_of=None, by: list[str] | None = None, approx: bool = False) -> DataFrame:
    """Total, High/Critical, resolved, active, last-24h and distinct-source counts.

    `approx=True` estimates the distinct sources with HyperLogLog++ (2% relative
    standard deviation), which needs no shuffle of source addresses.
    """
    by = list(by or [])
    sources = (
        F.approx_count_distinct("source_ip", rsd=0.02) if approx else F.countDistinct("source_ip")
    ).cast("long")
    live = alerts.filter(up_to("detected_at", as_of))
    grouped = live.groupBy(*by) if by else live
    return grouped.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_severe()).alias("high_critical"),
        F.count_if(F.col("status") == "resolved").alias("resolved"),
        F.count_if(F.col("status") == "detected").alias("active"),
        F.count_if(since("detected_at", as_of, 86400)).alias("last_24h"),
        sources.alias("sources"),
    )


def threat_inputs(alerts: DataFrame, as_of=None, by: list[str] | None = None, open_status: str = "detected") -> DataFrame:
    """h, s, o and the unrounded 24-hour mean risk, per group (one row when no BY)."""
    by = list(by or [])
    live = alerts.filter(up_to("detected_at", as_of))
    last_hour = since("detected_at", as_of, 3600)
    grouped = live.groupBy(*by) if by else live
    return grouped.agg(
        F.count_if(last_hour).alias("h"),
        F.count_if(last_hour & _severe()).alias("s"),
        F.count_if(F.col("status") == open_status).alias("o"),
        F.avg(F.when(since("detected_at", as_of, 86400), F.col("risk_score"))).alias("r_raw"),
    )


def threat_from_inputs(inputs: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    r = F.coalesce(F.col("r_raw"), F.lit(0.0))
    score = F.least(
        F.lit(100.0),
        F.lit(8.0) * F.col("h") + F.lit(15.0) * F.col("s") + F.lit(3.0) * F.col("o") + F.lit(0.5) * r,
    )
    return inputs.select(
        *by,
        F.col("h").cast("long").alias("h"),
        F.col("s").cast("long").alias("s"),
        F.col("o").cast("long").alias("o"),
        round_half_up(r, 1).alias("r"),
        round_half_up(score, 1).alias("score"),
        threat_level_name(score).alias("level"),
    )


def threat_level(alerts: DataFrame, as_of=None, by: list[str] | None = None) -> DataFrame:
    """Threat score min(100, 8h + 15s + 3o + 0.5r) and its level, overall or per group."""
    return threat_from_inputs(threat_inputs(alerts, as_of, by), by)


def security_score(alerts: DataFrame, as_of=None, models_ok: bool = True, auto_block: bool = False) -> DataFrame:
    """100 minus six capped penalties, a letter grade and one detail row per penalty."""
    live = alerts.filter(up_to("detected_at", as_of))
    unresolved = F.col("status") != "resolved"
    agg = live.agg(
        F.count_if(unresolved).alias("n_unresolved"),
        F.count_if(unresolved & _severe()).alias("n_severe"),
        F.count_if(since("detected_at", as_of, 3600, inclusive=False)).alias("n_recent"),
        F.countDistinct(F.when(since("detected_at", as_of, 86400, inclusive=False), F.col("attack_type"))).alias(
            "n_diversity"
        ),
    )

    def comp(name, n, penalty, score):
        return F.struct(
            F.lit(name).alias("component"),
            n.cast("long").alias("n"),
            penalty.cast("double").alias("penalty"),
            score.cast("double").alias("component_score"),
        )

    def capped(n_col, per, cap):
        return F.least(F.lit(float(per)) * F.col(n_col), F.lit(float(cap)))

    p_unres, p_sev = capped("n_unresolved", 5, 30), capped("n_severe", 10, 25)
    p_rec, p_div = capped("n_recent", 8, 20), capped("n_diversity", 3, 15)
    p_models = F.lit(0.0 if models_ok else 15.0)
    p_block = F.lit(0.0 if auto_block else 5.0)
    total = p_unres + p_sev + p_rec + p_div + p_models + p_block
    score = F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.lit(100.0) - total))
    rows = F.array(
        comp("unresolved", F.col("n_unresolved"), p_unres, F.lit(100.0) - F.lit(3.0) * p_unres),
        comp("severe", F.col("n_severe"), p_sev, F.lit(100.0) - F.lit(4.0) * p_sev),
        comp("recent", F.col("n_recent"), p_rec, F.lit(100.0) - F.lit(5.0) * p_rec),
        comp("diversity", F.col("n_diversity"), p_div, F.lit(100.0) - F.lit(6.0) * p_div),
        comp("models", F.lit(0 if models_ok else 1), p_models, F.lit(100.0 if models_ok else 0.0)),
        comp("auto_block", F.lit(0 if auto_block else 1), p_block, F.lit(100.0 if auto_block else 50.0)),
    )
    return agg.select(F.inline(rows), score.alias("score")).select(
        "component", "n", "penalty", "component_score", "score", security_grade(F.col("score")).alias("grade")
    )


def recommendations(alerts: DataFrame, catalog: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Per attack type seen in the last `days` days: count, mean risk, priority and mitigations."""
    recent = alerts.filter(up_to("detected_at", as_of) & since("detected_at", as_of, days * 86400))
    per_type = recent.groupBy("attack_type").agg(
        F.count(F.lit(1)).alias("count"), F.avg("risk_score").alias("risk_raw")
    )
    risk = F.coalesce(F.col("risk_raw"), F.lit(0.0))
    cat = bounded_broadcast(catalog.select("attack_type", F.col("severity").alias("cat_sev"), "mitigations"))
    joined = per_type.join(cat, "attack_type", "left")
    priority = (
        F.when((risk > 70) | (F.col("count") > 10), F.lit("Critical"))
        .when((risk > 50) | (F.col("count") > 5), F.lit("High"))
        .otherwise(F.lit("Medium"))
    )
    listed = F.col("cat_sev").isNotNull()
    rows = joined.select(
        "attack_type",
        "count",
        round_half_up(risk, 1).alias("avg_risk"),
        priority.alias("priority"),
        F.when(listed, F.col("cat_sev")).otherwise(F.lit("Medium")).alias("severity"),
        F.when(listed, F.col("mitigations")).otherwise(F.array(F.lit(GENERIC_MITIGATION))).alias("mitigations"),
    )
    fallback = (
        per_type.agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == 0)
        .select(
            F.lit("System Secure").alias("attack_type"),
            F.lit(0).cast("long").alias("count"),
            F.lit(0.0).alias("avg_risk"),
            F.lit("Low").alias("priority"),
            F.lit("Low").alias("severity"),
            F.array(F.lit("Keep monitoring traffic and review alerts daily")).alias("mitigations"),
        )
    )
    ranked = top_k(rows.unionByName(fallback), 2**31 - 1, [F.col("count").desc(), F.col("attack_type").asc_nulls_last()])
    return ranked.select(F.col("rank").cast("int"), "attack_type", "count", "avg_risk", "priority", "severity", "mitigations")


def _day_spine(spark: SparkSession, first_day_offset: int, days: int, as_of) -> DataFrame:
    """`days` consecutive UTC dates starting at date(AS_OF) + first_day_offset."""
    as_of_day = epoch_seconds(as_of) // 86400
    return spark.range(days).select(
        F.col("id").cast("int").alias("i"),
        F.date_from_unix_date(F.lit(as_of_day + first_day_offset) + F.col("id").cast("int")).alias("day"),
    )


def attack_heatmap(alerts: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Alerts per UTC date and hour for the last `days` days, every cell present."""
    spark = alerts.sparkSession
    as_of_day = epoch_seconds(as_of) // 86400
    first = as_of_day - (days - 1)
    lo = F.timestamp_seconds(F.lit(first * 86400))
    live = alerts.filter(up_to("detected_at", as_of) & (F.col("detected_at") >= lo))
    counts = live.groupBy(utc_date("detected_at").alias("day"), utc_hour("detected_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("count")
    )
    spine = spark.range(days * 24).select(
        F.date_from_unix_date(F.lit(first) + (F.col("id") / 24).cast("int")).alias("day"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    return spine.join(counts, ["day", "hour"], "left").select(
        "day", "hour", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def risk_forecast(alerts: DataFrame, as_of=None, horizon: int = 7, growth: float = 0.05) -> DataFrame:
    """Forecast for date(AS_OF)+i from the same weekday a week earlier, scaled by 1 + growth*i."""
    spark = alerts.sparkSession
    as_of_day = epoch_seconds(as_of) // 86400
    lo = F.timestamp_seconds(F.lit((as_of_day - 7) * 86400))
    hi = F.timestamp_seconds(F.lit((as_of_day - 7 + horizon) * 86400))
    live = alerts.filter(up_to("detected_at", as_of) & (F.col("detected_at") >= lo) & (F.col("detected_at") < hi))
    daily = live.groupBy(utc_date("detected_at").alias("base")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("risk_score").alias("r")
    )
    spine = _day_spine(spark, 0, horizon, as_of).withColumn("base", F.date_sub("day", 7))
    j = spine.join(daily, "base", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    r = F.when(F.col("r").isNull() | (F.col("r") == 0), F.lit(20.0)).otherwise(F.col("r"))
    t = F.lit(1.0) + F.lit(growth) * F.col("i")
    risk = F.least(F.lit(100.0), F.greatest(F.lit(5.0), r * t))
    return j.select(
        F.col("i").alias("day_offset"),
        "day",
        F.floor(n * t).cast("long").alias("attacks"),
        round_half_up(risk, 1).alias("risk"),
        F.greatest(F.lit(50), F.lit(95) - F.lit(7) * F.col("i")).cast("int").alias("confidence"),
    )


def latest_alerts(alerts: DataFrame, k: int = 50, as_of=None) -> DataFrame:
    """The k newest alerts up to AS_OF, ties by id descending."""
    live = alerts.filter(up_to("detected_at", as_of))
    ranked = top_k(live, k, [F.col("detected_at").desc(), F.col("id").desc()])
    return ranked.select(
        F.col("rank").cast("int"), "id", "detected_at", "attack_type", "severity", "source_ip", "status"
    )


def active_threats(alerts: DataFrame, k: int = 5, as_of=None, open_status: str = "detected") -> DataFrame:
    """The k newest open alerts and the number of open alerts."""
    open_ = alerts.filter(up_to("detected_at", as_of) & (F.col("status") == open_status))
    ranked = top_k(open_, k, [F.col("detected_at").desc(), F.col("id").desc()])
    count = open_.agg(F.count(F.lit(1)).alias("active_count"))
    return attach_scalars(ranked, count).select(
        F.col("rank").cast("int"), "id", "detected_at", "attack_type", "severity", "active_count"
    )


def _eq_ci(col: str, value: str | None):
    if value is None or value.lower() == "all":
        return None
    return F.lower(F.col(col)) == F.lit(value.lower())


def filter_alerts(
    alerts: DataFrame,
    severity: str | None = "High",
    attack_type: str | None = None,
    status: str | None = "detected",
    date_range: str | None = "7d",
    as_of=None,
    limit: int = 100,
) -> DataFrame:
    """Case-insensitive equality filters ANDed with a named look-back range; newest first.

    `total` is the number of all alerts up to AS_OF, before any filter.
    """
    live = alerts.filter(up_to("detected_at", as_of))
    cond = F.lit(True)
    for col, value in (("severity", severity), ("attack_type", attack_type), ("status", status)):
        c = _eq_ci(col, value)
        if c is not None:
            cond = cond & F.coalesce(c, F.lit(False))
    seconds = RANGE_SECONDS.get((date_range or "").lower())
    if seconds is not None:
        cond = cond & since("detected_at", as_of, seconds)
    ranked = top_k(live.filter(cond), limit, [F.col("detected_at").desc(), F.col("id").desc()])
    total = live.agg(F.count(F.lit(1)).alias("total"))
    return attach_scalars(ranked, total).select(
        F.col("rank").cast("int"), "id", "detected_at", "attack_type", "severity", "status", "total"
    )


SEARCH_FIELDS = ["attack_type", "severity", "source_ip", "destination_ip", "protocol", "features_summary", "status"]


def search_rows(df: DataFrame, term: str, fields: list[str] | None = None) -> DataFrame:
    """Rows where any text field contains `term`, ignoring case; null fields never match."""
    fields = fields or SEARCH_FIELDS
    if term == "":
        return df
    t = F.lit(term.lower())
    cond = F.lit(False)
    for c in fields:
        cond = cond | F.coalesce(F.lower(F.col(c)).contains(t), F.lit(False))
    return df.filter(cond)


def catalog_counts(catalog: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every catalog type with its detected-alert count (0 when none)."""
    per_type = alerts.groupBy("attack_type").agg(F.count(F.lit(1)).alias("detected"))
    return catalog.join(per_type, "attack_type", "left").select(
        "attack_type",
        "severity",
        F.col("risk_level").cast("int"),
        "description",
        F.coalesce(F.col("detected"), F.lit(0)).cast("long").alias("detected"),
    )


def export_rows(alerts: DataFrame, date_range: str | None = "7d", as_of=None) -> DataFrame:
    """Alerts in a named range, newest first, every row numbered (no limit)."""
    cond = up_to("detected_at", as_of)
    seconds = RANGE_SECONDS.get((date_range or "").lower())
    if seconds is not None:
        cond = cond & since("detected_at", as_of, seconds)
    return global_rank(alerts.filter(cond), ["detected_at", "id"])


def resolve_alerts(alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Apply resolution requests: status 'resolved' for named alerts, earliest resolution time.

    Resolutions are pre-aggregated per alert id (so repeats collapse map-side) and
    left-joined; unknown ids add nothing.
    """
    first = resolutions.groupBy(F.col("alert_id").alias("id")).agg(F.min("resolved_at").alias("__first"))
    prev = F.col("resolved_at") if "resolved_at" in alerts.columns else F.lit(None).cast("timestamp")
    j = alerts.join(first, "id", "left")
    resolved_at = F.least(prev, F.col("__first"))
    status = F.when((F.col("status") == "resolved") | resolved_at.isNotNull(), F.lit("resolved")).otherwise(
        F.col("status")
    )
    return j.withColumns({"status": status, "resolved_at": resolved_at}).drop("__first")


def unknown_resolutions(alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Resolution requests that name no stored alert."""
    return resolutions.join(alerts.select(F.col("id").alias("alert_id")), "alert_id", "left_anti")


def purge_alerts(alerts: DataFrame, before: datetime | str | None) -> DataFrame:
    """Retention: the alerts kept, those detected at or after `before`; none kept without a cutoff."""
    if before is None:
        return alerts.filter(F.lit(False))
    return alerts.filter(F.col("detected_at") >= ts_lit(before))


def alerts_by_protocol(alerts: DataFrame, as_of=None) -> DataFrame:
    """Alerts per canonical protocol (trimmed, lower-cased; null stays null) and severity,
    with the share of all alerts up to AS_OF, busiest first."""
    live = alerts.filter(up_to("detected_at", as_of))
    proto = F.lower(F.trim(F.col("protocol")))
    counts = live.groupBy(proto.alias("protocol"), "severity").agg(F.count(F.lit(1)).alias("count"))
    total = live.agg(F.count(F.lit(1)).alias("__total"))
    ranked = top_k(
        attach_scalars(counts, total),
        2**31 - 1,
        [F.col("count").desc(), F.col("protocol").asc_nulls_last(), F.col("severity").asc_nulls_last()],
    )
    return ranked.select(
        F.col("rank").cast("int"),
        "protocol",
        "severity",
        "count",
        round_half_up(F.lit(100.0) * F.col("count") / F.greatest(F.col("__total"), F.lit(1)), 2).alias("pct"),
    )
