"""Operators for investigating alerts: bursts per source, evidence from flows, response times, a
report per attacked host, the verdicts of each model version, and the drift of feature values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions.common import since, ts_lit, up_to, utc_date
from flowsentry.operators.frames import running_sum_before
from flowsentry.sources.sinks import written
from flowsentry.operators.quantiles import exact_quantiles

HOUR = 3_600_000_000


def source_sessions(alerts: DataFrame, quiet_minutes: int = 15) -> DataFrame:
    """Bursts of alerts per source: a pause longer than `quiet_minutes` starts a new one.

    Bursts are found within each day of a source first; those of following days are then joined where
    no such pause lies between them. So no task holds all alerts of a busy source, however long it is busy.
    """
    def bursts(parts: DataFrame, by: list[str], types: Column) -> DataFrame:
        in_order = Window.partitionBy(*by).orderBy("started_at")
        pause = F.unix_micros("started_at") - F.lag(F.unix_micros("ended_at")).over(in_order)
        marked = parts.withColumn("new", F.when(pause > quiet_minutes * 60_000_000, 1).otherwise(0))
        return marked.withColumn("burst", F.sum("new").over(in_order)).groupBy(*by, "burst").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("alerts").alias("alerts"),
            types.alias("attack_types"))

    started = F.col("detected_at").alias("started_at")
    moments = alerts.filter("source_ip IS NOT NULL").groupBy("source_ip", started, "attack_type").agg(F.count("*").alias("alerts"))
    moments = moments.withColumns({"ended_at": F.col("started_at"), "day": utc_date("started_at")})
    daily = bursts(moments, ["source_ip", "day"], F.collect_set("attack_type"))
    joined = bursts(daily, ["source_ip"], F.array_sort(F.array_distinct(F.flatten(F.collect_list("attack_types")))))
    seconds = F.floor((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1_000_000)
    return joined.select("source_ip", "started_at", "ended_at", seconds.alias("seconds"), "alerts", "attack_types")


def alert_evidence(alerts: DataFrame, flows: DataFrame) -> DataFrame:
    """For every alert, the flows between its two hosts in the hour up to it.

    Totals over an interval are differences of running totals, so that a pair of hosts with many
    alerts and many flows costs one pass and not their product. Running totals start anew each full hour,
    so the hour up to an alert has parts in two of them. Bytes are summed as decimals, which keeps small
    flows exact next to huge ones; a flow of 10^25 bytes or more counts as 0, like one that is not finite.
    """
    def finite(c: str):
        x = F.col(c).cast("double")
        return F.when(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), x).otherwise(0.0)

    pair = ["source_ip", "destination_ip"]
    size = F.coalesce((finite("sbytes") + finite("dbytes")).try_cast("decimal(28,3)"), F.lit(0).cast("decimal(28,3)"))
    seen = flows.dropDuplicates(["id"]).select(
        *pair, F.unix_micros("event_time").alias("at"), F.lit(None).cast("long").alias("alert_id"), F.lit(0).alias("sign"),
        F.lit(1).alias("flow"), (F.col("label") == 1).cast("int").alias("attack"), size.alias("bytes"),
        F.struct(F.unix_micros("event_time").alias("at"), "id").alias("last"))
    end = F.unix_micros("detected_at")
    start = end - HOUR
    full_hour = F.floor(end / HOUR) * HOUR
    # The total at the end, less that just before the start (none if a full hour starts there), and the
    # last total of the full hour before.
    points = F.array(
        F.struct(end.alias("at"), F.lit(1).alias("sign")), F.struct(F.when(start % HOUR != 0, start - 1).alias("at"), F.lit(-1).alias("sign")),
        F.struct((full_hour - 1).alias("at"), F.lit(1).alias("sign")))
    asked = alerts.select(*pair, F.col("id").alias("alert_id"), F.inline(points)).filter("at IS NOT NULL").select(
        *pair, "at", "alert_id", "sign", F.lit(0).alias("flow"), F.lit(0).alias("attack"), F.lit(0).cast("decimal(28,3)").alias("bytes"),
        F.lit(None).cast(seen.schema["last"].dataType).alias("last"))
    both = seen.unionByName(asked).filter("source_ip IS NOT NULL AND destination_ip IS NOT NULL")
    so_far = Window.partitionBy(*pair, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = both.withColumn("hour", F.floor(F.col("at") / HOUR)).select(
        "alert_id", "sign", *[F.sum(c).over(so_far).alias(c) for c in ("flow", "attack", "bytes")], F.max("last").over(so_far).alias("last"))
    found = totals.filter("alert_id IS NOT NULL").groupBy("alert_id").agg(
        *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("flow", "attack", "bytes")], F.max("last").alias("last"))
    joined = alerts.select("id", start.alias("start")).join(found, F.col("id") == F.col("alert_id"), "left")
    last = F.when(F.col("flow") > 0, F.col("last"))
    return joined.select(
        "id", F.coalesce("flow", F.lit(0)).cast("long").alias("flows"), F.coalesce("attack", F.lit(0)).cast("long").alias("attack_flows"),
        F.coalesce(F.col("bytes").cast("double"), F.lit(0.0)).alias("bytes"), last["id"].alias("last_flow_id"),
        F.timestamp_micros(last["at"]).alias("last_flow_time"))


def response_times(alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Per alert: severity, detected_at, whether it is resolved, and the minutes until its first resolution, if timed."""
    named = resolutions.select(F.col("alert_id").alias("id"), "resolved_at").distinct()
    per_alert = alerts.select("id", "severity", "status", "detected_at").join(named, "id", "left").groupBy(
        "id", "severity", "status", "detected_at").agg(
        F.count("resolved_at").alias("named"), F.min(F.when(F.col("resolved_at") >= F.col("detected_at"), F.col("resolved_at"))).alias("first"))
    is_resolved = F.coalesce(F.col("status") == "resolved", F.lit(False)) | (F.col("named") > 0)
    minutes = (F.unix_micros("first") - F.unix_micros("detected_at")) / 60_000_000
    return per_alert.select("severity", "detected_at", is_resolved.alias("is_resolved"), minutes.alias("minutes"))


def alert_response(times: DataFrame) -> DataFrame:
    """Per severity: resolved and open alerts, the oldest open one, and how long resolutions took.

    `times` comes from `response_times` and is read several times, so it should be stored.
    """
    # Quantiles are kept by a text that is never null.
    times = times.withColumn("key", F.coalesce(F.concat(F.lit("="), "severity"), F.lit("none")))
    timed = times.where("minutes IS NOT NULL").select("key", F.col("minutes").alias("value"))
    quantiles = exact_quantiles(timed, [0.5, 0.9], "key").groupBy("key").agg(
        F.max(F.when(F.col("prob") == 0.5, F.col("value"))).alias("median_minutes"),
        F.max(F.when(F.col("prob") == 0.9, F.col("value"))).alias("p90_minutes"))
    out = times.groupBy("key", "severity").agg(
        F.count("*").alias("alerts"), F.count_if("is_resolved").alias("resolved"), F.count_if(~F.col("is_resolved")).alias("open"),
        F.min(F.when(~F.col("is_resolved"), F.col("detected_at"))).alias("oldest_open"), F.count("minutes").alias("timed"),
        F.avg("minutes").alias("mean_minutes"))
    return out.join(quantiles, "key", "left").drop("key")


def detector_drift(predictions: DataFrame, bundles: DataFrame) -> DataFrame:
    """Per day and model version: predictions, share of attacks, and mean score where the forest voted."""
    versions = bundles.select(F.col("prediction_id").alias("id"), "model_version")
    scored = predictions.select("id", "prediction_time", "prediction_result", "isolation_forest_result", "anomaly_score")
    out = scored.join(versions, "id", "left").groupBy(utc_date("prediction_time").alias("day"), "model_version").agg(
        F.count("*").alias("total"), F.count_if(F.col("prediction_result") == "Attack").alias("attacks"),
        F.avg(F.when(F.col("isolation_forest_result").isNotNull(), F.col("anomaly_score"))).alias("mean_anomaly"))
    return out.select("day", "model_version", "total", "attacks", (F.col("attacks") / F.col("total")).alias("attack_share"), "mean_anomaly")


def host_security_report(alerts: DataFrame, as_of=None) -> DataFrame:
    """Per attacked host: security score and grade, leading attack type with priority, expected attacks.

    Alerts are counted per host and type first, then per host. The forecast repeats each day of the
    last seven before AS_OF's date, with five more percent for every day ahead.
    """
    week = since("detected_at", as_of, 7 * 86400)
    still_open = F.coalesce(F.col("status") != "resolved", F.lit(True))
    severe = F.coalesce(F.col("severity").isin("High", "Critical"), F.lit(False))
    ahead = F.datediff(utc_date("detected_at"), F.date_sub(utc_date(ts_lit(as_of)), 7))
    per_type = alerts.filter(up_to("detected_at", as_of)).groupBy("destination_ip", "attack_type").agg(
        F.count_if(still_open).alias("u"), F.count_if(still_open & severe).alias("v"),
        F.count_if(since("detected_at", as_of, 3600, False)).alias("h"), F.count_if(since("detected_at", as_of, 86400, False)).alias("day"),
        F.count_if(week).alias("n"), F.avg(F.when(week, F.col("risk_score"))).alias("risk"),
        F.sum(F.when(ahead.between(0, 6), 1 + 0.05 * ahead).otherwise(0.0)).alias("expected"))
    named = F.col("attack_type").isNotNull()
    hosts = per_type.groupBy("destination_ip").agg(
        *[F.sum(c).alias(c) for c in ("u", "v", "h", "expected")], F.count_if(named & (F.col("day") > 0)).alias("d"),
        F.min(F.when(named & (F.col("n") > 0), F.struct((-F.col("n")).alias("n"), "attack_type", "risk"))).alias("top"))
    penalties = [F.least(F.col(c) * k, F.lit(most)) for c, k, most in (("u", 5, 30), ("v", 10, 25), ("h", 8, 20), ("d", 3, 15))]
    score = (F.lit(95) - penalties[0] - penalties[1] - penalties[2] - penalties[3]).cast("double")
    count, risk = -F.col("top.n"), F.coalesce("top.risk", F.lit(0.0))
    priority = F.when((risk > 70) | (count > 10), "Critical").when((risk > 50) | (count > 5), "High").otherwise("Medium")
    grade = F.when(F.col("score") >= 80, "A Excellent").when(F.col("score") >= 60, "B Good").when(
        F.col("score") >= 40, "C Fair").when(F.col("score") >= 20, "D Poor").otherwise("F Critical")
    return hosts.withColumn("score", score).select(
        "destination_ip", "score", grade.alias("grade"), F.col("top.attack_type").alias("top_type"), count.alias("top_count"),
        F.when(F.col("top").isNotNull(), priority).alias("priority"), F.col("expected").alias("expected_attacks"))


def feature_drift(trained: DataFrame, served: DataFrame) -> DataFrame:
    """Compare the feature values served on each day with the training values.

    Both tables count distinct values: `trained` by feature and value, `served` by day, feature and
    value, each with the count n. `drift` is the largest difference between the shares of training
    and of served values up to any number (the Kolmogorov-Smirnov distance). The served share only
    changes at served values and the training share only grows, so it is enough to look at each served
    value and just below it; training values are never repeated per day. Features without training
    values have a null train_mean and drift.
    """
    rows, mean = F.sum("n"), F.sum(F.col("n") * F.col("value")) / F.sum("n")
    looked_up = served.select("feature", "value", F.lit(0).cast("long").alias("n")).distinct()
    points = trained.select("feature", "value", "n").unionByName(looked_up).groupBy("feature", "value").agg(rows.alias("n"))
    points = written(trained.sparkSession, points, "drift-points")  # several passes follow
    points = running_sum_before(points, ["feature"], "value", "n", "trained_below")
    points = points.withColumnRenamed("n", "trained_here")
    days = running_sum_before(served, ["day", "feature"], "value", "n", "served_below")

    both = (
        days.join(points, ["feature", "value"])
        .join(served.groupBy("day", "feature").agg(rows.alias("served_rows"), mean.alias("served_mean")), ["day", "feature"])
        .join(trained.groupBy("feature").agg(rows.alias("train_rows"), mean.alias("train_mean")), "feature", "left")
    )
    below = F.col("trained_below") / F.col("train_rows") - F.col("served_below") / F.col("served_rows")
    up_to_value = ((F.col("trained_below") + F.col("trained_here")) / F.col("train_rows")
                   - (F.col("served_below") + F.col("n")) / F.col("served_rows"))
    return both.groupBy("day", "feature").agg(
        F.coalesce(F.first("train_rows"), F.lit(0)).alias("train_rows"), F.first("served_rows").alias("served_rows"),
        F.first("train_mean").alias("train_mean"), F.first("served_mean").alias("served_mean"),
        F.max(F.greatest(F.abs(below), F.abs(up_to_value))).alias("drift"))
