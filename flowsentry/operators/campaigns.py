"""Alerts seen over many hosts or days: simultaneous attacks, attacks nobody was warned of, exposure of
users, and daily figures that add up to those of any range of dates."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.common import ts_lit, utc_date

HOUR = 3_600_000_000
MINUTE = 60_000_000
SEVERITIES = ["Critical", "High", "Medium", "Low"]
# Size of a sketch of distinct sources (2^14 cells); its error is below 1% for two ranges in three.
SKETCH_BITS = 14


def alert_storms(reports: list[DataFrame], factor: float = 10) -> DataFrame:
    """Minutes in which `factor` times as many sources as usual raise the same attack type.

    All tables of `reports` (source_ip, attack_type, detected_at) count together, and a source once per minute
    and type. Usual is the median over the minutes in which the type occurs at all; it is taken over how
    often each number of sources occurs, which stays small however long the time is.
    """
    minute = F.timestamp_micros(F.floor(F.unix_micros("detected_at") / MINUTE) * MINUTE).alias("minute")
    seen = [r.where("source_ip is not null and attack_type is not null").select("source_ip", "attack_type", minute) for r in reports]
    together = seen[0]
    for other in seen[1:]:
        together = together.unionByName(other)
    counts = together.distinct().groupBy("minute", "attack_type").agg(F.count("*").alias("sources"))
    usual = counts.groupBy("attack_type", "sources").agg(F.count("*").alias("minutes")).groupBy("attack_type").agg(
        F.percentile("sources", F.lit(0.5), F.col("minutes")).alias("usual"))
    return counts.join(usual, "attack_type").where(F.col("sources") >= factor * F.col("usual")).select(
        "minute", "attack_type", "sources", "usual")


def missed_attacks(flows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Each attack flow once, with `outcome`: covered by an alert between its hosts within the hour, missed, or unplaced.

    Flows without both addresses are unplaced. An alert within an hour of a flow is either in the flow's
    hour of the clock, not before it, or early enough in the next. So the last alert of the one and the first of
    the other decide, and each pair of hosts brings one row per hour to the join, however many alerts it has.
    """
    attacks = flows.where("label = 1").dropDuplicates(["id"]).withColumn("at", F.unix_micros("event_time"))
    attacks = attacks.withColumn("hour", F.floor(F.col("at") / HOUR))
    at = F.unix_micros("detected_at")
    hourly = alerts.where("source_ip is not null and destination_ip is not null").groupBy(
        "source_ip", "destination_ip", F.floor(at / HOUR).alias("hour")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    pair = ["source_ip", "destination_ip", "hour"]
    same, following = hourly.select(*pair, "last"), hourly.select("source_ip", "destination_ip", (F.col("hour") - 1).alias("hour"), "first")
    joined = attacks.join(same, pair, "left").join(following, pair, "left")
    covered = F.coalesce(F.col("last") >= F.col("at"), F.lit(False)) | F.coalesce(F.col("first") <= F.col("at") + HOUR, F.lit(False))
    outcome = F.when(F.col("source_ip").isNull() | F.col("destination_ip").isNull(), "unplaced").when(covered, "covered").otherwise("missed")
    return joined.select(*flows.columns, outcome.alias("outcome"))


def missed_by_category(judged: DataFrame) -> DataFrame:
    """Per attack category: attacks, how many of them were covered, missed and unplaced, and the missed share in percent."""
    counts = judged.groupBy("attack_cat").agg(F.count("*").alias("attacks"), *[
        F.count_if(F.col("outcome") == o).alias(o) for o in ("covered", "missed", "unplaced")])
    placed = F.col("covered") + F.col("missed")
    return counts.withColumn("missed_pct", F.when(placed > 0, F.lit(100.0) * F.col("missed") / placed))


def user_exposure(predictions: DataFrame, users: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Per submitting user: flows scored in the last `days` days, attacks among them and the worst severity."""
    end = ts_lit(as_of)
    recent = predictions.where(F.col("prediction_time").between(end - F.expr(f"INTERVAL {days * 24} HOURS"), end))
    attack = F.col("prediction_result") == "Attack"
    rank = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity")).cast("int")
    per_user = recent.groupBy("user_id").agg(
        F.count("*").alias("flows"), F.count_if(attack).alias("attacks"), F.min(F.when(attack & (rank > 0), rank)).alias("worst"))
    named = per_user.join(users.select(F.col("id").alias("user_id"), "username"), "user_id", "left")
    worst = F.when(F.col("worst").isNotNull(), F.element_at(F.array(*map(F.lit, SEVERITIES)), F.coalesce("worst", F.lit(1))))
    return named.select("user_id", F.coalesce("username", F.lit("Unknown")).alias("username"), "flows", "attacks", worst.alias("worst_severity"))


# ---- daily figures -----------------------------------------------------------------------------


def daily_figures(alerts: DataFrame) -> DataFrame:
    """One row per UTC date: counts of alerts, and a sketch of their distinct sources that can be merged."""
    severe, status = F.col("severity").isin("High", "Critical"), F.col("status")
    return alerts.groupBy(utc_date("detected_at").alias("day")).agg(
        F.count("*").alias("total"), F.count_if(severe).alias("high_critical"), F.count_if(status == "resolved").alias("resolved"),
        F.count_if(status == "detected").alias("active"), F.hll_sketch_agg("source_ip", SKETCH_BITS).alias("sources"))


def stored_figures(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest figures of each date in `store`, None if nothing has been stored yet."""
    try:
        rows = spark.read.parquet(store)
    except AnalysisException:
        return None
    newest = rows.groupBy("day").agg(F.max(F.struct("version", *[c for c in rows.columns if c not in ("day", "version")])).alias("row"))
    return newest.select("day", "row.*")


def update_figures(alerts: DataFrame, store: str) -> None:
    """Bring the figures of all dates that `alerts` has up to date; `alerts` must hold these dates whole.

    New figures are appended under a higher version, so a reader never meets a date without figures.
    """
    before = stored_figures(alerts.sparkSession, store)
    version = 0 if before is None else before.agg(F.max("version")).first()[0] + 1
    daily_figures(alerts).withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(store)


def range_figures(figures: DataFrame, days: int = 7) -> DataFrame:
    """For each date with alerts, the figures of the `days` dates that end with it, from daily figures alone."""
    until = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    names = ["total", "high_critical", "resolved", "active"]
    spread = figures.select(until.alias("until"), *names, "sources").join(figures.select(F.col("day").alias("until")), "until", "left_semi")
    return spread.groupBy(F.col("until").alias("day")).agg(
        *[F.sum(c).alias(c) for c in names], F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("sources"))
