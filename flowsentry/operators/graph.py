"""Co-occurrence of attack types and the host graph over the alert log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.operators.frames import bounded_broadcast, top_k

DAY = 86400


def cooccurrence_counts(alerts: DataFrame, gap_seconds: int = 3599) -> DataFrame:
    """Ordered type-pair counts of distinct alerts from one source at most `gap_seconds` apart.

    Plan: alerts are pre-aggregated to one row per (source, second) that lists its types with
    their counts, so a burst from one noisy source collapses before any window runs. Each
    source's rows are then cut into UTC days; rows within `gap_seconds` of a day edge are
    copied into the neighbouring day as context. For every type B that a source shows on a
    day, a range window counts the alerts of type B in [t - gap, t + gap], so a window partition
    is one (source, day, type) however busy the source is. A second with c alerts of type A adds
    c times that count to (A, B), less c for the pairs of an alert with itself when A = B.
    """
    if gap_seconds >= DAY:
        raise ValueError("gap_seconds must be shorter than a day")
    keyed = alerts.filter(F.col("source_ip").isNotNull()).select(
        "source_ip", F.unix_seconds("detected_at").alias("sec"), F.col("attack_type").alias("type")
    )
    per_type = keyed.groupBy("source_ip", "sec", "type").agg(F.count(F.lit(1)).alias("n"))
    per_sec = per_type.groupBy("source_ip", "sec").agg(F.collect_list(F.struct("type", "n")).alias("here"))
    day = F.floor(F.col("sec") / F.lit(DAY))
    offset = F.col("sec") - day * F.lit(DAY)
    # Each per-second row belongs to its own day and, near a day edge, is copied into the
    # neighbouring day as context; one explode makes the copies in a single pass.
    copies = F.filter(
        F.array(
            F.struct(day.alias("part"), F.lit(True).alias("own")),
            F.when(offset >= DAY - gap_seconds, F.struct((day + 1).alias("part"), F.lit(False).alias("own"))),
            F.when(offset < gap_seconds, F.struct((day - 1).alias("part"), F.lit(False).alias("own"))),
        ),
        lambda c: c.isNotNull(),
    )
    framed = per_sec.select("*", F.explode(copies).alias("copy")).select("source_ip", "sec", "here", "copy.part", "copy.own")
    seen = framed.select("source_ip", "part", F.explode("here.type").alias("type_b")).distinct()
    of_type_b = F.filter("here", lambda x: x["type"].eqNullSafe(F.col("type_b")))
    w = Window.partitionBy("source_ip", "part", "type_b").orderBy("sec").rangeBetween(-gap_seconds, gap_seconds)
    near = framed.join(seen, ["source_ip", "part"]).withColumn("near", F.sum(F.coalesce(F.get(of_type_b, 0)["n"], F.lit(0))).over(w))
    pairs = near.filter("own").select(F.inline("here").alias("type_a", "n"), "type_b", "near")
    itself = F.when(F.col("type_a").eqNullSafe(F.col("type_b")), 1).otherwise(0)
    counts = pairs.groupBy("type_a", "type_b").agg(F.sum(F.col("n") * (F.col("near") - itself)).alias("count"))
    return counts.filter(F.col("count") > 0)


def attack_cooccurrence(alerts: DataFrame, gap_seconds: int = 3599, k: int = 20) -> DataFrame:
    """Top k ordered type pairs by co-occurrence count, with strength min(1, count/10)."""
    counts = cooccurrence_counts(alerts, gap_seconds)
    ranked = top_k(
        counts,
        k,
        [F.col("count").desc(), F.col("type_a").asc_nulls_last(), F.col("type_b").asc_nulls_last()],
    )
    return ranked.select(
        F.col("rank").cast("int"),
        "type_a",
        "type_b",
        "count",
        F.least(F.lit(1.0), F.col("count") / F.lit(10.0)).alias("strength"),
    )


def cooccurrence_matrix(pairs: DataFrame, size: int = 6) -> DataFrame:
    """Symmetric strength matrix over the first `size` types met walking the ranked pairs."""
    met = pairs.select(
        "rank", F.posexplode(F.array("type_a", "type_b")).alias("side", "t")
    ).filter(F.col("t").isNotNull())
    first = met.groupBy("t").agg(F.min(F.col("rank") * 2 + F.col("side")).alias("order"))
    chosen = top_k(first, size, [F.col("order").asc()], "pos")
    listed = chosen.agg(F.sort_array(F.collect_list(F.struct("pos", "t"))).alias("ts")).select(
        F.transform("ts", lambda s: s["t"]).alias("ts")
    )
    grid = listed.select(F.explode("ts").alias("type_a"), "ts").select(
        "type_a", F.explode("ts").alias("type_b")
    )
    fwd = pairs.select("type_a", "type_b", F.col("strength").alias("s1"))
    rev = pairs.select(F.col("type_b").alias("type_a"), F.col("type_a").alias("type_b"), F.col("strength").alias("s2"))
    j = grid.join(fwd, ["type_a", "type_b"], "left").join(rev, ["type_a", "type_b"], "left")
    strength = F.when(F.col("type_a") == F.col("type_b"), F.lit(1.0)).otherwise(
        F.coalesce(F.greatest("s1", "s2"), F.lit(0.0))
    )
    return j.select("type_a", "type_b", strength.alias("strength"))


def topology_edges(alerts: DataFrame, k: int = 30) -> DataFrame:
    """Busiest (source, destination) pairs with the type and severity of their latest alert."""
    known = alerts.filter(F.col("source_ip").isNotNull() & F.col("destination_ip").isNotNull())
    per_edge = known.groupBy("source_ip", "destination_ip").agg(
        F.count(F.lit(1)).alias("count"),
        F.max_by(F.struct("attack_type", "severity"), F.struct("detected_at", "id")).alias("latest"),
    )
    ranked = top_k(
        per_edge, k, [F.col("count").desc(), F.col("source_ip").asc(), F.col("destination_ip").asc()]
    )
    return ranked.select(
        F.col("rank").cast("int"),
        "source_ip",
        "destination_ip",
        "count",
        F.col("latest.attack_type").alias("attack_type"),
        F.col("latest.severity").alias("severity"),
    )


def topology_nodes(alerts: DataFrame, edges: DataFrame) -> DataFrame:
    """For each endpoint of `edges`: alerts sent and received over the whole log, and its role.

    The endpoint set is at most twice the number of edges, so it is normally
    broadcast to semi-join the log before counting.
    """
    ends = (
        edges.select(F.col("source_ip").alias("ip"))
        .union(edges.select(F.col("destination_ip").alias("ip")))
        .distinct()
    )
    small = bounded_broadcast(ends)
    out_c = (
        alerts.join(small, alerts["source_ip"] == small["ip"], "left_semi")
        .groupBy(F.col("source_ip").alias("ip"))
        .agg(F.count(F.lit(1)).alias("out_count"))
    )
    in_c = (
        alerts.join(small, alerts["destination_ip"] == small["ip"], "left_semi")
        .groupBy(F.col("destination_ip").alias("ip"))
        .agg(F.count(F.lit(1)).alias("in_count"))
    )
    j = ends.join(out_c, "ip", "left").join(in_c, "ip", "left")
    o = F.coalesce(F.col("out_count"), F.lit(0)).cast("long")
    i = F.coalesce(F.col("in_count"), F.lit(0)).cast("long")
    return j.select(
        "ip",
        o.alias("out_count"),
        i.alias("in_count"),
        F.when(o > i, F.lit("attacker")).otherwise(F.lit("target")).alias("role"),
        (o + i).alias("connections"),
    )
