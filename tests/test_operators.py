"""Operators checked against brute force on small hand-built tables."""

import itertools
import random
from datetime import datetime, timedelta, timezone

import numpy as np
from pyspark.sql import functions as F

from flowsentry.operators import alerts as A
from flowsentry.operators import graph as G
from flowsentry.operators import prepare as PR
from flowsentry.operators.frames import global_rank
from flowsentry.operators.quantiles import exact_quantiles
from flowsentry.schemas import ALERT_SCHEMA

T0 = datetime(2026, 3, 30, 23, 0, 0, tzinfo=timezone.utc)


def _alerts(spark, rows):
    full = [
        (i, t, "High", src, dst, "tcp", 0.5, 50.0, -0.5, "{}", ts, "detected")
        for i, (t, src, dst, ts) in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(full, ALERT_SCHEMA)


def test_cooccurrence_equals_pairwise_count(spark):
    # Made-up alerts: gaps of 0, 3599 and 3600 seconds, same-type pairs, a null source,
    # a burst from one busy source and a pair straddling midnight.
    rows = [
        ("DoS", "s1", "d", T0), ("DoS", "s1", "d", T0), ("Exploits", "s1", "d", T0 + timedelta(seconds=3599)),
        ("Fuzzers", "s1", "d", T0 + timedelta(seconds=7199)), ("Generic", "s2", "d", T0),
        ("Generic", "s2", "d", T0 + timedelta(seconds=3600)), ("DoS", None, "d", T0), ("DoS", None, "d", T0),
        ("Analysis", "s3", "d", datetime(2026, 3, 30, 23, 50, tzinfo=timezone.utc)),
        ("Backdoor", "s3", "d", datetime(2026, 3, 31, 0, 20, tzinfo=timezone.utc)),
    ]
    rng = random.Random(7)
    for _ in range(60):
        rows.append((rng.choice(["DoS", "Exploits", None]), "busy", "d", T0 + timedelta(seconds=rng.randint(0, 9000))))
    df = _alerts(spark, rows)
    got = {(r["type_a"], r["type_b"]): r["count"] for r in G.cooccurrence_counts(df, 3599).collect()}
    want = {}
    for (i, x), (j, y) in itertools.product(enumerate(rows), repeat=2):
        if i != j and x[1] is not None and x[1] == y[1] and abs((x[3] - y[3]).total_seconds()) <= 3599:
            want[(x[0], y[0])] = want.get((x[0], y[0]), 0) + 1
    assert got == want
    top = G.attack_cooccurrence(df, 3599, 3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3] and all(0 < r["strength"] <= 1 for r in top)


def test_split_is_exact_and_stable(spark):
    rows = [(i, 1 if i % 3 else 0) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "id long, label int")
    split = PR.split_flows(df, 0.2, 42, True, "label")
    counts = {(r["label"], r["part"]): r["count"] for r in split.groupBy("label", "part").count().collect()}
    n1, n0 = sum(1 for _, l in rows if l == 1), sum(1 for _, l in rows if l == 0)
    assert counts[(1, "test")] == int(np.floor(0.2 * n1 + 0.5))
    assert counts[(0, "test")] == int(np.floor(0.2 * n0 + 0.5))
    again = PR.split_flows(df.repartition(5).orderBy(F.rand(3)), 0.2, 42, True, "label")
    assert sorted(split.collect()) == sorted(again.collect())


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.lognormal(3, 2, 3000), np.full(200, 5.0)])
    df = spark.createDataFrame([("a", float(v)) for v in vals] + [("b", 1.0)], "feature string, value double")
    got = {(r["feature"], r["prob"]): r["value"] for r in exact_quantiles(df, [0.05, 0.5, 0.97]).collect()}
    for p in (0.05, 0.5, 0.97):
        assert abs(got[("a", p)] - np.quantile(vals, p)) <= 1e-9 * max(1.0, abs(np.quantile(vals, p)))
        assert got[("b", p)] == 1.0


def test_global_rank_matches_sort(spark):
    rows = [(i, (i * 7919) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k long").repartition(7)
    expect = sorted(rows, key=lambda r: (-r[1], -r[0]))
    for bucket_rows in (40, 1000):
        ranked = global_rank(df, ["k", "id"], bucket_rows=bucket_rows).collect()
        assert sorted((r["rank"], r["id"]) for r in ranked) == [(k + 1, r[0]) for k, r in enumerate(expect)]


def test_global_rank_keeps_every_row_of_a_large_table(spark):
    df = spark.range(300_000).select("id", (F.col("id") * 7919 % 2_600_000).alias("k"), F.repeat(F.lit("x"), 50).alias("text"))
    for adaptive in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            ranks = global_rank(df, ["k", "id"], bucket_rows=20_000).agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        assert tuple(ranks) == (300_000, 1, 300_000)


def test_auc_of_many_groups_matches_numpy(spark):
    from flowsentry.operators.evaluation import auc_by_group

    chance = np.random.default_rng(3)
    scores, labels = chance.random((100, 7500)).round(4), chance.integers(0, 2, 7500)
    rows = [(g, float(x), int(y)) for g in range(100) for x, y in zip(scores[g], labels)]
    import pandas as pd

    df = spark.createDataFrame(pd.DataFrame(rows, columns=["round", "score", "label"])).repartition(8)
    got = {r["round"]: r["auc"] for r in auc_by_group(df, ["round"]).collect()}
    for g in range(100):
        ranks = pd.Series(scores[g]).rank().to_numpy()
        n = labels.sum()
        assert abs(got[g] - (ranks[labels == 1].sum() - n * (n + 1) / 2) / n / (7500 - n)) < 1e-9


def test_empty_log_gives_minimal_threat_and_secure_recommendation(spark):
    empty = spark.createDataFrame([], ALERT_SCHEMA)
    lvl = A.threat_level(empty).first()
    assert (lvl["h"], lvl["score"], lvl["level"]) == (0, 0.0, "Minimal")
    cat = spark.createDataFrame([("DoS", "High", 85, "x", ["a"])], "attack_type string, severity string, risk_level int, description string, mitigations array<string>")
    rec = A.recommendations(empty, cat).collect()
    assert len(rec) == 1 and rec[0]["attack_type"] == "System Secure" and rec[0]["priority"] == "Low"
    assert A.attack_heatmap(empty).count() == 168


def test_resolutions_are_idempotent(spark):
    alerts = _alerts(spark, [("DoS", "s", "d", T0), ("DoS", "s", "d", T0), ("DoS", "s", "d", T0)])
    res = spark.createDataFrame(
        [(1, T0 - timedelta(hours=1), None), (1, T0, 2), (99, T0, 1)],
        "alert_id long, resolved_at timestamp, resolved_by long",
    )
    once = A.resolve_alerts(alerts, res)
    twice = A.resolve_alerts(once, res)
    assert once.count() == 3
    assert sorted((r["id"], r["status"]) for r in twice.collect()) == [(1, "resolved"), (2, "detected"), (3, "detected")]
    assert A.unknown_resolutions(alerts, res).count() == 1


def test_selection_paths_match_numpy(spark):
    from flowsentry.operators import quantiles as Q

    rng = np.random.default_rng(5)
    a = rng.lognormal(2, 3, 2500)
    b = np.round(rng.normal(size=2500), 1)  # many ties
    rows = [(float(x), float(y) if i % 7 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.05, 0.5, 0.97]
    wide, info = Q.column_quantiles(df, ["a", "b"], probs)
    got = {(r["feature"], r["prob"]): r["value"] for r in wide.collect()}
    b_vals = np.array([y for _, y in rows if y is not None])
    for p in probs:
        assert abs(got[("a", p)] - np.quantile(a, p)) <= 1e-9 * max(1.0, abs(np.quantile(a, p)))
        assert abs(got[("b", p)] - np.quantile(b_vals, p)) <= 1e-9
    assert info["b"]["count"] == len(b_vals)
    long = spark.createDataFrame([("a", float(x)) for x in a], "feature string, value double")
    got_long = {r["prob"]: r["value"] for r in exact_quantiles(long, probs).collect()}
    for p in probs:
        assert abs(got_long[p] - np.quantile(a, p)) <= 1e-9 * max(1.0, abs(np.quantile(a, p)))


def test_time_window_bounds(spark):
    as_of = datetime(2026, 3, 30, 23, 59, 59, tzinfo=timezone.utc)
    times = [
        as_of - timedelta(hours=1),  # exactly one hour old
        as_of - timedelta(hours=24),  # exactly a day old
        as_of - timedelta(days=7),  # exactly a week old
        as_of,  # at AS_OF
        as_of + timedelta(seconds=1),  # after AS_OF: ignored everywhere
    ]
    rows = [("DoS", "s", "d", t) for t in times]
    df = _alerts(spark, rows)
    lvl = A.threat_level(df, as_of).first()
    assert (lvl["h"], lvl["s"], lvl["o"]) == (2, 2, 4)  # lower bounds inclusive
    sec = {r["component"]: r["n"] for r in A.security_score(df, as_of).collect()}
    assert sec["recent"] == 1 and sec["unresolved"] == 4  # lower bounds exclusive
    kpi = A.alert_kpis(df, as_of).first()
    assert (kpi["total"], kpi["last_24h"]) == (4, 3)
    rec = A.recommendations(df, spark.createDataFrame([], "attack_type string, severity string, mitigations array<string>"), as_of).first()
    assert rec["count"] == 4 and rec["severity"] == "Medium"
    heat = {(r["day"].isoformat(), r["hour"]): r["count"] for r in A.attack_heatmap(df, as_of).collect()}
    assert sum(heat.values()) == 3 and heat[("2026-03-30", 23)] == 1


def test_running_sum_matches_pandas(spark):
    from flowsentry.operators.frames import running_sum_before

    rng = np.random.default_rng(11)
    rows = [(str(g), float(s), int(v)) for g in range(3) for s, v in zip(rng.permutation(400), rng.integers(0, 9, 400))]
    df = spark.createDataFrame(rows, "g string, s double, v long").repartition(6)
    got = {(r["g"], r["s"]): r["before"] for r in running_sum_before(df, ["g"], "s", "v", "before", 100).collect()}
    import pandas as pd

    pdf = pd.DataFrame(rows, columns=["g", "s", "v"]).sort_values(["g", "s"])
    pdf["before"] = pdf.groupby("g")["v"].cumsum() - pdf["v"]
    assert got == {(g, s): b for g, s, b in zip(pdf["g"], pdf["s"], pdf["before"])}


def test_read_flows_fails_on_missing_column(spark, tmp_path):
    import pytest

    from flowsentry.sources.flows import MissingColumnError, read_flows

    path = str(tmp_path / "flows.parquet")
    spark.createDataFrame([(1, 0.5)], "id long, dur double").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_flows(spark, path)


def test_quantiles_of_a_column_that_is_mostly_one_value(spark):
    from flowsentry.operators import quantiles as Q

    values = [0.0] * 4000 + [float(x) for x in np.random.default_rng(5).integers(-20, 60, 300)]
    df = spark.createDataFrame([(x,) for x in values], "a double").repartition(5)
    probs = [0.01, 0.5, 0.95, 0.97]
    wide = {r["prob"]: r["value"] for r in Q.column_quantiles(df, ["a"], probs)[0].collect()}
    long = df.selectExpr("'a' AS feature", "a AS value")
    tall = {r["prob"]: r["value"] for r in exact_quantiles(long, probs).collect()}
    for p in probs:
        assert abs(wide[p] - np.quantile(values, p)) < 1e-9 and abs(tall[p] - np.quantile(values, p)) < 1e-9
