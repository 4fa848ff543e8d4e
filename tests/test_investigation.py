"""Bursts, evidence and page reports in cases that the stored tables lack. All rows are made up for these tests."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from flowsentry.operators import investigation as I
from flowsentry.plans import reports
from flowsentry.sources import tables

START = datetime(2026, 3, 2, 23, 50, tzinfo=timezone.utc)


def test_bursts_run_over_midnight(spark):
    long_burst = [("a", START + timedelta(minutes=15 * k), "DoS" if k % 2 else None) for k in range(400)]
    after_pause = [("a", long_burst[-1][1] + timedelta(minutes=15, microseconds=1), "Worms")]
    at_midnight = [("b", datetime(2026, 3, 3, 0, 5, tzinfo=timezone.utc), "Worms"), ("b", START, "DoS"), ("b", START, "Fuzzers"), (None, START, "DoS")]
    df = spark.createDataFrame(long_burst + after_pause + at_midnight, "source_ip string, detected_at timestamp, attack_type string")
    found = [tuple(r) for r in I.source_sessions(df).orderBy("source_ip", "started_at").select("source_ip", "seconds", "alerts", "attack_types").collect()]
    assert found == [("a", 399 * 900, 400, ["DoS"]), ("a", 0, 1, ["Worms"]), ("b", 900, 3, ["DoS", "Fuzzers", "Worms"])]


def test_evidence_next_to_a_huge_flow(spark):
    hour = datetime(2026, 3, 3, 10, tzinfo=timezone.utc)
    flows = [(1, hour - timedelta(minutes=59), 1e18, 0.0), (2, hour - timedelta(minutes=5), 60.5, 40.0), (3, hour, 7.0, None),
             (4, hour + timedelta(minutes=10), float("inf"), 1.0)]
    flows = spark.createDataFrame([(i, "s", "d", t, 1, a, b) for i, t, a, b in flows],
                                  "id long, source_ip string, destination_ip string, event_time timestamp, label int, sbytes double, dbytes double")
    alerts = [(1, "s", "d", hour), (2, "s", "d", hour + timedelta(minutes=2)), (3, "s", "d", hour + timedelta(minutes=60)),
              (4, "s", "d", hour + timedelta(minutes=71)), (5, "s", None, hour)]
    alerts = spark.createDataFrame(alerts, "id long, source_ip string, destination_ip string, detected_at timestamp")
    found = {r["id"]: (r["flows"], r["bytes"], r["last_flow_id"]) for r in I.alert_evidence(alerts, flows).collect()}
    assert found == {1: (3, 1e18 + 107.5, 3), 2: (2, 107.5, 3), 3: (2, 8.0, 4), 4: (0, 0.0, None), 5: (0, 0.0, None)}


def test_drift_reads_training_values_twice(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(value):
        reads.add(1)
        return float(value)

    trained = spark.range(100).select(F.lit(0).alias("feature"), F.udf(counted, "double")("id").alias("value"), F.lit(1).alias("n"))
    served = spark.createDataFrame([(START.date(), 0, 49.0, 1), (START.date(), 0, 60.5, 1)], "day date, feature int, value double, n long")
    found = I.feature_drift(trained, served).collect()
    assert [(r["train_rows"], r["served_rows"], r["train_mean"], r["served_mean"], round(r["drift"], 9)) for r in found] == [(100, 2, 49.5, 54.75, 0.49)]
    assert reads.value == 200  # once for the shares and once for the mean


def test_pages_know_nothing_after_their_time(spark, data_root):
    base, as_of = f"{data_root}/sf0.001", datetime(2026, 3, 15, 12, tzinfo=timezone.utc)
    page = {(r["panel"], r["item"], r["metric"]): r["value"] for r in reports.monitoring_dashboard(spark, base, as_of).collect()}
    logged = tables.predictions(spark, base).where(F.col("prediction_time") <= F.lit(as_of))
    assert page["traffic", "all", "total"] == logged.count()
    newest = logged.orderBy(F.desc("prediction_time"), F.desc("id")).first()["id"]
    assert page["latest_predictions", str(newest), "rank"] == 1

    alerts = tables.alerts(spark, base).where(F.col("detected_at") <= F.lit(as_of))
    page = {(r["panel"], r["item"], r["metric"]): r["value"] for r in reports.threat_intelligence_report(spark, base, as_of).collect()}
    counts = {r["attack_type"]: r["count"] for r in alerts.groupBy("attack_type").count().collect()}
    assert {i: v for (p, i, m), v in page.items() if (p, m) == ("breakdown", "count")} == counts
    assert sum(p == "heatmap" for p, _, _ in page) == 168 and sum((p, m) == ("forecast", "risk") for p, _, m in page) == 7
