"""Writers: idempotent date-partitioned appends and exports, checked by reading back."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from flowsentry.operators import predictions as P
from flowsentry.schemas import ALERT_SCHEMA, PREDICTION_SCHEMA
from flowsentry.sources import sinks

T = datetime(2026, 3, 2, 10, 0, 0, tzinfo=timezone.utc)


def _predictions(spark):
    rows = [
        (1, 5, "Attack", "DoS", "High", 0.9, "Attack", "Attack", -0.7, 80.0, "m", "[1, 2.5, 0]",
         '[{"feature": "sttl", "importance": 0.2}]', T),
        (2, None, "Normal", "N/A", "N/A", 0.6, "Normal", "Normal", -0.3, 15.0, "m", "not json", "[]", T),
        (3, 7, "Error", "N/A", "N/A", 0.0, None, None, 0.0, 0.0, "m", "[1]", "[]",
         datetime(2026, 3, 3, 0, 0, 1, tzinfo=timezone.utc)),
    ]
    return spark.createDataFrame(rows, PREDICTION_SCHEMA)


def test_prediction_append_is_idempotent(spark, tmp_path):
    store = str(tmp_path / "predictions")
    preds = _predictions(spark)
    sinks.append_predictions(spark, preds, store)
    sinks.append_predictions(spark, preds.union(preds), store)
    back = spark.read.parquet(store)
    assert back.count() == 3
    row = back.filter("id = 1").first()
    assert row["features"] == [1.0, 2.5, 0.0] and row["top_features"][0]["feature"] == "sttl"
    assert back.filter("id = 2").first()["features"] is None
    assert sorted(r[0].isoformat() for r in back.select("prediction_date").distinct().collect()) == ["2026-03-02", "2026-03-03"]


def test_alert_append_and_export_round_trip(spark, tmp_path):
    alerts = P.alerts_from_predictions(_predictions(spark))
    store = str(tmp_path / "alerts")
    sinks.append_alerts(spark, alerts, store)
    sinks.append_alerts(spark, alerts, store)
    assert spark.read.parquet(store).count() == 1
    log = spark.createDataFrame(
        [(i, "DoS", "High", "s", "d", "tcp", 0.0, 0.0, 0.0, "{}", T, "detected") for i in range(1, 6)], ALERT_SCHEMA
    )
    rows = sinks.export_alert_rows(spark, log, "all", T)
    paths = sinks.write_alert_export(rows, str(tmp_path / "export"))
    back = spark.read.json(paths["json"]).orderBy("rank").collect()
    assert [r["id"] for r in back] == [5, 4, 3, 2, 1]
    assert back[0]["detected_iso"] == "2026-03-02T10:00:00" and back[0]["confidence"] == 0.0
    text = "".join(open(p).read() for p in sorted((tmp_path / "export" / "alerts_csv").glob("part-*.csv")))
    assert '"rank","id","detected_iso"' in text and '"0.0"' in text


def test_scored_csv_keeps_nulls_empty(spark, tmp_path):
    rows = P.scored_export_rows(spark, _predictions(spark))
    path = sinks.write_scored_csv(rows, str(tmp_path / "scored"))
    back = spark.read.option("header", True).csv(path).orderBy(F.col("id").cast("int")).collect()
    assert back[0]["top_features"] == '[{"feature":"sttl","importance":0.2}]'
    assert back[2]["prediction_time"] == "2026-03-03T00:00:01"


def _alert_log(spark):
    days = [datetime(2026, 3, d, 12, 0, 0, tzinfo=timezone.utc) for d in (10, 14, 15, 16)]
    status = ["detected", "resolved", "detected", "detected"]
    return spark.createDataFrame(
        [(i + 1, "DoS", "High", "s", "d", "tcp", 0.5, 50.0, -0.5, "{}", t, st) for i, (t, st) in enumerate(zip(days, status))],
        ALERT_SCHEMA,
    )


def test_retention_rewrite(spark, tmp_path):
    alerts = _alert_log(spark)
    cut = datetime(2026, 3, 15, tzinfo=timezone.utc)
    once = sinks.rewrite_alert_store(spark, alerts, cut, str(tmp_path / "v1"))
    assert once == {"kept": 2, "dropped": 2}
    again = sinks.rewrite_alert_store(spark, spark.read.parquet(str(tmp_path / "v1")).drop("detected_date"), cut, str(tmp_path / "v2"))
    assert again == {"kept": 2, "dropped": 0}
    assert sinks.rewrite_alert_store(spark, alerts, None, str(tmp_path / "v3"))["kept"] == 0


def test_apply_resolutions_snapshot(spark, tmp_path):
    alerts = _alert_log(spark)
    res = spark.createDataFrame(
        [(1, T, None), (1, T, None), (77, T, 3)], "alert_id long, resolved_at timestamp, resolved_by long"
    )
    out = sinks.apply_resolutions(spark, alerts, res, str(tmp_path / "resolved"))
    assert out == {"alerts": 4, "unknown_resolutions": 1}
    back = {r["id"]: r["status"] for r in spark.read.parquet(str(tmp_path / "resolved")).collect()}
    assert back == {1: "resolved", 2: "resolved", 3: "detected", 4: "detected"}
