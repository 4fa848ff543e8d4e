"""Writers for the prediction and alert stores and for exports.

Stores are Parquet datasets partitioned by UTC date. Appends are made idempotent by
anti-joining the incoming batch against the ids already stored in the affected date
partitions (the date predicate prunes every other partition), so replaying a batch adds
nothing. Exports are written in order with Spark's own JSON and CSV writers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flowsentry.functions.common import utc_date, utc_iso
from flowsentry.operators import alerts as A
from flowsentry.session import new_folder


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """`df` as a table in the shared work folder, so that it is computed once however often it is read."""
    target = new_folder(spark, name)
    df.write.parquet(target)
    return spark.read.parquet(target)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The dataset at `path`, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def not_stored(spark: SparkSession, batch: DataFrame, path: str, key: str, date_col: str) -> DataFrame:
    """The rows of `batch` whose `key` the store at `path` lacks; only partitions of the batch's dates are read."""
    existing = _stored(spark, path)
    if existing is None:
        return batch
    dates = [r[0] for r in batch.select(date_col).distinct().collect()]
    # Rows without a date have a partition of their own.
    same_dates = F.col(date_col).isin([d for d in dates if d is not None]) | (F.col(date_col).isNull() & F.lit(None in dates))
    stored = existing.filter(same_dates).select(F.col(key).alias("stored_key"), F.col(date_col).alias("stored_date"))
    return batch.join(stored, (batch[key] == stored["stored_key"]) & batch[date_col].eqNullSafe(stored["stored_date"]), "left_anti")


def append_once(spark: SparkSession, batch: DataFrame, path: str, key: str, date_col: str, stats=()):
    """Append rows of `batch` whose `key` is not yet stored; returns a Row with `rows`
    written (plus any extra aggregate `stats` over the written rows).

    `batch` must carry `date_col`, the partition column. The written rows are kept only until
    their counts are taken.
    """
    fresh = not_stored(spark, batch.dropDuplicates([key]), path, key, date_col).persist()
    try:
        fresh.write.mode("append").partitionBy(date_col).parquet(path)
        return fresh.agg(F.count(F.lit(1)).alias("rows"), *stats).first()
    finally:
        fresh.unpersist()


def prediction_store_rows(predictions: DataFrame) -> DataFrame:
    """Prediction rows as stored: parsed feature vector, parsed top features, UTC date."""
    from flowsentry.operators.predictions import parsed_predictions

    return parsed_predictions(predictions)


def append_predictions(spark: SparkSession, predictions: DataFrame, path: str):
    """Append logged predictions to the date-partitioned prediction store without duplicates."""
    return append_once(spark, prediction_store_rows(predictions), path, "id", "prediction_date")


def append_alerts(spark: SparkSession, alerts: DataFrame, path: str, key: str = "alert_id"):
    """Append alert rows to the date-partitioned alert store without duplicates."""
    rows = alerts.withColumn("detected_date", utc_date("detected_at"))
    return append_once(spark, rows, path, key, "detected_date")


def export_alert_rows(spark: SparkSession, alerts: DataFrame, date_range: str | None, as_of) -> DataFrame:
    """Export rows: numbered newest first, ISO UTC timestamps, zeros kept as 0."""
    ranked = A.export_rows(alerts, date_range, as_of)
    return ranked.select(
        "rank",
        "id",
        utc_iso(spark, "detected_at").alias("detected_iso"),
        "attack_type",
        "severity",
        "source_ip",
        "destination_ip",
        "protocol",
        "confidence",
        "risk_score",
        "status",
    )


def write_alert_export(rows: DataFrame, out_dir: str) -> dict[str, str]:
    """Write export rows as JSON lines and as CSV with every field quoted, in rank order."""
    ordered = rows.orderBy("rank")
    json_path = os.path.join(out_dir, "alerts_json")
    csv_path = os.path.join(out_dir, "alerts_csv")
    ordered.write.mode("errorifexists").json(json_path)
    ordered.write.mode("errorifexists").option("header", True).option("quoteAll", True).csv(csv_path)
    return {"json": json_path, "csv": csv_path}


def write_scored_csv(rows: DataFrame, out_dir: str) -> str:
    """Write flattened detection results as one CSV dataset with a header, ordered by id.

    Part files are written in id order by parallel tasks; nulls become empty fields.
    """
    path = os.path.join(out_dir, "scored_csv")
    rows.orderBy("id").write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write a full snapshot of a table (used for rewritten alert stores)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return path


def rewrite_alert_store(spark: SparkSession, alerts: DataFrame, before, out_path: str) -> dict:
    """Retention: write the alerts detected at or after `before` (none when `before` is None)
    as a new date-partitioned snapshot at `out_path`; the source is left untouched and the
    prediction log (and counters derived from it) is not involved. Returns kept/dropped."""
    kept = A.purge_alerts(alerts, before).withColumn("detected_date", utc_date("detected_at"))
    kept.write.mode("errorifexists").partitionBy("detected_date").parquet(out_path)
    n_kept = spark.read.schema(kept.schema).parquet(out_path).count()
    return {"kept": n_kept, "dropped": alerts.count() - n_kept}


def apply_resolutions(spark: SparkSession, alerts: DataFrame, resolutions: DataFrame, out_path: str) -> dict:
    """Write the alert table with resolutions merged as a new snapshot at `out_path`.

    The resolution log itself is only read (it stays append-only). Returns the number of
    alerts written and of resolution requests naming no stored alert.
    """
    merged = A.resolve_alerts(alerts, resolutions).withColumn("detected_date", utc_date("detected_at"))
    merged.write.mode("errorifexists").partitionBy("detected_date").parquet(out_path)
    unknown = A.unknown_resolutions(alerts, resolutions).count()
    return {"alerts": spark.read.schema(merged.schema).parquet(out_path).count(), "unknown_resolutions": unknown}


def quarantine_rejected(rows: DataFrame, out_path: str) -> int:
    """Write rejected upload lines (file, line number, reason) to a quarantine table."""
    rejected = rows.filter(~F.col("valid")).select("file_path", "line_no", "reason")
    rejected.write.mode("errorifexists").parquet(out_path)
    return rejected.count()
