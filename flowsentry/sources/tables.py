"""Access to the stored tables of a deployment folder.

A deployment keeps one Parquet dataset per table under a base folder
(`<base>/<table>.parquet`). Every job takes that base folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def alerts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "alert_log")


def predictions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "prediction_log")


def users(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_users")


def catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "attack_catalog")


def resolutions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "alert_resolutions")


def upload_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "upload_lines")


def flow_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flow_requests")


def model_metrics(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_metrics")
