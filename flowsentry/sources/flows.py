"""Reader for labelled flow records with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.schemas import FLOW_SCHEMA
from flowsentry.sources.tables import table_path


class MissingColumnError(ValueError):
    """The stored flow table lacks a column of the declared schema."""


def read_flows(spark: SparkSession, path: str, schema=FLOW_SCHEMA) -> DataFrame:
    """Load flows with the declared schema: stored names, order, types and values.

    The Parquet footer is checked against the declaration first, so a missing column
    fails the read instead of silently becoming null. Columns are then cast to the
    declared types and selected in declared order.
    """
    stored = spark.read.parquet(path)
    have = {f.name: f.dataType for f in stored.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"flow table at {path} lacks columns: {', '.join(missing)}")
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_flow_table(spark: SparkSession, base: str) -> DataFrame:
    return read_flows(spark, table_path(base, "flow_records"))


def distinct_flows(flows: DataFrame) -> DataFrame:
    """One row per flow id: rows sharing an id are copies of one flow.

    Deduplication is an aggregation on id with a map-side partial step, so a replayed
    burst collapses before the shuffle.
    """
    return flows.dropDuplicates(["id"])
