"""Labelled flows from CSV files: typed rows, rejected rows with their reason, and the dated flow store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.functions.common import utc_date
from flowsentry.operators.frames import bounded_broadcast
from flowsentry.schemas import FLOW_SCHEMA
from flowsentry.session import new_folder
from flowsentry.sources.sinks import append_once, written
from flowsentry.sources.text_files import read_lines
from flowsentry.sources.uploads import DECIMAL_PATTERN, INTEGER_PATTERN, split_csv

NUMBER_PATTERN = f"{DECIMAL_PATTERN}|^[+-]?(?i:inf|infinity)$|^(?i:nan)$"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"


def _unquoted(field: Column) -> Column:
    quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _typed(text: Column, kind: T.DataType) -> Column:
    """The value of a field, null if it doesn't fit the type."""
    if isinstance(kind, T.StringType):
        return text
    pattern = {T.DoubleType: NUMBER_PATTERN, T.TimestampType: TIME_PATTERN}.get(type(kind), INTEGER_PATTERN)
    return F.when(text.rlike(pattern), text.try_cast(kind))


def flow_rows(lines: DataFrame) -> DataFrame:
    """Parse the lines of CSV files (file_path, line_no, line) that each begin with a header.

    Returns file_path, line_no, line, reason and the declared flow columns, found by their names in the
    file's header whatever their order; further columns are ignored. An empty field is null and a quoted empty
    one is empty text. `reason` is null for a good row. Otherwise it is `header` (the file lacks a declared
    column), `fields` (too few or too many) or the name of the first column whose value doesn't fit its type.
    A field can't hold a line feed.
    """
    plain = lines.select("file_path", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    fields = F.transform(split_csv(F.col("line")), lambda f: F.when(f != "", _unquoted(f)))
    names = plain.where("line_no = 1").select("file_path", fields.alias("names"))
    places = F.array(*[F.array_position("names", f.name).cast("int") for f in FLOW_SCHEMA])
    headers = names.select("file_path", F.size("names").alias("width"), places.alias("places"))
    rows = plain.where("line_no > 1").select("*", fields.alias("fields")).join(bounded_broadcast(headers), "file_path")
    whole = (F.size("fields") == F.col("width")) & ~F.array_contains("places", 0)
    rows = rows.withColumn("texts", F.when(whole, F.transform("places", lambda p: F.get("fields", p - 1))))
    rows = rows.select("file_path", "line_no", "line", "width", "places", F.size("fields").alias("found"), "texts", *[
        _typed(F.get("texts", F.lit(k)), f.dataType).alias(f.name) for k, f in enumerate(FLOW_SCHEMA)])
    misfits = [F.when(F.get("texts", F.lit(k)).isNotNull() & F.col(f.name).isNull(), F.lit(f.name)) for k, f in enumerate(FLOW_SCHEMA)]
    reason = F.when(F.array_contains("places", 0), "header").when(F.col("found") != F.col("width"), "fields").otherwise(F.coalesce(*misfits))
    return rows.select("file_path", "line_no", "line", reason.alias("reason"), *FLOW_SCHEMA.names)


def import_flow_files(spark: SparkSession, path: str, store: str) -> dict:
    """Load the flow files under `path` into the flow store, which is partitioned by the UTC date of the flow.

    A flow that the store has, by its id, is not added again, so a folder can be loaded repeatedly. Rejected
    rows go to a table of their own with file, line and reason. Returns the number of flows added and of rows
    rejected, and the path of the rejected rows.
    """
    rows = written(spark, flow_rows(read_lines(spark, path)), "flow-rows")
    good = rows.where("reason is null").select(*FLOW_SCHEMA.names, utc_date("event_time").alias("event_date"))
    added = append_once(spark, good, store, "id", "event_date")["rows"]
    rejected = new_folder(spark, "rejected-flows")
    rows.where("reason is not null").select("file_path", "line_no", "reason", "line").write.parquet(rejected)
    return {"added": added, "rejected": spark.read.parquet(rejected).count(), "rejected_path": rejected}
