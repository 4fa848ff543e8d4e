"""Removal of lines that repeat across documents, such as menus, notices and copied passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.frames import stored
from flowsentry.operators.frames import bounded_broadcast

SPACES = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space at both ends and the case of A-Z don't count."""
    stripped = F.trim(line, F.lit(SPACES))
    ascii_only = F.octet_length(stripped) == F.length(stripped)
    return F.when(ascii_only, F.lower(stripped)).otherwise(F.translate(stripped, CAPITALS, CAPITALS.lower()))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop lines that at least `min_documents` documents hold, except in the largest doc_id of them.

    Lines are the parts of `text` between newlines, compared by `line_key`; keys of fewer than
    `min_chars` characters never count as repeated. All lines are exploded and their keys hashed
    (128 bits), documents are counted per hash, and each text is put together again from the
    positions that stay. Returns the rows of `docs` with all their columns, `text` replaced, and
    two more: n_lines (before dropping) and n_dropped.

    A null or empty text is one empty line. Rows that share a doc_id count as one document; a null
    doc_id is a document of its own kind that comes before all others.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    # Rows of the same id and text lose the same lines, so these two name a row.
    ids = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines).alias("position", "line"))
    keys = ids.withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_chars)
    keys = keys.select("doc_id", "text_hash", "position", F.xxhash64("line").alias("h1"),
                       F.xxhash64(F.lit(1), "line").alias("h2"))

    holders = keys.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one")).groupBy("h1", "h2").agg(
        F.count("*").alias("documents"), F.max(F.struct("doc_id")).alias("keeper"))
    repeated = stored(holders.where(F.col("documents") >= min_documents).select("h1", "h2", "keeper"))
    dropped = (
        keys.join(bounded_broadcast(repeated), ["h1", "h2"]).where(~F.struct("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias("positions"))
        .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "positions")
    )

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_hash"))
    rows = rows.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    rows = rows.withColumn("lines", F.split(F.coalesce("row.text", F.lit("")), "\n", -1))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "positions")
    text = F.when(F.col("positions").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    return rows.select(
        *[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias("n_dropped"))
