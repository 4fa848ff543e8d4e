"""Preparation of a text corpus for training: from raw documents to packed sequences.

STAGES run in order. Each takes (spark, docs, folder) and returns what goes on; its result is written
and read again before the next stage. All but the last return the columns of `documents`. Stages tell
rows apart by their place in the files that `docs` is read from, since a doc_id may be null or repeated.
Columns beyond those of `documents` pass through all stages but the last, whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm import host_rules, jaccard, lines, mixing, packing
from flowsentry.llm.frames import numbered, stored
from flowsentry.operators.frames import bounded_broadcast
from flowsentry.session import work_dir
from flowsentry.sources.tables import read_table

# Rows without a doc_id of their own are compared under ids from here on, which no stored document uses.
FIRST_FREE_ID = 1 << 62


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and come from an acceptable host; each row by its own verdict."""
    rows = numbered(docs)
    kept = host_rules.judge_documents(rows.select(F.col("position").alias("doc_id"), "row.text", "row.source")).where("kept")
    return rows.join(kept.select(F.col("doc_id").alias("position")), "position", "left_semi").select("row.*")


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that repeat across documents; n_chars follows the text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    kept = lines.drop_repeated_lines(docs.select("doc_id", "text", F.struct(*others).alias("others")))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Rows without a doc_id, and all but the first of those that share one, are compared as documents of
    their own that come after the others. Of the rows that share a doc_id and would stay, the first does.
    """
    rows = numbered(docs)
    named = rows.select("row.doc_id", "row.text", "position")
    shared = named.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"), F.min("position").alias("first"))
    shared = stored(shared.where("n > 1").select(F.col("doc_id").alias("of"), "first"))
    own = F.col("doc_id").isNotNull() & (F.col("first").isNull() | (F.col("first") == F.col("position")))
    named = named.join(bounded_broadcast(shared), F.col("doc_id") == F.col("of"), "left").withColumn(
        "id", F.when(own, F.col("doc_id").cast("long")).otherwise(F.lit(FIRST_FREE_ID) + F.col("position")))
    firsts = jaccard.duplicate_groups(named.select(F.col("id").alias("doc_id"), "text")).where("doc_id = component_id")
    kept = named.select("id", "doc_id", "position").join(firsts.select(F.col("doc_id").alias("id")), "id", "left_semi")
    kept = kept.groupBy(F.coalesce("doc_id", "id")).agg(F.min("position").alias("position"))
    return rows.join(kept.select("position"), "position", "left_semi").select("row.*")


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in the order of the mixed blocks; those of small sources are read more than once."""
    tokens = mixing.estimated_tokens(F.col("text")).alias("tokens")
    mixed = mixing.mix_sources(docs.select("doc_id", "source", tokens, F.struct(*docs.columns).alias("document")))
    return mixed.orderBy("block", "place").select("document.*")


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens, which keep the mixed order."""
    rows = numbered(docs).select("row.doc_id", "row.text", "position")
    return packing.pack_in_order(packing.token_pieces(rows, with_ids=False))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`; results go to a new folder in the shared work folder."""
    docs = read_table(spark, folder, "documents")
    target = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
