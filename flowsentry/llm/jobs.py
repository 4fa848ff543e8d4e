"""The operators of this subpackage applied to the tables of a folder.

Each job takes (spark, folder) and reads whole tables: documents, labels and embeddings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm import (
    alignment, host_rules, jaccard, licenses, lines, mixing, packing, passages, phrases, sequences, toxicity, vectors,
)
from flowsentry.llm.frames import labelled_texts
from flowsentry.session import new_folder
from flowsentry.sources.tables import read_table


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """In which block and how often each document is read when sources are mixed by flattened shares."""
    docs = read_table(spark, folder, "documents")
    tokens = mixing.estimated_tokens(F.col("text")).alias("tokens")
    return mixing.mix_sources(docs.select("doc_id", "source", tokens))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice found in the documents, with its wording differences from the template."""
    return licenses.find_notices(read_table(spark, folder, "documents").select("doc_id", "text"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings: links per vector, group and whether the vector is kept."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents by Jaccard similarity of their 5-word shingles."""
    return jaccard.duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; every fifth document by checksum is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = held_out_fold(5, 0)
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(F.col("toxic").isNotNull() & ~held_out)
    model = toxicity.fit(labelled_texts(docs, labels, toxicity.TRAINING_ROWS))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted())


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the keep or drop verdict of every document."""
    return host_rules.judge_documents(read_table(spark, folder, "documents").select("doc_id", "text", "source"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document goes when sequences of 1024 tokens are packed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(packing.token_pieces(docs, with_ids=False))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to line deduplication, and the checksum of what stays."""
    kept = lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; every third document by checksum is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = held_out_fold(3, 1)
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(F.col("quality").isNotNull() & ~held_out)
    model = passages.fit(labelled_texts(docs, labels, passages.TRAINING_ROWS))
    return passages.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted())


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return phrases.collocations(read_table(spark, folder, "documents").select("text", "lang"))


def sequence_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in files of token sequences, and the checksum of its ids, as read from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sequences.read_documents(sequences.write_sequences(docs, new_folder(spark, "sequences")), with_ids=False)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies meet in each document, and the checksum of their groups."""
    aligned = alignment.align_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    checksum = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select(*aligned.columns[:-1], checksum.alias("groups_sha256"))


def held_out_fold(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def predicted() -> Column:
    return (F.col("score") >= 0.5).cast("int").alias("predicted")
