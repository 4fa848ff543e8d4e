"""The jobs over a table folder: columns, held-out folds, and one row for each row of the table."""

import zlib

import pytest

from flowsentry.llm import jobs

FIRST_COLUMNS = {
    "similar_vectors": ["vec_id", "n_links", "component_id", "kept"],
    "similar_documents": ["doc_id", "n_shingles", "component_id"],
    "toxic_documents": ["doc_id", "held_out", "score", "predicted"],
    "judged_documents": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"],
    "deduplicated_lines": ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
    "rated_documents": ["doc_id", "held_out", "score", "predicted"],
    "sequence_files": ["doc_id", "start", "n_tokens", "ids_crc32"],
    "aligned_documents": ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
}


@pytest.mark.parametrize("name", FIRST_COLUMNS)
def test_one_row_for_each_row(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    table, key = ("embeddings", "vec_id") if name == "similar_vectors" else ("documents", "doc_id")
    out = getattr(jobs, name)(spark, folder)
    rows = out.collect()
    assert set(FIRST_COLUMNS[name]) <= set(out.columns)
    assert sorted(r[key] for r in rows) == sorted(r[0] for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key).collect())
    if "held_out" in out.columns:
        folds, fold = (5, 0) if name == "toxic_documents" else (3, 1)
        for r in rows:
            assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == fold)
            assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)
