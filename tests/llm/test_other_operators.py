"""Vectors, conversations, packing and the pipeline. All rows are made up for these tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flowsentry.llm import packing, vectors
from flowsentry.llm.frames import components
from flowsentry.llm.preferences import format_preferences


def test_vector_links_match_all_pairs(spark):
    chance = np.random.default_rng(2)
    base = chance.standard_normal((150, 24))
    near = base[:60] + chance.standard_normal((60, 24)) * 0.25
    table = np.concatenate([base, near, base[:20], base[:5] * 3])
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    group = np.arange(len(table))
    for _ in table:
        group = np.array([group[row].min() for row in close])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [float("inf"), 1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(1000 + k, v) for k, v in enumerate(odd)]
    found = {r[0]: tuple(r)[1:] for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    want = {i: (int(close[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(table))}
    want |= {1000 + k: (0, 1000 + k, True) for k in range(len(odd))}
    missed = [i for i in want if want[i] != found[i]]
    assert len(found) == len(want) and len(missed) <= 0.02 * len(want)
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_chains_and_stars(spark):
    chance = random.Random(1)
    chain = [(k, k + 1) for k in range(40)]
    star = [(100, 100 + k) for k in range(1, 50)]
    links = chain + star + [(500, 500)]
    chance.shuffle(links)
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 150)}


def test_preferences_continue_the_shared_prompt(spark):
    shared = [(0, "system", "Be brief."), (1, "user", "Why?")]
    chosen = [(1, *t) for t in shared + [(2, "assistant", "Because."), (3, "user", "Thanks")]]
    rejected = [(1, *t) for t in shared + [(2, "assistant", None)]]
    chosen += [(2, 0, "user", "Same"), (3, 0, "user", "Alone"), (None, 0, None, "No pair"), (None, 1, "user", "Nor here")]
    rejected += [(2, 0, "user", "Same")]
    schema = "pair_id long, turn long, role string, text string"
    out = format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema))
    rows = {r["pair_id"]: r for r in out.collect()}
    first = rows[1]
    assert first["n_shared_turns"] == 2
    assert first["prompt"] == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nWhy?<|im_end|>\n"
    assert [tuple(s) for s in first["chosen"]] == [
        ("<|im_start|>assistant\n", False), ("Because.<|im_end|>\n", True), ("<|im_start|>user\n", False), ("Thanks<|im_end|>\n", False)]
    assert [tuple(s) for s in first["rejected"]] == [("<|im_start|>assistant\n", False), ("<|im_end|>\n", True)]
    assert (rows[2]["n_shared_turns"], rows[2]["chosen"], rows[2]["rejected"]) == (1, [], [])
    assert rows[3]["n_shared_turns"] == 0 and rows[3]["rejected"] == [] and len(rows[None]["chosen"]) == 2
    assert out.where("pair_id is null").count() == 2
    empty = spark.createDataFrame([], schema)
    assert format_preferences(empty, empty).count() == 0


def test_packed_pieces_give_the_texts_back(spark):
    chance = random.Random(3)
    texts = ["word " * chance.randrange(1, 900) + str(i) for i in range(150)]
    texts += [None, "", " " * 60_000 + "x", "long text " * 3000, "same", "same"]
    docs = spark.createDataFrame([(min(i, 154), t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    pieces = packing.pack(packing.token_pieces(docs)).collect()

    sequences = defaultdict(list)
    for p in pieces:
        assert p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes()) and p["length"] == len(p["ids"])
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in map(sorted, sequences.values()):
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= packing.CAPACITY
    rooms: list[int] = []
    for length in sorted((p["length"] for p in pieces), reverse=True):
        fits = next((k for k, room in enumerate(rooms) if room >= length), None)
        if fits is None:
            rooms.append(packing.CAPACITY - length)
        else:
            rooms[fits] -= length
    assert len(sequences) <= len(rooms)  # no more than first-fit decreasing needs

    ids = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        if p["doc_id"] < 154:
            assert p["start"] == len(ids[p["doc_id"]])
            ids[p["doc_id"]] += p["ids"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i in range(154):
        assert ids[i] == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
    assert packing.pack(packing.token_pieces(docs.limit(0))).count() == 0


def test_special_tokens_are_one_id():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("<|endoftext|>", "one <|endoftext|> two<|endoftext|>", "<|endoftext", "plain"):
        ids = packing.encode(text, folder)
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.count(tokenizer.token_to_id("<|endoftext|>")) == text.count("<|endoftext|>")


def test_plan_pairs_large_pieces():
    """Two thirds can only pair with a third; every length gets each rank once."""
    counts = {700: 10, 324: 4, 500: 7, 20: 30, 1024: 3}
    runs = packing.plan_sequences(counts)
    for length, n in counts.items():
        own = sorted((r[1], r[2]) for r in runs if r[0] == length)
        assert [a for a, _ in own] == [sum(m for _, m in own[:k]) for k in range(len(own))] and sum(m for _, m in own) == n
    assert max(r[3] + r[2] for r in runs) == 17


def test_stages_with_null_and_repeated_ids(spark, tmp_path):
    chance = random.Random(8)
    clean = [" ".join(f"word{chance.randrange(5000)}" for _ in range(80)) for _ in range(6)]
    rows = [(None, clean[0]), (None, "too short"), (1, clean[1]), (1, "short as well"), (2, clean[2]), (2, clean[2]), (None, clean[2]),
            (None, clean[3]), (None, clean[3]), (3, clean[4]), (4, clean[2]), (4, clean[5])] + [(k, " ".join(f"x{k}y{j}" for j in range(60))) for k in range(10, 40)]
    path = str(tmp_path / "docs")
    spark.createDataFrame([(*r, "host") for r in rows], "doc_id long, text string, source string").coalesce(1).write.parquet(path)

    def texts(stage) -> list:
        found = [(r["doc_id"], r["text"]) for r in stage(spark, spark.read.parquet(path), "").collect()]
        return sorted((r for r in found if r[0] is None or r[0] < 10), key=repr)

    assert texts(corpus_pipeline.quality_rules) == sorted((r for r in rows[:12] if "short" not in r[1]), key=repr)
    assert texts(corpus_pipeline.near_duplicates) == sorted([rows[k] for k in (0, 1, 2, 4, 7, 9, 11)], key=repr)


def test_packing_keeps_the_order_of_mixed_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "RUN_DOCUMENTS", 100)
    chance = random.Random(6)
    rows = [(i % 700, "word " * chance.randrange(1, 1500)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    docs.write.option("maxRecordsPerFile", 130).parquet(str(tmp_path / "docs"))
    placed = corpus_pipeline.sequence_packing(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    sequences, where = defaultdict(list), defaultdict(set)
    for p in placed:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        where[p["doc_id"]].add(p["sequence_id"])
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in map(sorted, sequences.values()):
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= packing.CAPACITY
    assert len(sequences) <= sum(p["length"] for p in placed) / packing.CAPACITY * 1.1 + 10
    # Documents 300 to 699 are read once: each hundred lies before the next.
    hundreds = [set().union(*(where[i] for i in range(a, a + 100))) for a in range(300, 700, 100)]
    assert all(max(a) < min(b) for a, b in zip(hundreds, hundreds[1:]))
    # The others are read again 700 documents later.
    assert all(max(where[i]) - min(where[i]) > len(sequences) / 2 for i in range(300))


def test_stages_keep_columns_of_any_name(spark, data_root, tmp_path):
    names = ["file", "row", "position", "first", "before", "copy", "block", "place", "n_lines", "others", "id", "document"]
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    docs.withColumns({n: F.col("doc_id") for n in names}).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        if number < 4:
            assert docs.columns[-len(names):] == names
            assert docs.where(" or ".join(f"{n} != doc_id" for n in names)).count() == 0 < docs.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_stages(spark, data_root, folder, tmp_path):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, f"{data_root}/{folder}").write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.count() > 0 and (docs.columns == columns or number == 4)
    # With no documents at all, every stage returns an empty table.
    nothing = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, f"{data_root}/{folder}").count() == 0
