"""Near-duplicate texts: all pairs whose word-shingle sets have a Jaccard similarity of 0.75 or more.

A parity sketch is what is left when the hashes of a set's shingles are XORed into its cells: an
element that two sets share leaves no difference, so the number of cells that differ never
exceeds the size of their symmetric difference. For two linked sets of a and b shingles that
difference is at most (a + b) / 7. It is used twice:

* Cells of 64 bits are join keys. With one cell more than the largest difference of a size band,
  two linked sets agree in at least one cell (pigeonhole). Small sets are cut into cells several
  times over, and of large ones a fixed number of cells is used: at the very limit of 0.75 each
  used cell agrees with a chance of more than a third, so about one linked pair in a billion shares
  none, and pairs above the limit far fewer.
* Cells of one bit are a filter. Groups that share a key are compared by the Hamming distance of
  their bit sketches, which only drops pairs that cannot be linked.

What the filter leaves is grouped, and exact shingle sets decide within each group. Groups of any
size are compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.frames import compare_groups, components, roots, stored
from flowsentry.llm.textscan import mix, shingle_sets, text_runs
from flowsentry.operators.frames import bounded_broadcast
from flowsentry.session import ship_package

SHINGLE_WORDS = 5
# Join keys of a set in each of its size bands.
KEYS = 48

_SIGNATURE = "id long, n_shingles long, mark1 long, mark2 long, keys array<long>, sketch binary"


def duplicate_groups(texts: DataFrame) -> DataFrame:
    """Group the near-duplicates of a table with the columns doc_id (long) and text.

    Texts are compared as sets of runs of five lower-cased (A-Z) words; a shorter text is one
    run, and a text that is null, empty or blank is linked with nothing. Returns one row per
    input row: doc_id, n_shingles (size of the set) and component_id (smallest doc_id reachable by
    links, itself included). Each row is grouped by its own text, so rows that share a doc_id but not their
    text can belong to different groups; a row without a doc_id is linked with nothing and has a null component_id.
    """
    ship_package(texts.sparkSession)
    texts = texts.select(F.col("doc_id").cast("long").alias("id"), "text")
    signed = stored(texts.mapInArrow(_signatures, _SIGNATURE))

    # Equal sets need no comparison: the smallest id stands for all of them.
    full = signed.where("n_shingles > 0 and id is not null")
    firsts = full.groupBy("mark1", "mark2").agg(F.min(F.struct("id", "n_shingles", "keys", "sketch")).alias("first"))
    firsts = stored(firsts.select("mark1", "mark2", "first.*"))

    keyed = firsts.select("id", F.explode("keys").alias("key"))
    groups = (
        keyed.groupBy("key").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("x"),
                                 F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("y"))
        .where("size > 1")
        .groupBy("size", "x", "y").agg(F.min("key").alias("key")).select("key", "size")
    )
    members = keyed.join(groups, "key").join(firsts.select("id", "n_shingles", "sketch"), "id")
    similar = components(compare_groups(members, _close_sketches, "a long, b long"))

    sizes = similar.groupBy("component").agg(F.count("*").alias("size"))
    similar = stored(similar.join(sizes, "component").select("id", F.col("component").alias("key"), "size"))
    sets = texts.join(bounded_broadcast(similar), "id").mapInArrow(_sets, "id long, key long, size long, shingles binary")
    linked = components(compare_groups(sets, _equal_enough, "a long, b long"))

    named = firsts.join(linked, "id", "left").select("mark1", "mark2", F.coalesce("component", "id").alias("component_id"))
    by_text = signed.select("id", "n_shingles", "mark1", "mark2").join(named, ["mark1", "mark2"], "left")
    return by_text.select(F.col("id").alias("doc_id"), "n_shingles",
                          F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id")
        for row, words in text_runs(batch.column("text")):
            sets = shingle_sets(words, SHINGLE_WORDS)
            signed = [_signature(s) for s in sets]
            marks = np.array([(_as_long(np.bitwise_xor.reduce(s)), _as_long(mix(s ^ np.uint64(99)).sum(dtype=np.uint64)))
                              if len(s) else (0, 0) for s in sets], np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(marks[:, 0]),
                 pa.array(marks[:, 1]), pa.array([k for k, _ in signed], pa.list_(pa.int64())),
                 pa.array([b for _, b in signed], pa.binary())],
                ["id", "n_shingles", "mark1", "mark2", "keys", "sketch"])


def _as_long(x: np.uint64) -> int:
    return int(np.asarray(x, np.uint64).view(np.int64))


def _signature(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The join keys of a set in every size band where it can have partners, and its bit sketch."""
    n = len(shingles)
    if n == 0:
        return np.zeros(0, np.int64), b""
    band = n.bit_length() - 1
    bands = [band, band + 1] if 4 * n >= 3 << (band + 1) else [band]
    bits = max(64, 2 << bands[-1])
    sketch = np.packbits(np.bincount((shingles >> np.uint64(7)).astype(np.int64) & (bits - 1), minlength=bits) & 1)
    return np.concatenate([_keys(shingles, k) for k in bands]), sketch.tobytes()


def _keys(shingles: np.ndarray, band: int) -> np.ndarray:
    """XOR the hashes into cells and give the first KEYS cells; empty ones hold no evidence."""
    largest_sum = 2 * ((2 << band) - 1)
    cells = np.uint64(largest_sum // 7 + 1)
    keys: list[np.ndarray] = []
    for seed in range(-(-KEYS // int(cells)) if cells > 1 else 1):
        cell = ((mix(shingles ^ np.uint64(seed + 1)) >> np.uint64(32)) * cells) >> np.uint64(32)
        used = np.flatnonzero(cell < KEYS)
        if len(used) == 0:
            continue
        used = used[np.argsort(cell[used], kind="stable")]
        own = cell[used]
        starts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        place = own[starts] + np.uint64((band << 16) + (seed << 8))
        keys.append(mix(np.bitwise_xor.reduceat(shingles[used], starts) ^ mix(place)))
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def _links(ids: np.ndarray, root: np.ndarray) -> list[np.ndarray] | None:
    moved = np.flatnonzero(root != np.arange(len(root)))
    return [ids[root[moved]], ids[moved]] if len(moved) else None


def _close_sketches(block: pa.Table) -> list[np.ndarray] | None:
    """Group the rows whose bit sketches differ by no more than those of linked sets can."""
    sizes = block.column("n_shingles").to_numpy()
    raw = block.column("sketch").to_pylist()
    width = min(map(len, raw))
    # A wider sketch folds by XOR into the one that fewer bits would have given.
    folded = [np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8), axis=0) for s in raw]
    sketch = np.stack(folded)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        differ = np.bitwise_count(sketch[rest] ^ sketch[i]).sum(axis=1, dtype=np.int64)
        return 7 * differ <= sizes[rest] + sizes[i]

    return _links(block.column("id").to_numpy(), roots(len(sizes), linked))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words in text_runs(batch.column("text")):
            sets = [s.tobytes() for s in shingle_sets(words, SHINGLE_WORDS)]
            rest = [batch.column(c).slice(row, len(sets)) for c in ("id", "key", "size")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(sets, pa.binary())], ["id", "key", "size", "shingles"])


def _equal_enough(block: pa.Table) -> list[np.ndarray] | None:
    """Link the rows of a block whose exact shingle sets are similar enough."""
    sets = [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    _, terms, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    owner = np.repeat(np.arange(len(sets)), sizes)
    state = {"terms": terms[shared[terms]], "owner": owner[shared[terms]], "left": len(sets)}
    own = np.split(terms, np.cumsum(sizes)[:-1])
    mark = np.zeros(len(counts), bool)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        if 2 * len(rest) < state["left"]:
            stays = np.isin(state["owner"], rest)
            state.update(terms=state["terms"][stays], owner=state["owner"][stays], left=len(rest))
        mark[own[i]] = True
        both = np.bincount(state["owner"][mark[state["terms"]]], minlength=len(sets))[rest]
        mark[own[i]] = False
        return 100 * both >= 75 * (sizes[rest] + sizes[i] - both)

    return _links(block.column("id").to_numpy(), roots(len(sets), linked))
