"""Near-duplicate embeddings: all pairs with a cosine similarity of at least 0.9.

Vectors are scaled to length 1 and projected on random directions; the projections are shifted at
random and cut into steps of equal width. For unit vectors a small Euclidean distance means a high
cosine, and near vectors fall into the same step more often than far ones. A bucket of a table is
the combination of several such steps, and a pair is compared exactly if it shares a bucket in any
table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.frames import compare_groups, components, roots, stored
from flowsentry.llm.textscan import mix
from flowsentry.session import ship_package

MIN_COSINE = 0.9
# Width of a step. Two unit vectors at the least cosine share a step with chance NEAR, unrelated
# ones (at a right angle) with chance FAR; both follow from the normal distribution of projections.
STEP = 2.0
# Unrelated vectors that a bucket holds on average, and the chance to miss a pair at the least cosine.
BUCKET_ROWS = 128
MISS = 0.001


def _same_step(distance: float) -> float:
    r = STEP / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


NEAR = _same_step(math.sqrt(2 - 2 * MIN_COSINE))
FAR = _same_step(math.sqrt(2))


def table_shape(n: int) -> tuple[int, int]:
    """Steps per bucket and number of tables for n vectors: finer buckets, hence more tables, for more."""
    steps = max(1, math.ceil(math.log(max(n, 1) / BUCKET_ROWS) / -math.log(FAR)))
    return steps, math.ceil(math.log(MISS) / math.log(1 - NEAR**steps))


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Link the near-duplicates of a table with the columns vec_id (long) and embedding (array of numbers).

    Returns one row per input row: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable by links, itself included) and kept (vec_id = component_id). Vectors
    that are null, empty or all zero, or hold a null, infinite or undefined number, are linked with
    nothing, and so are rows without a vec_id. Only vectors of the same length are compared. Each
    row is grouped by its own vector, so rows that share a vec_id but not their vector can belong to different groups.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    rows = rows.select("id", F.when(usable, F.col("vector")).alias("vector"))
    marks = [F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(k), "vector")).alias(f"mark{k}") for k in (1, 2)]

    # Equal vectors are compared once; the smallest id stands for all of them.
    firsts = stored(
        rows.where("vector is not null").select("id", "vector", *marks).groupBy("mark1", "mark2")
        .agg(F.min(F.struct("id", "vector")).alias("first"), F.count("*").alias("copies"))
        .select("mark1", "mark2", "first.*", "copies"))
    steps, tables = table_shape(firsts.count())
    keyed = stored(firsts.select("id", "vector").mapInArrow(
        lambda batches: _bucket_keys(batches, steps, tables), "id long, keys array<long>"))
    keyed = keyed.select("id", F.posexplode("keys").alias("table", "key"))
    groups = (
        keyed.groupBy("key").agg(F.count("*").alias("size"), F.min("table").alias("table"),
                                 F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("y"))
        .where("size > 1")
        # The same vectors may share buckets in many tables; the first table speaks for all.
        .groupBy("size", "x", "y").agg(F.min(F.struct("table", "key")).alias("first"))
        .select("first.key", "first.table", "size")
    )
    members = keyed.drop("table").join(groups, "key").join(firsts.select("id", "vector", "copies"), "id")
    found = stored(compare_groups(members, lambda block: _near(block, steps, tables), "a long, b long, n_links long"))

    direct = found.groupBy(F.col("b").alias("id")).agg(F.sum("n_links").alias("others"))
    named = (
        firsts.select("id", "mark1", "mark2", "copies").join(direct, "id", "left").join(components(found), "id", "left")
        .select("mark1", "mark2", F.coalesce("component", "id").alias("component_id"),
                (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    )
    out = rows.select("id", *marks).join(named, ["mark1", "mark2"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Scale to length 1 in double precision; dividing by the largest number first avoids overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _buckets(unit: np.ndarray, steps: int, tables: int) -> np.ndarray:
    """One bucket key per vector and table."""
    size = unit.shape[1]
    chance = np.random.default_rng(size)
    directions = chance.standard_normal((size, tables * steps))
    cells = np.floor((unit @ directions + chance.uniform(0, STEP, tables * steps)) / STEP).astype(np.int64).view(np.uint64)
    keys = np.tile(mix(np.arange(tables, dtype=np.uint64) + np.uint64(size << 20)), (len(unit), 1))
    for k in range(steps):
        keys = mix(keys ^ mix(cells[:, k::steps] + np.uint64(k)))
    return keys.view(np.int64)


def _bucket_keys(batches: Iterator[pa.RecordBatch], steps: int, tables: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("vector")
        flat = column.flatten().to_numpy(zero_copy_only=False)
        sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            keys = _buckets(_unit(flat[starts[own][:, None] + np.arange(size)]), steps, tables)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(own)), pa.array(list(keys), pa.list_(pa.int64()))], ["id", "keys"])


def _near(block: pa.Table, steps: int, tables: int) -> list[np.ndarray] | None:
    """Links of a block's rows: the smallest row that each can reach, and how many vectors it is linked with.

    A pair is counted only in the first table where it shares a bucket, and of two parts of a large
    bucket only in the block that holds both.
    """
    ids, copies, part, other, table = (block.column(c).to_numpy() for c in ("id", "copies", "part", "other", "table"))
    column = block.column("vector").combine_chunks()
    unit = _unit(column.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1))
    close = unit @ unit.T >= MIN_COSINE
    np.fill_diagonal(close, False)
    if not close.any():
        return None
    counted = close & (part[:, None] != part) if part[0] != other[0] else close.copy()
    buckets = _buckets(unit, steps, tables)
    for earlier in range(int(table[0])):
        counted &= buckets[:, None, earlier] != buckets[:, earlier]
    n_links = counted @ copies
    root = roots(len(ids), lambda i, rest: close[i, rest])
    told = np.flatnonzero((n_links > 0) | (root != np.arange(len(ids))))
    return [ids[root[told]], ids[told], n_links[told]]
