"""DataFrame helpers shared by the operators of this subpackage: stored intermediate results,
running totals, connected components, and comparison of the rows that share a key."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.operators.frames import bounded_broadcast
from flowsentry.session import work_dir

# Rows of one key that are compared within one task; larger groups are dealt out in pairs of parts.
PART_ROWS = 1000
# Rows that one slice of a running total holds on average.
SLICE_ROWS = 10_000


def stored(df: DataFrame) -> DataFrame:
    """Compute `df` once, into the shared checkpoint folder, and cut its lineage there."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = work_dir(df.sparkSession)
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return df.checkpoint()


def sampled(df: DataFrame, rows: int) -> DataFrame:
    """All rows of `df`, or a pseudo-random part of about `rows` rows if it has more; always the same ones."""
    share = rows / max(rows, df.count())
    return df.where(F.pmod(F.xxhash64(F.lit(11), *df.columns), F.lit(1 << 60)) < int(share * (1 << 60)))


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """The texts of `docs` that have a label, or a pseudo-random part of about `rows` of them.

    Labels are drawn before the texts are read, so that the join ships a bounded table and moves no text.
    """
    return docs.join(F.broadcast(sampled(labels, rows)), "doc_id")


def running_total(df: DataFrame, group: str, value: Column, order: list[Column], out: str) -> DataFrame:
    """Add `out`: the sum of `value` over the rows of the same group that come before the row.

    Rows come in a fixed pseudo-random order given by a hash of `order`. Each group is dealt by
    that hash into slices of about SLICE_ROWS rows, which are summed apart and then shifted by
    the slices before them, so that no task holds a whole group. `df` should be stored: it is
    read several times.
    """
    slices = 1 + df.count() // SLICE_ROWS
    rows = df.select(F.struct(*df.columns).alias("row"), df[group].alias("group"), value.cast("long").alias("value"),
                     F.xxhash64(F.lit(7), *order).alias("hash"), F.struct(*order).alias("order"))
    rows = rows.withColumn("slice", F.pmod("hash", F.lit(slices)))
    totals = rows.groupBy("group", "slice").agg(F.sum("value").alias("total"))
    earlier = Window.partitionBy("group").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(F.col("group").alias("g"), F.col("slice").alias("s"),
                           F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shift"))
    within = Window.partitionBy("group", "slice").orderBy("hash", "order").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(bounded_broadcast(stored(shifts)), F.col("group").eqNullSafe(F.col("g")) & (F.col("slice") == F.col("s")))
        .withColumn("before", F.col("shift") + F.coalesce(F.sum("value").over(within), F.lit(0)))
        .select("row.*", F.col("before").alias(out))
    )


def numbered(df: DataFrame) -> DataFrame:
    """Number the rows of `df` in the order of the Parquet files that it is read from.

    Returns two columns, so that names can't clash: row, which holds all columns of `df`, and position.
    """
    rows = df.select(F.struct(*df.columns).alias("row"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    sizes = rows.groupBy("file").agg((F.max("index") + 1).alias("size"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select(F.col("file").alias("of"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")))
    rows = rows.join(bounded_broadcast(starts), F.col("file") == F.col("of"))
    return rows.select("row", (F.col("start") + F.col("index")).alias("position"))


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns id and component.

    `links` has the id columns a and b. Every round merges each vertex into a neighbour, keeps
    the links between merged vertices, and names a merged vertex by an id that is no larger than
    those it stands for. Neighbours are chosen by smallest id and by random order in turn:
    the first finishes stars at once, the second halves long chains.
    """
    links = links.where("a != b").select("a", "b")
    links = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        seed = len(rounds)

        def ranked(c: str) -> Column:
            return F.struct((F.col(c) if seed % 2 == 0 else F.xxhash64(F.lit(seed), c)).alias("rank"), F.col(c).alias("id"))

        heads = links.groupBy("a").agg(F.min(ranked("b")).alias("other")).select(
            F.col("a").alias("id"), F.least(ranked("a"), "other")["id"].alias("head"))
        if seed % 2:
            names = heads.groupBy("head").agg(F.min("id").alias("name"))
            heads = heads.join(names, "head").select("id", F.col("name").alias("head"))
        heads = stored(heads)
        rounds.append(heads)
        links = stored(
            links.join(heads.toDF("a", "x"), "a").join(heads.toDF("b", "y"), "b")
            .where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()
        )
    if not rounds:
        return links.toDF("id", "component")
    found = rounds.pop()
    while rounds:
        found = rounds.pop().join(found.toDF("head", "last"), "head", "left").select(
            "id", F.coalesce("last", "head").alias("head"))
    return found.toDF("id", "component")


def compare_groups(members: DataFrame, compare: Callable[[pa.Table], list[np.ndarray] | None], schema: str) -> DataFrame:
    """Run `compare` over all rows that share a key, in blocks of bounded size.

    `members` has the columns key (long), size (rows of that key), id (long) and any payload. A
    group of more than PART_ROWS rows is dealt into parts, and each pair of parts is one block,
    so every two rows of a group meet in a block whatever its size. `compare` gets a block sorted
    by id and returns the columns of `schema`. Its columns part and other differ if the block is a
    pair of parts, and are equal if it is one part.
    """
    parts = F.ceil(F.col("size") / PART_ROWS).cast("long")
    dealt = members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.withColumn("block", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))
    dealt = dealt.drop("key", "size", "parts").repartition("block").sortWithinPartitions("block", "id")
    names = [f.split()[0] for f in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, rows = [], 0
        for block in _blocks(batches):
            if block.num_rows > 1 and (found := compare(block)) is not None:
                ready.append(found)
                rows += len(found[0])
            if rows > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*ready)], names)
                ready, rows = [], 0
        if ready:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*ready)], names)

    return dealt.mapInArrow(run, schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)


def roots(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The smallest row that each of `n` rows can reach, by breadth-first search.

    `linked(i, rest)` says which of the rows `rest` are linked with row i. Rows that have been
    reached are never tested again, so a tight group costs about one pass.
    """
    root = np.arange(n)
    rest = np.arange(n)
    while len(rest) > 1:
        first, rest = int(rest[0]), rest[1:]
        queue = [first]
        while queue and len(rest):
            hit = linked(queue.pop(), rest)
            new = rest[hit]
            if len(new):
                root[new] = first
                queue.extend(new.tolist())
                rest = rest[~hit]
    return root
