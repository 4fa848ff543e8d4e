"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from flowsentry.llm.frames import running_total, stored
from flowsentry.operators.frames import bounded_broadcast
from flowsentry.session import ship_package

CAPACITY = 1024
# Documents in a row that are packed together when their order is kept: about a million tokens.
RUN_DOCUMENTS = 2000
END_OF_DOCUMENT = 2
# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_SPACE = 50_000
HUGE_RUN = re.compile(r"\s{%d}" % LONG_SPACE)


@lru_cache(maxsize=2)
def _encoders(folder: str) -> tuple[tiktoken.Encoding, Tokenizer, re.Pattern]:
    """A fast encoder of plain text, the vocabulary's own, and what finds the texts that only the second takes."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # An empty alternative would match everywhere, so without added tokens nothing may match.
    added = "|".join(re.escape(t.content) for t in slow.get_added_tokens_decoder().values()) or r"(?!)"
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), slow, re.compile(added)


def encode(text: str, folder: str) -> list[int]:
    """The ids of a text, as the vocabulary's tokenizer gives them: a special token in the text is one id.

    The fast encoder gives the same ids but knows no special tokens and can't take huge runs of spaces.
    """
    fast, slow, added = _encoders(folder)
    if added.search(text) or len(text) >= LONG_SPACE and HUGE_RUN.search(text):
        return slow.encode(text, add_special_tokens=False).ids
    return fast.encode_ordinary(text)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenise texts, end each with END_OF_DOCUMENT, and cut those longer than CAPACITY.

    All pieces of a long document but the first are full. Returns one row per piece: doc_id, piece
    (from 0), start (ids of the document before it), length, ids_crc32 (of the ids as little-endian
    32-bit integers) and, unless left out, the ids. A null or empty text is one piece that holds
    only the end mark. A column position (long) is kept. `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR of the
    process that runs a task.
    """
    ship_package(docs.sparkSession)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    kept = [c for c in docs.columns if c == "position"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                out, rows = [], []
                for n, (doc_id, text) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("text"))):
                    ids = np.array([*encode(text.as_py() or "", folder), END_OF_DOCUMENT], np.uint32)
                    first = len(ids) % CAPACITY or CAPACITY
                    for piece, end in enumerate(range(first, len(ids) + 1, CAPACITY)):
                        start = max(0, end - CAPACITY) if piece else 0
                        own = ids[start:end]
                        out.append((doc_id, piece, start, len(own), zlib.crc32(own.astype("<u4").tobytes()), own))
                        rows.append(n)
                columns = list(zip(*out))[: 5 + with_ids]
                arrow = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                                   ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))][: 5 + with_ids])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, arrow)] + [part.column(c).take(pa.array(rows)) for c in kept],
                    [*arrow.names, *kept])

    return docs.select(F.col("doc_id").cast("long"), "text", *kept).mapInArrow(cut, schema + ", position long" * len(kept))


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Decide what each sequence holds, from the number of pieces of each length alone.

    Equal sequences are planned together, so the work depends on the capacity and not on the number
    of pieces. Pieces longer than a third of the capacity go first, longest first: at most two fit
    into a sequence, and each is matched with the longest partner that fits. Shorter pieces then
    fill the smallest gap that takes them, longest first; new sequences are opened only when no
    gap is left. Returns runs (length, rank, n, sequence, offset): the pieces of that length with
    ranks from `rank` to `rank` + n - 1 go to consecutive sequences, all at that offset.
    """
    left = {k: n for k, n in counts.items() if n > 0}
    used: dict[int, int] = defaultdict(int)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    opened = 0

    def place(length: int, n: int, sequence: int, gap: int) -> None:
        """Put one piece into each of n sequences from `sequence` on, which have `gap` tokens left."""
        runs.append((length, used[length], n, sequence, capacity - gap))
        used[length] += n
        left[length] -= n

    large = sorted((k for k in left if 3 * k > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((k for k in large if k <= capacity - length and left[k] > (k == length)), None)
            n = left[length] if partner is None else min(left[length] // (1 + (partner == length)), left[partner])
            place(length, n, opened, capacity)
            if partner is not None:
                place(partner, n, opened, capacity - length)
            gaps[capacity - length - (partner or 0)].append((opened, n))
            opened += n
    for length in sorted((k for k in left if 3 * k <= capacity), reverse=True):
        while left[length]:
            gap = next((g for g in range(length, capacity + 1) if gaps[g]), None)
            if gap is None:
                n = -(-left[length] // (capacity // length))
                gaps[capacity].append((opened, n))
                opened += n
                continue
            sequence, n = gaps[gap].pop()
            if n > left[length]:
                gaps[gap].append((sequence + left[length], n - left[length]))
                n = left[length]
            place(length, n, sequence, gap)
            gaps[gap - length].append((sequence, n))
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack pieces (columns doc_id, piece and length, from 1 to `capacity`) into few sequences.

    The plan needs only the number of pieces of each length, at most `capacity` numbers. Every piece
    then gets a rank among those of its length and looks its place up. Returns `pieces` with
    sequence_id and offset; the pieces of a sequence follow each other without gaps from offset 0.
    """
    pieces = stored(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for length, rank, _, sequence, offset in plan_sequences(counts, capacity):
        runs[length].append((rank, sequence, offset))
    table = {k: np.array(v, np.int64) for k, v in runs.items()}
    plan = pieces.sparkSession.sparkContext.broadcast(table)
    order = [F.col(c) for c in pieces.columns if c != "ids"]
    ranked = running_total(pieces, "length", F.lit(1), order, "rank")
    schema = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy() for c in ("length", "rank"))
            placed = np.zeros((len(ranks), 2), np.int64)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                starts = plan.value[int(length)]
                run = starts[np.searchsorted(starts[:, 0], ranks[own], "right") - 1]
                placed[own] = np.stack([run[:, 1] + ranks[own] - run[:, 0], run[:, 2]], axis=1)
            rest = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(placed[:, 0]), pa.array(placed[:, 1])],
                                             [*rest.schema.names, "sequence_id", "offset"])

    return ranked.mapInArrow(look_up, schema)


def pack_in_order(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack pieces so that the sequences follow the order of the documents (column position, from 0).

    Every RUN_DOCUMENTS documents in a row are packed as in `pack`, but apart from all others, which costs
    about one sequence a run. The sequences of a run are shuffled, since the plan sorts them by length, and
    pieces of one length are taken in order. Returns `pieces` without position, with sequence_id and offset.
    """
    ship_package(pieces.sparkSession)
    rows = pieces.withColumn("run", F.floor(F.col("position") / RUN_DOCUMENTS))
    schema = StructType([*rows.schema, StructField("sequence", LongType()), StructField("offset", LongType())])

    def fill(run: pa.Table) -> pa.Table:
        run = run.sort_by([("length", "ascending"), ("position", "ascending"), ("piece", "ascending")])
        lengths, firsts, counts = np.unique(run.column("length").to_numpy(), return_index=True, return_counts=True)
        first = dict(zip(lengths.tolist(), firsts.tolist()))
        places = np.zeros((run.num_rows, 2), np.int64)
        for length, rank, n, sequence, offset in plan_sequences(dict(zip(lengths.tolist(), counts.tolist())), capacity):
            own = places[first[length] + rank : first[length] + rank + n]
            own[:, 0], own[:, 1] = np.arange(sequence, sequence + n), offset
        shuffled = np.random.default_rng(run.column("run")[0].as_py()).permutation(places[:, 0].max() + 1)
        return run.append_column("sequence", pa.array(shuffled[places[:, 0]])).append_column("offset", pa.array(places[:, 1]))

    packed = stored(rows.groupBy("run").applyInArrow(fill, schema))
    sizes = packed.groupBy("run").agg((F.max("sequence") + 1).alias("size"))
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select("run", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")))
    return packed.join(bounded_broadcast(starts), "run").select(
        *[c for c in pieces.columns if c != "position"], (F.col("before") + F.col("sequence")).alias("sequence_id"), "offset")
