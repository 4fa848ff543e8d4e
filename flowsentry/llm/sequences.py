"""Tokenised documents as files of equal-length sequences that a trainer reads without copying.

Each file is in Arrow's file format. Its record batches hold BATCH_SEQUENCES rows each, the last one
fewer, so sequence k of a file is row k % BATCH_SEQUENCES of batch k // BATCH_SEQUENCES. Columns:

- ids: fixed-size list of token ids
- mask: fixed-size list of flags, false where the end of a file is padded
- documents: list of the documents that begin in the sequence, with their doc_id and first position
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowsentry.llm.frames import stored
from flowsentry.operators.frames import bounded_broadcast
from flowsentry.session import ship_package

LENGTH = 1024
END_OF_DOCUMENT = 2
BATCH_SEQUENCES = 256
# Rows that are tokenised at once.
RUN_ROWS = 500
# Distinct words whose ids a worker remembers.
REMEMBERED = 600_000
# Letters up to U+017F, without the one whose lower case is two characters, and a last full stop or comma.
LATIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ſ]+)([.,]?)")
# Byte-level vocabularies write bytes that don't print as the characters from U+0100 on.
BYTE_LETTERS = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space, so that each distinct word is encoded once."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.merge = self.tokenizer.model.tokenize
        self.marks = {mark: self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in ("", ".", ",")}
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = defaultdict(count().__next__)
        self.ids = np.zeros(0, self.dtype)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each closed by END_OF_DOCUMENT, and their lengths."""
        if len(self.codes) > REMEMBERED:
            self.forget()
        # No text holds the closing mark as a word of its own, since words hold no space.
        codes: list[int] = []
        sizes = []
        closing = self.codes[" "]
        for text in texts:
            before = len(codes)
            codes.extend(map(self.codes.__getitem__, (text or "").replace("\n", " ").split(" ")))
            codes.append(closing)
            sizes.append(len(codes) - before)
        self._learn()
        words = np.array(codes, np.int64)
        first, lengths = self.ends[words], self.ends[words + 1] - self.ends[words]
        totals = np.cumsum(lengths)
        places = np.arange(totals[-1]) + np.repeat(first - totals + lengths, lengths)
        return self.ids[places], np.diff(totals[np.cumsum(sizes) - 1], prepend=0)

    def _learn(self) -> None:
        known = len(self.ends) - 1
        new = list(islice(self.codes, known, None))
        if not new:
            return
        found = [self._latin_ids(w) for w in new]
        others = [k for k, ids in enumerate(found) if ids is None]
        for k, e in zip(others, self.tokenizer.encode_batch_fast([new[k] for k in others], add_special_tokens=False)):
            found[k] = e.ids
        if known == 0:
            found[0] = [END_OF_DOCUMENT]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), self.dtype, lengths.sum())])

    def _latin_ids(self, word: str) -> list[int] | None:
        """The ids of a word of Latin letters: lower-cased, it needs no step before the merging of bytes."""
        match = LATIN_WORD.fullmatch(word)
        if match is None:
            return None
        letters = match[1].lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [t.id for t in self.merge(letters)] + self.marks[match[2]]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class SequenceWriter:
    """Cuts a stream of documents into sequences of `length` ids and writes them to one file."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int) -> None:
        item = pa.uint16() if dtype == np.uint16 else pa.uint32()
        starts = pa.list_(pa.struct([("doc_id", pa.int64()), ("position", pa.int32())]))
        self.schema = pa.schema([("ids", pa.list_(item, length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", starts)])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.length, self.total = length, 0
        self.held: list[np.ndarray] = []
        self.n_held = 0
        self.doc_ids: list[int | None] = []
        self.starts: list[int] = []

    def add(self, doc_ids: list[int | None], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.doc_ids += doc_ids
        self.starts += (self.n_held + np.cumsum(lengths) - lengths).tolist()
        self.held.append(ids)
        self.n_held += len(ids)
        self.total += len(ids)
        if self.n_held >= BATCH_SEQUENCES * self.length:
            self._write(self.n_held // (BATCH_SEQUENCES * self.length) * BATCH_SEQUENCES)

    def _write(self, sequences: int) -> None:
        """Write the first `sequences` sequences of what is held, padded if that is less."""
        ids, size = np.concatenate(self.held), sequences * self.length
        own = np.zeros(size, ids.dtype)
        own[: min(size, len(ids))] = ids[:size]
        begun = int(np.searchsorted(self.starts, size))
        starts = np.array(self.starts[:begun], np.int64)
        documents = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(starts, np.arange(sequences + 1) * self.length), pa.int32()),
            pa.StructArray.from_arrays([pa.array(self.doc_ids[:begun], pa.int64()), pa.array(starts % self.length, pa.int32())],
                                       ["doc_id", "position"]))
        table = pa.Table.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(own), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(ids)), self.length), documents], schema=self.schema)
        self.file.write_table(table, max_chunksize=BATCH_SEQUENCES)
        self.held, self.n_held = [ids[size:]], max(0, len(ids) - size)
        self.doc_ids, self.starts = self.doc_ids[begun:], [s - size for s in self.starts[begun:]]

    def close(self) -> None:
        if self.n_held:
            self._write(-(-self.n_held // self.length))
        self.file.close()


def write_sequences(docs: DataFrame, target: str, tokenizer: str = "word_bpe_49k.json", tokenizer_dir: str | None = None,
                    length: int = LENGTH) -> DataFrame:
    """Write the tokens of `docs` (columns doc_id and text) in ascending order of doc_id; one row per file.

    `target` is a folder that all executors reach: a path or a URI of a store that Arrow can write.
    Every document ends with END_OF_DOCUMENT; a null or empty text is only that. Documents follow each
    other across sequences, and each file starts a new one. Rows without a doc_id come first. Rows that
    share a doc_id are all written, in an order given by their texts. An empty table makes no file.

    Returns the list of files: part (their order), path, n_tokens and start (tokens in the files before).
    A file that a lost executor has written is written again under another name; only files of this list count.
    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR of the process that runs a task.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer))
        part = TaskContext.get().partitionId()
        path = f"{target}/{part:07d}-{uuid.uuid4().hex}.arrow"
        writer = None
        for batch in batches:
            for row in range(0, batch.num_rows, RUN_ROWS):
                if writer is None:
                    store, place = fs.FileSystem.from_uri(path)
                    store.create_dir(os.path.dirname(place))
                    sink = store.open_output_stream(place)
                    writer = SequenceWriter(sink, encoder.dtype, length)
                run = batch.slice(row, RUN_ROWS)
                writer.add(run.column("doc_id").to_pylist(), *encoder.encode(run.column("text").to_pylist()))
        if writer:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_tokens": [writer.total]})

    order = ["doc_id", "order"]
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("order"))
    files = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
                   .mapInArrow(write, "part long, path string, n_tokens long"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(files.select(F.col("path").alias("of"), F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start")))
    return files.join(bounded_broadcast(starts), F.col("path") == F.col("of")).drop("of")


def open_sequences(path: str) -> tuple[pa.ipc.RecordBatchFileReader, int]:
    """A file of sequences, mapped into memory where it is local, and its number of sequences."""
    store, place = fs.FileSystem.from_uri(path)
    file = pa.ipc.open_file(pa.memory_map(place) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(place))
    last = file.num_record_batches - 1
    return file, last * BATCH_SEQUENCES + file.get_batch(last).num_rows


def sequence(file: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
    """The ids and the mask of one sequence, as views of the file's memory."""
    batch = file.get_batch(number // BATCH_SEQUENCES)
    row = number % BATCH_SEQUENCES
    return batch.column("ids")[row].values.to_numpy(zero_copy_only=True), batch.column("mask")[row].values


def documents_of(path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a file: its doc_id, the tokens before it in the file, and its ids."""
    file, _ = open_sequences(path)
    doc_id, start, parts, passed = None, 0, [], 0
    for k in range(file.num_record_batches):
        batch = file.get_batch(k)
        ids = batch.column("ids").flatten().to_numpy(zero_copy_only=True)
        ids = ids[: batch.column("mask").flatten().true_count]
        begun = batch.column("documents")
        length = len(batch.column("ids")[0])
        places = np.repeat(np.arange(len(begun)) * length, np.diff(begun.offsets.to_numpy())) + begun.flatten().field("position").to_numpy()
        end = 0
        for next_id, place in zip(begun.flatten().field("doc_id").to_pylist(), places.tolist()):
            parts.append(ids[end:place])
            if passed + place:
                yield doc_id, start, np.concatenate(parts)
            doc_id, start, parts, end = next_id, passed + place, [], place
        parts.append(ids[end:])
        passed += len(ids)
    yield doc_id, start, np.concatenate(parts)


def read_documents(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """The documents in the files that `write_sequences` lists, one row each.

    Columns: doc_id, start (tokens of all documents before it), n_tokens (with the closing one),
    ids_crc32 (of the ids as little-endian 32-bit integers) and, unless left out, the ids.
    """
    ship_package(files.sparkSession)
    arrow = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
                       ("ids", pa.list_(pa.int32()))][: 4 + with_ids])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                out = []
                for doc_id, start, ids in documents_of(file["path"]):
                    out.append((doc_id, file["start"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), ids))
                    if len(out) == 1000:
                        yield _rows(out, arrow)
                        out = []
                if out:
                    yield _rows(out, arrow)

    return files.select("path", "start").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
