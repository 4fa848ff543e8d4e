"""Alignment of two tokenizers: which ids of one vocabulary stand where ids of the other do.

Both tokenizers cut the same bytes. Where tokens of both end, the text falls into groups, and the two
tokens that end there are linked. Counted over a corpus, the links say which id of one vocabulary
best stands for an id of the other, for instance to carry embeddings over.

Of two linked tokens, one's bytes end with the other's. The pairs that can be linked thus follow from
the vocabularies alone, some 300,000 here, whatever the corpus. They are numbered without gaps by a
minimal perfect hash, and each task counts its links in a dense vector with one place per pair.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowsentry.llm.frames import stored
from flowsentry.llm.packing import HUGE_RUN, LONG_SPACE, SPLIT
from flowsentry.llm.textscan import mix
from flowsentry.session import ship_package

# Vectors that are added up in one step of the sum over all tasks.
FAN_IN = 16
# Rows that are aligned at once, words that are encoded at once, and distinct words a worker remembers.
RUN_ROWS = 300
RUN_WORDS = 1000
REMEMBERED = 150_000
# Words can be told apart at a space, unless other white space stands beside it.
IRREGULAR = re.compile(r"\s |\s\Z")
WORD_START = re.compile(r"(?<=\S)(?= )")


class PairIndex:
    """A minimal perfect hash: numbers n distinct keys from 0 to n - 1, and knows other keys by comparing.

    Keys that have a slot of a table for themselves are numbered by the slots before it; the others try
    again in a smaller table.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.tables: list[np.ndarray] = []
        self.keys = np.zeros(len(keys), np.int64)
        rest, placed = np.unique(keys.astype(np.int64)), 0
        while len(rest):
            slots = self._slots(rest, len(self.tables), 2 * len(rest))
            alone = np.bincount(slots, minlength=2 * len(rest)) == 1
            table = np.where(alone, placed + np.cumsum(alone) - 1, -1)
            own = alone[slots]
            self.keys[table[slots[own]]] = rest[own]
            self.tables.append(table.astype(np.int32))
            rest, placed = rest[~own], placed + int(own.sum())

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64(level << 40)) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that are not in the index."""
        found = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for level, table in enumerate(self.tables):
            found[rest] = table[self._slots(keys[rest], level, len(table))]
            rest = rest[found[rest] < 0]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)


class Aligner:
    """Encodes words with both vocabularies and links their tokens.

    Neither vocabulary has a token in which a space follows another character, so a text falls at such
    places into words that are encoded apart, with the same result. Each distinct word is aligned once.
    """

    def __init__(self, folder: str, spell: bool, byte_vocabulary: str = "byte_bpe_50k", piece_vocabulary: str = "piece_bpe_32k.model") -> None:
        self.spell = spell
        with open(os.path.join(folder, f"{byte_vocabulary}.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.bytes_encoder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow_encoder = Tokenizer.from_file(os.path.join(folder, f"{byte_vocabulary}.json"))
        self.slow_encoder.encode_special_tokens = True
        self.piece_encoder = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, piece_vocabulary))
        self.space = self.piece_encoder.piece_to_id("▁")
        self.pieces = [self._piece_bytes(i) for i in range(self.piece_encoder.get_piece_size())]
        self.piece_lengths = np.array([len(p) for p in self.pieces])
        self.byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.byte_lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.index = PairIndex(self._possible_pairs(ranks))
        self.forget()

    def _piece_bytes(self, i: int) -> bytes:
        model = self.piece_encoder
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[1:-1], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()

    def _possible_pairs(self, ranks: dict[bytes, int]) -> np.ndarray:
        """Pairs of ids in which the bytes of one token end with those of the other."""
        by_bytes = defaultdict(list)
        for i, piece in enumerate(self.pieces):
            by_bytes[piece].append(i)
        pairs = [(a, b) for token, a in ranks.items() for k in range(len(token)) for b in by_bytes.get(token[k:], ())]
        pairs += [(ranks[piece[k:]], b) for b, piece in enumerate(self.pieces) for k in range(len(piece)) if piece[k:] in ranks]
        a, b = np.array(pairs, np.int64).T
        return self.key(a, b)

    @staticmethod
    def key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a << 32 | b

    def forget(self) -> None:
        self.codes: dict[str, int] = defaultdict(count().__next__)
        self.good = np.zeros(0, bool)
        self.sizes = np.zeros((0, 3), np.int64)
        self.ends = np.zeros(1, np.int64)
        self.links = np.zeros(0, np.int64)
        self.groups: list[str] = []

    def words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts one after another, as numbers, and how many each text has.

        Afterwards `good`, `sizes` (ids of the first and of the second vocabulary, groups), `links` (from
        `ends[w]` to `ends[w + 1]`) and, if the aligner is to `spell` them, `groups` hold what is known of each word.
        """
        if len(self.codes) > REMEMBERED:
            self.forget()
        codes: list[int] = []
        sizes = []
        for text in texts:
            before = len(codes)
            if text:
                spaced = " " + text
                own = [w[1:] for w in WORD_START.split(spaced)] if IRREGULAR.search(spaced) else text.split(" ")
                codes.extend(map(self.codes.__getitem__, own))
            sizes.append(len(codes) - before)
        new = list(self.codes)[len(self.good) :]
        # A word that ends with white space ends its text and must not be followed by another.
        apart = [w == "" or w[-1].isspace() or len(w) > RUN_WORDS for w in new]
        plain = np.flatnonzero(~np.array(apart, bool)).tolist()
        runs = [plain[k : k + RUN_WORDS] for k in range(0, len(plain), RUN_WORDS)] + [[k] for k, alone in enumerate(apart) if alone]
        found = {}
        for run in runs:
            self._align([new[k] for k in run], run, found)
        self._add([found[k] for k in range(len(new))])
        return np.array(codes, np.int64), np.array(sizes, np.int64)

    def _add(self, found: list[tuple]) -> None:
        if found:
            good, sizes, links, groups = zip(*found)
            self.good = np.concatenate([self.good, good])
            self.sizes = np.concatenate([self.sizes, np.array(sizes)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in links])])
            self.links = np.concatenate([self.links, *links])
            self.groups.extend(groups)

    def _align(self, words: list[str], numbers: list[int], found: dict[int, tuple]) -> None:
        """Align words that follow each other; if the second vocabulary changes their bytes, find those it does."""
        text = " " + " ".join(words)
        first = np.array(self._byte_ids(text), np.int64)
        second = np.array(self.piece_encoder.encode(text[1:]) or [self.space], np.int64)
        if "▁" in text or b"".join([self.pieces[i] for i in second.tolist()]) != text.encode():
            if len(words) == 1:
                found[numbers[0]] = (False, (0, 0, 0), self.links[:0], "")
            else:
                half = len(words) // 2
                self._align(words[:half], numbers[:half], found)
                self._align(words[half:], numbers[half:], found)
            return
        ends_1, ends_2 = np.cumsum(self.byte_lengths[first]), np.cumsum(self.piece_lengths[second])
        ends, last_1, last_2 = np.intersect1d(ends_1, ends_2, assume_unique=True, return_indices=True)
        links = self.index.find(self.key(first[last_1], second[last_2]))
        limits = np.cumsum([1 + len(w.encode()) for w in words])
        counts = np.stack([np.searchsorted(e, limits, "right") for e in (ends_1, ends_2, ends)], axis=1)
        groups = self._spelt(first, second, last_1, last_2) if self.spell else []
        starts = np.concatenate([[0], counts[:-1, 2]]).tolist()
        for number, size, a, b in zip(numbers, np.diff(counts, axis=0, prepend=0).tolist(), starts, counts[:, 2].tolist()):
            found[number] = (True, size, links[a:b], ";".join(groups[a:b]))

    def _byte_ids(self, text: str) -> list[int]:
        if len(text) >= LONG_SPACE and HUGE_RUN.search(text):
            return self.slow_encoder.encode(text, add_special_tokens=False).ids
        return self.bytes_encoder.encode_ordinary(text)

    @staticmethod
    def _spelt(first: np.ndarray, second: np.ndarray, last_1: np.ndarray, last_2: np.ndarray) -> list[str]:
        a, b = list(map(str, first.tolist())), list(map(str, second.tolist()))
        out, i, j = [], 0, 0
        for m, n in zip((last_1 + 1).tolist(), (last_2 + 1).tolist()):
            out.append(f"{a[i] if m == i + 1 else ','.join(a[i:m])}|{b[j] if n == j + 1 else ','.join(b[j:n])}")
            i, j = m, n
        return out


@lru_cache(maxsize=1)
def _aligner(folder: str, spell: bool) -> Aligner:
    return Aligner(folder, spell)


def count_links(docs: DataFrame, tokenizer_dir: str | None = None) -> np.ndarray:
    """How many links of the whole corpus join each pair of ids, by the pair's number in the `PairIndex`."""
    ship_package(docs.sparkSession)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_dir or os.environ["TOKENIZER_DIR"], False)
        total = np.zeros(len(aligner.index), np.int64)
        for batch in batches:
            for row in range(0, batch.num_rows, RUN_ROWS):
                words, sizes = aligner.words(batch.column("text").slice(row, RUN_ROWS).to_pylist())
                owner = np.repeat(np.arange(len(sizes)), sizes)
                bad = np.bincount(owner, ~aligner.good[words], len(sizes)) > 0
                times = np.bincount(words[~bad[owner]], minlength=len(aligner.good))
                total += np.bincount(aligner.links, np.repeat(times, np.diff(aligner.ends)), len(total)).astype(np.int64)
        yield _vector(TaskContext.get().partitionId(), total)

    def add(vectors: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(pa.decompress(v.as_py(), n.as_py(), "zstd", asbytes=True), np.int64)
                    for v, n in zip(vectors.column("counts"), vectors.column("size")))
        return pa.Table.from_batches([_vector(vectors.column("node")[0].as_py(), total)])

    schema = "node long, size long, counts binary"
    sums = docs.select("text").mapInArrow(tally, schema)
    while True:
        sums = stored(sums.withColumn("node", F.floor(F.col("node") / FAN_IN)).groupBy("node").applyInArrow(add, schema))
        if sums.count() < 2:
            break
    last = sums.first()
    return np.zeros(0, np.int64) if last is None else np.frombuffer(pa.decompress(last["counts"], last["size"], "zstd", asbytes=True), np.int64)


def _vector(node: int, counts: np.ndarray) -> pa.RecordBatch:
    data = counts.tobytes()
    return pa.RecordBatch.from_pydict({"node": [node], "size": [len(data)], "counts": [pa.compress(data, "zstd", asbytes=True)]})


def align_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of every document (columns doc_id and text), and rate its links by the whole corpus.

    The first pass over the texts counts how often each pair of ids is linked: every task fills a dense
    vector, and the vectors are summed in a tree. The second aligns the texts again and looks the counts up.
    Returns doc_id, n_a and n_b (tokens of the byte and of the piece vocabulary), n_groups, n_links, n_best
    (links whose pair is the most frequent one of its piece), count_sum (of the counts of all links) and
    groups: the ids of each group, as a1,a2|b1;a3|b2,b3.

    Both vocabularies encode the text with a space before it. Names of special tokens in a text are plain
    text. A text that is null, empty or holds a character that a vocabulary changes has no tokens, and adds
    none to the counts. Repeated rows count each time.
    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR of the process that runs a task.
    """
    counts = docs.sparkSession.sparkContext.broadcast(count_links(docs, tokenizer_dir))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_dir or os.environ["TOKENIZER_DIR"], True)
        pieces = aligner.index.keys & 0xFFFFFFFF
        highest = np.zeros(len(aligner.pieces), np.int64)
        np.maximum.at(highest, pieces, counts.value)
        best = counts.value == highest[pieces]
        for batch in batches:
            for row in range(0, batch.num_rows, RUN_ROWS):
                run = batch.slice(row, RUN_ROWS)
                words, sizes = aligner.words(run.column("text").to_pylist())
                # Sums of the links before each word's first turn them into sums per word.
                rated = np.stack([np.ones(len(aligner.links), np.int64), best[aligner.links], counts.value[aligner.links]])
                rated = np.concatenate([np.zeros((3, 1), np.int64), np.cumsum(rated, axis=1)], axis=1)[:, aligner.ends]
                per_word = np.concatenate([aligner.sizes.T, np.diff(rated, axis=1)])[:, words]
                ends = np.cumsum(sizes)
                total = np.concatenate([np.zeros((6, 1), np.int64), np.cumsum(per_word, axis=1)], axis=1)
                faults = np.concatenate([[0], np.cumsum(~aligner.good[words])])
                good = faults[ends] == faults[ends - sizes]
                out = (total[:, ends] - total[:, ends - sizes]) * good
                codes = words.tolist()
                groups = [";".join(map(aligner.groups.__getitem__, codes[b - n : b])) if ok else ""
                          for b, n, ok in zip(ends.tolist(), sizes.tolist(), good.tolist())]
                yield pa.RecordBatch.from_arrays([run.column("doc_id"), *map(pa.array, out), pa.array(groups, pa.string())],
                                                 ["doc_id", *names, "groups"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rate, "doc_id long, " + "".join(f"{n} long, " for n in names) + "groups string")
