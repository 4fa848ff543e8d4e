"""Collocations: phrases whose words stand together more often than chance would have it.

Frequent phrases are found by partitioning. The corpus is dealt into SHARDS shards, and a phrase that is
frequent in the corpus has to reach its share of the support in at least one of them. So each shard is
mined for all phrases that do, their union is taken as candidates, and the candidates are counted
exactly over the whole corpus. A shard is spread over many tasks whose counts meet in a shuffle, so its
size may grow with the corpus and the lowered support stays above one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.llm.frames import stored
from flowsentry.llm.textscan import Words, mix, text_runs
from flowsentry.operators.frames import bounded_broadcast
from flowsentry.session import ship_package

LONGEST = 5
# A power of two: the lowest bits of a phrase's hash make room for the number of the shard.
SHARDS = 8
SHARD_BITS = SHARDS.bit_length() - 1
# Hashes that a task holds before it counts them.
HELD_HASHES = 8_000_000
# Limits of the bitmap of candidates (64 MB). If more phrases come, it lets more others through to be counted.
LEAST_BITS, MOST_BITS = 20, 29

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BETWEEN = np.zeros(256, bool)
BETWEEN[list(PIECE_ENDS + b" \t")] = True
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[list(PIECE_ENDS)] = True


def _followed(words: Words) -> np.ndarray:
    """Which words have the next word in the same piece of the same text."""
    if len(words.starts) == 0:
        return np.zeros(0, bool)
    ends = np.concatenate([[0], np.cumsum(ENDS_PIECE[words.data])])
    text = words.text_of_word()
    out = np.zeros(len(text), bool)
    out[:-1] = (ends[words.ends[:-1]] == ends[words.starts[1:]]) & (text[:-1] == text[1:])
    return out


def _phrases(words: Words, languages: np.ndarray, keep: Callable[[int, np.ndarray], np.ndarray] | None = None,
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: which words begin a phrase of that many words, and a hash of phrase and language.

    `keep` may refuse phrases of a length by their hashes. Phrases that hold a refused one are left out too.
    """
    own = words.hashes()
    hashes = mix(own + languages[words.text_of_word()])
    begins = np.ones(len(own), bool)
    for length in range(1, LONGEST + 1):
        if length > 1:
            # A phrase stands where the one without its last word and the one without its first word do.
            begins = np.concatenate([begins[:-1] & begins[1:], [False]])[: len(own)]
            if length == 2:
                begins &= _followed(words)
            hashes = np.concatenate([mix(hashes[: 1 - length] * np.uint64(0xD6E8FEB86659FD93) + own[length - 1 :]), hashes[1 - length :]])
        if keep is not None:
            begins = begins & keep(length, hashes)
        yield length, begins, hashes


def _frequent_in_shards(docs: DataFrame, lengths: range, support: int, pairs: Broadcast | None = None) -> DataFrame:
    """Hashes (column key) of the phrases that reach their share of the support in a shard, once for each such shard.

    With a bitmap of frequent `pairs`, phrases that hold another pair of neighbours are not counted:
    they can't be frequent.
    """

    def count(held: list[np.ndarray], shard: int) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(held) & ~np.uint64(SHARDS - 1) | np.uint64(shard))
        firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return pa.RecordBatch.from_pydict({"key": keys[firsts].view(np.int64), "n": np.diff(firsts, append=len(keys))})

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, shard = [], 0, TaskContext.get().partitionId() % SHARDS
        keep = None if pairs is None else lambda length, hashes: _among(hashes, pairs.value) if length == 2 else np.True_
        for batch in batches:
            languages = batch.column("hash").to_numpy().view(np.uint64)
            for row, words in text_runs(batch.column("text"), between=BETWEEN):
                for length, begins, hashes in _phrases(words, languages[row : row + len(words)], keep):
                    if length in lengths:
                        held.append(hashes[begins])
                        size += len(held[-1])
                    if length == lengths[-1]:
                        break
                if size > HELD_HASHES:
                    yield count(held, shard)
                    held, size = [], 0
        if size:
            yield count(held, shard)

    counted = docs.select("text", "hash").mapInArrow(mine, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return stored(counted.where(F.col("n") * SHARDS >= support).select("key"))


def _among(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(SHARD_BITS) & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bitmap(keys: DataFrame) -> Broadcast:
    """A bitmap of hashes, of bounded size, that all tasks get. It may let others pass but refuses none of `keys`."""
    bits = min(max(LEAST_BITS, (16 * keys.count()).bit_length()), MOST_BITS)
    slot = F.shiftrightunsigned("key", SHARD_BITS).bitwiseAND(F.lit((1 << bits) - 1).cast("long"))
    filled = keys.select(slot.alias("slot")).selectExpr("shiftright(slot, 6) as place", "shiftleft(1L, cast(slot & 63 as int)) as bit")
    table = filled.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << bits - 6, np.uint64)
    bitmap[table.column("place").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def _count_candidates(docs: DataFrame, candidates: Broadcast) -> DataFrame:
    """Exact counts of all candidates by their wording: lang, n_words, phrase, n. Length 0 counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("hash").to_numpy().view(np.uint64)
            names = batch.column("lang").dictionary_encode()
            codes = names.indices.to_numpy().astype(np.int64)
            for row, words in text_runs(batch.column("text"), between=BETWEEN):
                if len(words.starts):
                    own = slice(row, row + len(words))
                    yield from _counted(words, languages[own], codes[own], names.dictionary, candidates.value)

    counted = docs.select("text", "lang", "hash").mapInArrow(count, "lang string, n_words int, phrase string, n long")
    return counted.groupBy("lang", "n_words", "phrase").agg(F.sum("n").alias("n"))


def _counted(words: Words, languages: np.ndarray, language_codes: np.ndarray, names: pa.Array, candidates: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts for one run of texts. Phrases are told apart by the numbers of their words, not by hashes."""
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    text = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(offsets), pa.py_buffer(words.data[~BETWEEN[words.data]]))
    text = text.dictionary_encode()
    word, distinct = text.indices.to_numpy().astype(np.int64), text.dictionary.cast(pa.string())
    spoken = language_codes[words.text_of_word()]
    total = np.bincount(spoken, minlength=len(names))
    yield pa.RecordBatch.from_arrays([names, pa.array(np.zeros(len(names), np.int32)), pa.array([""] * len(names)), pa.array(total)],
                                     ["lang", "n_words", "phrase", "n"])
    # The number of each word's phrase so far, at first only its language.
    phrase = spoken
    for length, begins, _ in _phrases(words, languages, lambda _, hashes: _among(hashes, candidates)):
        places = np.flatnonzero(begins)
        if len(places) == 0:
            return
        keys = phrase[places] * len(distinct) + word[places + length - 1]
        _, firsts, numbers, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        phrase = np.zeros(len(word), np.int64)
        phrase[places] = numbers
        firsts = places[firsts]
        parts = [distinct.take(pa.array(word[firsts + k])) for k in range(length)]
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(spoken[firsts])), pa.array(np.full(len(firsts), length, np.int32)),
             pc.binary_join_element_wise(*parts, " "), pa.array(counts)], ["lang", "n_words", "phrase", "n"])


def cut_score(together: Column, words: Column, left: Column, right: Column) -> Column:
    """floor(1000 * together * words / (left * right)), exact for counts of up to 17 digits."""
    a, n, l, r = (c.cast("decimal(17,0)") for c in (together, words, left, right))
    return F.call_function("div", a * n * F.lit(1000).cast("decimal(4,0)"), l * r)


def collocations(docs: DataFrame, support: int = 100, absorbed_percent: int = 100, top: int = 2000) -> DataFrame:
    """The `top` collocations of each language in `docs` (columns text and lang), best first.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases are 2 to 5 neighbouring words
    of a piece that occur at least `support` times in their language. A phrase's score compares
    its count with those of its two parts, at the cut where the parts explain it best. A phrase is left out
    if a longer one that holds it has at least `absorbed_percent` of its occurrences.

    Returns lang, rank, phrase, a (its count), l and r (counts of the parts), n (words of the language), score.
    Null texts have no words; a null lang is `und`. Repeated rows count each time; ties are ordered by wording.
    """
    ship_package(docs.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("hash"))
    short = _frequent_in_shards(docs, range(1, 3), support)
    long = _frequent_in_shards(docs, range(3, LONGEST + 1), support, _bitmap(short))
    counts = stored(_count_candidates(docs, _bitmap(short.unionByName(long))).where((F.col("n") >= support) | (F.col("n_words") == 0)))
    return _ranked(counts, absorbed_percent, top)


def _ranked(counts: DataFrame, absorbed_percent: int, top: int) -> DataFrame:
    words = counts.where("n_words = 0").select("lang", F.col("n").alias("words"))
    known = counts.where("n_words > 0")
    phrases = known.where("n_words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))

    def joined(first: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("parts", first, length), " ")

    size = F.size("parts")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", joined(1, F.col("k")).alias("left"), joined(F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = cuts.join(bounded_broadcast(words), "lang")
    score = cut_score(F.col("a"), F.col("words"), F.col("l"), F.col("r"))
    scored = cuts.groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # What a phrase loses to any longer one it also loses to one that is longer by a word.
    longer = phrases.where(size > 2).select(
        "lang", "a", F.explode(F.array(joined(1, size - 1), joined(2, size - 1))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    left = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < absorbed_percent * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
