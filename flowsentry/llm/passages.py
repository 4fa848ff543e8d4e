"""Text quality by attention-based multiple-instance learning.

Only whole documents have labels, but their passages differ: a good text may hold a table, a bad one
some clean lines. Every passage is encoded by measures of its characters and words. A gated attention
network, trained on the document labels, decides how much each passage counts, and a linear layer
scores the weighted mean of the passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.frames import sampled
from flowsentry.llm.textscan import Words, text_runs
from flowsentry.session import ship_package

PASSAGE_WORDS = 64
# Labelled documents that the network is trained on, at most (on average, if there are more).
TRAINING_ROWS = 5_000
HIDDEN = 12
ROUNDS = 400
RATE = 0.02
PENALTY = 1e-3

_CLASSES = ["#*$%&|<>", "!?", ".,;:", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "\"'()[]{}=_/\\+~^@"]
_IN_CLASS = np.array([[chr(b) in c for b in range(256)] for c in _CLASSES] + [[b >= 128 for b in range(256)]])
# Distances, in words, at which repetition is measured.
_LAGS = (1, 2, 3)
N_MEASURES = len(_IN_CLASS) + 1 + 1 + len(_LAGS) + 1 + 1


def encode_passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text number and measures of every passage of PASSAGE_WORDS words; the last of a text may be shorter.

    A text without words has one passage that measures 0 throughout.
    """
    counts = words.counts()
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    owner = np.repeat(np.arange(len(words)), passages)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
    first = words.first[owner] + number * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, words.first[owner + 1])
    n = last - first
    out = np.zeros((len(owner), N_MEASURES))
    full = np.flatnonzero(n)
    if len(full) == 0:
        return owner, out
    first, last, n = first[full], last[full], n[full]
    start, end = words.starts[first], words.ends[last - 1]
    columns = []
    for members in _IN_CLASS:
        sums = np.concatenate(([0], np.cumsum(members[words.data], dtype=np.int64)))
        columns.append((sums[end] - sums[start]) / (end - start))
    lengths = words.ends - words.starts
    total = np.concatenate(([0], np.cumsum(lengths)))
    columns.append((total[last] - total[first]) / n / 10)
    bare = np.concatenate(([0], np.cumsum(lengths == 1)))
    columns.append((bare[last] - bare[first]) / n)

    hashes = words.hashes()
    for lag in _LAGS:
        same = np.zeros(len(hashes) + 1, np.int64)
        same[lag + 1 :] = np.cumsum(hashes[lag:] == hashes[:-lag])[: max(0, len(hashes) - lag)]
        from_word = np.minimum(first + lag, last)
        columns.append((same[last] - same[from_word]) / n)
    place = np.repeat(np.arange(len(n)), n)
    keys = np.sort((hashes >> np.uint64(24)) | (place.astype(np.uint64) << np.uint64(40)))
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    columns.append(1 - np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(n)) / n)
    columns.append(n / PASSAGE_WORDS)
    out[full] = np.stack(columns, axis=1)
    return owner, out


@dataclass
class PassageModel:
    """Scaling of the measures, the two attention layers, the attention's output and the final layer."""

    mean: np.ndarray
    scale: np.ndarray
    view: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    final: np.ndarray

    def score(self, owner: np.ndarray, measures: np.ndarray, n: int) -> np.ndarray:
        return _forward(self, owner, (measures - self.mean) / self.scale, n)[0]


def _sums(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of rows by text; the rows of a text follow each other and every text has one."""
    return np.add.reduceat(values, np.searchsorted(owner, np.arange(n)), axis=0)


def _forward(m: PassageModel, owner: np.ndarray, x: np.ndarray, n: int) -> tuple:
    seen, open_ = np.tanh(x @ m.view), 1 / (1 + np.exp(-(x @ m.gate)))
    raw = np.exp(np.clip((seen * open_) @ m.attend, -30, 30))
    weight = raw / _sums(owner, raw, n)[owner]
    mean = _sums(owner, weight[:, None] * x, n)
    chance = 1 / (1 + np.exp(-np.clip(mean @ m.final[:-1] + m.final[-1], -30, 30)))
    return chance, mean, weight, seen, open_


def train(owner: np.ndarray, measures: np.ndarray, labels: np.ndarray) -> PassageModel:
    """Fit the network by full gradient steps (Adam) on the cross-entropy of the document labels."""
    chance = np.random.default_rng(5)
    n, d = len(labels), measures.shape[1]
    model = PassageModel(measures.mean(axis=0), measures.std(axis=0) + 1e-3, chance.normal(0, 0.3, (d, HIDDEN)),
                         chance.normal(0, 0.3, (d, HIDDEN)), chance.normal(0, 0.3, HIDDEN), np.zeros(d + 1))
    x = (measures - model.mean) / model.scale
    names = ["view", "gate", "attend", "final"]
    first = {k: np.zeros_like(getattr(model, k)) for k in names}
    second = {k: np.zeros_like(getattr(model, k)) for k in names}
    for step in range(1, ROUNDS + 1):
        predicted, mean, weight, seen, open_ = _forward(model, owner, x, n)
        wrong = (predicted - labels) / n
        pull = wrong[owner] * (x @ model.final[:-1])
        attention = weight * (pull - _sums(owner, weight * pull, n)[owner])
        inner = attention[:, None] * model.attend
        slopes = {
            "view": x.T @ (inner * open_ * (1 - seen**2)),
            "gate": x.T @ (inner * seen * open_ * (1 - open_)),
            "attend": (seen * open_).T @ attention,
            "final": np.append(wrong @ mean, wrong.sum()),
        }
        for k in names:
            slope = slopes[k] + PENALTY * getattr(model, k)
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
            setattr(model, k, getattr(model, k) - RATE * move)
    return model


def fit(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> PassageModel:
    """Learn from a table with the columns text and quality (1, 0 or null), of which a bounded sample is used.

    Passages are encoded on the executors. Rows without a label are ignored; with none left, every
    text scores 0.5.
    """
    ship_package(labelled.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in text_runs(batch.column("text"), lower=False):
                owner, measures = encode_passages(words)
                ends = np.searchsorted(owner, np.arange(1, len(words)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("quality").slice(row, len(words)),
                     pa.array([m.astype(np.float32).tobytes() for m in np.split(measures, ends)])], ["quality", "measures"])

    known = sampled(labelled.where("quality is not null"), training_rows).select("text", F.col("quality").cast("int"))
    rows = known.mapInArrow(encode, "quality int, measures binary").toPandas()
    texts = [np.frombuffer(m, np.float32).reshape(-1, N_MEASURES) for m in rows["measures"]]
    if not texts:
        return train(np.zeros(1, int), np.zeros((1, N_MEASURES)), np.array([0.5]))
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return train(owner, np.concatenate(texts).astype(np.float64), rows["quality"].to_numpy(float))


def score(docs: DataFrame, model: PassageModel) -> DataFrame:
    """Add `score`, the chance from 0 to 1 that the text is good. Returns doc_id and score, a row per row.

    Every passage of the text counts by its attention weight. Null and empty texts have one empty passage.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in text_runs(batch.column("text"), lower=False):
                scores = model.score(*encode_passages(words), len(words))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(words)), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
