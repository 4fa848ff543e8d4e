"""Toxicity scores learned by weak supervision from many unreliable voters.

Voters are insults from a fixed lexicon, and words and word stems that occur in texts labelled toxic
far more often than chance allows. A generative model treats the true label as hidden and estimates
from the votes alone how often each voter fires on toxic and on clean texts; voters that repeat each
other, like a word and its stem, share one weight according to their correlation. A linear
classifier is then trained on the labels that this model infers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.frames import sampled, stored
from flowsentry.llm.textscan import BETWEEN_LETTERS, Words, mix, text_runs
from flowsentry.session import ship_package

# Insults that vote from the start, however few labels there are.
LEXICON = ["asshole", "bastard", "bitch", "clown", "crap", "creep", "cretin", "dickhead", "disgusting", "dumb", "dumbass",
           "fool", "freak", "garbage", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "pig", "scum", "scumbag",
           "slut", "stupid", "trash", "twat", "useless", "vermin", "whore", "worthless"]
# Bytes of the word stems that may vote.
STEMS = (4, 6, 8)
# Labelled texts that voters and classifier are fitted on, at most (on average, if there are more).
TRAINING_ROWS = 20_000
# Training texts a candidate must occur in, and the evidence it needs beyond the best of equally many random ones.
MIN_TEXTS = 4
MIN_EVIDENCE = 0.0
# A toxic text speaks for further candidates until this many voters fire on it.
COVER = 3
# Least share of toxic texts among those a learned voter fires on.
MIN_PRECISION = 0.8
ROUNDS = 20


@dataclass
class ToxicityModel:
    """Weights of the hashed words and stems that count, and what a text without any scores."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text number and hash of every word and of the stems of longer words."""
    owners, hashes = [words.text_of_word()], [words.hashes()]
    for stem in STEMS:
        longer = words.ends - words.starts > stem
        owners.append(owners[0][longer])
        hashes.append(mix(words.hashes(stem)[longer] + np.uint64(stem)))
    return np.concatenate(owners), np.concatenate(hashes)


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words in text_runs(batch.column("text"), between=BETWEEN_LETTERS):
            owner, hashes = _features(words)
            order = np.argsort(owner, kind="stable")
            ends = np.cumsum(np.bincount(owner, minlength=len(words)))[:-1]
            own = [np.unique(h).view(np.int64) for h in np.split(hashes[order], ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").slice(row, len(words)), pa.array(own, pa.list_(pa.int64()))], ["toxic", "features"])


def _lexicon() -> np.ndarray:
    _, words = next(text_runs(pa.array([" ".join(LEXICON)])))
    return words.hashes().view(np.int64)


def fit(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from a table with the columns text and toxic (1, 0 or null), of which a bounded sample is used.

    Rows without a label are ignored. With no labelled rows only the lexicon votes.
    """
    ship_package(labelled.sparkSession)
    known = sampled(labelled.where("toxic is not null"), training_rows).select("text", F.col("toxic").cast("int"))
    rows = known.mapInArrow(_distinct_features, "toxic int, features array<long>")
    # Copies of a text count once: they agree in the smallest of their hashes.
    rows = stored(rows.withColumn("start", F.slice("features", 1, 8)).dropDuplicates(["start", "toxic"]).drop("start"))
    n, n_toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base = (n_toxic + 1) / (n + 2)

    counted = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("seen"), F.sum("toxic").alias("toxic")).where(F.col("seen") >= MIN_TEXTS)
    counted = stored(counted)
    least = float(np.log(max(1, counted.count()))) + MIN_EVIDENCE
    # Whatever can still become a voter: evidence and toxic share only fall as texts are covered.
    clean, rate = F.col("seen") - F.col("toxic"), F.col("toxic") / F.col("seen")
    evidence = F.col("toxic") * F.ln(rate / base) + F.when(clean > 0, clean * F.ln((1 - rate) / (1 - base))).otherwise(0)
    told = counted.where((rate >= MIN_PRECISION) & (evidence > least)).select("feature")
    candidates = np.unique(np.concatenate([_lexicon(), np.array([r["feature"] for r in told.collect()], np.int64)]))

    texts = rows.select("toxic", F.array_intersect("features", F.lit(candidates.tolist())).alias("votes")).toPandas()
    votes = np.zeros((len(texts), len(candidates)), np.float32)
    for row, found in enumerate(texts["votes"]):
        votes[row, np.searchsorted(candidates, found)] = 1
    chosen = choose_voters(votes, texts["toxic"].to_numpy(), base, least, np.isin(candidates, _lexicon()))
    voters, votes = candidates[chosen], votes[:, chosen].astype(np.float64)
    labels = infer_labels(votes, base)
    weights, bias = _train(votes, labels)
    return ToxicityModel(voters, weights, bias)


def choose_voters(votes: np.ndarray, toxic: np.ndarray, base: float, least: float, given: np.ndarray) -> np.ndarray:
    """Add candidates to the `given` voters as long as texts that few voters fire on speak for them.

    A candidate's evidence is the log-likelihood ratio of the toxic share of its texts against the
    overall share. Words that merely accompany an insult, as in copies of one text, gain none once
    enough voters fire there.
    """
    chosen = given.copy()
    covered = votes[:, chosen].sum(axis=1)
    clean = votes[toxic == 0].sum(axis=0)
    while True:
        hits = votes[(toxic == 1) & (covered < COVER)].sum(axis=0)
        rate = hits / np.maximum(hits + clean, 1)
        evidence = hits * np.log(np.maximum(rate, 1e-9) / base) + clean * np.log(np.maximum(1 - rate, 1e-9) / (1 - base))
        evidence[chosen | (rate < MIN_PRECISION)] = 0
        best = int(np.argmax(evidence))
        if evidence[best] <= least:
            return np.flatnonzero(chosen)
        chosen[best] = True
        covered += votes[:, best]


def infer_labels(votes: np.ndarray, base: float) -> np.ndarray:
    """The chance that each row is toxic, from the votes (rows x voters, 0 or 1) and the share of toxic rows.

    The true label is hidden, a voter is right with an accuracy of its own when it fires, and says
    nothing when it does not. Accuracies are estimated by expectation maximisation from how voters
    agree, starting from the belief that nine in ten votes are right. Voters that still agree once
    the label is known, like a word and its stem, are counted together as one.
    """
    voted = votes.any(axis=1)
    fired = votes[voted]
    chance = np.full(len(fired), 0.9)
    for _ in range(ROUNDS if len(fired) else 0):
        accuracy = (chance @ fired + 9) / (fired.sum(axis=0) + 10)
        rest = fired - np.outer(chance, chance @ fired / chance.sum())
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        agree = rest.T @ rest / len(rest) / np.outer(spread, spread)
        weight = np.log(accuracy / (1 - accuracy)) / np.maximum(1, np.where(agree > 0.5, agree, 0).sum(axis=0))
        overall = np.clip(chance.mean(), 0.01, 0.99)
        chance = 1 / (1 + np.exp(-np.clip(fired @ weight + np.log(overall / (1 - overall)), -30, 30)))
    out = np.full(len(votes), base / 10)
    out[voted] = chance
    return out


def _train(votes: np.ndarray, labels: np.ndarray, rounds: int = 50, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method.

    Where rows leave a weight open, as that of an insult never seen alone, it follows the voter's own
    record. A voter that never fired weighs 2, too little to decide alone.
    """
    rows = np.column_stack([votes, np.ones(len(votes))])
    usual = np.append(2 + np.log((labels @ votes + 1) / ((1 - labels) @ votes + 1)), -3.0)
    weights = usual.copy()
    for _ in range(rounds if len(votes) else 0):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) / len(rows) + penalty * (weights - usual)
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows / len(rows) + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        largest = np.abs(step).max()
        weights -= step / max(1.0, largest)
        if largest < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the chance from 0 to 1 that the text is toxic. Returns doc_id and score, a row per row.

    Whole texts are read. Null and empty texts score as texts without any telling word.
    """
    ship_package(docs.sparkSession)
    features = model.features.view(np.uint64)
    order = np.argsort(features)
    features, weights = features[order], model.weights[order]
    coarse = np.zeros(1 << 16, bool)
    coarse[(features >> np.uint64(48)).astype(np.int64)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in text_runs(batch.column("text"), between=BETWEEN_LETTERS):
                owner, hashes = _features(words)
                likely = np.flatnonzero(coarse[(hashes >> np.uint64(48)).astype(np.int64)])
                place = np.minimum(np.searchsorted(features, hashes[likely]), len(features) - 1)
                hit = features[place] == hashes[likely]
                # A word counts once however often a text repeats it.
                found = np.unique(owner[likely[hit]] * len(features) + place[hit])
                total = np.bincount(found // len(features), weights[found % len(features)], len(words)) + model.bias
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(words)), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                    ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
