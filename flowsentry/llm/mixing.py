"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.frames import running_total, stored
from flowsentry.operators.frames import bounded_broadcast

# Rough size of a token in UTF-8 bytes, for counting without a tokenizer.
BYTES_PER_TOKEN = 4
# Exponents tried at once in each round of the search, and rounds.
STEPS = 16
ROUNDS = 6


def mixing_exponent(sources: DataFrame, max_repeats: float, target_entropy: float | None = None) -> float:
    """The exponent that the token shares of `sources` (column tokens) are raised to.

    Exponent 1 keeps the shares and 0 makes all sources equal. With `target_entropy`, a share of
    the greatest possible entropy, the result is the largest exponent whose weights reach it; it is
    searched by cutting the interval into STEPS parts per round, each round one aggregate over the
    sources. In any case the exponent is not so low that a source is repeated more than
    `max_repeats` times while another is read once; for power weights that limit has a closed form.
    """
    logs = sources.where("tokens > 0").select(F.log(F.col("tokens").cast("double")).alias("x"))
    least, most, n = logs.agg(F.min("x"), F.max("x"), F.count("*")).first()
    if not n or least == most:
        return 1.0
    by_repeats = max(0.0, 1 - math.log(max_repeats) / (most - least))
    if target_entropy is None:
        return by_repeats

    def reaches(exponents: list[float]) -> list[bool]:
        x = F.col("x") - F.lit(most)
        sums = logs.agg(*[F.sum(F.exp(x * a) * f) for a in exponents for f in (F.lit(1.0), x)]).first()
        entropies = [math.log(z) - a * t / z for a, z, t in zip(exponents, sums[::2], sums[1::2])]
        return [h >= target_entropy * math.log(n) - 1e-12 for h in entropies]

    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / STEPS for k in range(STEPS + 1)]
        best = max((k for k, ok in enumerate(reaches(tried)) if ok), default=0)
        low, high = tried[best], tried[min(best + 1, STEPS)]
    return max(by_repeats, low)


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None,
                budget_tokens: int | None = None, block_tokens: int = 4_000_000) -> DataFrame:
    """Deal documents into blocks that all hold their sources in the same, flattened proportions.

    `docs` needs the columns doc_id, source and tokens. A source's weight is its share of all tokens
    raised to `mixing_exponent`. Each source is put into a pseudo-random order and read from its
    start, again and again, until its part of `budget_tokens` is full; the default budget is the
    smallest that reads every document at least once. A block takes the same number of tokens of a
    source as every other block, to within a document.

    Returns the rows of `docs` once per reading, with the columns copy (0 for the first reading),
    block and place, which orders a block's documents at random; they replace columns of these names. Rows without a source are one
    source. A row without tokens counts as one token. Repeated rows are read like any others.
    """
    tokens = F.greatest(F.coalesce("tokens", F.lit(1)), F.lit(1)).cast("long")
    kept = [tokens.alias(c) if c == "tokens" else F.col(c) for c in docs.columns if c not in ("copy", "block", "place")]
    docs = docs.select(F.struct(*kept).alias("row"), "doc_id", "source", tokens.alias("tokens"))
    sources = stored(docs.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    power = F.pow(F.col("tokens").cast("double"), F.lit(mixing_exponent(sources, max_repeats, target_entropy)))
    # The largest tokens / power belongs to the source that is read once under the default budget.
    total, once = sources.agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    scale = (budget_tokens / total if budget_tokens else once) if total else 0.0
    rate = block_tokens / (total * scale) if total else 1.0
    quotas = sources.select(F.col("source").alias("of"), F.col("tokens").alias("size"), F.round(power * scale).alias("quota"))

    placed = running_total(docs, "source", F.col("tokens"), [F.col("doc_id")], "before")
    rows = placed.select("row", "before").join(bounded_broadcast(quotas), F.col("row.source").eqNullSafe(F.col("of")))
    readings = F.ceil((F.col("quota") - F.col("before")) / F.col("size")).cast("int")
    rows = rows.where(readings > 0).withColumn("copy", F.explode(F.sequence(F.lit(0), readings - 1)))
    start = F.col("before") + F.col("copy").cast("long") * F.col("size")
    return rows.select("row.*", "copy", F.floor(start / (F.col("quota") * rate)).alias("block"),
                       F.xxhash64(F.lit(3), "row.doc_id", "copy").alias("place"))


def estimated_tokens(text: Column) -> Column:
    """A text's tokens, estimated from its bytes; 0 for a null text."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0))
