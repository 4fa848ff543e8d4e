"""Quality rules for documents, and verdicts on the hosts they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.frames import stored
from flowsentry.llm.lines import SPACES
from flowsentry.operators.frames import attach_scalars, bounded_broadcast

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUPLICATE_LINES = 0.3
# Documents that the average of all hosts counts for in a host's rate, at least and at most.
LEAST_WEIGHT, MOST_WEIGHT = 5.0, 10_000.0
# A host is refused if more than this share of its documents is expected to fail.
MAX_FAILURE_RATE = 0.5


def _repeated_words(grams: Column) -> Column:
    """Sorted 3-word windows (hash, position) -> how many words lie in windows found twice or more."""
    n = F.size(grams)
    twice = F.zip_with(F.slice(grams, F.lit(1), n - 1), F.slice(grams, F.lit(2), n - 1),
                       lambda a, b: F.when(a["gram"] == b["gram"], F.array(a["at"], b["at"])))
    return F.sort_array(F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))


def text_measures(docs: DataFrame) -> DataFrame:
    """Measure every text: columns doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    and n_lines.

    Words are runs of characters other than ASCII white space. n_lines counts lines with a word, and
    n_dup_lines those of them that equal an earlier line; n_repeat_words counts the words inside 3-word windows that the text
    holds more than once. A null or blank text measures 0 throughout.
    """
    trimmed = F.trim("text", F.lit(SPACES))
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.trim(x, F.lit(SPACES)) != "")
    rows = docs.select(
        "doc_id", F.col("source").alias("host"),
        F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>")).alias("words"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))
    n = F.size("words") - 2
    windows = F.arrays_zip(*[F.slice("words", F.lit(k), n).alias(str(k)) for k in (1, 2, 3)])
    rows = rows.select(
        "doc_id", "host", "n_symbols", "n_lines", "n_dup_lines", F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.when(n > 1, F.transform(windows, lambda x: F.xxhash64(x))).alias("grams"))
    numbered = F.transform("grams", lambda g, i: F.struct(g.alias("gram"), i.alias("at")))
    rows = rows.withColumn("sorted", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), F.sort_array(numbered)))
    rows = rows.withColumn("at", _repeated_words(F.col("sorted")))
    m = F.size("at")
    steps = F.zip_with(F.slice("at", F.lit(1), m - 1), F.slice("at", F.lit(2), m - 1), lambda a, b: F.least(b - a, F.lit(3)))
    repeated = F.aggregate(steps, F.lit(3), lambda total, x: total + x)
    counts = {"n_words": F.col("n_words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
              "n_dup_lines": F.col("n_dup_lines"), "n_repeat_words": repeated, "n_lines": F.col("n_lines")}
    return rows.select("doc_id", "host", *[F.coalesce(c, F.lit(0)).cast("long").alias(k) for k, c in counts.items()])


def judge_documents(docs: DataFrame) -> DataFrame:
    """Judge documents by their own text and by the record of their host (column source).

    A document fails by itself (base_failed) if it has fewer than 50 words, or if more than half
    of them lie in repeated 3-word windows. These failures, and texts full of symbols or of
    repeated lines, are counted per host. A host's failure rate is drawn towards the average of all
    hosts by a beta prior fitted to the hosts' rates, so that a few documents decide little; a host
    whose rate stays above MAX_FAILURE_RATE is refused with all its documents.

    Returns one row per input row: doc_id, the measures of `text_measures`, base_failed, host_rate
    and kept. Documents without a source are judged together as one host.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = stored(text_measures(docs).withColumn("base_failed", base_failed))
    failed = (F.col("base_failed") | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
              | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines")))
    hosts = stored(measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(failed.cast("long")).alias("failures")))
    joined = measured.join(bounded_broadcast(host_rates(hosts)), F.col("host").eqNullSafe(F.col("judged_host")), "left")
    return joined.drop("host", "judged_host", "n_lines").withColumn(
        "kept", ~F.col("base_failed") & (F.col("host_rate") <= MAX_FAILURE_RATE))


def host_rates(hosts: DataFrame) -> DataFrame:
    """Shrink failure rates (columns host, n, failures) by a beta prior: columns judged_host, host_rate.

    The prior's mean is the failure rate of all documents. Its weight follows from how far the hosts' rates
    lie apart, by the method of moments: hosts count by their documents, and what chance alone makes
    of so few documents is taken off. Without a difference left, as among hosts of one document each, the
    weight is MOST_WEIGHT, so that every host is judged by the average.
    """
    n, k = F.col("n"), F.col("failures")
    mean = F.sum(k) / F.sum(n)
    sums = attach_scalars(hosts, hosts.agg(mean.alias("mean"))).agg(
        F.first("mean").alias("mean"), F.sum(n * F.pow(k / n - F.col("mean"), F.lit(2))).alias("spread"), F.sum(n).alias("total"),
        F.sum(n.cast("double") * n).alias("squares"), (F.count("*") - 1).alias("others"))
    chance = F.col("mean") * (1 - F.col("mean"))
    beyond = F.col("spread") - chance * F.col("others")
    room = chance * (F.col("total") - F.col("squares") / F.col("total") - F.col("others"))
    weight = F.when((beyond > 0) & (room > 1e-9), F.least(F.greatest(room / beyond - 1, F.lit(LEAST_WEIGHT)), F.lit(MOST_WEIGHT)))
    prior = sums.select("mean", F.coalesce(weight, F.lit(MOST_WEIGHT)).alias("weight"))
    shrunk = (k + F.col("mean") * F.col("weight")) / (n + F.col("weight"))
    return attach_scalars(hosts, prior).select(F.col("host").alias("judged_host"), shrunk.alias("host_rate"))
