"""Exact and approximate quantiles of many columns at once.

Exact quantiles use linear interpolation at position h = (n - 1) p of the ascending
values. Spark's `percentile` aggregate is exact but merges a count per distinct value in
one buffer, which does not survive heavy-tailed columns at scale. Here the exact answer
is found by selection instead:

1. `percentile_approx` brackets each target rank with values lo <= v_floor(h) and
   hi >= v_ceil(h) (its rank error is bounded by n / accuracy, so the bracket is widened
   by a few multiples of that; the accuracy grows with n so the bracket stays small);
2. one pass counts the values below lo as one, and the values inside [lo, hi] per distinct
   value, so that a value that fills most of a column is one row;
3. running totals of these counts are the ranks, where the two neighbours of h are read off.

If a bracket misses (which the error bound rules out, but floating data may surprise),
that (column, p) is recomputed with an unbounded bracket, so the result stays exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows ranked exactly per (column, p) are about 6 n / accuracy; the accuracy is chosen
# from the row count so that this band stays near BAND_ROWS rows.
BAND_ROWS = 200_000
MIN_ACCURACY, MAX_ACCURACY = 10_000, 1_000_000


def long_values(df: DataFrame, columns: list[str], key_cols: list[str] | None = None) -> DataFrame:
    """(feature, value) rows of the non-null, non-NaN values of `columns`."""
    key_cols = list(key_cols or [])
    stacked = df.select(
        *key_cols,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("kv"),
    ).select(*key_cols, "kv.feature", "kv.value")
    return stacked.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def _accuracy(rows: int) -> int:
    return int(min(MAX_ACCURACY, max(MIN_ACCURACY, math.ceil(6 * rows / BAND_ROWS))))


def exact_quantiles(values: DataFrame, probs: list[float], group: str = "feature", counts: dict | None = None) -> DataFrame:
    """Exact interpolated quantiles of `value` per `group` for each p in `probs`.

    `values` holds (group, value) rows without nulls or NaN; `counts` is their number per group, if
    it is known already. Returns (group, prob, value); groups with no values are absent. Only
    per-(group, p) summaries reach the driver.
    """
    spark = values.sparkSession
    if counts is None:
        counts = {r[0]: r[1] for r in values.groupBy(group).agg(F.count(F.lit(1))).collect()}
    if not counts:
        return spark.createDataFrame([], f"{group} string, prob double, value double")
    accuracy = _accuracy(max(counts.values()))
    margin = 3.0 / accuracy
    probes = sorted({min(1.0, max(0.0, p + s)) for p in probs for s in (-margin, margin)})
    bounds = []
    for g, qs in values.groupBy(group).agg(F.percentile_approx("value", probes, accuracy)).collect():
        at = dict(zip(probes, qs))
        for p in probs:
            h = (counts[g] - 1) * p
            lo, hi = at[max(0.0, p - margin)], at[min(1.0, p + margin)]
            bounds.append((g, float(p), float(lo), float(hi), math.floor(h), math.ceil(h), h - math.floor(h)))
    found = _select(values, bounds, group).collect()
    done = {(r[0], r[1]) for r in found}
    missed = [(g, p, -math.inf, math.inf, *rest) for g, p, _, _, *rest in bounds if (g, p) not in done]
    if missed:
        found += _select(values, missed, group).collect()
    return spark.createDataFrame(found, f"{group} string, prob double, value double")


def _select(values: DataFrame, bounds: list[tuple], group: str) -> DataFrame:
    """Exact quantiles from the values inside each bracket; brackets that miss give no row."""
    brackets = values.sparkSession.createDataFrame(
        bounds, f"{group} string, prob double, lo double, hi double, k0 long, k1 long, frac double")
    inside = values.join(F.broadcast(brackets), group).filter(F.col("value") <= F.col("hi"))
    # Null stands for all values below the bracket and comes first.
    inside = inside.withColumn("value", F.when(F.col("value") >= F.col("lo"), F.col("value")))
    counted = inside.groupBy(group, "prob", "value", "k0", "k1", "frac").agg(F.count("*").alias("n"))
    up_to_value = Window.partitionBy(group, "prob").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.col("seen") - 1
    first = F.col("seen") - F.col("n")
    picked = counted.withColumn("seen", F.sum("n").over(up_to_value)).groupBy(group, "prob").agg(
        F.max(F.when(F.col("k0").between(first, last), F.col("value"))).alias("v0"),
        F.max(F.when(F.col("k1").between(first, last), F.col("value"))).alias("v1"),
        F.first("frac").alias("frac"),
    )
    value = F.when(F.col("frac") == 0, F.col("v0")).otherwise(F.col("v0") + (F.col("v1") - F.col("v0")) * F.col("frac"))
    return picked.filter(F.col("v0").isNotNull() & F.col("v1").isNotNull()).select(group, "prob", value.alias("value"))


def approx_quantiles(values: DataFrame, probs: list[float], accuracy: int = 10_000, group: str = "feature") -> DataFrame:
    """Approximate quantiles (rank error at most n / accuracy), always an observed value."""
    stats = values.groupBy(group).agg(F.percentile_approx("value", probs, accuracy).alias("qs"))
    return stats.select(group, F.posexplode("qs").alias("i", "value")).select(
        group, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("prob"), "value"
    )


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> tuple[DataFrame, dict]:
    """Exact interpolated quantiles of the numeric columns of a wide table, and their moments.

    Returns (feature, prob, value) rows and, for each column, its count, min, max, mean and sample
    deviation.
    """
    values = long_values(df, columns)
    stats = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    moments = dict.fromkeys(columns, dict(count=0, min=None, max=None, mean=None, std=None))
    moments |= {r["feature"]: r.asDict() for r in stats.collect()}
    counts = {c: m["count"] for c, m in moments.items() if m["count"]}
    return exact_quantiles(values, probs, counts=counts), moments
