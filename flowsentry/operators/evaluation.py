"""Evaluation of binary classifiers on labelled, scored tables.

All metrics derive from the four confusion counts, computed in one aggregation, so
evaluating a model costs one scan of its scored table whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions.common import round_half_up


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """n and the four cells c<actual><predicted> for classes 0 and 1 (per group)."""
    by = list(by or [])
    a, p = F.col(label), F.col(prediction)
    grouped = scored.groupBy(*by) if by else scored
    return grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((a == 0) & (p == 0)).alias("c00"),
        F.count_if((a == 0) & (p == 1)).alias("c01"),
        F.count_if((a == 1) & (p == 0)).alias("c10"),
        F.count_if((a == 1) & (p == 1)).alias("c11"),
    )


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row per (actual, predicted) in {0,1}^2, zero-filled."""
    cells = F.array(
        *[
            F.struct(F.lit(x).alias("actual"), F.lit(y).alias("predicted"), F.col(f"c{x}{y}").alias("count"))
            for x in (0, 1)
            for y in (0, 1)
        ]
    )
    return confusion_counts(scored, label, prediction).select(F.inline(cells))


def _safe(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _per_class(cls: int) -> tuple[Column, Column, Column, Column]:
    """precision, recall, F1 and support of one class from the confusion cells."""
    other = 1 - cls
    tp = F.col(f"c{cls}{cls}")
    predicted = tp + F.col(f"c{other}{cls}")
    actual = tp + F.col(f"c{cls}{other}")
    precision = _safe(tp.cast("double"), predicted)
    recall = _safe(tp.cast("double"), actual)
    f1 = F.when(precision + recall > 0, F.lit(2.0) * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return precision, recall, f1, actual


def metric_columns() -> list[Column]:
    """accuracy and support-weighted precision, recall and F1 over classes 0 and 1."""
    n = F.col("n")
    p0, r0, f0, s0 = _per_class(0)
    p1, r1, f1, s1 = _per_class(1)

    def weighted(x0: Column, x1: Column) -> Column:
        return _safe(x0 * s0 + x1 * s1, n)

    return [
        _safe((F.col("c00") + F.col("c11")).cast("double"), n).alias("accuracy"),
        weighted(p0, p1).alias("precision"),
        weighted(r0, r1).alias("recall"),
        weighted(f0, f1).alias("f1"),
    ]


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    counts = confusion_counts(scored, label, prediction, by)
    return counts.select(*by, F.col("n").alias("rows"), *metric_columns())


def class_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted averages."""
    counts = confusion_counts(scored, label, prediction)
    p0, r0, f0, s0 = _per_class(0)
    p1, r1, f1, s1 = _per_class(1)
    n = F.col("n")

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.cast("long").alias("support")
        )

    def weighted(x0, x1):
        return _safe(x0 * s0 + x1 * s1, n)

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    )
    return counts.select(F.inline(rows))


def detection_rate(scored: DataFrame, category: str = "attack_cat", label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per attack category (label 1 rows): total, detected, missed and percent detected."""
    attacks = scored.filter(F.col(label) == 1)
    agg = attacks.groupBy(category).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col(prediction) == 1).alias("detected")
    )
    return agg.select(
        category,
        "total",
        "detected",
        (F.col("total") - F.col("detected")).alias("missed"),
        round_half_up(F.lit(100.0) * F.col("detected") / F.col("total"), 1).alias("pct"),
    )


def alert_thresholds(scored: DataFrame, step: int = 5) -> DataFrame:
    """What alerts would be right and wrong if only verdicts from some percentage of confidence on raised one.

    `scored` has label, verdict and confidence. One row per threshold from 0 to 100: hits and false alarms
    (alerts on attacks and on normal flows), missed and quiet (attacks and normal flows without one),
    precision, recall and F1, and whether F1 is the highest (on ties, of the lowest threshold).
    """
    attack = F.col("label") == 1
    thresholds = range(0, 101, step)

    def alerts(t: int) -> Column:
        return (F.col("verdict") == "Attack") & (100 * F.col("confidence") >= t)

    # All thresholds are counted in one pass, which leaves one row.
    counts = [c for t in thresholds for c in (F.count_if(attack & alerts(t)).alias(f"hits{t}"), F.count_if(~attack & alerts(t)).alias(f"false{t}"))]
    total = scored.agg(F.count_if(attack).alias("attacks"), F.count_if(~attack).alias("normal"), *counts)
    rows = total.select("attacks", "normal", F.inline(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"hits{t}").alias("hits"), F.col(f"false{t}").alias("false_alarms")) for t in thresholds])))
    rows = rows.select("threshold", "hits", "false_alarms", (F.col("attacks") - F.col("hits")).alias("missed"),
                       (F.col("normal") - F.col("false_alarms")).alias("quiet"))
    hits, false, missed = F.col("hits"), F.col("false_alarms"), F.col("missed")
    rows = rows.withColumns({
        "precision": _safe(hits.cast("double"), hits + false), "recall": _safe(hits.cast("double"), hits + missed),
        "f1": _safe(2.0 * hits, 2 * hits + false + missed)})
    best = F.row_number().over(Window.orderBy(F.desc("f1"), "threshold")) == 1
    return rows.withColumn("is_best", best)


def auc_by_group(scored: DataFrame, group: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Rank-sum AUC per group: P(random attack scores above random normal), ties count half.

    Rows are first collapsed to (group, score) with positive and negative counts; the
    negatives below each score come from a distributed running sum over the sorted
    scores, so no task has to hold a whole group.
    """
    from flowsentry.operators.frames import running_sum_before

    per_score = scored.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    ranked = running_sum_before(per_score, group, score, "neg", "neg_below")
    agg = ranked.groupBy(*group).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))).alias("wins"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return agg.select(*group, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("wins") / (F.col("P") * F.col("N"))).alias("auc"))
