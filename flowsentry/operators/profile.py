"""Dataset profiling of the flow table: column profile, numeric summaries, histograms,
category counts, quantiles and correlations.

Each profile is a single scan with map-side partial aggregation. Wide summaries (one
aggregate per column or per column pair) are computed in one `agg` and then turned into
rows with `inline`, so the table is read once however many columns it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.functions.common import round_half_up
from flowsentry.operators.frames import attach_scalars, bounded_broadcast
from flowsentry.operators.quantiles import approx_quantiles as _approx
from flowsentry.operators.quantiles import column_quantiles, long_values


def _valid(col: str, dtype) -> Column:
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _clean(col: str) -> Column:
    """The column as double with NaN turned into null."""
    c = F.col(col).cast("double")
    return F.when(~F.isnan(c), c)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column in stored order: position, type, non-null (not NaN) and missing counts."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_valid(f.name, f.dataType)).alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"__nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.col("__rows").alias("total_rows"), F.inline(rows)).select(
        "position",
        "column_name",
        "data_type",
        "non_null",
        (F.col("total_rows") - F.col("non_null")).alias("missing"),
        (F.col("total_rows") > F.col("non_null")).alias("any_missing"),
        "total_rows",
    )


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each numeric column."""
    qs, info = column_quantiles(df, columns, [0.25, 0.5, 0.75])
    q = {(r["feature"], r["prob"]): r["value"] for r in qs.collect()}
    rows = [
        (
            c,
            info[c]["count"],
            info[c]["mean"],
            info[c]["std"] if info[c]["count"] >= 2 else None,
            info[c]["min"],
            q.get((c, 0.25)),
            q.get((c, 0.5)),
            q.get((c, 0.75)),
            info[c]["max"],
        )
        for c in columns
    ]
    return df.sparkSession.createDataFrame(
        rows,
        "feature string, count long, mean double, std double, min double, q25 double, q50 double, q75 double, max double",
    )


def histograms(df: DataFrame, columns: list[str], bins: int = 25) -> DataFrame:
    """Equal-width histogram of each numeric column; the maximum lands in the last bin.

    Bounds come from one aggregate (one row per column, broadcast); every value is then
    binned with arithmetic and counted, and a per-column spine of `bins` rows zero-fills
    empty bins.
    """
    values = long_values(df, columns)
    bounds = values.groupBy("feature").agg(F.min("value").alias("lo_v"), F.max("value").alias("hi_v"))
    width = (F.col("hi_v") - F.col("lo_v")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("value") - F.col("lo_v")) / width).cast("int")
    b = bounded_broadcast(bounds)
    binned = values.join(b, "feature").select(
        "feature",
        F.when(F.col("hi_v") == F.col("lo_v"), F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).alias("bin"),
    )
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    spine = bounds.select(
        "feature",
        "lo_v",
        "hi_v",
        F.explode(
            F.when(F.col("hi_v") == F.col("lo_v"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))
        ).alias("bin"),
    )
    lower = F.when(F.col("hi_v") == F.col("lo_v"), F.col("lo_v")).otherwise(F.col("lo_v") + F.col("bin") * width)
    upper = F.when(F.col("hi_v") == F.col("lo_v"), F.col("lo_v")).otherwise(F.col("lo_v") + (F.col("bin") + 1) * width)
    return spine.join(counts, ["feature", "bin"], "left").select(
        "feature",
        F.col("bin").cast("int"),
        lower.alias("lower"),
        upper.alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def category_counts(df: DataFrame, column: str) -> DataFrame:
    """Each distinct stored value (null included) with its count, share and the distinct total."""
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    totals = counts.agg(F.sum("count").alias("__total"), F.count(F.lit(1)).alias("n_distinct"))
    return attach_scalars(counts, totals).select(
        "value",
        "count",
        round_half_up(F.lit(100.0) * F.col("count") / F.col("__total"), 2).alias("pct"),
        "n_distinct",
    )


def quantiles(df: DataFrame, columns: list[str], probs=(0.5, 0.97)) -> DataFrame:
    """Exact interpolated quantiles per column and probability (null for an empty column)."""
    qs, _ = column_quantiles(df, columns, list(probs))
    spine = df.sparkSession.createDataFrame(
        [(c, float(p)) for c in columns for p in probs], "feature string, prob double"
    )
    return spine.join(qs, ["feature", "prob"], "left").select("feature", "prob", "value")


def approx_quantiles(df: DataFrame, columns: list[str], probs=(0.5, 0.97), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles, each an observed value within n/accuracy ranks of p*n."""
    values = long_values(df, columns)
    q = _approx(values, list(probs), accuracy)
    spine = df.sparkSession.createDataFrame(
        [(c, float(p)) for c in columns for p in probs], "feature string, prob double"
    )
    return spine.join(q, ["feature", "prob"], "left").select("feature", "prob", "value")


def _comoments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairwise-complete co-moments (i, j, n, sum_i, sum_j, sq_i, sq_j, prod) of all column pairs.

    Each partition turns its rows into a dense block and computes the masked Gram
    matrices with numpy (values are shifted by the column means first, so the sums stay
    well conditioned); Spark then adds the per-partition matrices per (i, j).
    """
    import numpy as np
    import pandas as pd

    from flowsentry.session import ship_package

    ship_package(df.sparkSession)
    means_row = df.agg(*[F.avg(_clean(c)).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    shift = np.array([means_row[f"m{i}"] or 0.0 for i in range(len(columns))], dtype="float64")
    k = len(columns)

    def block(batches):
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            xc = np.where(m, x - shift, 0.0)
            mf = m.astype("float64")
            part = (mf.T @ mf, xc.T @ mf, (xc * xc).T @ mf, xc.T @ xc)
            acc = part if acc is None else tuple(a + b for a, b in zip(acc, part))
        if acc is None:
            return
        n, s, q, p = acc
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame(
            {
                "i": ii.ravel(),
                "j": jj.ravel(),
                "n": n.ravel(),
                "si": s.ravel(),
                "sj": s.T.ravel(),
                "qi": q.ravel(),
                "qj": q.T.ravel(),
                "p": p.ravel(),
            }
        )

    schema = "i long, j long, n double, si double, sj double, qi double, qj double, p double"
    cols = [_clean(c).alias(f"v{i}") for i, c in enumerate(columns)]
    parts = df.select(*cols).mapInPandas(block, schema)
    return parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "si", "sj", "qi", "qj", "p")])


def _r_from_moments() -> Column:
    n = F.col("n")
    cov = F.col("p") - F.col("si") * F.col("sj") / n
    vi = F.col("qi") - F.col("si") * F.col("si") / n
    vj = F.col("qj") - F.col("sj") * F.col("sj") / n
    # Relative tolerance for "no variation": a constant column gives vi == 0 up to rounding.
    tiny_i = vi <= F.lit(1e-12) * F.greatest(F.col("qi"), F.lit(1e-300))
    tiny_j = vj <= F.lit(1e-12) * F.greatest(F.col("qj"), F.lit(1e-300))
    r = cov / F.sqrt(vi * vj)
    return F.when((n >= 2) & ~tiny_i & ~tiny_j & (vi > 0) & (vj > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, pairwise over rows where both are present."""
    names = F.array(*[F.lit(c) for c in columns])
    mom = _comoments(df, columns)
    return mom.select(
        F.element_at(names, (F.col("i") + 1).cast("int")).alias("col_a"),
        F.element_at(names, (F.col("j") + 1).cast("int")).alias("col_b"),
        _r_from_moments().alias("r"),
    )


def target_correlations(df: DataFrame, columns: list[str], target: str = "label", k: int = 10) -> DataFrame:
    """Top k columns by signed Pearson r with the target, after a rank-0 row for the target."""
    from flowsentry.operators.frames import top_k

    names = F.array(*[F.lit(c) for c in columns])
    mom = _comoments(df, columns + [target]).filter((F.col("j") == len(columns)) & (F.col("i") < len(columns)))
    rs = mom.select(F.element_at(names, (F.col("i") + 1).cast("int")).alias("feature"), _r_from_moments().alias("r"))
    ranked = top_k(rs.filter(F.col("r").isNotNull()), k, [F.col("r").desc(), F.col("feature").asc()])
    head = df.sparkSession.createDataFrame([(0, target, 1.0)], "rank int, feature string, r double")
    return head.unionByName(ranked.select(F.col("rank").cast("int"), "feature", "r"))
