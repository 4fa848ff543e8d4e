"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

Fitting: every tree draws psi = min(256, n) rows without replacement. Row r belongs to
tree t's sample when its seeded hash u(r, t) is among the psi smallest of that tree; a
first filter u < q keeps only a few hundred candidates per tree (q is sized from n so
that enough pass), and the rows are numbered per tree. If a tree ever gets fewer than psi
candidates the sampling is redone with q = 1, so the sample is always exact. Each tree
is then grown by `applyInPandas` on its own small sample.

Scoring: the forest (at most trees x (2 psi - 1) nodes) is broadcast to a
`mapInPandas` that walks all trees for a whole Arrow batch at once with numpy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flowsentry.operators.quantiles import exact_quantiles
from flowsentry.session import new_folder, ship_package

EULER_GAMMA = 0.5772156649
NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size long, depth int"


def average_path(m) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype="float64")
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def _uniform(id_col, tree, seed: int):
    """A seeded uniform number in [0, 1) per (row id, tree)."""
    h = F.xxhash64(id_col, tree, F.lit(seed))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def sample_trees(rows: DataFrame, trees: int, psi: int, n: int, seed: int) -> DataFrame:
    """(tree, u, id, features...) holding exactly psi rows per tree, stored so that all rows are gone through once."""
    slack = psi + 8.0 * math.sqrt(psi) + 16.0
    q = min(1.0, slack / max(n, 1))
    while True:
        lam = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: _uniform(F.col("id"), t, seed) < F.lit(q))
        cand = rows.select("*", F.explode(lam).alias("tree")).withColumn("u", _uniform(F.col("id"), F.col("tree"), seed))
        w = Window.partitionBy("tree").orderBy("u", "id")
        target = new_folder(rows.sparkSession, "forest-sample")
        cand.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= psi).drop("__rn").write.parquet(target)
        picked = rows.sparkSession.read.parquet(target)
        if q >= 1.0 or picked.groupBy("tree").count().filter(F.col("count") == psi).count() == trees:
            return picked
        q = 1.0


def _grow(pdf: pd.DataFrame, features: list[str], seed: int, height: int) -> pd.DataFrame:
    pdf = pdf.sort_values(["u", "id"])
    tree = int(pdf["tree"].iloc[0])
    x = pdf[features].to_numpy(dtype="float64")
    rng = np.random.default_rng([seed, tree])
    rows = []
    stack = [(np.arange(len(x)), 0, 0)]
    next_id = 1
    while stack:
        idx, depth, node = stack.pop()
        split = None
        if depth < height and len(idx) > 1:
            for f in rng.permutation(x.shape[1]):
                col = x[idx, f]
                lo, hi = col.min(), col.max()
                if hi > lo:
                    thr = rng.uniform(lo, hi)
                    split = (f, thr, col <= thr)
                    break
        if split is None:
            rows.append((tree, node, -1, 0.0, -1, -1, len(idx), depth))
            continue
        f, thr, go_left = split
        left, right = next_id, next_id + 1
        next_id += 2
        rows.append((tree, node, int(f), float(thr), left, right, len(idx), depth))
        stack.append((idx[~go_left], depth + 1, right))
        stack.append((idx[go_left], depth + 1, left))
    return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"])


def fit_forest(rows: DataFrame, features: list[str], trees: int = 100, max_samples: int = 256, seed: int = 42) -> tuple[DataFrame, int]:
    """Grow the forest on `rows` (id plus finite feature columns); returns (nodes, psi)."""
    n = rows.count()
    psi = min(max_samples, n)
    height = int(math.ceil(math.log2(max(psi, 2))))
    ship_package(rows.sparkSession)
    sample = sample_trees(rows.select("id", *features), trees, psi, n, seed)
    nodes = sample.groupBy("tree").applyInPandas(lambda pdf: _grow(pdf, features, seed, height), NODE_SCHEMA)
    return nodes, psi


class Forest:
    """Node arrays of a fitted forest, small enough to ship to every task."""

    def __init__(self, nodes: pd.DataFrame, psi: int):
        self.psi = int(psi)
        self.trees = []
        for _, t in nodes.groupby("tree"):
            t = t.sort_values("node")
            size = len(t)
            feat = np.zeros(size, dtype="int64")
            thr = np.zeros(size)
            child = np.zeros((size, 2), dtype="int64")
            leaf_path = np.zeros(size)
            ids, leaf = t["node"].to_numpy(), t["feature"].to_numpy() < 0
            feat[ids] = np.where(leaf, 0, t["feature"])
            thr[ids] = t["threshold"].to_numpy()
            # Leaves lead to themselves, so that every row takes the same number of steps.
            child[ids] = np.where(leaf[:, None], ids[:, None], t[["left", "right"]])
            leaf_path[ids] = t["depth"].to_numpy() + average_path(t["size"].to_numpy())
            self.trees.append((feat, thr, child.ravel(), leaf_path, int(t["depth"].max())))
        self.norm = float(average_path(np.array([self.psi]))[0]) or 1.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """-2^(-mean path / c(psi)) for each row of x (lower is stranger)."""
        total = np.zeros(len(x))
        values, start = x.ravel(), np.arange(len(x)) * x.shape[1]
        for feat, thr, child, leaf_path, depth in self.trees:
            node = np.zeros(len(x), dtype="int64")
            for _ in range(depth):
                node = child[2 * node + ~(values[start + feat[node]] <= thr[node])]
            total += leaf_path[node]
        return -np.power(2.0, -(total / len(self.trees)) / self.norm)


def collect_forest(nodes: DataFrame, psi: int) -> Forest:
    """Bring the node table to the driver (bounded by trees x (2 psi - 1) rows)."""
    return Forest(nodes.toPandas(), psi)


def score_rows(df: DataFrame, forest: Forest, features: list[str], out: str = "anomaly_score") -> DataFrame:
    """Append the anomaly score computed batch-wise in Python workers."""
    ship_package(df.sparkSession)
    schema = StructType(list(df.schema.fields) + [StructField(out, DoubleType())])
    bc = df.sparkSession.sparkContext.broadcast(forest)

    def run(batches):
        f = bc.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            pdf[out] = f.score(x) if len(pdf) else np.zeros(0)
            yield pdf

    return df.mapInPandas(run, schema)


def outlier_threshold(scored: DataFrame, contamination: float = 0.1, col: str = "anomaly_score") -> float:
    """The exact contamination-quantile (linear interpolation) of the training scores."""
    values = scored.select(F.lit("score").alias("feature"), F.col(col).alias("value"))
    row = exact_quantiles(values, [contamination]).first()
    return float(row["value"])
