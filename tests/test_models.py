"""Model operators on small synthetic tables: isolation forest, TreeSHAP, AUC."""

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from flowsentry.operators import evaluation as E
from flowsentry.operators import iforest as IF


def test_isolation_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 3))
    x[:5] = 40.0  # planted extreme rows
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, a double, b double, c double")
    nodes, psi = IF.fit_forest(df, ["a", "b", "c"], trees=50, max_samples=128, seed=1)
    forest = IF.collect_forest(nodes, psi)
    scored = IF.score_rows(df, forest, ["a", "b", "c"])
    thr = IF.outlier_threshold(scored, 0.1)
    s = scored.orderBy("anomaly_score").collect()
    assert {r["id"] for r in s[:5]} == set(range(5))
    assert all(-1 <= r["anomaly_score"] < 0 for r in s)
    share = sum(r["anomaly_score"] < thr for r in s) / len(s)
    assert 0.09 <= share <= 0.11
    again = IF.collect_forest(IF.fit_forest(df, ["a", "b", "c"], trees=50, max_samples=128, seed=1)[0], psi)
    assert np.allclose(again.score(x), forest.score(x))


def _brute_shap(ens, x, k):
    """Shapley values of the path-dependent expectation by enumerating feature subsets."""
    def value(subset):
        total = 0.0
        for t in ens.trees:
            def walk(node):
                f = t["feat"][node]
                if f < 0:
                    return t["pred"][node]
                l, r = t["left"][node], t["right"][node]
                if f in subset:
                    return walk(l if x[f] <= t["thr"][node] else r)
                cl, cr = t["cover"][l], t["cover"][r]
                return (cl * walk(l) + cr * walk(r)) / (cl + cr)
            total += t["weight"] * walk(0)
        return total

    phi = np.zeros(k)
    for i in range(k):
        others = [j for j in range(k) if j != i]
        for size in range(k):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(k - size - 1) / math.factorial(k)
                phi[i] += w * (value(set(s) | {i}) - value(set(s)))
    return phi


def test_auc_matches_pairwise_definition(spark):
    rng = np.random.default_rng(3)
    rows = [(float(rng.integers(0, 5)), int(rng.integers(0, 2)), "g") for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, label int, g string")
    got = E.auc_by_group(df, ["g"], "score", "label").first()["auc"]
    pos = [s for s, l, _ in rows if l == 1]
    neg = [s for s, l, _ in rows if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert abs(got - wins / (len(pos) * len(neg))) < 1e-12


def test_classification_metrics_law(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (1, 1)], "label int, prediction int")
    m = E.classification_metrics(df).first()
    assert m["accuracy"] == 0.8 and abs(m["recall"] - m["accuracy"]) < 1e-12
    assert E.confusion_matrix(df).agg(F.sum("count")).first()[0] == 5
