"""Queries without reference SQL, checked against their stated bounds or a plain-Python
computation over the same rows."""

import json
import os

import numpy as np
import pyarrow.parquet as pq

from flowsentry.plans import alert_jobs, flow_jobs, prediction_jobs
from flowsentry.schemas import FLOW_FEATURES, NUMERIC_FEATURES


def test_approx_kpis_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = alert_jobs.alert_kpis(spark, folder).first()
    approx = alert_jobs.approx_alert_kpis(spark, folder).first()
    for c in ("total", "high_critical", "resolved", "active", "last_24h"):
        assert approx[c] == exact[c]
    assert abs(approx["sources"] - exact["sources"]) <= 0.05 * exact["sources"]


def test_approx_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    table = pq.read_table(os.path.join(folder, "flow_records.parquet"), columns=NUMERIC_FEATURES).to_pandas()
    for r in flow_jobs.approx_quantiles(spark, folder).collect():
        vals = table[r["feature"]].dropna().to_numpy()
        vals = vals[~np.isnan(vals)]
        if len(vals) == 0:
            assert r["value"] is None
            continue
        n = len(vals)
        assert r["value"] in set(vals.tolist())
        lo, hi = np.sum(vals < r["value"]), np.sum(vals <= r["value"])
        target = r["prob"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_feature_contributions_match_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {(r["id"], r["rank"]): r for r in prediction_jobs.feature_contributions(spark, folder).collect()}
    log = pq.read_table(os.path.join(folder, "prediction_log.parquet")).to_pylist()
    want = {}
    for row in log:
        if row["prediction_result"] not in ("Attack", "Normal"):
            continue
        try:
            top = json.loads(row["shap_values"])
        except (TypeError, ValueError):
            continue
        if not isinstance(top, list) or not top:
            continue
        try:
            vec = json.loads(row["features_data"])
        except (TypeError, ValueError):
            vec = None
        for k, entry in enumerate(top[:15], start=1):
            imp = entry.get("importance")
            contrib = None if imp is None else (imp if row["prediction_result"] == "Attack" else -imp)
            pos = FLOW_FEATURES.index(entry["feature"]) if entry.get("feature") in FLOW_FEATURES else None
            value = float(vec[pos]) if isinstance(vec, list) and pos is not None and pos < len(vec) else None
            want[(row["id"], k)] = (entry.get("feature"), value, contrib)
    assert set(got) == set(want)
    for key, (feature, value, contrib) in want.items():
        r = got[key]
        assert r["feature"] == feature and r["value"] == value and r["contribution"] == contrib
        assert r["direction"] == ("Attack" if contrib is not None and contrib > 0 else "Normal")
