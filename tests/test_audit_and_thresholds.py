"""Connection counts, log audits and alert thresholds against plain Python. All rows are made up for these tests."""

import random
from datetime import datetime, timedelta, timezone

from flowsentry.operators.connections import SHARED, connection_counts
from flowsentry.operators.evaluation import alert_thresholds

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_connection_counts_across_blocks(spark):
    chance = random.Random(4)
    rows = [(i, START + timedelta(seconds=chance.randrange(300)), chance.choice(["http", "-", None]),
             chance.choice(["a", "a", "a", "b", None]), chance.choice(["x", "y"])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, event_time timestamp, service string, source_ip string, destination_ip string")
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    place = {"service": 2, "source_ip": 3, "destination_ip": 4}
    want = {}
    for k, row in enumerate(ordered):
        recent = ordered[max(0, k - 9): k + 1]
        values = {name: [place[c] for c in shared] for name, shared in SHARED.items()}
        want[row[0]] = tuple(None if any(row[c] is None for c in cs) else sum(all(r[c] == row[c] for c in cs) for r in recent)
                             for cs in values.values())
    # Blocks smaller than, equal to and larger than what a window reaches over.
    for block_rows in (10, 37, 1000):
        found = {r["id"]: tuple(r)[1:] for r in connection_counts(df, 10, block_rows).collect()}
        assert found == want


def test_alert_thresholds(spark):
    chance = random.Random(5)
    rows = [(chance.randrange(2), chance.choice(["Attack", "Normal"]), chance.choice([0.0, 0.35, 0.7, 0.85, 1.0, chance.random()]))
            for _ in range(300)]
    found = alert_thresholds(spark.createDataFrame(rows, "label int, verdict string, confidence double")).orderBy("threshold").collect()
    assert [r["threshold"] for r in found] == list(range(0, 101, 5))
    for r in found:
        alerts = [label for label, verdict, c in rows if verdict == "Attack" and 100 * c >= r["threshold"]]
        hits, attacks = sum(alerts), sum(label for label, _, _ in rows)
        assert (r["hits"], r["false_alarms"], r["missed"]) == (hits, len(alerts) - hits, attacks - hits)
        assert r["quiet"] == len(rows) - attacks - r["false_alarms"]
        assert abs(r["f1"] - 2 * hits / (len(alerts) + attacks)) < 1e-12
    best = max(found, key=lambda r: (r["f1"], -r["threshold"]))
    assert [r["threshold"] for r in found if r["is_best"]] == [best["threshold"]]
    empty = alert_thresholds(spark.createDataFrame([], "label int, verdict string, confidence double")).collect()
    assert len(empty) == 21 and all(r["f1"] == r["precision"] == 0 for r in empty)
