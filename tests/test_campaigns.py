"""Daily alert figures: exact counts, merged source sketches, and figures brought up to date. Alerts are made up for these tests."""

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from flowsentry.operators import campaigns as C
from flowsentry.plans import campaign_jobs
from flowsentry.sources import tables


@pytest.mark.parametrize("days", [1, 7, 30])
def test_ranges_match_the_alerts(spark, data_root, days):
    base = f"{data_root}/sf0.01"
    found = {r["day"]: r for r in campaign_jobs.alert_rollup(spark, base, days).collect()}
    by_day = defaultdict(list)
    for r in tables.alerts(spark, base).select(F.col("detected_at").cast("date").alias("day"), "severity", "status", "source_ip").collect():
        by_day[r["day"]].append(r)
    assert set(found) == set(by_day)
    for day, row in found.items():
        own = [r for k in range(days) for r in by_day.get(day - timedelta(k), [])]
        assert (row["total"], row["high_critical"]) == (len(own), sum(r["severity"] in ("High", "Critical") for r in own))
        assert (row["resolved"], row["active"]) == tuple(sum(r["status"] == s for r in own) for s in ("resolved", "detected"))
        sources = len({r["source_ip"] for r in own} - {None})
        assert abs(row["sources"] - sources) <= max(1, 0.05 * sources)


def test_changed_dates_replace_their_figures(spark, tmp_path):
    def alerts(*rows):
        table = [(datetime(2026, 3, d, 12, tzinfo=timezone.utc), "High", status, source) for d, status, source in rows]
        return spark.createDataFrame(table, "detected_at timestamp, severity string, status string, source_ip string")

    store = str(tmp_path / "figures")
    assert C.stored_figures(spark, store) is None
    C.update_figures(alerts((1, "detected", "a"), (1, "detected", "b"), (2, "detected", None)), store)
    C.update_figures(alerts((1, "resolved", "a"), (1, "detected", "b")), store)
    found = {r["day"]: tuple(r)[1:] for r in C.range_figures(C.stored_figures(spark, store), 2).collect()}
    assert found == {date(2026, 3, 1): (2, 2, 1, 1, 2), date(2026, 3, 2): (3, 3, 1, 2, 2)}
