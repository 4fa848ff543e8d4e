"""Jobs on alerts over many hosts or days, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.common import DEFAULT_AS_OF
from flowsentry.operators import campaigns as C
from flowsentry.plans.alert_jobs import _sql
from flowsentry.session import new_folder
from flowsentry.sources import sinks, tables
from flowsentry.sources.flows import read_flow_table


def alert_storms(spark: SparkSession, base: str) -> DataFrame:
    """Minutes in which ten times as many sources as usual raise one attack type, by detector and sensors together."""
    return C.alert_storms([tables.alerts(spark, base), tables.read_table(spark, base, "sensor_alerts")])


ALERT_STORMS_SQL = """
WITH s AS (SELECT DISTINCT date_trunc('minute', detected_at) AS minute, attack_type, source_ip
           FROM (SELECT detected_at, attack_type, source_ip FROM alert_log UNION ALL SELECT detected_at, attack_type, source_ip FROM sensor_alerts)
           WHERE attack_type IS NOT NULL AND source_ip IS NOT NULL),
c AS (SELECT minute, attack_type, count(*) AS sources FROM s GROUP BY ALL),
u AS (SELECT *, CAST(median(sources) OVER (PARTITION BY attack_type) AS DOUBLE) AS usual FROM c)
SELECT minute, attack_type, sources, usual FROM u WHERE sources >= 10 * usual
"""


def missed_attacks(spark: SparkSession, base: str) -> DataFrame:
    """Per attack category, how many labelled attacks no alert followed; the missed flows are written as a table."""
    judged = C.missed_attacks(read_flow_table(spark, base), tables.alerts(spark, base))
    judged = sinks.written(spark, judged, "attack-outcomes")
    judged.where("outcome = 'missed'").drop("outcome").write.parquet(new_folder(spark, "missed-attacks"))
    return C.missed_by_category(judged)


MISSED_ATTACKS_SQL = """
WITH f AS (SELECT DISTINCT ON (id) * FROM flow_records WHERE label = 1),
o AS (SELECT attack_cat, source_ip IS NULL OR destination_ip IS NULL AS unplaced,
             EXISTS (SELECT 1 FROM alert_log a WHERE a.source_ip = f.source_ip AND a.destination_ip = f.destination_ip
                     AND a.detected_at BETWEEN f.event_time AND f.event_time + INTERVAL 1 HOUR) AS covered FROM f)
SELECT attack_cat, count(*) AS attacks, count(*) FILTER (WHERE covered) AS covered,
       count(*) FILTER (WHERE NOT covered AND NOT unplaced) AS missed, count(*) FILTER (WHERE unplaced) AS unplaced,
       100.0::DOUBLE * count(*) FILTER (WHERE NOT covered AND NOT unplaced) / nullif(count(*) FILTER (WHERE NOT unplaced), 0) AS missed_pct
FROM o GROUP BY attack_cat
"""


def user_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per submitting user, the last week's scored flows, attacks among them and the worst severity."""
    return C.user_exposure(tables.predictions(spark, base), tables.users(spark, base), DEFAULT_AS_OF)


USER_EXPOSURE_SQL = _sql("""
WITH p AS (SELECT *, CASE WHEN prediction_result = 'Attack' THEN list_position(['Critical', 'High', 'Medium', 'Low'], severity) END AS r
           FROM prediction_log WHERE prediction_time BETWEEN {A} - INTERVAL 7 DAY AND {A})
SELECT p.user_id, coalesce(max(u.username), 'Unknown') AS username, count(*) AS flows,
       count(*) FILTER (WHERE prediction_result = 'Attack') AS attacks,
       ['Critical', 'High', 'Medium', 'Low'][min(r) FILTER (WHERE r > 0)] AS worst_severity
FROM p LEFT JOIN app_users u ON u.id = p.user_id GROUP BY p.user_id
""")


def alert_rollup(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Key figures of every seven dates in a row, from one stored row of figures per date."""
    store = new_folder(spark, "alert-figures")
    C.update_figures(tables.alerts(spark, base), store)
    return C.range_figures(C.stored_figures(spark, store), days)
