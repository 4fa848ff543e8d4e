"""Alert-log report jobs over a deployment folder, each with its reference SQL.

Every job reads the stored tables under `base` and returns a lazy DataFrame. The
`*_SQL` constants state the same results in plain SQL over tables registered under
their stored names (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.common import DEFAULT_AS_OF
from flowsentry.operators import alerts as A
from flowsentry.operators import graph as G
from flowsentry.session import new_folder
from flowsentry.sources import sinks, tables

LOG = logging.getLogger(__name__)

AS_OF_SQL = "TIMESTAMPTZ '2026-03-30 23:59:59+00'"


def _sql(text: str) -> str:
    return text.replace("{A}", AS_OF_SQL).strip()


def attack_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per attack type, largest first."""
    return A.attack_distribution(tables.alerts(spark, base))


ATTACK_DISTRIBUTION_SQL = _sql("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, attack_type ASC NULLS LAST) AS INTEGER) AS rank,
       attack_type, count(*) AS count
FROM alert_log GROUP BY attack_type
""")


def attack_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Per-type count, mean confidence and risk, last seen and percent of the busiest type."""
    return A.attack_breakdown(tables.alerts(spark, base))


ATTACK_BREAKDOWN_SQL = _sql("""
WITH t AS (SELECT attack_type, count(*) AS count, avg(confidence) AS c, avg(risk_score) AS r,
                  max(detected_at) AS last_seen FROM alert_log GROUP BY attack_type)
SELECT attack_type, count, floor(c * 10000.0::DOUBLE + 0.5::DOUBLE) / 10000.0::DOUBLE AS avg_confidence,
       floor(r * 100.0::DOUBLE + 0.5::DOUBLE) / 100.0::DOUBLE AS avg_risk, last_seen,
       CAST(floor(100.0::DOUBLE * count / max(count) OVER ()) AS INTEGER) AS pct_of_max
FROM t
""")


def alert_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Alert key figures at the default AS_OF."""
    return A.alert_kpis(tables.alerts(spark, base), DEFAULT_AS_OF)


def approx_alert_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Alert key figures with the distinct-source count estimated by HyperLogLog++."""
    return A.alert_kpis(tables.alerts(spark, base), DEFAULT_AS_OF, approx=True)


ALERT_KPIS_SQL = _sql("""
SELECT count(*) AS total,
       count(*) FILTER (WHERE severity IN ('High', 'Critical')) AS high_critical,
       count(*) FILTER (WHERE status = 'resolved') AS resolved,
       count(*) FILTER (WHERE status = 'detected') AS active,
       count(*) FILTER (WHERE detected_at >= {A} - INTERVAL 24 HOUR) AS last_24h,
       count(DISTINCT source_ip) AS sources
FROM alert_log WHERE detected_at <= {A}
""")

_THREAT_SQL = """
WITH x AS (
  SELECT {K} count(*) FILTER (WHERE detected_at >= {A} - INTERVAL 1 HOUR) AS h,
         count(*) FILTER (WHERE detected_at >= {A} - INTERVAL 1 HOUR AND severity IN ('High', 'Critical')) AS s,
         count(*) FILTER (WHERE status = 'detected') AS o,
         coalesce(avg(risk_score) FILTER (WHERE detected_at >= {A} - INTERVAL 24 HOUR), 0.0::DOUBLE) AS r
  FROM alert_log WHERE detected_at <= {A} {G}),
y AS (SELECT *, least(100.0::DOUBLE, 8 * h + 15 * s + 3 * o + 0.5::DOUBLE * r) AS sc FROM x)
SELECT {K} h, s, o, floor(r * 10.0::DOUBLE + 0.5::DOUBLE) / 10.0::DOUBLE AS r,
       floor(sc * 10.0::DOUBLE + 0.5::DOUBLE) / 10.0::DOUBLE AS score,
       CASE WHEN sc >= 80 THEN 'Critical' WHEN sc >= 60 THEN 'High' WHEN sc >= 35 THEN 'Medium'
            WHEN sc >= 10 THEN 'Low' ELSE 'Minimal' END AS level
FROM y
"""


def threat_level(spark: SparkSession, base: str) -> DataFrame:
    """Overall threat score and level at the default AS_OF."""
    return A.threat_level(tables.alerts(spark, base), DEFAULT_AS_OF)


THREAT_LEVEL_SQL = _sql(_THREAT_SQL.replace("{K}", "").replace("{G}", ""))


def threat_level_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Threat score and level per source address."""
    return A.threat_level(tables.alerts(spark, base), DEFAULT_AS_OF, by=["source_ip"])


THREAT_LEVEL_BY_SOURCE_SQL = _sql(_THREAT_SQL.replace("{K}", "source_ip,").replace("{G}", "GROUP BY source_ip"))


def security_score(spark: SparkSession, base: str) -> DataFrame:
    """Security score with models loaded and auto-block off."""
    return A.security_score(tables.alerts(spark, base), DEFAULT_AS_OF, models_ok=True, auto_block=False)


SECURITY_SCORE_SQL = _sql("""
WITH n AS (
  SELECT count(*) FILTER (WHERE status <> 'resolved') AS nu,
         count(*) FILTER (WHERE status <> 'resolved' AND severity IN ('High', 'Critical')) AS ns,
         count(*) FILTER (WHERE detected_at > {A} - INTERVAL 1 HOUR) AS nr,
         count(DISTINCT attack_type) FILTER (WHERE detected_at > {A} - INTERVAL 24 HOUR) AS nd
  FROM alert_log WHERE detected_at <= {A}),
c AS (
  SELECT 'unresolved' AS component, nu AS n, least(5.0::DOUBLE * nu, 30.0::DOUBLE) AS penalty, 3 AS w FROM n
  UNION ALL SELECT 'severe', ns, least(10.0::DOUBLE * ns, 25.0::DOUBLE), 4 FROM n
  UNION ALL SELECT 'recent', nr, least(8.0::DOUBLE * nr, 20.0::DOUBLE), 5 FROM n
  UNION ALL SELECT 'diversity', nd, least(3.0::DOUBLE * nd, 15.0::DOUBLE), 6 FROM n
  UNION ALL SELECT 'models', 0, 0.0::DOUBLE, NULL
  UNION ALL SELECT 'auto_block', 1, 5.0::DOUBLE, NULL),
s AS (SELECT greatest(0.0::DOUBLE, least(100.0::DOUBLE, 100.0::DOUBLE - sum(penalty))) AS score FROM c)
SELECT component, CAST(n AS BIGINT) AS n, penalty,
       CASE component WHEN 'models' THEN 100.0::DOUBLE WHEN 'auto_block' THEN 50.0::DOUBLE
            ELSE 100.0::DOUBLE - w * penalty END AS component_score,
       score,
       CASE WHEN score >= 80 THEN 'A Excellent' WHEN score >= 60 THEN 'B Good' WHEN score >= 40 THEN 'C Fair'
            WHEN score >= 20 THEN 'D Poor' ELSE 'F Critical' END AS grade
FROM c, s
""")


def recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day per-type counts, mean risk, priority and catalog mitigations."""
    return A.recommendations(tables.alerts(spark, base), tables.catalog(spark, base), DEFAULT_AS_OF)


RECOMMENDATIONS_SQL = _sql("""
WITH t AS (SELECT attack_type, count(*) AS count, coalesce(avg(risk_score), 0.0::DOUBLE) AS r
           FROM alert_log WHERE detected_at <= {A} AND detected_at >= {A} - INTERVAL 7 DAY
           GROUP BY attack_type),
j AS (SELECT t.attack_type, t.count, floor(t.r * 10.0::DOUBLE + 0.5::DOUBLE) / 10.0::DOUBLE AS avg_risk,
             CASE WHEN t.r > 70 OR t.count > 10 THEN 'Critical' WHEN t.r > 50 OR t.count > 5 THEN 'High'
                  ELSE 'Medium' END AS priority,
             coalesce(c.severity, 'Medium') AS severity,
             CASE WHEN c.severity IS NULL THEN ['Investigate the affected hosts and apply standard hardening']
                  ELSE c.mitigations END AS mitigations
      FROM t LEFT JOIN attack_catalog c ON t.attack_type = c.attack_type
      UNION ALL
      SELECT 'System Secure', 0, 0.0::DOUBLE, 'Low', 'Low', ['Keep monitoring traffic and review alerts daily']
      WHERE NOT EXISTS (SELECT 1 FROM t))
SELECT CAST(row_number() OVER (ORDER BY count DESC, attack_type ASC NULLS LAST) AS INTEGER) AS rank, *
FROM j
""")


def attack_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per UTC date and hour of the last seven days, all 168 cells."""
    return A.attack_heatmap(tables.alerts(spark, base), DEFAULT_AS_OF)


ATTACK_HEATMAP_SQL = _sql("""
WITH cells AS (
  SELECT CAST(({A} AT TIME ZONE 'UTC') AS DATE) - 6 + CAST(i // 24 AS INTEGER) AS day, CAST(i % 24 AS INTEGER) AS hour
  FROM range(168) r(i)),
c AS (SELECT CAST(detected_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(hour(detected_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
             count(*) AS n FROM alert_log WHERE detected_at <= {A} GROUP BY ALL)
SELECT cells.day, cells.hour, coalesce(c.n, 0) AS count FROM cells LEFT JOIN c USING (day, hour)
""")


def risk_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day forecast from the same weekday a week before, scaled by a fixed trend."""
    return A.risk_forecast(tables.alerts(spark, base), DEFAULT_AS_OF)


RISK_FORECAST_SQL = _sql("""
WITH d AS (SELECT CAST(i AS INTEGER) AS day_offset, CAST(({A} AT TIME ZONE 'UTC') AS DATE) + CAST(i AS INTEGER) AS day,
                  1.0::DOUBLE + 0.05::DOUBLE * i AS t FROM range(7) r(i)),
b AS (SELECT CAST(detected_at AT TIME ZONE 'UTC' AS DATE) AS base, count(*) AS n, avg(risk_score) AS r
      FROM alert_log WHERE detected_at <= {A} GROUP BY 1),
j AS (SELECT d.*, coalesce(b.n, 0) AS n, CASE WHEN b.r IS NULL OR b.r = 0 THEN 20.0::DOUBLE ELSE b.r END AS r
      FROM d LEFT JOIN b ON b.base = d.day - 7)
SELECT day_offset, day, CAST(floor(n * t) AS BIGINT) AS attacks,
       floor(least(100.0::DOUBLE, greatest(5.0::DOUBLE, r * t)) * 10.0::DOUBLE + 0.5::DOUBLE) / 10.0::DOUBLE AS risk,
       CAST(greatest(50, 95 - 7 * day_offset) AS INTEGER) AS confidence
FROM j
""")


def latest_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The 50 newest alerts."""
    return A.latest_alerts(tables.alerts(spark, base), 50, DEFAULT_AS_OF)


LATEST_ALERTS_SQL = _sql("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, id DESC) AS INTEGER) AS rank,
         id, detected_at, attack_type, severity, source_ip, status
  FROM alert_log WHERE detected_at <= {A}) WHERE rank <= 50
""")


def active_threats(spark: SparkSession, base: str) -> DataFrame:
    """The five newest open alerts and the open-alert count."""
    return A.active_threats(tables.alerts(spark, base), 5, DEFAULT_AS_OF)


ACTIVE_THREATS_SQL = _sql("""
WITH o AS (SELECT * FROM alert_log WHERE detected_at <= {A} AND status = 'detected')
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, id DESC) AS INTEGER) AS rank,
         id, detected_at, attack_type, severity, (SELECT count(*) FROM o) AS active_count FROM o)
WHERE rank <= 5
""")


def filter_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Open High alerts of the last seven days, newest 100, with the unfiltered total."""
    return A.filter_alerts(
        tables.alerts(spark, base), severity="High", attack_type=None, status="detected",
        date_range="7d", as_of=DEFAULT_AS_OF, limit=100,
    )


FILTER_ALERTS_SQL = _sql("""
WITH f AS (SELECT * FROM alert_log WHERE detected_at <= {A} AND lower(severity) = 'high'
           AND lower(status) = 'detected' AND detected_at >= {A} - INTERVAL 7 DAY)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, id DESC) AS INTEGER) AS rank,
         id, detected_at, attack_type, severity, status,
         (SELECT count(*) FROM alert_log WHERE detected_at <= {A}) AS total FROM f)
WHERE rank <= 100
""")


def search_rows(spark: SparkSession, base: str) -> DataFrame:
    """Alerts whose text fields mention 'dos', ignoring case."""
    return A.search_rows(tables.alerts(spark, base), "dos").select("id")


SEARCH_ROWS_SQL = _sql("""
SELECT id FROM alert_log
WHERE coalesce(contains(lower(attack_type), 'dos'), false) OR coalesce(contains(lower(severity), 'dos'), false)
   OR coalesce(contains(lower(source_ip), 'dos'), false) OR coalesce(contains(lower(destination_ip), 'dos'), false)
   OR coalesce(contains(lower(protocol), 'dos'), false) OR coalesce(contains(lower(features_summary), 'dos'), false)
   OR coalesce(contains(lower(status), 'dos'), false)
""")


def catalog_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every catalog type with its detected-alert count."""
    return A.catalog_counts(tables.catalog(spark, base), tables.alerts(spark, base))


CATALOG_COUNTS_SQL = _sql("""
SELECT c.attack_type, c.severity, CAST(c.risk_level AS INTEGER) AS risk_level, c.description,
       (SELECT count(*) FROM alert_log a WHERE a.attack_type = c.attack_type) AS detected
FROM attack_catalog c
""")


def resolve_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Merge the resolution log into the alerts, write the result as a new alert table and return its statuses."""
    target = new_folder(spark, "alerts-resolved")
    counts = sinks.apply_resolutions(spark, tables.alerts(spark, base), tables.resolutions(spark, base), target)
    LOG.info("%(alerts)d alerts written, %(unknown_resolutions)d resolutions name unknown alerts", counts)
    return spark.read.parquet(target).select("id", "status", "resolved_at")


RESOLVE_ALERTS_SQL = _sql("""
WITH r AS (SELECT alert_id, min(resolved_at) AS resolved_at FROM alert_resolutions GROUP BY alert_id)
SELECT a.id, CASE WHEN a.status = 'resolved' OR r.resolved_at IS NOT NULL THEN 'resolved' ELSE a.status END AS status,
       r.resolved_at
FROM alert_log a LEFT JOIN r ON r.alert_id = a.id
""")


PURGE_BEFORE = "2026-03-15T00:00:00+00:00"


def purge_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Write the alerts since 2026-03-15 00:00 UTC as the new alert table and return them."""
    target = new_folder(spark, "alerts-kept")
    counts = sinks.rewrite_alert_store(spark, tables.alerts(spark, base), PURGE_BEFORE, target)
    LOG.info("%(kept)d alerts kept, %(dropped)d dropped", counts)
    return spark.read.parquet(target).select("id", "detected_at", "attack_type", "status")


PURGE_ALERTS_SQL = _sql("""
SELECT id, detected_at, attack_type, status FROM alert_log WHERE detected_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
""")


def export_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Export seven days of alerts, newest first, as JSON lines and as CSV, and return the exported rows."""
    rows = sinks.export_alert_rows(spark, tables.alerts(spark, base), "7d", DEFAULT_AS_OF)
    written = sinks.write_alert_export(rows, new_folder(spark, "alert-export"))
    return spark.read.schema(rows.schema).json(written["json"])


EXPORT_ALERTS_SQL = _sql("""
SELECT row_number() OVER (ORDER BY detected_at DESC, id DESC) AS rank, id,
       strftime(detected_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS detected_iso,
       attack_type, severity, source_ip, destination_ip, protocol, confidence, risk_score, status
FROM alert_log WHERE detected_at <= {A} AND detected_at >= {A} - INTERVAL 7 DAY
""")


def attack_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 ordered type pairs of alerts from one source within an hour."""
    return G.attack_cooccurrence(tables.alerts(spark, base), 3599, 20)


_PAIRS_SQL = """
WITH p AS (SELECT x.attack_type AS type_a, y.attack_type AS type_b, count(*) AS count
           FROM alert_log x JOIN alert_log y ON x.source_ip = y.source_ip AND x.id <> y.id
                AND abs(epoch(x.detected_at) - epoch(y.detected_at)) <= 3599
           GROUP BY ALL),
k AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, type_a ASC NULLS LAST, type_b ASC NULLS LAST) AS INTEGER) AS rank,
             type_a, type_b, count, least(1.0::DOUBLE, count / 10.0::DOUBLE) AS strength FROM p)
"""

ATTACK_COOCCURRENCE_SQL = _sql(_PAIRS_SQL + "SELECT * FROM k WHERE rank <= 20")


def cooccurrence_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Strength matrix over the first six types met in the top-20 pair ranking."""
    return G.cooccurrence_matrix(G.attack_cooccurrence(tables.alerts(spark, base), 3599, 20), 6)


COOCCURRENCE_MATRIX_SQL = _sql(_PAIRS_SQL + """,
top AS (SELECT * FROM k WHERE rank <= 20),
met AS (SELECT t, min(o) AS o FROM (SELECT type_a AS t, rank * 2 AS o FROM top UNION ALL
                                    SELECT type_b, rank * 2 + 1 FROM top) WHERE t IS NOT NULL GROUP BY t),
six AS (SELECT t FROM met ORDER BY o LIMIT 6)
SELECT a.t AS type_a, b.t AS type_b,
       CASE WHEN a.t = b.t THEN 1.0::DOUBLE ELSE coalesce(
         (SELECT max(strength) FROM top WHERE (top.type_a = a.t AND top.type_b = b.t)
                                           OR (top.type_a = b.t AND top.type_b = a.t)), 0.0::DOUBLE) END AS strength
FROM six a, six b
""")


def topology_edges(spark: SparkSession, base: str) -> DataFrame:
    """The 30 busiest source-destination pairs."""
    return G.topology_edges(tables.alerts(spark, base), 30)


_EDGES_SQL = """
WITH g AS (SELECT source_ip, destination_ip, count(*) AS count,
                  arg_max(struct_pack(t := attack_type, s := severity), (epoch(detected_at), id)) AS latest
           FROM alert_log WHERE source_ip IS NOT NULL AND destination_ip IS NOT NULL GROUP BY ALL),
e AS (SELECT source_ip, destination_ip, count, latest.t AS attack_type, latest.s AS severity FROM g),
top AS (SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY count DESC, source_ip, destination_ip) AS INTEGER) AS rank, *
                       FROM e) WHERE rank <= 30)
"""

TOPOLOGY_EDGES_SQL = _sql(_EDGES_SQL + "SELECT rank, source_ip, destination_ip, count, attack_type, severity FROM top")


def topology_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Endpoints of the 30 busiest edges with out/in counts and role."""
    alerts = tables.alerts(spark, base)
    return G.topology_nodes(alerts, G.topology_edges(alerts, 30))


TOPOLOGY_NODES_SQL = _sql(_EDGES_SQL + """,
ips AS (SELECT source_ip AS ip FROM top UNION SELECT destination_ip FROM top),
c AS (SELECT ip, (SELECT count(*) FROM alert_log WHERE source_ip = ip) AS o,
             (SELECT count(*) FROM alert_log WHERE destination_ip = ip) AS i FROM ips)
SELECT ip, o AS out_count, i AS in_count, CASE WHEN o > i THEN 'attacker' ELSE 'target' END AS role,
       o + i AS connections FROM c
""")


def threat_intelligence_report(spark: SparkSession, base: str) -> DataFrame:
    """The threat page for the default AS_OF as (panel, item, metric, value, text) rows."""
    from flowsentry.plans.reports import threat_intelligence_report as build

    return build(spark, base, DEFAULT_AS_OF)


def alerts_by_protocol(spark: SparkSession, base: str) -> DataFrame:
    """Alert counts per canonical protocol and severity at the default AS_OF."""
    return A.alerts_by_protocol(tables.alerts(spark, base), DEFAULT_AS_OF)


ALERTS_BY_PROTOCOL_SQL = _sql("""
WITH a AS (SELECT * FROM alert_log WHERE detected_at <= {A}),
c AS (SELECT lower(trim(protocol)) AS protocol, severity, count(*) AS count FROM a GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY count DESC, protocol ASC NULLS LAST, severity ASC NULLS LAST) AS INTEGER) AS rank,
       protocol, severity, count,
       floor(100.0::DOUBLE * count / greatest((SELECT count(*) FROM a), 1) * 100.0::DOUBLE + 0.5::DOUBLE) / 100.0::DOUBLE AS pct
FROM c
""")
