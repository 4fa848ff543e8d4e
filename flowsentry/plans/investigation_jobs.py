"""Jobs that help to investigate alerts and to watch the detector, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.common import DEFAULT_AS_OF, utc_date
from flowsentry.operators import investigation as I
from flowsentry.plans.alert_jobs import _sql
from flowsentry.schemas import FLOW_FEATURES, NUMERIC_FEATURES
from flowsentry.sources import sinks, tables
from flowsentry.sources.flows import distinct_flows, read_flow_table
from flowsentry.sources.requests import logged_vector


def source_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Bursts of alerts per source, separated by more than 15 quiet minutes."""
    return I.source_sessions(tables.alerts(spark, base))


SOURCE_SESSIONS_SQL = """
WITH a AS (SELECT *, CASE WHEN detected_at - lag(detected_at) OVER w > INTERVAL 15 MINUTE THEN 1 ELSE 0 END AS new
           FROM alert_log WHERE source_ip IS NOT NULL WINDOW w AS (PARTITION BY source_ip ORDER BY detected_at)),
b AS (SELECT *, sum(new) OVER (PARTITION BY source_ip ORDER BY detected_at RANGE UNBOUNDED PRECEDING) AS burst FROM a)
SELECT source_ip, min(detected_at) AS started_at, max(detected_at) AS ended_at,
       CAST(floor(epoch(max(detected_at)) - epoch(min(detected_at))) AS BIGINT) AS seconds, count(*) AS alerts,
       coalesce(list_sort(list(DISTINCT attack_type) FILTER (WHERE attack_type IS NOT NULL)), []) AS attack_types
FROM b GROUP BY source_ip, burst
"""


def alert_evidence(spark: SparkSession, base: str) -> DataFrame:
    """The flows between each alert's hosts in the hour before it."""
    return I.alert_evidence(tables.alerts(spark, base), tables.read_table(spark, base, "flow_records"))


ALERT_EVIDENCE_SQL = """
WITH f AS (SELECT DISTINCT ON (id) id, source_ip, destination_ip, event_time, label,
                  CASE WHEN isfinite(sbytes) THEN sbytes ELSE 0 END + CASE WHEN isfinite(dbytes) THEN dbytes ELSE 0 END AS bytes
           FROM flow_records)
SELECT a.id, count(f.id) AS flows, count(f.id) FILTER (WHERE f.label = 1) AS attack_flows, coalesce(sum(f.bytes), 0.0::DOUBLE) AS bytes,
       max({'t': f.event_time, 'id': f.id}) FILTER (WHERE f.id IS NOT NULL).id AS last_flow_id, max(f.event_time) AS last_flow_time
FROM alert_log a LEFT JOIN f ON f.source_ip = a.source_ip AND f.destination_ip = a.destination_ip
     AND f.event_time BETWEEN a.detected_at - INTERVAL 1 HOUR AND a.detected_at
GROUP BY a.id
"""


def alert_response(spark: SparkSession, base: str) -> DataFrame:
    """How quickly alerts of each severity are resolved, and the open backlog."""
    times = I.response_times(tables.alerts(spark, base), tables.resolutions(spark, base))
    return I.alert_response(sinks.written(spark, times, "response-times"))


ALERT_RESPONSE_SQL = """
WITH p AS (SELECT a.id, a.severity, a.detected_at, a.status = 'resolved' OR count(r.alert_id) > 0 AS resolved,
                  (epoch_us(min(r.resolved_at) FILTER (WHERE r.resolved_at >= a.detected_at)) - epoch_us(a.detected_at)) / 60000000.0::DOUBLE AS m
           FROM alert_log a LEFT JOIN alert_resolutions r ON r.alert_id = a.id GROUP BY a.id, a.severity, a.detected_at, a.status)
SELECT severity, count(*) AS alerts, count(*) FILTER (WHERE resolved) AS resolved, count(*) FILTER (WHERE NOT resolved) AS open,
       min(detected_at) FILTER (WHERE NOT resolved) AS oldest_open, count(m) AS timed, avg(m) AS mean_minutes,
       quantile_cont(m, 0.5) AS median_minutes, quantile_cont(m, 0.9) AS p90_minutes
FROM p GROUP BY severity
"""


def detector_drift(spark: SparkSession, base: str) -> DataFrame:
    """Daily attack share and mean anomaly score per model version, to spot a stale bundle."""
    return I.detector_drift(tables.predictions(spark, base), tables.read_table(spark, base, "prediction_bundles"))


DETECTOR_DRIFT_SQL = """
SELECT CAST(p.prediction_time AT TIME ZONE 'UTC' AS DATE) AS day, b.model_version, count(*) AS total,
       count(*) FILTER (WHERE prediction_result = 'Attack') AS attacks,
       count(*) FILTER (WHERE prediction_result = 'Attack') / count(*)::DOUBLE AS attack_share,
       avg(anomaly_score) FILTER (WHERE isolation_forest_result IS NOT NULL) AS mean_anomaly
FROM prediction_log p LEFT JOIN prediction_bundles b ON b.prediction_id = p.id GROUP BY ALL
"""


def host_security_report(spark: SparkSession, base: str) -> DataFrame:
    """Security score, leading attack type and expected attacks of every attacked host."""
    return I.host_security_report(tables.alerts(spark, base), DEFAULT_AS_OF)


HOST_SECURITY_REPORT_SQL = _sql("""
WITH a AS (SELECT * FROM alert_log WHERE detected_at <= {A}),
t AS (SELECT destination_ip, attack_type, count(*) AS n, coalesce(avg(risk_score), 0) AS m,
             row_number() OVER (PARTITION BY destination_ip ORDER BY count(*) DESC, attack_type) AS r
      FROM a WHERE attack_type IS NOT NULL AND detected_at >= {A} - INTERVAL 7 DAY GROUP BY destination_ip, attack_type),
s AS (SELECT destination_ip,
             95.0::DOUBLE - least(5 * count(*) FILTER (WHERE status <> 'resolved'), 30)
             - least(10 * count(*) FILTER (WHERE status <> 'resolved' AND severity IN ('High', 'Critical')), 25)
             - least(8 * count(*) FILTER (WHERE detected_at > {A} - INTERVAL 1 HOUR), 20)
             - least(3 * count(DISTINCT attack_type) FILTER (WHERE detected_at > {A} - INTERVAL 24 HOUR), 15) AS score,
             sum(CASE WHEN CAST(detected_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'
                      THEN 1 + 0.05::DOUBLE * (CAST(detected_at AT TIME ZONE 'UTC' AS DATE) - DATE '2026-03-23') ELSE 0.0::DOUBLE END) AS expected
      FROM a GROUP BY destination_ip)
SELECT s.destination_ip, score, CASE WHEN score >= 80 THEN 'A Excellent' WHEN score >= 60 THEN 'B Good' WHEN score >= 40 THEN 'C Fair'
            WHEN score >= 20 THEN 'D Poor' ELSE 'F Critical' END AS grade,
       attack_type AS top_type, n AS top_count,
       CASE WHEN n IS NULL THEN NULL WHEN m > 70 OR n > 10 THEN 'Critical' WHEN m > 50 OR n > 5 THEN 'High' ELSE 'Medium' END AS priority,
       expected AS expected_attacks
FROM s LEFT JOIN t ON t.destination_ip IS NOT DISTINCT FROM s.destination_ip AND t.r = 1
""")


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each day's scored feature values are from the training flows, per numeric feature.

    Features are numbered until the end: a number takes less room and time than a name, and there is one for every value.
    """
    flows = distinct_flows(read_flow_table(spark, base).select("id", *NUMERIC_FEATURES))
    trained = flows.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES])).alias("feature", "value"))
    log = tables.predictions(spark, base).select(utc_date("prediction_time").alias("day"), logged_vector("features_data").alias("v"))
    values = F.array(*[F.get("v", FLOW_FEATURES.index(c)) for c in NUMERIC_FEATURES])
    served = log.where("v is not null").select("day", F.posexplode(values).alias("feature", "value"))
    finite = ~F.isnan("value") & (F.abs("value") < float("inf"))
    drift = I.feature_drift(
        sinks.written(spark, trained.where(finite).groupBy("feature", "value").agg(F.count("*").alias("n")), "trained-values"),
        sinks.written(spark, served.groupBy("day", "feature", "value").agg(F.count("*").alias("n")), "served-values"))
    return drift.withColumn("feature", F.get(F.array(*[F.lit(c) for c in NUMERIC_FEATURES]), F.col("feature")))


FEATURE_DRIFT_SQL = f"""
WITH flows AS (SELECT DISTINCT ON (id) * FROM flow_records),
trained AS (SELECT feature, value FROM (
                UNPIVOT (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_FEATURES)} FROM flows)
                ON {", ".join(NUMERIC_FEATURES)} INTO NAME feature VALUE value) WHERE isfinite(value)),
logged AS (SELECT CAST(prediction_time AT TIME ZONE 'UTC' AS DATE) AS day, TRY_CAST(features_data AS DOUBLE[]) AS v
           FROM prediction_log WHERE NOT contains(features_data, '"')),
served AS (SELECT day, feature, v[place] AS value
           FROM logged, (VALUES {", ".join(f"({FLOW_FEATURES.index(c) + 1}, '{c}')" for c in NUMERIC_FEATURES)}) names(place, feature)
           WHERE len(v) = 42 AND len(list_filter(v, lambda x: isfinite(x))) = 42),
both_kinds AS (SELECT day, feature, value, 0 AS t, 1 AS s FROM served
               UNION ALL SELECT day, feature, value, 1, 0 FROM trained, (SELECT DISTINCT day FROM served)),
gaps AS (SELECT *, sum(t) OVER up_to / nullif(sum(t) OVER whole, 0)::DOUBLE - sum(s) OVER up_to / sum(s) OVER whole::DOUBLE AS gap
         FROM both_kinds WINDOW up_to AS (PARTITION BY day, feature ORDER BY value), whole AS (PARTITION BY day, feature))
SELECT day, feature, sum(t)::BIGINT AS train_rows, sum(s)::BIGINT AS served_rows, avg(value) FILTER (WHERE t = 1) AS train_mean,
       avg(value) FILTER (WHERE s = 1) AS served_mean, max(abs(gap)) AS drift
FROM gaps GROUP BY day, feature
"""
