"""Profiling and feature-preparation jobs over the flow table, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentry.operators import connections
from flowsentry.operators import prepare as PR
from flowsentry.operators import profile as PF
from flowsentry.schemas import FLOW_FEATURES, FLOW_SCHEMA, NUMERIC_FEATURES
from flowsentry.sources.flows import distinct_flows, read_flow_table


def read_flows(spark: SparkSession, base: str) -> DataFrame:
    """Flow records loaded with the declared schema, repeats kept."""
    return read_flow_table(spark, base)


READ_FLOWS_SQL = "SELECT " + ", ".join(
    f"CAST({f.name} AS {'TIMESTAMPTZ' if f.dataType.simpleString() == 'timestamp' else f.dataType.simpleString().upper()}) AS {f.name}"
    for f in FLOW_SCHEMA.fields
) + " FROM flow_records"


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of every column of the raw flow table."""
    return PF.column_profile(read_flow_table(spark, base))


def _column_profile_sql() -> str:
    parts = []
    for i, f in enumerate(FLOW_SCHEMA.fields):
        t = f.dataType.simpleString()
        valid = f"{f.name} IS NOT NULL" + (f" AND NOT isnan({f.name})" if t == "double" else "")
        parts.append(
            f"SELECT {i} AS position, '{f.name}' AS column_name, '{t}' AS data_type, "
            f"count(*) FILTER (WHERE {valid}) AS non_null, count(*) AS total_rows FROM flow_records"
        )
    return (
        "WITH p AS (" + " UNION ALL ".join(parts) + ") SELECT CAST(position AS INTEGER) AS position, column_name, "
        "data_type, non_null, total_rows - non_null AS missing, total_rows > non_null AS any_missing, total_rows FROM p"
    )


COLUMN_PROFILE_SQL = _column_profile_sql()


def _long_sql(columns: list[str], source: str = "flow_records") -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {c} AS value FROM {source} WHERE {c} IS NOT NULL AND NOT isnan({c})" for c in columns
    )


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric feature."""
    return PF.describe_numeric(read_flow_table(spark, base), NUMERIC_FEATURES)


DESCRIBE_NUMERIC_SQL = (
    "WITH v AS (" + _long_sql(NUMERIC_FEATURES) + "), f AS (SELECT unnest(["
    + ", ".join(f"'{c}'" for c in NUMERIC_FEATURES) + "]) AS feature) "
    "SELECT f.feature, count(v.value) AS count, avg(v.value) AS mean, "
    "CASE WHEN count(v.value) >= 2 THEN stddev_samp(v.value) END AS std, min(v.value) AS min, "
    "quantile_cont(v.value, 0.25) AS q25, quantile_cont(v.value, 0.5) AS q50, quantile_cont(v.value, 0.75) AS q75, "
    "max(v.value) AS max FROM f LEFT JOIN v USING (feature) GROUP BY f.feature"
)


def histograms(spark: SparkSession, base: str) -> DataFrame:
    """25-bin equal-width histograms of every numeric feature."""
    return PF.histograms(read_flow_table(spark, base), NUMERIC_FEATURES, 25)


HISTOGRAMS_SQL = (
    "WITH v AS (" + _long_sql(NUMERIC_FEATURES) + "), b AS (SELECT feature, min(value) AS m, max(value) AS mx "
    "FROM v GROUP BY feature), s AS (SELECT b.*, CAST(i AS INTEGER) AS bin FROM b, range(25) r(i) "
    "WHERE mx > m OR i = 0), c AS (SELECT v.feature, CASE WHEN b.mx = b.m THEN 0 ELSE "
    "CAST(least(floor((v.value - b.m) / ((b.mx - b.m) / 25.0::DOUBLE)), 24) AS INTEGER) END AS bin, count(*) AS n "
    "FROM v JOIN b USING (feature) GROUP BY ALL) "
    "SELECT s.feature, s.bin, CASE WHEN s.mx = s.m THEN s.m ELSE s.m + s.bin * ((s.mx - s.m) / 25.0::DOUBLE) END AS lower, "
    "CASE WHEN s.mx = s.m THEN s.m ELSE s.m + (s.bin + 1) * ((s.mx - s.m) / 25.0::DOUBLE) END AS upper, "
    "coalesce(c.n, 0) AS count FROM s LEFT JOIN c USING (feature, bin)"
)


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts and shares of each stored attack category."""
    return PF.category_counts(read_flow_table(spark, base), "attack_cat")


CATEGORY_COUNTS_SQL = (
    "WITH c AS (SELECT CAST(attack_cat AS VARCHAR) AS value, count(*) AS count FROM flow_records GROUP BY 1) "
    "SELECT value, count, floor(100.0::DOUBLE * count / (SELECT sum(count) FROM c) * 100.0::DOUBLE + 0.5::DOUBLE) "
    "/ 100.0::DOUBLE AS pct, (SELECT count(*) FROM c) AS n_distinct FROM c"
)


def quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact median and 97th percentile of every numeric feature."""
    return PF.quantiles(read_flow_table(spark, base), NUMERIC_FEATURES, (0.5, 0.97))


QUANTILES_SQL = (
    "WITH v AS (" + _long_sql(NUMERIC_FEATURES) + "), f AS (SELECT unnest(["
    + ", ".join(f"'{c}'" for c in NUMERIC_FEATURES) + "]) AS feature), p AS (SELECT unnest([0.5, 0.97]::DOUBLE[]) AS prob) "
    "SELECT f.feature, p.prob, CASE p.prob WHEN 0.5 THEN quantile_cont(v.value, 0.5) ELSE quantile_cont(v.value, 0.97) END AS value "
    "FROM f CROSS JOIN p LEFT JOIN v USING (feature) GROUP BY f.feature, p.prob"
)


def approx_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 97th percentile of every numeric feature."""
    return PF.approx_quantiles(read_flow_table(spark, base), NUMERIC_FEATURES, (0.5, 0.97))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every pair of numeric features."""
    return PF.correlation_matrix(read_flow_table(spark, base), NUMERIC_FEATURES)


def _corr_sql(a: str, b: str, source: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}) AND NOT isnan({b})"
    return (
        f"SELECT CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_pop({a}) FILTER (WHERE {both}) > 0 "
        f"AND stddev_pop({b}) FILTER (WHERE {both}) > 0 THEN greatest(-1.0::DOUBLE, least(1.0::DOUBLE, "
        f"covar_pop({a}, {b}) FILTER (WHERE {both}) / (stddev_pop({a}) FILTER (WHERE {both}) * "
        f"stddev_pop({b}) FILTER (WHERE {both})))) END FROM {source}"
    )


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, ({_corr_sql(a, b, 'flow_records')}) AS r"
    for a in NUMERIC_FEATURES
    for b in NUMERIC_FEATURES
)


def target_correlations(spark: SparkSession, base: str) -> DataFrame:
    """The ten features most positively correlated with the attack label."""
    return PF.target_correlations(distinct_flows(read_flow_table(spark, base)), NUMERIC_FEATURES, "label", 10)


TARGET_CORRELATIONS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM flow_records), r AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, ({_corr_sql(c, 'CAST(label AS DOUBLE)', 'd')}) AS r" for c in NUMERIC_FEATURES
    )
    + ") SELECT 0 AS rank, 'label' AS feature, 1.0::DOUBLE AS r UNION ALL SELECT * FROM ("
    "SELECT CAST(row_number() OVER (ORDER BY r DESC, feature) AS INTEGER) AS rank, feature, r FROM r "
    "WHERE r IS NOT NULL) WHERE rank <= 10"
)


def select_features(spark: SparkSession, base: str) -> DataFrame:
    """Model inputs per distinct flow: id, the 42 features, label."""
    return PR.select_features(distinct_flows(read_flow_table(spark, base)))


SELECT_FEATURES_SQL = "SELECT DISTINCT id, " + ", ".join(FLOW_FEATURES) + ", label FROM flow_records"


def binarize_label(spark: SparkSession, base: str) -> DataFrame:
    """Binary attack target per distinct flow."""
    flows = distinct_flows(read_flow_table(spark, base))
    return PR.binarize_label(flows).select("id", "attack_cat", "is_attack").withColumnRenamed("attack_cat", "category")


BINARIZE_LABEL_SQL = (
    "SELECT DISTINCT id, attack_cat AS category, CAST(CASE WHEN attack_cat IS NOT DISTINCT FROM 'Normal' THEN 0 ELSE 1 END "
    "AS INTEGER) AS is_attack FROM flow_records"
)


def encode_categories(spark: SparkSession, base: str) -> DataFrame:
    """Integer codes for proto, service and state."""
    return PR.encode_categories(read_flow_table(spark, base))


ENCODE_CATEGORIES_SQL = (
    "WITH v AS (SELECT DISTINCT 'proto' AS column_name, proto AS value FROM flow_records WHERE proto IS NOT NULL "
    "UNION SELECT DISTINCT 'service', service FROM flow_records WHERE service IS NOT NULL "
    "UNION SELECT DISTINCT 'state', state FROM flow_records WHERE state IS NOT NULL), "
    "c AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM v) "
    "SELECT * FROM c UNION ALL SELECT column_name, NULL, CAST(count(*) AS INTEGER) FROM c GROUP BY column_name"
)


def split_flows(spark: SparkSession, base: str) -> DataFrame:
    """Stratified 80/20 train/test assignment of every distinct flow, seed 42."""
    return PR.split_flows(distinct_flows(read_flow_table(spark, base)), 0.2, 42, True, "label")


def standardize(spark: SparkSession, base: str) -> DataFrame:
    """Z-scores of the numeric features, with the whole table as the training part."""
    flows = distinct_flows(read_flow_table(spark, base)).select("id", *NUMERIC_FEATURES)
    scaler = PR.fit_scaler(flows, NUMERIC_FEATURES)
    return PR.standardize_long(flows, scaler)


STANDARDIZE_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM flow_records), v AS ("
    + " UNION ALL ".join(f"SELECT id, '{c}' AS feature, {c} AS value FROM d" for c in NUMERIC_FEATURES)
    + "), s AS (SELECT feature, avg(value) AS m, CASE WHEN stddev_pop(value) IS NULL OR stddev_pop(value) = 0 "
    "THEN 1.0::DOUBLE ELSE stddev_pop(value) END AS sd FROM v GROUP BY feature) "
    "SELECT v.id, v.feature, (v.value - coalesce(s.m, 0.0::DOUBLE)) / s.sd AS z FROM v JOIN s USING (feature)"
)


def connection_counts(spark: SparkSession, base: str) -> DataFrame:
    """The detector's connection counts, derived from plain flows: matches among the last hundred flows."""
    return connections.connection_counts(distinct_flows(read_flow_table(spark, base)))


CONNECTION_COUNTS_SQL = (
    "WITH f AS (SELECT DISTINCT ON (id) * FROM flow_records), n AS (SELECT *, row_number() OVER (ORDER BY event_time, id) AS number FROM f) SELECT id, "
    + ", ".join(
        f"CASE WHEN {' AND '.join(f'{c} IS NOT NULL' for c in shared)} THEN count(*) OVER (PARTITION BY {', '.join(shared)} "
        f"ORDER BY number RANGE BETWEEN 99 PRECEDING AND CURRENT ROW) END AS {name}"
        for name, shared in connections.SHARED.items())
    + " FROM n"
)
