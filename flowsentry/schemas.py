"""Column lists and declared schemas of the flow and alert tables.

The flow table carries five identity columns (id, times, addresses, user) that are
never model inputs, the 42 flow features in capture order, the attack category and
the binary label.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 42 flow features in the order the capture exports them (UNSW-NB15 layout).
FLOW_FEATURES = [
    "dur", "proto", "service", "state", "spkts", "dpkts", "sbytes", "dbytes",
    "rate", "sttl", "dttl", "sload", "dload", "sloss", "dloss", "sinpkt",
    "dinpkt", "sjit", "djit", "swin", "stcpb", "dtcpb", "dwin", "tcprtt",
    "synack", "ackdat", "smean", "dmean", "trans_depth", "response_body_len",
    "ct_srv_src", "ct_state_ttl", "ct_dst_ltm", "ct_src_dport_ltm",
    "ct_dst_sport_ltm", "ct_dst_src_ltm", "is_ftp_login", "ct_ftp_cmd",
    "ct_flw_http_mthd", "ct_src_ltm", "ct_srv_dst", "is_sm_ips_ports",
]

# Text-valued features that are coded as integers before modelling.
CATEGORY_FEATURES = ["proto", "service", "state"]

# The 39 numeric (double) features, in stored order.
NUMERIC_FEATURES = [c for c in FLOW_FEATURES if c not in CATEGORY_FEATURES]

IDENTITY_COLUMNS = ["id", "event_time", "received_at", "user_id", "source_ip", "destination_ip"]

FLOW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("destination_ip", T.StringType()),
    ]
    + [
        T.StructField(c, T.StringType() if c in CATEGORY_FEATURES else T.DoubleType())
        for c in FLOW_FEATURES
    ]
    + [
        T.StructField("attack_cat", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]
)

ALERT_COLUMNS = [
    "id", "attack_type", "severity", "source_ip", "destination_ip", "protocol",
    "confidence", "risk_score", "anomaly_score", "features_summary", "detected_at", "status",
]

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("attack_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("destination_ip", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("features_summary", T.StringType()),
        T.StructField("detected_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("prediction_result", T.StringType()),
        T.StructField("attack_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("xgboost_result", T.StringType()),
        T.StructField("isolation_forest_result", T.StringType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("model_used", T.StringType()),
        T.StructField("features_data", T.StringType()),
        T.StructField("shap_values", T.StringType()),
        T.StructField("prediction_time", T.TimestampType()),
    ]
)

RESOLUTION_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("resolved_at", T.TimestampType()),
        T.StructField("resolved_by", T.LongType()),
    ]
)

TOP_FEATURE_TYPE = T.ArrayType(
    T.StructType(
        [T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())]
    )
)
