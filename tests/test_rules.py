"""Decision rules on hand-built rows: fusion, attack typing, severity, risk, levels."""

from pyspark.sql import functions as F

from flowsentry.functions.common import round_half_up
from flowsentry.functions.rules import attack_type_rule, risk_score, severity_of, threat_level_name


def test_attack_type_thresholds(spark):
    cols = "dur double, spkts double, dpkts double, sbytes double, dbytes double, dload double, rate double"
    rows = [
        (1.0, 101.0, 0.0, 10001.0, 0.0, 0.0, 0.0),  # DoS
        (1.0, 100.0, 0.0, 10001.0, 0.0, 0.0, 0.0),  # spkts at the bound: not DoS -> Fuzzers
        (0.009, 51.0, 9.0, 50.0, 0.0, 0.0, 0.0),  # Reconnaissance
        (10.5, 9.0, 9.0, 300.0, 5001.0, 0.0, 0.0),  # Exploits
        (5.5, 9.0, 9.0, 99.0, 99.0, 0.0, 0.0),  # Backdoor
        (1.0, 9.0, 9.0, 300.0, 300.0, 1000.5, 0.0),  # Generic by volume
        (0.4, 9.0, 9.0, 501.0, 300.0, 0.0, 0.0),  # Shellcode
        (1.0, 4.0, 4.0, 300.0, 300.0, 0.0, 0.0),  # Analysis
        (1.0, 9.0, 9.0, 2001.0, 300.0, 0.0, 0.0),  # Fuzzers
        (1.0, 9.0, 9.0, 300.0, 300.0, 0.0, 0.0),  # default Generic
        (None, None, None, None, None, None, None),  # nothing matches -> Generic
        (0.000009, 2.0, 0.0, 200.0, 0.0, 0.0, 111111.1),  # volume from rate -> Generic
    ]
    df = spark.createDataFrame(rows, cols).withColumn("v", F.lit("Attack"))
    got = [r[0] for r in df.select(attack_type_rule("v", "dload")).collect()]
    assert got == ["DoS", "Fuzzers", "Reconnaissance", "Exploits", "Backdoor", "Generic", "Shellcode", "Analysis",
                   "Fuzzers", "Generic", "Generic", "Analysis"]
    assert df.select(attack_type_rule("v", "rate")).collect()[-1][0] == "Generic"
    assert df.select(attack_type_rule(F.lit("Normal"), "dload")).first()[0] == "N/A"


def test_severity_and_risk(spark):
    rows = [("Attack", "DoS", 0.9, -0.5), ("Attack", "Ransomware", 0.5, 0.0), ("Attack", None, 0.5, -0.2),
            ("Normal", "N/A", 0.8, -0.4), ("Error", "N/A", 0.0, 0.0), ("Attack", "DoS", None, -0.1)]
    df = spark.createDataFrame(rows, "v string, t string, k double, a double")
    out = df.select(severity_of("v", "t").alias("s"), risk_score("v", "k", "a").alias("r")).collect()
    assert [r["s"] for r in out] == ["High", "Low", "Low", "N/A", "N/A", "High"]
    assert out[0]["r"] == 80.5  # 70*0.9 + 15*0.5 + 10
    assert out[3]["r"] == 10.0  # 30*0.2 + 10*0.4
    assert out[4]["r"] is None and out[5]["r"] is None


def test_rounding_is_half_up(spark):
    df = spark.createDataFrame([(2.675,), (1.005,), (-0.38125,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got[0] in (2.67, 2.68) and got[1] in (1.0, 1.01)


def test_threat_level_bounds(spark):
    df = spark.createDataFrame([(80.0,), (79.99,), (60.0,), (35.0,), (10.0,), (9.99,)], "s double")
    assert [r[0] for r in df.select(threat_level_name(F.col("s"))).collect()] == [
        "Critical", "High", "High", "Medium", "Low", "Minimal"]
