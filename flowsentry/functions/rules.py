"""Detection rules as Catalyst expressions: verdict fusion, attack typing, risk and levels.

These are the decision rules the detector applies to every scored flow. They are plain
`when` chains so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsentry.functions.common import round_half_up

ATTACK = "Attack"
NORMAL = "Normal"
NOT_APPLICABLE = "N/A"

# Severity of each attack type the detector can name; unlisted types are Low.
SEVERITY_BY_TYPE = {
    "DoS": "High",
    "Reconnaissance": "Low",
    "Exploits": "Critical",
    "Backdoor": "Critical",
    "Generic": "Medium",
    "Shellcode": "Critical",
    "Analysis": "Low",
    "Fuzzers": "Low",
    "Worms": "High",
}


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def fuse_verdict(clf_vote: Column | None, forest_vote: Column | None, conf: Column | None):
    """Combine classifier and forest votes into (verdict, confidence).

    A `None` argument means that model is not loaded. `conf` is the classifier's larger
    class probability.
    """
    if clf_vote is not None and forest_vote is not None:
        both = (clf_vote == ATTACK) & (forest_vote == ATTACK)
        clf_only = (clf_vote == ATTACK) & (forest_vote != ATTACK)
        forest_only = (clf_vote != ATTACK) & (forest_vote == ATTACK)
        verdict = F.when(both | clf_only | forest_only, F.lit(ATTACK)).otherwise(F.lit(NORMAL))
        confidence = (
            F.when(both, F.least(F.lit(1.0), F.lit(1.05) * conf))
            .when(clf_only, F.lit(0.85) * conf)
            .when(forest_only, F.lit(0.7))
            .otherwise(conf)
        )
        return verdict, confidence
    if clf_vote is not None:
        return clf_vote, conf
    if forest_vote is not None:
        return forest_vote, F.lit(0.75)
    return F.lit("Unknown"), F.lit(0.0)


def attack_type_rule(
    verdict: Column | str,
    volume_col: str = "dload",
    dur: str = "dur",
    spkts: str = "spkts",
    dpkts: str = "dpkts",
    sbytes: str = "sbytes",
    dbytes: str = "dbytes",
) -> Column:
    """Attack type from eight ordered threshold rules; the first match wins.

    A comparison with null is false, so a null input never matches a rule. Non-attacks
    get N/A.
    """
    d, sp, dp, sb, db, vol = (F.col(c) for c in (dur, spkts, dpkts, sbytes, dbytes, volume_col))

    def yes(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    typed = (
        F.when(yes((sb > 10000) & (sp > 100)), F.lit("DoS"))
        .when(yes((d < 0.01) & (sp > 50)), F.lit("Reconnaissance"))
        .when(yes((db > 5000) & (d > 10)), F.lit("Exploits"))
        .when(yes((sb < 100) & (db < 100) & (d > 5)), F.lit("Backdoor"))
        .when(yes(vol > 1000), F.lit("Generic"))
        .when(yes((sb > 500) & (d < 0.5)), F.lit("Shellcode"))
        .when(yes((sp < 5) & (dp < 5)), F.lit("Analysis"))
        .when(yes(sb > 2000), F.lit("Fuzzers"))
        .otherwise(F.lit("Generic"))
    )
    return F.when(_c(verdict) == ATTACK, typed).otherwise(F.lit(NOT_APPLICABLE))


def severity_of(verdict: Column | str, attack_type: Column | str, mapping: dict | None = None) -> Column:
    """Severity by type for attack verdicts; Low for unlisted or null types; N/A otherwise."""
    mapping = mapping or SEVERITY_BY_TYPE
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    sev = F.coalesce(F.try_element_at(lookup, _c(attack_type)), F.lit("Low"))
    return F.when(F.coalesce(_c(verdict) == ATTACK, F.lit(False)), sev).otherwise(F.lit(NOT_APPLICABLE))


def risk_score(verdict: Column | str, confidence: Column | str, anomaly: Column | str) -> Column:
    """0-100 risk from fused confidence k and anomaly score a, rounded to 2 decimals.

    Attack: min(100, 70k + 15*max(0, -a) + 10); Normal: max(0, 30(1-k) + 10|a|);
    anything else (or a null input) gives null.
    """
    v, k, a = _c(verdict), _c(confidence), _c(anomaly)
    attack = F.least(F.lit(100.0), F.lit(70.0) * k + F.lit(15.0) * F.greatest(F.lit(0.0), -a) + F.lit(10.0))
    normal = F.greatest(F.lit(0.0), F.lit(30.0) * (F.lit(1.0) - k) + F.lit(10.0) * F.abs(a))
    raw = (
        F.when(k.isNull() | a.isNull(), F.lit(None).cast("double"))
        .when(v == ATTACK, attack)
        .when(v == NORMAL, normal)
    )
    return round_half_up(raw, 2)


def risk_band(risk: Column | str) -> Column:
    r = _c(risk)
    return F.when(r > 70, F.lit("High")).when(r > 40, F.lit("Medium")).when(r.isNotNull(), F.lit("Low"))


def threat_level_name(score: Column) -> Column:
    return (
        F.when(score >= 80, F.lit("Critical"))
        .when(score >= 60, F.lit("High"))
        .when(score >= 35, F.lit("Medium"))
        .when(score >= 10, F.lit("Low"))
        .otherwise(F.lit("Minimal"))
    )


def security_grade(score: Column) -> Column:
    return (
        F.when(score >= 80, F.lit("A Excellent"))
        .when(score >= 60, F.lit("B Good"))
        .when(score >= 40, F.lit("C Fair"))
        .when(score >= 20, F.lit("D Poor"))
        .otherwise(F.lit("F Critical"))
    )
