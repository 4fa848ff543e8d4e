"""Small column expressions shared by the operators.

Everything here builds JVM-side Catalyst expressions; nothing evaluates Python per row.
Dates and hours are derived from epoch seconds so that results are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_AS_OF = datetime(2026, 3, 30, 23, 59, 59, tzinfo=timezone.utc)

# Named look-back ranges accepted by the alert filters and exports, in seconds.
RANGE_SECONDS = {"24h": 86400, "7d": 7 * 86400, "30d": 30 * 86400, "90d": 90 * 86400}


def as_utc(as_of: datetime | str | None) -> datetime:
    """Normalise an AS_OF argument to an aware UTC datetime."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def epoch_seconds(as_of: datetime | str | None) -> int:
    return int(as_utc(as_of).timestamp())


def ts_lit(as_of: datetime | str | None) -> Column:
    """A timestamp literal for the instant AS_OF, independent of the session zone."""
    return F.timestamp_seconds(F.lit(epoch_seconds(as_of)))


def round_half_up(col: Column | str, digits: int) -> Column:
    """floor(x * 10^d + 0.5) / 10^d, the one rounding rule used for every report."""
    scale = float(10**digits)
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def utc_epoch(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_seconds(c)


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp column."""
    return F.date_from_unix_date(F.floor(utc_epoch(col) / F.lit(86400)).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """UTC hour (0-23) of a timestamp column."""
    return (F.pmod(utc_epoch(col), F.lit(86400)) / F.lit(3600)).cast("int")


def utc_iso(spark: SparkSession, col: Column | str) -> Column:
    """Render a timestamp as yyyy-MM-ddTHH:mm:ss in UTC."""
    c = F.col(col) if isinstance(col, str) else col
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(c, zone), "yyyy-MM-dd'T'HH:mm:ss")


def up_to(col: str, as_of: datetime | str | None) -> Column:
    """Rows stamped at or before AS_OF."""
    return F.col(col) <= ts_lit(as_of)


def since(col: str, as_of: datetime | str | None, seconds: int, inclusive: bool = True) -> Column:
    """Rows stamped within `seconds` before AS_OF (lower bound inclusive unless told otherwise)."""
    bound = F.timestamp_seconds(F.lit(epoch_seconds(as_of) - seconds))
    return F.col(col) >= bound if inclusive else F.col(col) > bound
