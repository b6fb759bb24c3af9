"""Exact conversions between TIMESTAMP_NTZ and microsecond counts.

The engine pins the session time zone to UTC, so casting a TIMESTAMP_NTZ to
TIMESTAMP and back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a UTC wall-clock timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(col.cast("timestamp"))


def from_micros(micros: Column) -> Column:
    """TIMESTAMP_NTZ from microseconds since the epoch."""
    return F.timestamp_micros(micros).cast("timestamp_ntz")


def floor_to(ts: Column | str, period_us: int) -> Column:
    """Start of the fixed-length bucket holding ``ts``.

    Buckets are aligned to the epoch; every period that divides a day is
    therefore aligned to midnight as well.
    """
    m = to_micros(ts)
    return from_micros(F.floor(m / F.lit(period_us)).cast("long") * F.lit(period_us))


PERIOD_MICROS = {
    "1min": MICROS_PER_MINUTE,
    "5min": 5 * MICROS_PER_MINUTE,
    "10min": 10 * MICROS_PER_MINUTE,
    "15min": 15 * MICROS_PER_MINUTE,
    "30min": 30 * MICROS_PER_MINUTE,
    "1h": MICROS_PER_HOUR,
    "2h": 2 * MICROS_PER_HOUR,
    "3h": 3 * MICROS_PER_HOUR,
    "6h": 6 * MICROS_PER_HOUR,
    "12h": 12 * MICROS_PER_HOUR,
    "1d": MICROS_PER_DAY,
}


def period_micros(period: str) -> int:
    """Length of a resampling period name (case ignored: ``1H`` = ``1h``)."""
    key = period.strip().lower()
    if key not in PERIOD_MICROS:
        raise ValueError(f"unknown resampling period: {period!r}")
    return PERIOD_MICROS[key]
