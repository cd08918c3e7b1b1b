"""Wall-clock arithmetic on timestamps and yyyyMMdd snapshot dates.

Differences are taken between wall-clock readings (TIMESTAMP_NTZ), so results
do not depend on the session time zone or daylight-saving shifts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def snapshot_midnight(dt: Column) -> Column:
    """Midnight of a yyyyMMdd snapshot date as a wall-clock timestamp; NULL for a
    malformed date instead of failing the job (ANSI mode raises on parse errors)."""
    return F.try_to_timestamp(dt, F.lit("yyyyMMdd")).cast("timestamp_ntz")


def wall_clock(ts: Column) -> Column:
    return ts.cast("timestamp_ntz")


def whole_units_between(start: Column, end: Column, unit_seconds: int) -> Column:
    """Whole units from ``start`` to ``end``, rounded down (toward minus infinity)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(unit_seconds * 1_000_000)).cast("bigint")
