"""Epoch-millisecond time helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(epoch_ms: Column) -> Column:
    """Epoch ms as a zone-free timestamp holding the UTC wall-clock time."""
    return F.timestamp_add("MILLISECOND", epoch_ms, F.expr(_EPOCH_NTZ))


def wall_clock_ms(ts_ntz: Column) -> Column:
    """Inverse of utc_wall_clock: a zone-free UTC timestamp to epoch ms."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), ts_ntz)


def local_wall_clock(epoch_ms: Column, tz: str) -> Column:
    """Epoch ms as the zone-free wall-clock time of zone ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(epoch_ms))


def local_to_epoch_ms(local_ntz: Column, tz: str) -> Column:
    """A zone-free wall-clock time of ``tz`` back to epoch ms."""
    return wall_clock_ms(F.convert_timezone(F.lit(tz), F.lit("UTC"), local_ntz))


def hour_start(epoch_ms: Column) -> Column:
    """Start of the UTC hour of ``epoch_ms`` in epoch ms."""
    return F.floor(epoch_ms / F.lit(HOUR_MS)) * F.lit(HOUR_MS)


def hour_start_timestamp(epoch_ms: Column) -> Column:
    """Start of the UTC hour as a timestamp (an instant)."""
    return F.timestamp_millis(hour_start(epoch_ms))


def half_day_period(epoch_ms: Column) -> Column:
    """0 for a UTC hour below 12, else 1."""
    return (F.pmod(epoch_ms, F.lit(DAY_MS)) >= F.lit(DAY_MS // 2)).cast("int")


def local_day_columns(epoch_ms: Column, tz: str) -> list[Column]:
    """``local_day``, ``day_start_ms`` and ``half_day_start_ms`` of ``epoch_ms`` in ``tz``.

    The half day starts at local 00:00 or 12:00; zone rules (including
    daylight-saving shifts) come from ``convert_timezone``.
    """
    local = local_wall_clock(epoch_ms, tz)
    local_day = local.cast("date")
    midnight = local_day.cast("timestamp_ntz")
    noon = F.timestamp_add("HOUR", F.lit(12), midnight)
    half_start = F.when(F.hour(local) < 12, midnight).otherwise(noon)
    return [local_day.alias("local_day"),
            local_to_epoch_ms(midnight, tz).alias("day_start_ms"),
            local_to_epoch_ms(half_start, tz).alias("half_day_start_ms")]
