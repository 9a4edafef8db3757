"""Event-time helpers. Times are epoch milliseconds; every label and day is UTC.

Labels and days are computed from epoch arithmetic rather than with
``date_format`` or ``to_date``, so they do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
# Years 1 to 9999, the range of timestamps; later or earlier numbers are no times.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def valid_ms(ms: Column) -> Column:
    """An epoch-ms time within the range of timestamps, else NULL."""
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def second_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp truncated to the second (NULL and times out of range give NULL)."""
    return F.timestamp_seconds(F.floor(valid_ms(ms) / F.lit(1000)))


def partition_timestamp(ms: Column) -> Column:
    """Timestamp of a contract's partition column, derived from an epoch-ms field."""
    return second_timestamp(ms)


def utc_date_of_ms(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(valid_ms(ms) / F.lit(DAY_MS)).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, as a date."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MS * 1000)).cast("int"))


def hour_label(ms: Column) -> Column:
    """Hourly lake partition label ``yyyy-MM-dd'T'HH:00:00`` of an epoch-ms time, in UTC."""
    hour = F.floor(F.pmod(ms, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")
    return F.concat(
        utc_date_of_ms(ms).cast("string"), F.lit("T"), F.lpad(hour.cast("string"), 2, "0"), F.lit(":00:00")
    )


def to_epoch_ms(t: datetime | str) -> int:
    if isinstance(t, str):
        t = datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return int(t.timestamp() * 1000)


def expiry_cutoff_ms(now: datetime | str, expiry_ms: int) -> int:
    """UTC midnight of (now - expiry), in epoch ms; changes at or before it expire."""
    shifted = to_epoch_ms(now) - int(expiry_ms)
    return shifted - shifted % DAY_MS
