"""Conversions between epoch milliseconds and UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, timestamp_add

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_date(millis_col: str) -> Column:
    """Convert a column of epoch milliseconds to a UTC date."""
    return expr(f"date_from_unix_date(int(floor({millis_col} / {DAY_MS})))")


def utc_hour(millis_col: str) -> Column:
    """Truncate a column of epoch milliseconds to the UTC hour, as ``TIMESTAMP_NTZ``."""
    return hour_start(expr(f"floor({millis_col} / {HOUR_MS})"))


def hour_start(hours: Column) -> Column:
    """Convert whole hours since the Unix epoch to a UTC timestamp."""
    return timestamp_add("HOUR", hours.cast("bigint"), expr(_EPOCH))


def epoch_hours(timestamp_col: str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` column to decimal epoch hours with microsecond precision."""
    return expr(f"CAST({timestamp_col} - {_EPOCH} AS DECIMAL(20, 6)) / 3600")


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC; naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_literal(dt: datetime) -> Column:
    """Build a UTC ``TIMESTAMP_NTZ`` literal via a string, so ``lit`` ignores the local time zone."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")
