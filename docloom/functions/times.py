"""Timestamp expressions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    to_timestamp_ntz,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Durations in microseconds.
SECOND = 1_000_000
HOUR = 3600 * SECOND


def to_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a timestamp literal for a timezone-aware datetime, or a null timestamp for None."""
    return timestamp_micros(
        lit(None if timestamp is None else to_micros(timestamp)).cast("bigint")
    )


def floor_time(timestamp: Column | str, interval_micros: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval_micros`` since the Unix epoch (UTC)."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), to_timestamp_ntz(lit("1970-01-01"))
    )


def to_utc_date(timestamp: Column | str) -> Column:
    return to_utc_timestamp_ntz(timestamp).cast("date")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
