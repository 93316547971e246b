"""Convert between epoch seconds and UTC ``TIMESTAMP_NTZ``, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, floor, when

SECONDS_PER_DAY = 86_400
# The last second of 2099. Larger values are invalid and are usually epoch milliseconds.
MAX_EPOCH_SECONDS = 4_102_444_799


def is_valid_epoch(seconds: Column) -> Column:
    """Match valid event times. Excludes 0, which clients send when the time is missing."""
    return seconds.between(1, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch ``seconds`` to a timestamp."""
    return _epoch() + seconds.cast("interval second")


def try_epoch_to_timestamp(seconds: Column) -> Column:
    """Convert unvalidated epoch ``seconds`` to a timestamp, or null if outside 1970 to 2099."""
    return when(seconds.between(0, MAX_EPOCH_SECONDS), epoch_to_timestamp(seconds))


def to_epoch(timestamp: Column) -> Column:
    """Convert ``timestamp`` to epoch seconds as an exact decimal with microsecond precision."""
    return (timestamp - _epoch()).cast("decimal(19,6)")


def utc_date(seconds: Column) -> Column:
    """Convert epoch ``seconds`` to a UTC date, or null if it would overflow the date type."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
