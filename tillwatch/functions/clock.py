"""Timestamp helpers. All timestamps are UTC TIMESTAMP_NTZ, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, make_dt_interval


def to_utc(timestamp_sql: str) -> Column:
    """Convert a timezone-aware SQL timestamp expression to TIMESTAMP_NTZ in UTC."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros({timestamp_sql})"
    )


def utc_now() -> Column:
    """Return the current UTC timestamp."""
    return to_utc("current_timestamp()")


def timestamp_literal(iso_string: str | None) -> Column:
    """Create a timestamp literal from an ISO date or datetime string."""
    return lit(iso_string).cast("timestamp_ntz")


def day_interval(days: int) -> Column:
    """Return an interval of the given number of 24-hour days."""
    return make_dt_interval(lit(days))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded down."""
    return floor((end - start).cast("decimal(20,6)")).cast("bigint")


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (
        (timestamp - timestamp_literal("1970-01-01")).cast("decimal(20,6)") * 1_000_000
    ).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_epoch_micros`."""
    return timestamp_literal("1970-01-01") + expr("INTERVAL 1 MICROSECOND") * micros
