"""Helpers for timezone-naive message timestamps, treated as UTC in any session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, timestamp_micros


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (timestamp - expr("timestamp_ntz '1970-01-01'")).cast("decimal(24, 6)")
    return (seconds * 1_000_000).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_micros = to_epoch_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(3_600_000_000)))
