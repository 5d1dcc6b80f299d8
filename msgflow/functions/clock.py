"""UTC time bucketing. Uses epoch microseconds, so it is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Trigger interval of the enrich job; per-batch reports use the same bucket width.
BATCH_INTERVAL = 10 * SECOND


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def bucket_number(timestamp: Column | str, width: int) -> Column:
    """Return the index of the timestamp's epoch-aligned bucket of ``width`` microseconds."""
    return floor_div(unix_micros(timestamp), width)


def bucket_start(timestamp: Column | str, width: int) -> Column:
    """Return the start of the timestamp's epoch-aligned bucket of ``width`` microseconds."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(width)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(bucket_number(timestamp, DAY).cast("int"))


def message_day() -> Column:
    """Return the UTC date of ``msg_ts``, aliased as ``msg_day``."""
    return utc_day("msg_ts").alias("msg_day")
