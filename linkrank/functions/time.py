"""Time bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds, the unit of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The Unix epoch, 1970-01-01, was a Thursday (Monday = 0).
EPOCH_WEEKDAY = 3


def bucket_index(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of the ``bucket_micros``-wide bucket containing ``timestamp``, counted from the epoch."""
    micros = unix_micros(timestamp)
    return F.round((micros - pmod(micros, lit(bucket_micros))) / bucket_micros).cast(
        "bigint"
    )


def bucket_start(timestamp: Column | str, bucket_micros: int) -> Column:
    """Truncate ``timestamp`` to the start of its ``bucket_micros``-wide bucket."""
    return timestamp_micros(bucket_index(timestamp, bucket_micros) * bucket_micros)


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week containing ``timestamp``."""
    epoch_day = bucket_index(timestamp, DAY)
    return date_from_unix_date(
        (epoch_day - pmod(epoch_day + EPOCH_WEEKDAY, lit(7))).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)
