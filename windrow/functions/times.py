"""Arithmetic on UTC ``timestamp_ntz`` values.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert these values using the session time
zone, which shifts them near daylight-saving transitions. These functions use offsets from a fixed
origin instead, so their results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    hour,
    lit,
    lpad,
    rpad,
    timestamp_micros,
    try_to_timestamp,
    when,
)

from windrow.functions.columns import ColumnOrName, column
from windrow.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_ORIGIN_PLUS_ONE_MICRO = "TIMESTAMP_NTZ '0001-01-01 00:00:00.000001'"
_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_UNIX_YEAR_1 = -62135596800
_UNIX_YEAR_10000 = 253402300800


def time_literal(value: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime or an ISO 8601 string."""
    return lit(str(value)).cast("timestamp_ntz")


def is_in_time_range(ts: ColumnOrName, since: str | None, until: str | None) -> Column:
    """Check whether the timestamp is in ``[since, until)``. Bounds are ISO 8601 strings, or None for unbounded."""
    meets_lower_bound = (
        column(ts) >= time_literal(datetime.fromisoformat(since))
        if since
        else lit(True)
    )
    return meets_lower_bound & (
        column(ts) < time_literal(datetime.fromisoformat(until)) if until else lit(True)
    )


def is_in_date_range(
    ts: ColumnOrName, start_date: date | str, end_date: date | str
) -> Column:
    """Check whether the timestamp is in the inclusive date range. Unlike a cast to date, this allows data skipping."""
    return column(ts).between(
        time_literal(f"{start_date} 00:00:00"),
        time_literal(f"{end_date} 23:59:59.999999"),
    )


def seconds(count: int | Column) -> Column:
    """Return an interval of ``count`` seconds."""
    return lit(count).cast("interval second")


def hours(count: int | Column) -> Column:
    """Return an interval of ``count`` hours."""
    return lit(count).cast("interval hour")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (column(end) - column(start)).cast("decimal(18, 6)").cast("double")


def time_bucket(ts: ColumnOrName, width: int | Column) -> Column:
    """Return the index of the ``width``-second bucket that contains the timestamp."""
    return floor_div((column(ts) - expr(_ORIGIN)).cast("long"), width)


def time_bucket_ceil(ts: ColumnOrName, width: int | Column) -> Column:
    """Return the index of the first ``width``-second bucket that starts at or after the timestamp."""
    return (
        floor_div((column(ts) - expr(_ORIGIN_PLUS_ONE_MICRO)).cast("long"), width) + 1
    )


def bucket_to_timestamp(bucket: ColumnOrName, width: int | Column) -> Column:
    """Convert a bucket index from ``time_bucket`` or ``time_bucket_ceil`` to the bucket's start timestamp."""
    return expr(_ORIGIN) + seconds(column(bucket) * width)


def floor_time(ts: ColumnOrName, width: int | Column) -> Column:
    """Truncate the timestamp to a multiple of ``width`` seconds."""
    return bucket_to_timestamp(time_bucket(ts, width), width)


def from_unix_seconds(unix_seconds: ColumnOrName) -> Column:
    """Convert decimal Unix seconds to ``timestamp_ntz``, returning null outside the years 1 to 9999."""
    secs = column(unix_seconds)
    return when(
        (secs >= _UNIX_YEAR_1) & (secs < _UNIX_YEAR_10000),
        expr(_UNIX_EPOCH) + seconds(secs),
    )


def unix_micros(ts: ColumnOrName) -> Column:
    """Convert the timestamp to microseconds since the Unix epoch."""
    return (
        (column(ts) - expr(_UNIX_EPOCH)).cast("decimal(18, 6)") * MICROS_PER_SECOND
    ).cast("long")


def from_unix_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to ``timestamp_ntz``. This is the inverse of ``unix_micros``."""
    return expr(_UNIX_EPOCH) + expr("INTERVAL 1 MICROSECOND") * column(micros)


def to_instant(ts: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return timestamp_micros(unix_micros(ts))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``, truncated to whole seconds."""
    return expr(_UNIX_EPOCH) + seconds(F.unix_seconds(instant))


def parse_time(text: ColumnOrName, pattern: str) -> Column:
    """Parse a timestamp using a pattern such as ``yyyyDDDHHmmss``, returning null for invalid input."""
    return from_instant(try_to_timestamp(concat(text, lit("Z")), lit(f"{pattern}X")))


def format_date(ts: ColumnOrName, pattern: str) -> Column:
    """Format the timestamp's date using a pattern such as ``yyyy/MM/dd`` or ``yyyy/DDD``."""
    return date_format(column(ts).cast("date"), pattern)


def format_hour(ts: ColumnOrName) -> Column:
    """Format the timestamp's hour as two digits."""
    return lpad(hour(ts).cast("string"), 2, "0")


def format_timestamp(ts: ColumnOrName) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``, followed by six fractional digits unless they are all zero."""
    text = column(ts).cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
