"""UTC date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    substring,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date).cast("bigint") * _SECONDS_PER_DAY)


def format_month(date: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return substring(date.cast("string"), 1, 7)


def format_utc_month(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM` in UTC."""
    return format_month(to_utc_date(timestamp))


def to_month_index(month: Column | str) -> Column:
    """Convert `yyyy-MM` to an integer index in which consecutive months differ by one."""
    return substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int")


def gap_exceeds_hours(
    end_ts: Column | str, start_ts: Column | str, hours: int
) -> Column:
    """Check whether `end_ts` is more than `hours` after `start_ts`; null if either is null."""
    return (
        unix_micros(end_ts) - unix_micros(start_ts)
        > hours * _SECONDS_PER_HOUR * 1_000_000
    )
