"""Strict parsers for numbers, dates and booleans. Invalid input returns null instead of raising an error.

Spark's casts accept many formats that are invalid in source data (`1e3`, `NaN`, `2025-3`, `yes`), so
values are validated with a regex and the cast is used only for conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    regexp_like,
    replace,
    substring_index,
    timestamp_seconds,
    typeof,
    when,
)

_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_US_DATE_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/" + _YEAR_PATTERN


def _matches(text: Column | str, pattern: str) -> Column:
    return regexp_like(text, lit(pattern))


def is_decimal(text: Column | str) -> Column:
    """Check whether a string is digits with an optional sign and fractional part, ignoring surrounding spaces."""
    return _matches(text, _DECIMAL_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, e.g. `' -2.49'` to -2.49."""
    return when(is_decimal(text), text).cast("double")


def parse_whole(text: Column) -> Column:
    """Parse an integer, e.g. `' 12'` to 12. Return null if it has a decimal point or overflows 64 bits."""
    return when(_matches(text, _INTEGER_PATTERN), text).try_cast("bigint")


def parse_price(text: Column) -> Column:
    """Parse a price, e.g. `'$4.59'` to 4.59. The currency symbol is optional."""
    return parse_decimal(replace(text, lit("$")))


def parse_percent(text: Column) -> Column:
    """Parse a percentage, e.g. `'2.27%'` to 2.27. The percent sign is optional, and numeric columns are accepted."""
    parsed_value = parse_decimal(replace(text.cast("string"), lit("%")))
    return when(typeof(text) == "string", parsed_value).otherwise(
        text.try_cast("double")
    )


def parse_boolean(text: Column | str) -> Column:
    """Parse `true` or `false` case-insensitively. Return null for other values, such as `yes` or `1`."""
    return when(_matches(text, r"(?i)^false\z"), False).when(
        _matches(text, r"(?i)^true\z"), True
    )


def _us_date_to_iso(us_date: Column) -> Column:
    month_and_day = replace(substring_index(us_date, "/", 2), lit("/"), lit("-"))
    return concat_ws("-", substring_index(us_date, "/", -1), month_and_day)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in `M/d/yyyy` or `yyyy-MM-dd` format."""
    return (
        when(_matches(text, rf"^{_US_DATE_PATTERN}\z"), _us_date_to_iso(text))
        .when(_matches(text, rf"^{_ISO_DATE_PATTERN}\z"), text)
        .try_cast("date")
    )


def parse_moment(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` or `M/d/yyyy H:mm` timestamp as UTC, regardless of session time zone."""
    date_part = substring_index(text, " ", 1)
    time_part = substring_index(text, " ", -1)
    is_iso_format = _matches(
        text, "^" + _ISO_DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    )
    is_us_format = _matches(text, "^" + _US_DATE_PATTERN + r" [0-9]{1,2}:[0-9]{2}\z")
    timestamp_ntz = (
        when(is_iso_format, text)
        .when(is_us_format, concat_ws(" ", _us_date_to_iso(date_part), time_part))
        .try_cast("timestamp_ntz")
    )
    since_epoch = timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01'")
    return timestamp_seconds(since_epoch.cast("interval second").cast("bigint"))
