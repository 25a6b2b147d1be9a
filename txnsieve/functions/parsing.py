"""Parse numbers and timestamps from strings. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    make_dt_interval,
    regexp_extract,
    substring,
    timestamp_add,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from txnsieve.functions.columns import as_text

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
LOCAL_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?:[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d)?"
ZONED_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?:[ T]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d++)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Trim spaces and parse optionally signed digits as a 64-bit integer."""
    trimmed = trim(text)
    return when(is_full_match(trimmed, INTEGER_PATTERN), trimmed.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Trim spaces and parse a decimal number with an optional sign and exponent as a double.

    Stricter than a cast, which would also accept ``NaN``, ``Infinity``, ``12d`` and hexadecimals.
    """
    trimmed = trim(text)
    return when(is_full_match(trimmed, DECIMAL_PATTERN), trimmed.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` with optional ``HH:MM[:SS[.fraction]]`` and zone offset to UTC, truncated to microseconds."""
    trimmed = trim(text)
    local_timestamp = regexp_extract(
        trimmed, r"\A.{10}(?:[ T][\d:.]{5,15})?", 0
    ).try_cast("timestamp_ntz")
    offset_minutes = substring(trimmed, -5, 2).try_cast("int") * 60 + substring(
        trimmed, -2, 2
    ).try_cast("int")
    sign = when(length(trimmed) > 16, substring(trimmed, -6, 1))
    minutes_to_utc = (
        when(sign == "+", -offset_minutes)
        .when(sign == "-", offset_minutes)
        .otherwise(0)
    )
    return when(
        is_full_match(trimmed, ZONED_TIMESTAMP_PATTERN),
        local_timestamp + make_dt_interval(mins=minutes_to_utc),
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def read_amount(value: Column, dtype: DataType) -> Column:
    """Coerce an amount column of any type to a numeric column."""
    return (
        value
        if isinstance(dtype, NumericType)
        else parse_decimal(as_text(value, dtype))
    )


def read_time(value: Column, dtype: DataType) -> Column:
    """Keep a numeric time column as seconds and coerce any other type to a UTC ``timestamp_ntz``."""
    return value if isinstance(dtype, NumericType) else coerce_to_utc_ntz(value, dtype)


def coerce_to_utc_ntz(value: Column, dtype: DataType) -> Column:
    """Coerce a timestamp, date or string to a UTC ``timestamp_ntz``."""
    if isinstance(dtype, TimestampNTZType):
        return value
    if isinstance(dtype, TimestampType):
        return to_utc_ntz(value)
    if isinstance(dtype, DateType):
        return value.cast("timestamp_ntz")
    return parse_timestamp(as_text(value, dtype))
