"""Date and time expressions that use TIMESTAMP_NTZ to avoid session time zone conversions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    convert_timezone,
    date_from_unix_date,
    dayofmonth,
    expr,
    lit,
    lpad,
    month,
    pmod,
    substring,
    trunc,
    try_add,
    try_multiply,
    unix_date,
    unix_micros,
    weekofyear,
    when,
    year,
)

from tallymart.schemas import LOCAL_ZONE

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def epoch() -> Column:
    """Return the Unix epoch (1970-01-01 00:00:00) as a TIMESTAMP_NTZ."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def floor_div(micros: Column, divisor: int) -> Column:
    """Return ``micros // divisor`` in exact integer arithmetic, rounding toward minus infinity."""
    return call_function("div", micros - pmod(micros, lit(divisor)), lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed between two TIMESTAMP_NTZ values."""
    return call_function("div", end - start, _microsecond())


def epoch_micros(instant: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return micros_between(epoch(), instant)


def epoch_millis(instant: Column) -> Column:
    """Convert a UTC timestamp to milliseconds since the Unix epoch, rounding down."""
    return floor_div(epoch_micros(instant), MICROS_PER_MILLI)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC timestamp."""
    return epoch() + _microsecond() * micros


def as_utc(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_LTZ to a UTC TIMESTAMP_NTZ. A cast would use the session time zone."""
    return from_epoch_micros(unix_micros(timestamp))


def utc_to_local(utc_timestamp: Column, time_zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)


def time_of_day(instant: Column) -> Column:
    """Return the timestamp's time of day in microseconds since midnight."""
    return micros_between(instant.cast("date").cast("timestamp_ntz"), instant)


def valid_time(micros: Column) -> Column:
    """Return ``micros`` if it is a valid time of day, otherwise null."""
    return when(micros.between(0, MICROS_PER_DAY - 1), micros)


def order_timestamp(order_date: Column, order_time: Column) -> Column:
    """Combine a date and time into a local timestamp; null if either is null or out of range."""
    midnight_micros = try_multiply(unix_date(order_date), lit(MICROS_PER_DAY))
    return from_epoch_micros(try_add(midnight_micros, valid_time(order_time)))


def decode_order_date(days: Column) -> Column:
    """Decode a message's date field from days since 1970-01-01."""
    return date_from_unix_date(days)


def decode_order_time(micros: Column) -> Column:
    """Format microseconds since midnight as ``HH:mm:ss`` (truncated); null if invalid."""
    return substring(from_epoch_micros(valid_time(micros)).cast("string"), 12, 8)


def format_time_micros(micros: Column) -> Column:
    """Format microseconds since midnight as ``HH:mm:ss.SSSSSS``; null if invalid."""
    fraction = lpad((micros % MICROS_PER_SECOND).cast("string"), 6, "0")
    return concat(decode_order_time(micros), lit("."), fraction)


def parse_time_text(text: Column) -> Column:
    """Parse ``HH:mm:ss`` with an optional fraction of any length to microseconds since midnight."""
    return epoch_micros(concat(lit("1970-01-01 "), text).try_cast("timestamp_ntz"))


def calendar_parts(date: Column) -> dict[str, Column]:
    """Extract day of month, ISO week, month and calendar year (2024-12-30 is week 1, year 2024)."""
    return {
        "day": dayofmonth(date),
        "week": weekofyear(date),
        "month": month(date),
        "year": year(date),
    }


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_key(date: Column) -> Column:
    """Return the month as an integer partition key such as 202501, or 0 if the date is null."""
    return coalesce(year(date) * 100 + month(date), lit(0))
