"""Date and time arithmetic on epoch milliseconds.

All functions assume UTC and operate on dates and TIMESTAMP_NTZ values, so results are
independent of the session and system time zones.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Spark stores timestamps as 64-bit microseconds, so values beyond this limit would overflow.
_LIMIT_MS = (2**63 - 1) // 1_000

MIN_PARTITION_DATE = date(2000, 1, 1)
MAX_PARTITION_DATE = date(2099, 12, 31)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _null_if_out_of_range(ms: Column | str) -> Column:
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.when(ms.between(SECOND_MS - _LIMIT_MS, _LIMIT_MS), ms)


def midnight_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def period_index(ms: Column | str, period_ms: int) -> Column:
    """Return the index of the fixed-length period containing `ms`, counted from the epoch."""
    floored_ms = F.floor(ms)
    return F.call_function("div", floored_ms, F.lit(period_ms)) - (
        floored_ms % period_ms < 0
    ).cast("int")


def timestamp_of(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp with millisecond precision."""
    return F.timestamp_add("MILLISECOND", _null_if_out_of_range(ms), _epoch())


def timestamp_to_second(ms: Column | str) -> Column:
    """Convert to a timestamp truncated toward zero to seconds, matching SQL integer division."""
    seconds = F.call_function("div", _null_if_out_of_range(ms), F.lit(SECOND_MS))
    return F.timestamp_add("SECOND", seconds, _epoch())


def floored_timestamp(ms: Column | str, period_ms: int = SECOND_MS) -> Column:
    """Convert to a timestamp floored to a fixed-length period, one second by default."""
    return timestamp_of(F.try_multiply(period_index(ms, period_ms), F.lit(period_ms)))


def datetime_text(ms: Column | str) -> Column:
    """Format epoch milliseconds as 'YYYY-MM-DD HH:MM:SS', floored to seconds."""
    return floored_timestamp(ms).cast("string")


def date_of(ms: Column | str) -> Column:
    """Convert to a date, or null beyond the date type's limit of 5.8 million years."""
    return F.date_from_unix_date(period_index(ms, DAY_MS).try_cast("int"))


def week_of(ms: Column | str) -> Column:
    """Return the Monday of the week."""
    return F.trunc(date_of(ms), "week")


def month_start(ms: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_of(ms), "month")


def format_month(day: Column) -> Column:
    """Format a date as 'YYYY-MM'."""
    date_str = day.cast("string")
    return F.left(date_str, F.length(date_str) - len("-DD"))


def hour_of_day(ms: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.pmod(period_index(ms, HOUR_MS), F.lit(24)).cast("int")


def zero_based_weekday(day: Column | str) -> Column:
    """Return the weekday of a date or timestamp, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def is_weekend(day: Column) -> Column:
    """Return true for Saturdays and Sundays."""
    return zero_based_weekday(day).isin(0, 6)


def epoch_ms(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch milliseconds, rounding down."""
    return F.floor((timestamp - _epoch()).cast("decimal(20,6)") * SECOND_MS).cast(
        "bigint"
    )


def time_dimension_columns(timestamp: Column, sunday: int) -> list[Column]:
    """Build the time dimension columns, with ISO weeks and weekdays numbered from `sunday`."""
    return [
        F.hour(timestamp).alias("hour"),
        F.dayofmonth(timestamp).alias("day"),
        F.weekofyear(timestamp).alias("week"),
        F.month(timestamp).alias("month"),
        F.year(timestamp).alias("year"),
        (zero_based_weekday(timestamp) + sunday).alias("weekday"),
    ]


def filing_day(day: Column) -> Column:
    """Return the partition date for a date or timestamp.

    Null and out-of-range values are clamped to the first or last day of the century, which caps
    a table at 36,525 partitions regardless of the timestamps that clients send.
    """
    return F.least(
        F.greatest(day.cast("date"), F.lit(MIN_PARTITION_DATE)),
        F.lit(MAX_PARTITION_DATE),
    )


def partition_month(day: Column) -> Column:
    """Truncate the partition date from `filing_day` to the first day of its month."""
    return F.trunc(filing_day(day), "month")
