"""Date and time expressions. All times are timezone-naive UTC, regardless of the session time zone.

Time series are indexed by ``epoch_hour``, the number of whole hours since 1970-01-01 00:00, so that
differences and window frames use plain integers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    dayofyear,
    expr,
    floor,
    last_day,
    lit,
    make_date,
    max_by,
    timestamp_add,
    unix_date,
    unix_micros,
    when,
)

MIN_VALID_YEAR = 1901
MAX_VALID_YEAR = 2100

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Greater than the number of hours from MIN_VALID_YEAR through MAX_VALID_YEAR.
_CALENDAR_SPAN = 2**21


def is_valid_hour() -> Column:
    """Return whether ``year``, ``month``, ``day`` and ``hour`` form a valid, in-range timestamp."""
    year = col("year")
    month = col("month")
    day = col("day")
    valid_month = year.between(MIN_VALID_YEAR, MAX_VALID_YEAR) & month.between(1, 12)
    month_length = when(
        valid_month, dayofmonth(last_day(make_date(year, month, lit(1))))
    )
    valid_day = (day >= 1) & ((day <= 28) | (day <= month_length))
    return valid_month & col("hour").between(0, 23) & valid_day


def valid_date() -> Column:
    """Return the row's date, or null if its date or hour is invalid."""
    return when(is_valid_hour(), make_date("year", "month", "day"))


def epoch_hour(date: Column | str, hour: Column) -> Column:
    """Convert a date and an hour of day to an epoch hour."""
    return unix_date(date) * 24 + hour


def timestamp_to_epoch_hour(timestamp: Column) -> Column:
    """Convert a timestamp to the epoch hour that contains it."""
    return epoch_hour(timestamp.cast("date"), F.hour(timestamp))


def epoch_hour_to_timestamp(hours_since_epoch: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_add("HOUR", hours_since_epoch, expr(_EPOCH))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def epoch_hour_to_date(hours_since_epoch: Column) -> Column:
    """Convert an epoch hour to its date."""
    return date_from_unix_date(floor(hours_since_epoch / 24).cast("int"))


def hours_in_year(year: Column) -> Column:
    """Return the number of hours in a year: 8760, or 8784 in a leap year."""
    return dayofyear(make_date(year, lit(12), lit(31))) * 24


def earliest_argmax(value: Column, time_index: Column) -> Column:
    """Aggregate to the earliest epoch hour or day at which the integer ``value`` is highest.

    Both are packed into one long, so Spark can use a hash aggregate instead of sorting structs.
    """
    return max_by(time_index, value.cast("long") * _CALENDAR_SPAN - time_index)
