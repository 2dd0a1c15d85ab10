"""Timezone-naive timestamp functions, independent of the session time zone and daylight saving time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    hour,
    isnotnull,
    lit,
    make_dt_interval,
    raise_error,
    unix_date,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS`, treating a date without a time as midnight.

    The default lenient mode is for manually entered fields: other formats and invalid dates return null.
    Use `strict` for system-generated fields. It accepts fractional seconds and fails the job on an
    unparseable value, since that indicates a corrupt export.
    """
    fraction = r"(\.[0-9]{1,6})?" if strict else ""
    parsed = when(
        text.rlike(rf"\A{_DATE_PATTERN}( {_TIME_PATTERN}{fraction})?\z"), text
    ).try_cast("timestamp_ntz")
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("Unreadable time: "), text))
    return coalesce(parsed, when(isnotnull(text), parse_error))


def to_day(time: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return time.cast("date")


def to_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would shift hours in the session time zone's DST gaps."""
    return to_day(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def to_epoch_day(time: Column) -> Column:
    """Return the calendar date of a timestamp as days since the Unix epoch."""
    return unix_date(to_day(time))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the signed number of seconds from `start` to `end` as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the signed, fractional number of days from `start` to `end`."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY


def within_interval(time: Column, start: Column, end: Column) -> Column:
    """Return whether `time` is between `start` and `end` inclusive, or false if any argument is null."""
    return coalesce(time.between(start, end), lit(False))
