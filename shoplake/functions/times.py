"""Date and time helpers. The session time zone is UTC."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp formats used in the CSV files and the JSON click messages.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Round `time` down to the start of its epoch-aligned `interval`."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(interval)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def week_start(time: Column | str) -> Column:
    """Return the date of the Monday on or before `time`."""
    return F.trunc(F.to_date(time), "week")


def day_start(day: date | None) -> Column:
    """Return the timestamp of midnight at the start of `day`."""
    return F.lit(day and day.isoformat()).cast("timestamp")


def day_prefix(day: date) -> str:
    """Return the lake path prefix for a date: `YYYY/MM/DD`."""
    return day.isoformat().replace("-", "/")
