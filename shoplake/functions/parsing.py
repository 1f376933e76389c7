"""Strict parsers for numeric and timestamp strings. Each returns null for invalid input.

Spark's casts accept values that are invalid in an export (padding, `1d`, a bare year), so the format is
validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import fullmatch

_INTEGER = r"[+-]?\d++"
_DECIMAL_NUMBER = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range of an SQL timestamp.
_FIRST_EPOCH_SECOND = -62_135_596_800
_LAST_EPOCH_SECOND = 253_402_300_799


def read_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer that fits in `data_type`."""
    return F.when(fullmatch(text, _INTEGER), text.try_cast(data_type))


def read_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double. `NaN` and `12,50` are invalid."""
    return F.when(fullmatch(text, _DECIMAL_NUMBER), text.try_cast("double"))


def read_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a timestamp using the given Spark datetime pattern, or `yyyy-MM-dd HH:mm:ss` by default."""
    if pattern:
        return F.try_to_timestamp(text, F.lit(pattern))
    return F.when(
        fullmatch(text, rf"{_DATE} \d\d:\d\d:\d\d"), text.try_cast("timestamp")
    )


def read_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 calendar date or timestamp to microsecond precision, assuming UTC if it has no offset.

    Timestamps may use the extended or basic format and may end after the hour or minute. Date-only values must
    include dashes to distinguish them from numbers.
    """
    standard_pattern = rf"{_DATE}(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?{_ZONE}?)?"
    components_pattern = rf"\A((?!0000)\d{{4}})-?(\d\d)-?(\d\d)[T ](\d\d)(?::?(\d\d)(?::?(\d\d(?:[.,]\d++)?))?)?({_ZONE}?)\z"
    # Normalize to the extended format, then zero-fill any missing minutes and seconds.
    normalized = F.regexp_replace(
        F.regexp_replace(text, components_pattern, "$1-$2-$3T$4:$5:$6$7"),
        r":(?!\d)",
        ":00",
    )
    castable = F.when(fullmatch(text, standard_pattern), text).when(
        text.rlike(components_pattern), F.translate(normalized, ",", ".")
    )
    return castable.try_cast("timestamp")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.timestamp_seconds(
        F.when(seconds.between(_FIRST_EPOCH_SECOND, _LAST_EPOCH_SECOND), seconds)
    )


READERS = {"int": read_integer, "double": read_number, "timestamp": read_timestamp}
