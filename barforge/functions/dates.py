"""Date parsing and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|\s+\z"
_SECONDS_PER_DAY = 86_400
# Day 0 of the Unix epoch is a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for any other input."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_trimmed_date(text: Column) -> Column:
    """Parse a manually entered date like ``parse_iso_date``, ignoring leading and trailing whitespace."""
    return parse_iso_date(F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, ""))


def parse_date_prefix(text: Column) -> Column:
    """Parse the date prefix of a local timestamp, so its UTC offset never shifts the trading day."""
    return parse_iso_date(F.substring(text, 1, 10))


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the ``seconds``-long bucket containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, _SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    return F.timestamp_seconds(time_bucket(timestamp, 3600) * 3600)


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("second", F.unix_seconds(timestamp), epoch).cast("string")


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def is_weekday(day: Column) -> Column:
    return F.weekday(day) < 5


def to_weekday_index(day: Column) -> Column:
    """Convert a date to a sequential Monday-to-Friday index. Weekends map to the preceding Friday."""
    weeks = F.floor((F.unix_date(day) + _EPOCH_WEEKDAY) / 7)
    return weeks * 5 + F.least(F.weekday(day), F.lit(4))


def from_weekday_index(index: Column) -> Column:
    """Convert an index from ``to_weekday_index`` back to the date of that weekday."""
    days = F.floor(index / 5) * 7 + F.pmod(index, F.lit(5)) - _EPOCH_WEEKDAY
    return F.date_from_unix_date(days.cast("int"))
