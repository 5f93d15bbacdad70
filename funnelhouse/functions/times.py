"""Date and timestamp parsing and arithmetic."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from funnelhouse.functions.numbers import round_down, integer_divide
from funnelhouse.functions.text import ASCII_WHITE_SPACE, is_eight_digits, matches

# Spark's casts also accept strings such as '2025' or '10:00', so the format is validated before casting.
DASHED_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIME_OF_DAY_PATTERN = (
    r"[T ](?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9](?:\.[0-9]{1,6})?"
)
TIME_ZONE_PATTERN = "(?:Z| UTC|[+-](?:(?:0[0-9]|1[0-3])(?::[0-5][0-9])?|14(?::00)?))"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


SECOND = to_micros(timedelta(seconds=1))
HOUR = to_micros(timedelta(hours=1))
DAY = to_micros(timedelta(days=1))


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-M-D`` with an optional time (default midnight) and zone (default UTC), returning null if invalid."""
    trimmed = F.btrim(text, F.lit(ASCII_WHITE_SPACE))
    suffix = (
        F.when(matches(trimmed, DASHED_DATE_PATTERN + TIME_OF_DAY_PATTERN), "Z")
        .when(
            matches(
                trimmed, DASHED_DATE_PATTERN + TIME_OF_DAY_PATTERN + TIME_ZONE_PATTERN
            ),
            "",
        )
        .when(matches(trimmed, DASHED_DATE_PATTERN), "T00:00:00Z")
    )
    return F.concat(trimmed, suffix).try_cast(TimestampType())


def parse_compact_date(text: Column) -> Column:
    """Parse a ``YYYYMMDD`` date, returning null if invalid."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(is_eight_digits(text) & ~text.startswith("0000"), iso_date).try_cast(
        "date"
    )


def parse_date(text: Column) -> Column:
    """Parse a ``YYYYMMDD`` or ``YYYY-M-D`` date, returning null if invalid."""
    return F.coalesce(
        parse_compact_date(text),
        F.when(matches(text, DASHED_DATE_PATTERN), text).try_cast("date"),
    )


def utc_epoch_day(timestamp: Column | str) -> Column:
    """Return UTC days since the Unix epoch. Unlike a date, this can be collected even outside Python's date range."""
    return (round_down(F.unix_micros(timestamp), DAY) / DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(utc_epoch_day(timestamp))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return integer_divide(F.unix_micros(end) - F.unix_micros(start), F.lit(SECOND))


def seconds_to_hours(seconds: Column) -> Column:
    return seconds / 3600
