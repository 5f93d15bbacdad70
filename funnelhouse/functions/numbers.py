"""Ratios and rounding. Half-up rounding uses integer arithmetic to avoid floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is zero."""
    return F.try_divide(numerator, denominator)


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def round_down(value: Column, step: int) -> Column:
    """Return the greatest multiple of ``step`` that does not exceed ``value``."""
    return value - F.pmod(value, F.lit(step))


def divide_to_hundredths(dividend: Column, divisor: Column) -> Column:
    """Return the quotient of two non-negative integers in hundredths, rounded half up, or null for a zero divisor."""
    return integer_divide(
        dividend.cast("decimal(30,0)") * 200 + divisor, F.nullif(divisor, F.lit(0)) * 2
    )


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage such as ``9.50%``. Return null if ``denominator`` is zero."""
    percent = (
        divide_to_hundredths(numerator * 100, denominator).cast("decimal(20,0)") / 100
    ).cast("decimal(20,2)")
    return F.concat(percent.cast("string"), F.lit("%"))
