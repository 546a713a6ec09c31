"""Week and day helpers, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, pmod, unix_micros

WEEKS_PER_SEASON = 13
SEASONS_PER_YEAR = 4
WEEKS_PER_YEAR = WEEKS_PER_SEASON * SEASONS_PER_YEAR
MONTHS_PER_YEAR = 12
WEEK_TAGS = tuple(f"W{week}" for week in range(1, WEEKS_PER_YEAR + 1))

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def week_tag(week: str | Column) -> Column:
    """Prefix the unpadded week number with 'W', or return null if the week is null."""
    return concat(lit("W"), week)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def utc_epoch_day(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp as days since the Unix epoch."""
    micros = unix_micros(timestamp)
    return integer_divide(
        micros - pmod(micros, lit(MICROS_PER_DAY)), MICROS_PER_DAY
    ).cast("int")
