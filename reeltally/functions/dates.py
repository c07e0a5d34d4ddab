"""UTC day and month expressions, computed from the epoch to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    month,
    pmod,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def to_epoch_day(time: Column | str) -> Column:
    """Convert a timestamp to whole UTC days since 1970-01-01."""
    return floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int")


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(to_epoch_day(time))


def to_month_index(time: Column | str) -> Column:
    """Convert a timestamp to UTC months since year 0, so that subtraction gives a difference in calendar months."""
    date = utc_date(time)
    return year(date) * 12 + month(date) - 1


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


def format_year(month_index: Column) -> Column:
    """Format a month index as ``YYYY``, preserving nulls."""
    return _zero_pad(floor(month_index / 12), 4)


def format_year_month(month_index: Column) -> Column:
    """Format a month index as ``YYYY-MM``, preserving nulls."""
    return concat(
        format_year(month_index), lit("-"), _zero_pad(pmod(month_index, 12) + 1, 2)
    )
