"""Parsing helpers for the ``date`` column, which is an unvalidated string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    month,
    substring,
    when,
    year,
)

UNDATED = "undated"


def month_prefix() -> Column:
    """Return the first seven characters of ``date``, unvalidated. Sales reports use this as the month key."""
    return substring("date", 1, 7)


def order_day(text: Column | None = None) -> Column:
    """Parse ``text`` (default: ``date``) as a strict yyyy-MM-dd date in year 1 or later; null if invalid."""
    date_str = col("date") if text is None else text
    return when(
        date_str.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        date_str.try_cast("date"),
    )


def order_month() -> Column:
    """Return `order_day` as yyyy-MM, or ``undated`` if it is null. Safe to use as a directory name."""
    return when(order_day().isNotNull(), month_prefix()).otherwise(UNDATED)


def month_number(date: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive calendar months differ by one."""
    return year(date) * 12 + month(date) - 1


def month_label(month_index: Column) -> Column:
    """Format a `month_number` as yyyy-MM."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)
