"""Strict number parsing and formatting.

Spark's built-in casts accept ``7.5d``, ``0x1p3`` and ``nan`` and output ``1.0E7``, none of which
the raw file format or its consumers expect.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    element_at,
    format_string,
    lit,
    nullif,
    regexp_replace,
    split,
    when,
)

_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is neither NaN nor infinite."""
    return F.abs(number) < math.inf


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; null on invalid input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent; null for anything else."""
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def format_decimal(amount: Column) -> Column:
    """Format a decimal without trailing zeros, keeping at least one decimal place: ``30.0``, ``28.5``."""
    return regexp_replace(amount.cast("string"), r"(?<=\d)0+$", "")


def format_double(number: Column) -> Column:
    """Format a double in ``[0, 1e16)`` with the fewest digits that round-trip.

    Nonzero values below 0.0001 use scientific notation with at least two exponent digits (``2.5e-07``).
    """
    return (
        when(number == 0, "0.0")
        .when((number >= 1e-3) & (number < 1e7), number.cast("string"))
        .when(number >= 1e-4, format_decimal(number.try_cast("decimal(38,22)")))
        .when(number > 0, _format_scientific(number))
    )


def _format_scientific(number: Column) -> Column:
    candidates = split(
        format_string(" ".join(f"%1$.{precision}e" for precision in range(17)), number),
        " ",
    )
    return element_at(
        candidates, array_position(candidates.cast("array<double>"), number).cast("int")
    )
