"""Exact monetary arithmetic, so that totals don't depend on summation order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from orderloom.schema import REVENUE_TYPE, TOTAL_TYPE

REVENUE_INPUTS = ("quantity", "unit_price", "discount")

# Price and discount are each scaled by 10,000, so their product is in units of 1e-8 dollars.
DECIMAL_REVENUE_SQL = f"""
try_cast(0.00000001 * try_cast(try_multiply(
  quantity * CAST(10000 * try_cast(unit_price AS decimal(15,4)) AS decimal(15,0)),
  try_cast(10000 - 10000 * try_cast(discount AS decimal(5,4)) AS decimal(5,0))
) AS decimal(24,0)) AS {REVENUE_TYPE})
"""

# Fast path: typical orders need no input rounding and fit in 64-bit integers, which give the same
# result several times faster than decimals.
_REVENUE_SQL = f"""
CASE
  WHEN NOT (quantity >= 1 AND unit_price > 0 AND unit_price < 1e10
            AND discount >= 0 AND discount <= 1)
  THEN NULL
  WHEN quantity * unit_price < 1e10
       AND rint(unit_price * 1e4) / 1e4 = unit_price AND rint(discount * 1e4) / 1e4 = discount
  THEN CAST(0.01 * ((quantity * CAST(rint(unit_price * 1e4) AS bigint)
                              * CAST(1e4 - rint(discount * 1e4) AS bigint)
                     + 500000) DIV 1000000) AS {REVENUE_TYPE})
  ELSE {DECIMAL_REVENUE_SQL}
END
"""


def revenue() -> Column:
    """Compute ``quantity * unit_price * (1 - discount)``, rounded half up to cents.

    Inputs are rounded to four decimal places. Returns null if an input is out of range or the result reaches 1e16.
    """
    return expr(_REVENUE_SQL)


def total(amount: Column | str) -> Column:
    """Aggregate monetary amounts into an exact sum, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def rounded_ratio(amount: Column, divisor: Column, places: int = 2) -> Column:
    """Return ``amount / divisor`` for counts or money, rounded half up exactly once; 0 if the divisor is 0."""
    amount = amount.cast(TOTAL_TYPE)
    divisor = divisor.cast(TOTAL_TYPE)
    scale = 10**places
    scaled_ratio = call_function("div", amount * (2 * scale) + divisor, divisor * 2)
    return (
        when(divisor != 0, scaled_ratio.cast("decimal(19,0)") / scale)
        .otherwise(0)
        .cast(TOTAL_TYPE)
    )


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 if the denominator is 0."""
    return coalesce(ratio_or_null(numerator, denominator), lit(0.0))


def cast_totals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for presentation. The per-order ``revenue`` column stays exact."""
    decimal_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DecimalType) and field.name != "revenue"
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
