"""Order validation rules, shared by every job that validates orders."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from orderloom.functions.money import DECIMAL_REVENUE_SQL
from orderloom.schema import ORDER_COLUMNS, TEXT_COLUMNS

FIELD_COUNT_REASON = "field_count"

# Spark sorts NaN above every number, so the upper bounds also reject it.
_NUMBER_RULES = {
    "quantity": "quantity >= 1",
    "unit_price": "unit_price > 0 AND unit_price < 1e10",
    "discount": "discount >= 0 AND discount <= 1",
    "rating": "rating IS NULL OR (rating >= 1 AND rating <= 5)",
}

# Revenue must not overflow its decimal type. Only orders near the limit need the exact computation.
_REVENUE_RULE = f"quantity * unit_price < 1e15 OR {DECIMAL_REVENUE_SQL} IS NOT NULL"


def column_rules(required: Collection[str] = TEXT_COLUMNS) -> dict[str, str]:
    """Return the SQL predicate for each validated column, in header order.

    ``required`` lists the text columns that must be non-null and non-empty.
    """
    if unknown := set(required) - set(TEXT_COLUMNS):
        raise ValueError(f"Not text columns of an order: {sorted(unknown)}")
    rules = {name: f"{name} <> ''" for name in required} | _NUMBER_RULES
    return {name: rules[name] for name in ORDER_COLUMNS if name in rules}


def is_valid(required: Collection[str] = TEXT_COLUMNS) -> Column:
    """True if the order passes every rule, otherwise false or null. Supports predicate pushdown."""
    conditions = [*column_rules(required).values(), _REVENUE_RULE]
    return expr(" AND ".join(f"({condition})" for condition in conditions))


def is_invalid(required: Collection[str] = TEXT_COLUMNS) -> Column:
    """True for exactly the orders that an `is_valid` filter drops; never null."""
    return ~coalesce(is_valid(required), lit(False))


def order_rejection_reasons() -> Column:
    """Return the comma-separated names of the columns that fail validation, or null for a valid order.

    ``revenue`` is reported only if all other rules pass.
    """
    reason_exprs = ", ".join(
        f"IF({rule}, NULL, '{name}')" for name, rule in column_rules().items()
    )
    return expr(
        f"coalesce(nullif(concat_ws(',', {reason_exprs}), ''), IF({_REVENUE_RULE}, NULL, 'revenue'))"
    )


def line_rejection_reasons() -> Column:
    """Return `order_rejection_reasons` for a parsed line with exactly 14 fields, otherwise just ``field_count``."""
    return when(col("field_count") != len(ORDER_COLUMNS), FIELD_COUNT_REASON).otherwise(
        order_rejection_reasons()
    )
