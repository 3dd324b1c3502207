"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` buffers a whole group in one task's memory. Counting each value and
taking a distributed cumulative sum of the counts gives the same results without that cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from orderloom.operators.ordering import order_within_groups


def cumulative_value_counts(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return one row per group and distinct value, with its cumulative count ``last_place`` and ``group_size``."""
    counts = df.groupBy(*by, value_col).agg(count("*").alias("occurrences"))
    ordered_counts = order_within_groups(counts, [value_col], by)
    return ordered_counts.scan(
        running={"last_place": "occurrences"}, total={"group_size": "occurrences"}
    ).rows


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Return an aggregate over `cumulative_value_counts` for the value at the 1-based ascending ``rank``."""
    return F.min(when(col("last_place") >= rank, col(value_col)))


def quantile_rank(numerator: int, denominator: int) -> Column:
    """Compute ``ceil(group_size * numerator / denominator)`` using integer arithmetic."""
    return expr(f"(group_size * {numerator} + {denominator - 1}) DIV {denominator}")


def compute_medians(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``median``, averaging the two middle values when the count is even."""
    lower = value_at_rank(value_col, quantile_rank(1, 2))
    upper = value_at_rank(value_col, expr("group_size DIV 2 + 1"))
    return (
        cumulative_value_counts(df, value_col, by)
        .groupBy(*by)
        .agg(((lower + upper) / 2).alias("median"))
    )
