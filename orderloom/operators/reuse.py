"""Optimizer barriers that prevent expensive recomputation."""

from pyspark.sql import DataFrame


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Move expensive ``columns`` to the end of the schema and keep downstream filters from recomputing them.

    Spark pushes a filter below a projection by inlining each column's expression into every
    predicate that references it, which would split a line dozens of times. A generator blocks
    this pushdown, and one that emits exactly one row has negligible overhead.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")


def enable_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Let several branches of one query share the shuffle that produces ``df``.

    Spark reuses a shuffle only if the branches read the same rows and columns from it, so this
    blocks pushdown of their individual filters and projections.
    """
    return add_pushdown_barrier(df, *df.columns)
