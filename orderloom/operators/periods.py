"""Collapse a history of observations into validity periods (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderloom.operators.ordering import order_within_groups


def build_validity_periods(
    observations: DataFrame,
    key_col: str,
    value_col: str,
    time_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Merge a key's consecutive observations that have the same value, using null-safe equality.

    Returns ``key_col``, ``period_no``, ``value_col``, ``previous_value``, ``valid_from``, ``valid_to``
    and the number of ``observations``. An observation starts at the earlier of its own ``time_col``
    and the next observation's. A key may have any number of observations.
    """
    period_starts = (
        order_within_groups(observations, order, [key_col])
        .scan(
            running={"place": "1"},
            total={"places": "1"},
            previous={"previous_value": value_col},
            following={"next_time": time_col},
        )
        .where(f"place = 1 OR NOT ({value_col} <=> previous_value)")
    )
    start_expr = f"least({time_col}, next_time)"
    periods = period_starts.scan(
        running={"period_no": "1"},
        following={"valid_to": start_expr, "next_place": "place"},
    )
    return periods.rows.selectExpr(
        key_col,
        "period_no",
        value_col,
        "previous_value",
        f"{start_expr} AS valid_from",
        "valid_to",
        "coalesce(next_place, places + 1) - place AS observations",
    )
