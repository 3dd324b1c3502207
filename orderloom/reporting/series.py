"""Combine reports with different schemas into one long-format table of named, ordered series."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.ordering import order_within_groups
from orderloom.reporting.reports import Report, unpivot_metrics, label_position_sql
from orderloom.schema import TOTAL_TYPE


def build_series(
    name: str,
    df: DataFrame,
    label_expr: str,
    value_expr: str,
    precedence: str | None = None,
) -> DataFrame:
    """Build a series whose sort key is the optional numeric SQL expression ``precedence``, then the label."""
    optional_exprs = (
        f"CAST({column if column in df.columns else 'NULL'} AS {dtype}) AS {column}"
        for column, dtype in {
            "transaction_count": "bigint",
            "avg_transaction_value": TOTAL_TYPE,
        }.items()
    )
    return df.selectExpr(
        f"'{name}' AS series",
        f"CAST({precedence or 0} AS {TOTAL_TYPE}) AS precedence",
        f"{label_expr} AS label",
        f"CAST({value_expr} AS {TOTAL_TYPE}) AS value",
        *optional_exprs,
    )


def build_metric_series(
    name: str, metrics_df: DataFrame, labels: dict[str, str]
) -> DataFrame:
    """Unpivot a single row of metrics into a series of the columns in ``labels``, in that order."""
    return build_series(
        name,
        unpivot_metrics(metrics_df, labels),
        "metric",
        "value",
        label_position_sql("metric", list(labels.values())),
    )


def union_series(series_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the outputs of `build_series`, adding each point's ``position`` and per-series totals."""
    ordered = order_within_groups(
        reduce(DataFrame.unionByName, series_dfs), ["precedence", "label"], ["series"]
    )
    totals = {"series_value": "value", "series_count": "transaction_count"}
    return ordered.scan(running={"position": "1"}, total=totals).rows


def read_bundle(
    spark: SparkSession, folder: str, reports: Sequence[Report]
) -> DataFrame:
    """Read ``reports`` into one DataFrame, numbering rows in each report's sort order."""
    series_dfs = [
        build_series(
            report.name,
            report.read(spark, folder),
            report.label,
            report.measure,
            report.precedence,
        )
        for report in reports
    ]
    return union_series(series_dfs).selectExpr(
        "series AS report",
        "position",
        "label",
        "value",
        "transaction_count",
        "avg_transaction_value",
    )
