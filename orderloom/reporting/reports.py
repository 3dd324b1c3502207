"""The ten sales reports, computed from clean orders of any status using exact decimal arithmetic.

Reports also accept pre-aggregated input, where ``order_count`` is the number of orders in each row.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    inline,
    lit,
    struct,
    when,
)

from orderloom.functions.dates import month_prefix
from orderloom.functions.money import rounded_ratio, total
from orderloom.functions.numbers import format_decimal
from orderloom.operators.ordering import rank_top_n
from orderloom.schema import TOTAL_TYPE
from orderloom.sources import filesystem
from orderloom.sources.csv_files import read_csv, write_csv
from orderloom.sources.tables import create_local_dataframe
from orderloom.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

# Display labels for the summary metrics, in output order.
SUMMARY_LABELS = {
    "total_transactions": "Total Transactions",
    "total_revenue": "Total Revenue ($)",
    "total_quantity": "Total Quantity Sold",
    "avg_order_value": "Average Order Value ($)",
    "unique_products": "Unique Products",
    "unique_customers": "Unique Customers",
}
MONETARY_METRICS = ("total_revenue", "avg_order_value")

_MEASURES = ("quantity", "revenue")


def _order_count(orders: DataFrame) -> Column:
    return (
        coalesce(F.sum("order_count"), lit(0))
        if "order_count" in orders.columns
        else count("*")
    )


def _units() -> Column:
    """Cast ``quantity`` to a decimal wide enough to sum without overflow."""
    return col("quantity").cast("decimal(26,0)")


def compute_summary_metrics(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the six summary metrics as one row, all 0 for empty input. Products are counted by name."""
    return orders.agg(
        _order_count(orders).alias("total_transactions"),
        total("revenue").alias("total_revenue"),
        total(_units()).alias("total_quantity"),
        rounded_ratio(total("revenue"), _order_count(orders)).alias("avg_order_value"),
        count_distinct("product_name").alias("unique_products"),
        count_distinct("customer_id").alias("unique_customers"),
        *extra_aggs,
    )


def unpivot_metrics(metrics_df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Unpivot the columns named in ``labels`` into ``metric`` and ``value`` rows."""
    metric_structs = (
        struct(lit(label).alias("metric"), col(name).cast(TOTAL_TYPE).alias("value"))
        for name, label in labels.items()
    )
    return metrics_df.select(inline(array(*metric_structs)))


def label_position_sql(column: str, labels: Sequence[str]) -> str:
    """Return a SQL expression for the 1-based position of ``column``'s value in ``labels``."""
    return f"array_position(array({', '.join(map(repr, labels))}), {column})"


def summary_statistics(orders: DataFrame) -> DataFrame:
    """Return the six summary metrics as ``metric`` and ``value`` rows."""
    return unpivot_metrics(compute_summary_metrics(orders), SUMMARY_LABELS)


def revenue_by(orders: DataFrame, dimension: str) -> DataFrame:
    """Aggregate ``total_revenue`` by ``dimension``."""
    return orders.groupBy(dimension).agg(total("revenue").alias("total_revenue"))


def sales_by(orders: DataFrame, dimension: Column | str) -> DataFrame:
    """Aggregate ``total_revenue`` and ``transaction_count`` by ``dimension``."""
    return orders.groupBy(dimension).agg(
        total("revenue").alias("total_revenue"),
        _order_count(orders).alias("transaction_count"),
    )


def top_by_revenue(orders: DataFrame, dimension: str, n: int = 10) -> DataFrame:
    """Rank the top ``n`` values of ``dimension`` by revenue, breaking ties by dimension value."""
    return rank_top_n(
        revenue_by(orders, dimension), [desc("total_revenue"), dimension], n
    )


def top_customers(orders: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by ``total_spend``."""
    return top_by_revenue(orders, "customer_id", n).withColumnRenamed(
        "total_revenue", "total_spend"
    )


def payment_method_analysis(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue and average order value per payment method."""
    avg_order_value = rounded_ratio(col("total_revenue"), col("transaction_count"))
    return sales_by(orders, "payment_method").select(
        "payment_method",
        "transaction_count",
        "total_revenue",
        avg_order_value.alias("avg_transaction_value"),
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate revenue and order count by the date's first seven characters, so no order is dropped."""
    return sales_by(orders, month_prefix().alias("year_month"))


def quantity_by_product(orders: DataFrame) -> DataFrame:
    """Sum units sold by product name."""
    return orders.groupBy("product_name").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity")
    )


@dataclass(frozen=True)
class Report:
    """Defines how a report is computed, sorted and stored.

    ``needs`` lists the clean order columns that ``build`` reads. Rows are sorted by the optional
    numeric SQL expression ``precedence``, then by the ``label`` column.
    """

    name: str
    build: Callable[..., DataFrame]
    needs: tuple[str, ...]
    schema: str
    label: str
    measure: str = "total_revenue"
    precedence: str | None = None

    def with_size(self, n: int) -> "Report":
        """A top list of ``n`` rows instead of ten."""
        return replace(self, build=partial(self.build, n=n))

    def ordered(self, df: DataFrame) -> DataFrame:
        """Sort the report's rows."""
        return df.orderBy(
            *([expr(self.precedence)] if self.precedence else []), self.label
        )

    def write(self, orders: DataFrame, folder: str) -> None:
        """Compute the report and overwrite ``<folder>/<name>`` with the sorted result as CSV.

        A small report produces one file. A large one produces several, with file names following the sort order.
        """
        observation = Observation()
        report_df = self.ordered(self.build(orders)).observe(
            observation, count(lit(1)).alias("rows")
        )
        write_csv(_format_amounts(report_df), folder, self.name)
        logger.info("Wrote report %s: %d rows", self.name, observation.get["rows"])

    def exists(self, spark: SparkSession, folder: str) -> bool:
        """Return True if the report has been fully written to ``folder``."""
        return filesystem.is_complete(spark, f"{folder}/{self.name}")

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the report with no ordering guarantee, or return an empty DataFrame if it is missing."""
        if not self.exists(spark, folder):
            return create_local_dataframe(spark, self.schema)
        return read_csv(spark, folder, self.name, self.schema)

    def read_in_order(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the report in sorted order. A single file is already sorted, so it skips the sort."""
        report_df = self.read(spark, folder)
        return (
            report_df if len(report_df.inputFiles()) == 1 else self.ordered(report_df)
        )


def _format_amounts(df: DataFrame) -> DataFrame:
    """Format monetary values like ``30.0`` or ``28.5``, and summary counts as integers."""
    formatted_cols = {
        name: format_decimal(col(name))
        for name, dtype in df.dtypes
        if dtype == TOTAL_TYPE
    }
    if "metric" in df.columns:
        is_monetary = col("metric").isin(
            [SUMMARY_LABELS[name] for name in MONETARY_METRICS]
        )
        formatted_cols["value"] = when(is_monetary, formatted_cols["value"]).otherwise(
            floor("value").cast("string")
        )
    return df.withColumns(formatted_cols)


def _revenue_report(dimension: str, precedence: str | None) -> Report:
    return Report(
        name=f"revenue_by_{dimension}",
        build=partial(revenue_by, dimension=dimension),
        needs=(dimension, "revenue"),
        schema=f"{dimension} string, total_revenue {TOTAL_TYPE}",
        label=dimension,
        precedence=precedence,
    )


SUMMARY = Report(
    name="summary_statistics",
    build=summary_statistics,
    needs=("customer_id", "product_name", "quantity", "revenue"),
    schema=f"metric string, value {TOTAL_TYPE}",
    label="metric",
    measure="value",
    precedence=label_position_sql("metric", list(SUMMARY_LABELS.values())),
)
BY_CATEGORY = _revenue_report("category", None)
BY_CITY = _revenue_report("city", "-total_revenue")
BY_STATE = _revenue_report("state", "-total_revenue")
TOP_PRODUCTS = Report(
    name="top_products",
    build=partial(top_by_revenue, dimension="product_name"),
    needs=("product_name", "revenue"),
    schema=f"rank bigint, product_name string, total_revenue {TOTAL_TYPE}",
    label="product_name",
    precedence="rank",
)
TOP_CUSTOMERS = Report(
    name="top_customers",
    build=top_customers,
    needs=("customer_id", "revenue"),
    schema=f"rank bigint, customer_id string, total_spend {TOTAL_TYPE}",
    label="customer_id",
    measure="total_spend",
    precedence="rank",
)
PAYMENTS = Report(
    name="payment_method_analysis",
    build=payment_method_analysis,
    needs=("payment_method", "revenue"),
    schema=(
        "payment_method string, transaction_count bigint, "
        f"total_revenue {TOTAL_TYPE}, avg_transaction_value {TOTAL_TYPE}"
    ),
    label="payment_method",
)
STATUSES = Report(
    name="order_status_analysis",
    build=partial(sales_by, dimension="order_status"),
    needs=("order_status", "revenue"),
    schema=f"order_status string, total_revenue {TOTAL_TYPE}, transaction_count bigint",
    label="order_status",
    precedence="-total_revenue",
)
MONTHS = Report(
    name="monthly_revenue",
    build=monthly_revenue,
    needs=("date", "revenue"),
    schema=f"year_month string, total_revenue {TOTAL_TYPE}, transaction_count bigint",
    label="year_month",
)
QUANTITIES = Report(
    name="quantity_by_product",
    build=quantity_by_product,
    needs=("product_name", "quantity"),
    schema="product_name string, total_quantity bigint",
    label="product_name",
    measure="total_quantity",
    precedence="-total_quantity",
)


def all_reports(
    top_products_n: int = 10, top_customers_n: int = 10
) -> tuple[Report, ...]:
    """Return all ten reports with the given top-N limits."""
    products_report = TOP_PRODUCTS.with_size(top_products_n)
    customers_report = TOP_CUSTOMERS.with_size(top_customers_n)
    return (
        SUMMARY,
        BY_CATEGORY,
        products_report,
        customers_report,
        BY_CITY,
        BY_STATE,
        PAYMENTS,
        STATUSES,
        MONTHS,
        QUANTITIES,
    )


def get_required_columns(reports: Sequence[Report]) -> list[str]:
    """Return the clean order columns required by ``reports``."""
    return sorted({name for report in reports for name in report.needs})


def write_reports(orders: DataFrame, folder: str, reports: Sequence[Report]) -> None:
    """Write reports concurrently using at most two scans of the materialized ``orders``.

    One scan pre-aggregates by customer, and the other by each low-cardinality dimension.
    """
    required_cols = get_required_columns(reports)
    measures = [name for name in _MEASURES if name in required_cols]
    low_cardinality_dims = [
        name for name in required_cols if name not in ("customer_id", *_MEASURES)
    ]
    dimension_groups = [
        dimensions
        for dimensions in (low_cardinality_dims, ["customer_id"])
        if set(dimensions) & set(required_cols)
    ]
    scan_results = run_concurrently(
        orders.sparkSession,
        *(
            partial(_aggregate_by_dimensions, orders, dimensions, measures)
            for dimensions in dimension_groups
        ),
    )
    aggregates_by_dim = {
        name: df for result in scan_results for name, df in result.items()
    }

    def write_report(report: Report) -> None:
        primary_dim, *other_dims = (
            name for name in report.needs if name not in _MEASURES
        )
        input_df = aggregates_by_dim[primary_dim]
        for name in other_dims:
            # Additional dimensions are only used for distinct counts, so omit their measures.
            input_df = input_df.unionByName(
                aggregates_by_dim[name].select(name), allowMissingColumns=True
            )
        report.write(input_df, folder)

    run_concurrently(
        orders.sparkSession, *(partial(write_report, report) for report in reports)
    )


def _aggregate_by_dimensions(
    orders: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> dict[str, DataFrame]:
    """Return one aggregated DataFrame per dimension, with one row per value. Dates are grouped by month."""
    dimension_cols = [
        month_prefix().alias(name) if name == "date" else col(name)
        for name in dimensions
    ]
    measure_cols = {"quantity": _units(), "revenue": col("revenue")}
    unpivoted_df = orders.select(*dimension_cols, *measures).unpivot(
        measures, dimensions, "dimension", "label"
    )
    sum_exprs = (F.sum(measure_cols[name]).alias(name) for name in measures)
    aggregated_df = materialize(
        unpivoted_df.groupBy("dimension", "label").agg(
            count("*").alias("order_count"), *sum_exprs
        )
    )
    return {
        name: aggregated_df.where(col("dimension") == name).withColumnRenamed(
            "label", name
        )
        for name in dimensions
    }
