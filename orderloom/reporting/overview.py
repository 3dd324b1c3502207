"""A single-table overview of a dataset, for initial exploration in a notebook."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from orderloom.operators.cleaning import clean_lines
from orderloom.reporting import reports
from orderloom.reporting.series import build_metric_series, build_series, union_series
from orderloom.schema import TEXT_COLUMNS
from orderloom.workspace import scratch_folder

# No section of the overview uses the product id, so orders without one are still included.
_REQUIRED_COLUMNS = tuple(name for name in TEXT_COLUMNS if name != "product_id")

_DIMENSIONS = (
    "date",
    "customer_id",
    "product_name",
    "category",
    "payment_method",
    "city",
    "order_status",
)

_TOTAL_LABELS = {
    "total_revenue": "revenue",
    "total_transactions": "transactions",
    "total_quantity": "units",
    "avg_order_value": "avg_order_value",
    "unique_products": "unique_products",
    "unique_customers": "unique_customers",
    "unique_cities": "unique_cities",
}


def build_overview_from_lines(lines: DataFrame) -> DataFrame:
    """Clean the raw lines, allowing a missing product id, and summarise them with `build_overview`."""
    with scratch_folder(lines.sparkSession, "cleaning") as scratch:
        cleaned = clean_lines(
            lines,
            scratch,
            columns=[*_DIMENSIONS, "quantity", "revenue"],
            required=_REQUIRED_COLUMNS,
        )
        return build_overview(cleaned.orders)


def build_overview(orders: DataFrame, top_n: int = 10, months: int = 12) -> DataFrame:
    """Return seven summary metrics and the revenue breakdowns in one table.

    The breakdowns cover categories, top products, top cities, payment methods, statuses and the
    earliest months.
    """
    metrics = reports.compute_summary_metrics(
        orders, count_distinct("city").alias("unique_cities")
    )
    top_products, top_cities = (
        reports.top_by_revenue(orders, name, top_n) for name in ("product_name", "city")
    )
    first_months = reports.monthly_revenue(orders).orderBy("year_month").limit(months)
    revenue = "total_revenue"
    revenue_desc = "-total_revenue"
    sections = [
        build_metric_series("totals", metrics, _TOTAL_LABELS),
        build_series(
            "category", reports.revenue_by(orders, "category"), "category", revenue
        ),
        build_series(
            "top_products", top_products, "product_name", revenue, revenue_desc
        ),
        build_series("top_cities", top_cities, "city", revenue, revenue_desc),
        build_series(
            "payment",
            reports.payment_method_analysis(orders),
            "payment_method",
            revenue,
            revenue_desc,
        ),
        build_series(
            "status",
            reports.sales_by(orders, "order_status"),
            "order_status",
            revenue,
            revenue_desc,
        ),
        build_series("months", first_months, "year_month", revenue),
    ]
    return union_series(sections).selectExpr(
        "series AS section",
        "position",
        "label",
        "value",
        "transaction_count",
        "avg_transaction_value AS avg_value",
    )
