"""Data for the standard charts and the dashboard.

Both read only the saved reports, so they can be refreshed without scanning the orders.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from orderloom.functions.money import rounded_ratio, total
from orderloom.reporting import reports
from orderloom.reporting.reports import SUMMARY_LABELS, Report
from orderloom.reporting.series import build_metric_series, build_series, union_series
from orderloom.sources.csv_files import write_csv

logger = logging.getLogger(__name__)

CHART_FOLDER = "chart_data"

# Dashboard KPIs, in display order.
KPI_LABELS = {
    "total_revenue": "Total Revenue",
    "total_transactions": "Transactions",
    "avg_order_value": "Avg Order Value",
    "unique_products": "Unique Products",
    "unique_customers": "Unique Customers",
}


class MissingReportError(FileNotFoundError):
    """Raised when a required report has not been written."""


@dataclass(frozen=True)
class ChartSpec:
    """A chart or panel that shows a report, optionally limited to its ``first`` rows, sorted by ``precedence``."""

    name: str
    report: Report
    precedence: str | None = None
    value: str = "total_revenue"
    first: int | None = None

    def points(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the data series for this chart or panel, which is empty if its report is missing."""
        df = self.report.read(spark, folder)
        if self.first is not None:
            df = self.report.ordered(df).limit(self.first)
        return build_series(
            self.name, df, self.report.label, self.value, self.precedence
        )


CHARTS = (
    ChartSpec("category", reports.BY_CATEGORY, "total_revenue"),
    ChartSpec("top_products", reports.TOP_PRODUCTS, "rank"),
    ChartSpec("monthly", reports.MONTHS),
    ChartSpec("payment", reports.PAYMENTS),
    ChartSpec("status", reports.STATUSES, "-total_revenue"),
    ChartSpec("top_states", reports.BY_STATE, "total_revenue", first=10),
)
PANELS = (
    ChartSpec("category", reports.BY_CATEGORY, "total_revenue"),
    ChartSpec("monthly", reports.MONTHS),
    ChartSpec("top_products", reports.TOP_PRODUCTS, "total_revenue"),
    ChartSpec("payment", reports.PAYMENTS),
    ChartSpec("status", reports.STATUSES, "-total_revenue", value="transaction_count"),
    ChartSpec("top_states", reports.BY_STATE, "total_revenue", first=15),
)
CHART_REPORTS = tuple(chart.report for chart in CHARTS)
DASHBOARD_REPORTS = (reports.SUMMARY, *(panel.report for panel in PANELS))


def write_chart_data(spark: SparkSession, folder: str) -> DataFrame:
    """Build the six chart series from the reports in ``folder`` and write one CSV per chart.

    A chart whose report is missing is skipped with a warning. The payment and status charts include
    each point's percentage of the orders.
    """
    for chart in CHARTS:
        if not chart.report.exists(spark, folder):
            logger.warning(
                "Skipping chart %s: report %s is missing", chart.name, chart.report.name
            )
    share = rounded_ratio(col("transaction_count") * 100, col("series_count"), places=1)
    points = union_series([chart.points(spark, folder) for chart in CHARTS]).select(
        col("series").alias("chart"),
        "position",
        "label",
        col("value").alias("revenue"),
        "transaction_count",
        when(col("series").isin("payment", "status"), share.cast("double")).alias(
            "share_pct"
        ),
    )
    write_csv(
        points.sortWithinPartitions("chart", "position"),
        folder,
        CHART_FOLDER,
        split_by="chart",
    )
    return points


def build_dashboard_data(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard's five KPIs and six panels from the reports in ``folder``.

    Only the summary report is required; any other missing report leaves its panel empty. The payment
    panel includes each method's percentage of the revenue.
    """
    summary = reports.SUMMARY.read(spark, folder)
    if summary.isEmpty():
        raise MissingReportError(
            f"No summary report in {folder}. Write the reports first: python -m orderloom run"
        )
    metrics = summary.agg(
        *(
            total(when(col("metric") == SUMMARY_LABELS[name], col("value"))).alias(name)
            for name in KPI_LABELS
        )
    )
    kpis = build_metric_series("kpi", metrics, KPI_LABELS)
    share = rounded_ratio(col("value") * 100, col("series_value"), places=1)
    return union_series(
        [kpis, *(panel.points(spark, folder) for panel in PANELS)]
    ).select(
        col("series").alias("panel"),
        "position",
        "label",
        "value",
        when(col("series") == "payment", share.cast("double")).alias("share_pct"),
    )
