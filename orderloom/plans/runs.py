"""End-to-end jobs that start from raw CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.config import RunConfig
from orderloom.functions.money import cast_totals_to_double
from orderloom.operators.cleaning import clean_lines, clean_orders
from orderloom.operators.parsing import parse_lines
from orderloom.plans.inputs import load_raw_files
from orderloom.reporting import combined, executive, feeds, overview
from orderloom.reporting.reports import (
    Report,
    all_reports,
    get_required_columns,
    write_reports,
)
from orderloom.reporting.series import read_bundle
from orderloom.sales_run import run_sales
from orderloom.schema import CLEAN_COLUMNS
from orderloom.sources import filesystem
from orderloom.sources.raw_files import (
    read_cleaned_csv,
    restore_files,
    write_cleaned_csv,
)
from orderloom.sources.tables import read_table, table_path
from orderloom.workspace import new_folder, scratch_folder


def full_sales_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job on the archived exports, producing cleaned data, ten reports, chart data and a summary.

    The archive is restored to CSV files first, so it follows the same code path as a real delivery.
    The summary row contains the raw and valid line counts and the six summary metrics.
    """
    with scratch_folder(spark, "raw") as scratch:
        raw_dir = restore_files(
            read_table(spark, data_dir, "export_lines"), scratch, "export_lines"
        )
        return run_sales(
            spark,
            RunConfig(raw_dir, data_dir, output_dir or new_folder(spark, "sales-run")),
        )


def clean_export_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, validate and deduplicate the raw lines, and compute their revenue.

    Deduplication runs after parsing and across all files, so a re-sent or reformatted line counts
    once. Row counts are logged for each stage.
    """
    with scratch_folder(spark, "raw") as scratch:
        return clean_lines(
            load_raw_files(spark, data_dir, scratch),
            output_dir or new_folder(spark, "cleaned"),
        ).orders


def cleaned_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned dataset as 15-column CSV, then read back and return its lines.

    Downstream consumers split on commas, so fields are unquoted. Missing ratings are written as
    ``None``, and numbers use the shortest representation that round-trips.
    """
    target_dir = output_dir or new_folder(spark, "export")
    raw_lines = read_table(spark, data_dir, "export_lines")
    write_cleaned_csv(clean_orders(parse_lines(raw_lines), CLEAN_COLUMNS), target_dir)
    return read_cleaned_csv(spark, target_dir)


def report_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw data once, write all ten reports and return their rows as one DataFrame.

    ``position`` is the row number within a report, ``label`` the row's text and ``value`` its primary
    metric. All reports use the same orders, so their totals are consistent.
    """
    reports_dir = _write_reports(spark, data_dir, output_dir, all_reports())
    return cast_totals_to_double(read_bundle(spark, reports_dir, all_reports()))


def chart_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the data series for the six standard charts from the written reports.

    Returns one row per data point, in plot order. The payment and status charts also include each
    point's share of orders.
    """
    reports_dir = _write_reports(spark, data_dir, output_dir, feeds.CHART_REPORTS)
    chart_data = feeds.write_chart_data(spark, reports_dir)
    return chart_data.withColumn("revenue", chart_data.revenue.cast("double"))


def dashboard_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the data for the dashboard's five KPIs and six panels from the written reports.

    Returns one row per data point, in plot order. The payment panel also includes each method's share
    of revenue.
    """
    reports_dir = _write_reports(spark, data_dir, output_dir, feeds.DASHBOARD_REPORTS)
    return cast_totals_to_double(feeds.build_dashboard_data(spark, reports_dir))


def executive_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Markdown summary of the uncleaned raw files and return its bullet points.

    Reports the line count, revenue, and top five categories and states. Totals include duplicates and
    invalid amounts; `revenue_reconciliation` quantifies their impact.
    """
    with scratch_folder(spark, "raw") as scratch:
        raw_lines = load_raw_files(spark, data_dir, scratch)
        return executive.write_executive_report(
            raw_lines, output_dir or new_folder(spark, "executive")
        )


def notebook_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and six overview tables, with validation relaxed to allow a missing product id.

    Intended for exploratory analysis, where orders without a product id are still useful.
    """
    return cast_totals_to_double(
        overview.build_overview_from_lines(read_table(spark, data_dir, "export_lines"))
    )


def combined_sources_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean shop exports and catalogue orders together, and report monthly totals by source and overall.

    An order present in both feeds is attributed to the exports. The source ``all`` covers both feeds.
    """
    target_dir = output_dir or new_folder(spark, "combined")
    with scratch_folder(spark, "raw") as scratch:
        orders = combined.clean_feeds(
            spark, *_restore_feeds(spark, data_dir, scratch), target_dir
        )
    return cast_totals_to_double(combined.monthly_totals_by_source(orders))


def all_feeds_sales_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job on shop exports and catalogue orders parsed as quoted CSV, and return all report rows.

    Quote-aware parsing recovers orders with commas in their names. Orders are deduplicated across feeds.
    """
    target_dir = output_dir or new_folder(spark, "sales-run")
    with scratch_folder(spark, "raw") as scratch:
        exports_dir, catalog_dir = _restore_feeds(spark, data_dir, scratch)
        run_sales(
            spark,
            RunConfig(
                exports_dir,
                data_dir,
                target_dir,
                catalog_dir=catalog_dir,
                honour_quotes=True,
            ),
        )
    return cast_totals_to_double(read_bundle(spark, target_dir, all_reports()))


def _restore_feeds(spark: SparkSession, data_dir: str, scratch: str) -> tuple[str, str]:
    """Restore both feeds to raw files and return the export and catalogue directories.

    The catalogue directory is not created if its source table is missing.
    """
    exports_dir = restore_files(
        read_table(spark, data_dir, "export_lines"), scratch, "export_lines"
    )
    if filesystem.exists(spark, table_path(data_dir, "catalog_lines")):
        restore_files(
            read_table(spark, data_dir, "catalog_lines"), scratch, "catalog_lines"
        )
    return exports_dir, f"{scratch}/catalog_lines"


def _write_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    reports: Sequence[Report],
) -> str:
    target_dir = output_dir or new_folder(spark, "reports")
    with scratch_folder(spark, "cleaning") as scratch:
        cleaning_result = clean_lines(
            read_table(spark, data_dir, "export_lines"),
            scratch,
            columns=get_required_columns(reports),
        )
        write_reports(cleaning_result.orders, target_dir, reports)
    return target_dir
