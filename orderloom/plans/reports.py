"""Individual reports and extracts from the cleaned order records. The ten reports are also written as CSV."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_totals_to_double
from orderloom.plans.inputs import load_orders
from orderloom.reporting import extracts, reports
from orderloom.schema import CLEAN_COLUMNS
from orderloom.sources.tables import read_table
from orderloom.workspace import new_folder


def summary_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the six summary metrics.

    These are order count, revenue, units, average order value, and distinct counts of product names
    and customers. All are 0 when there are no orders.
    """
    return _publish_report(reports.SUMMARY, spark, data_dir, output_dir)


def revenue_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report total revenue per category.

    Rows are sorted by category. As in every report, cancelled and returned orders are included.
    """
    return _publish_report(reports.BY_CATEGORY, spark, data_dir, output_dir)


def top_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Report the top ``n`` products by revenue.

    Products are grouped by name, so ids that share a name are combined. Ranks are unique, even for ties.
    """
    return _publish_report(
        reports.TOP_PRODUCTS.with_size(n), spark, data_dir, output_dir
    )


def top_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Report the top ``n`` customers by spend.

    The guest account is treated as a regular customer and usually ranks first. Ranks are unique, even for ties.
    """
    return _publish_report(
        reports.TOP_CUSTOMERS.with_size(n), spark, data_dir, output_dir
    )


def revenue_by_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report total revenue per city, highest first.

    Cities are grouped by name only, so cities with the same name in different states are combined.
    """
    return _publish_report(reports.BY_CITY, spark, data_dir, output_dir)


def revenue_by_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report total revenue per state, highest first.

    Uses the state recorded on the order, even if it is inconsistent with the city.
    """
    return _publish_report(reports.BY_STATE, spark, data_dir, output_dir)


def payment_method_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report order count, revenue and average order value per payment method.

    Rows are sorted by payment method. The average is rounded half up to cents.
    """
    return _publish_report(reports.PAYMENTS, spark, data_dir, output_dir)


def order_status_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report revenue and order count for every status, completed or not.

    Rows are sorted by revenue, highest first. Each spelling variant of a status gets its own row.
    """
    return _publish_report(reports.STATUSES, spark, data_dir, output_dir)


def monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report revenue and order count per month.

    The month is the first seven characters of the date string, so a malformed date appears as its
    own row instead of being dropped.
    """
    return _publish_report(reports.MONTHS, spark, data_dir, output_dir)


def quantity_by_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report units sold per product, highest first.

    Products are grouped by name, so ids that share a name are combined.
    """
    return _publish_report(reports.QUANTITIES, spark, data_dir, output_dir)


def sample_records(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return a deterministic preview of the cleaned orders.

    Takes the first ``n`` orders by transaction id, so runs can be compared manually.
    """
    return extracts.preview_orders(read_table(spark, data_dir, "order_records"), n)


def delivered_orders(
    spark: SparkSession, data_dir: str, status: str = "Delivered"
) -> DataFrame:
    """Return the cleaned orders with the given status.

    The status must match exactly. The filter is pushed down to the scan, so other orders are never shuffled.
    """
    return extracts.filter_by_status(
        load_orders(spark, data_dir, "record_id", *CLEAN_COLUMNS), status
    )


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue orders, per category and overall.

    Ties are included. ``is_overall_max`` flags the orders with the highest revenue across all
    categories.
    """
    return extracts.largest_orders(read_table(spark, data_dir, "order_records"))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each reporting dimension, to populate filters and spot misspellings.

    Each row includes the value's order count and the dimension's cardinality.
    """
    return extracts.count_dimension_values(
        load_orders(spark, data_dir, *extracts.DIMENSIONS)
    )


def payment_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect order amounts into one list per payment method and day, for settlement reconciliation.

    Lists are sorted ascending and never truncated. For days with many millions of orders, use
    `payment_value_pages`.
    """
    orders = load_orders(spark, data_dir, "payment_method", "date", "revenue")
    return cast_totals_to_double(extracts.collect_payment_values(orders))


def payment_value_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate order amounts per payment method and day, for days with too many orders for one list.

    Concatenating a group's pages in order gives the list returned by `payment_value_lists`.
    """
    orders = load_orders(
        spark, data_dir, "record_id", "payment_method", "date", "revenue"
    )
    return cast_totals_to_double(extracts.payment_value_pages(orders, page_size))


def _publish_report(
    report: reports.Report, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    target_dir = output_dir or new_folder(spark, "reports")
    report.write(load_orders(spark, data_dir, *report.needs), target_dir)
    return cast_totals_to_double(report.read_in_order(spark, target_dir))
