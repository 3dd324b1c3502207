"""Plans for parsing, cleaning and auditing the order feeds."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_totals_to_double
from orderloom.operators.cleaning import clean_records
from orderloom.operators.parsing import parse_lines
from orderloom.plans.inputs import load_orders
from orderloom.quality import lines, records, repair
from orderloom.schema import ORDER_COLUMNS
from orderloom.sources.tables import read_table
from orderloom.workspace import new_folder


def parse_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw line except headers into trimmed, typed order columns.

    Rows are not validated or filtered, which makes this useful for debugging individual lines. Lines
    without exactly 14 fields have a ``field_count`` but null order columns.
    """
    return parse_lines(read_table(spark, data_dir, "export_lines")).select(
        "line_id", "field_count", *ORDER_COLUMNS
    )


def clean_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated order records with their revenue.

    A duplicated order keeps its lowest ``record_id`` and its earliest ``received_at``.
    """
    return clean_records(read_table(spark, data_dir, "order_records"))


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and dropped at each cleaning stage for each of the three order feeds.

    Raw rows are malformed, invalid or valid, and valid rows are duplicates or final, so every row is
    accounted for.
    """
    parsed_feeds = {
        name: parse_lines(read_table(spark, data_dir, name))
        for name in ("export_lines", "catalog_lines")
    }
    return records.count_stages_by_feed(
        {**parsed_feeds, "order_records": read_table(spark, data_dir, "order_records")}
    )


def validation_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order records that fail each validation rule, and those that fail only that rule.

    The second count is the number of records that fixing that issue upstream would recover.
    """
    return records.count_rule_failures(read_table(spark, data_dir, "order_records"))


def rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected raw line with its source location and failed validation rules.

    ``reasons`` lists the invalid columns, or ``field_count``. Together with the file and line number,
    this lets the sender correct the line.
    """
    return lines.quarantine(
        read_table(spark, data_dir, "export_lines"),
        output_dir or new_folder(spark, "rejects"),
    )


def quoted_lines_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid orders that a naive comma split rejects because a quoted field contains a comma.

    Reparses rejected lines with standard CSV quoting and returns those that pass validation,
    including duplicates.
    """
    return lines.recover_quoted_lines(read_table(spark, data_dir, "export_lines"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of duplicate raw lines, their sources and how much they would inflate totals.

    Returns one row per order with multiple valid lines. Many files or formatting variants in a group
    suggest that a sender is exporting the same data twice.
    """
    return cast_totals_to_double(
        lines.duplicate_groups(read_table(spark, data_dir, "export_lines"))
    )


def file_quality_gate(
    spark: SparkSession, data_dir: str, max_reject_percent: int = 10
) -> DataFrame:
    """Pass or fail each input file based on its rejection rate.

    Reports rejected, duplicate and accepted line counts and the most common error per file. An order
    counts as accepted in the first file that delivered it.
    """
    return lines.check_file_quality(
        read_table(spark, data_dir, "export_lines"), max_reject_percent
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the executive report's revenue with the cleaned total, broken down by cause.

    Each line is classified as ``kept``, as a ``repeat``, or by its first validation failure. Each
    output row shows that group's contribution to both totals.
    """
    return cast_totals_to_double(
        lines.reconcile_revenue(read_table(spark, data_dir, "export_lines"))
    )


def conflicting_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids that have multiple conflicting versions after cleaning.

    The reports count every version. Each row lists the columns that differ and the revenue of all
    versions except the latest.
    """
    return cast_totals_to_double(
        records.conflicting_transactions(read_table(spark, data_dir, "order_records"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order column before cleaning.

    Missing and distinct counts, ranges, lengths and the most frequent string reveal data drift in a
    feed before it affects the reports.
    """
    return records.profile_columns(read_table(spark, data_dir, "order_records"))


def reference_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned orders whose product or location does not match the product and city reference tables.

    Validation cannot catch these because the values are well-formed. Returns one row per order and
    mismatch, with the actual and expected values.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("order_records", "product_list", "city_list")
    )
    return records.find_reference_mismatches(*tables)


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 4.0
) -> DataFrame:
    """Find valid orders with outlier prices, such as those caused by a misplaced decimal point.

    An order is ``high`` or ``low`` if its price differs from the product's median by a factor greater
    than ``factor``. The median is exact and robust to outliers.
    """
    return records.price_outliers(
        load_orders(spark, data_dir, "record_id", "product_id", "unit_price"), factor
    )


def order_repair_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair order records using the product and city reference tables, then clean them.

    Filling missing values avoids dropping orders, and normalizing spellings avoids splitting report groups.
    Every changed value is audited, and records that are still invalid are quarantined.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("order_records", "product_list", "city_list")
    )
    return repair.repair_orders(*tables, output_dir or new_folder(spark, "repair"))
