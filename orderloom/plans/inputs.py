"""Input loaders shared by the plans."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.cleaning import (
    clean_records,
    filter_dated_orders,
    filter_valid_orders,
)
from orderloom.sources.raw_files import read_lines, restore_files
from orderloom.sources.tables import read_table


def load_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the given columns of the cleaned orders."""
    return clean_records(read_table(spark, data_dir, "order_records"), columns)


def load_dated_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the given columns and ``order_day`` for cleaned orders with a valid calendar date."""
    return filter_dated_orders(load_orders(spark, data_dir, "date", *columns))


def load_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid order records without deduplicating, for results that duplicates cannot affect."""
    return filter_valid_orders(read_table(spark, data_dir, "order_records"))


def load_raw_files(
    spark: SparkSession, data_dir: str, scratch: str, table_name: str = "export_lines"
) -> DataFrame:
    """Restore a table of archived lines to CSV files in ``scratch`` and read them as regular raw input."""
    return read_lines(
        spark,
        restore_files(read_table(spark, data_dir, table_name), scratch, table_name),
    )
