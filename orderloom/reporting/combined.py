"""Combine shop exports and catalogue orders in a single cleaning pipeline."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from orderloom.functions.dates import month_prefix
from orderloom.functions.money import total
from orderloom.operators.cleaning import clean_lines
from orderloom.schema import CLEAN_COLUMNS
from orderloom.sources.raw_files import has_files, read_lines

logger = logging.getLogger(__name__)


def read_feeds(
    spark: SparkSession, export_dir: str, catalog_dir: str | None
) -> DataFrame:
    """Read and union the export lines and any catalogue order lines, flagging the source in ``is_export``."""
    exports = read_lines(spark, export_dir).withColumn("is_export", lit(True))
    if catalog_dir and has_files(spark, catalog_dir):
        return exports.unionByName(
            read_lines(spark, catalog_dir).withColumn("is_export", lit(False))
        )
    if catalog_dir:
        logger.warning(
            "No catalogue orders in %s; going on with the exports alone", catalog_dir
        )
    return exports


def clean_feeds(
    spark: SparkSession, export_dir: str, catalog_dir: str, folder: str
) -> DataFrame:
    """Clean both raw feeds into one table under ``folder``, recording each order's ``source``.

    An order found in both feeds counts once, as an export. The catalogue folder may be missing.
    """
    lines = read_feeds(spark, export_dir, catalog_dir)
    source = when(bool_or("is_export"), "export").otherwise("catalog").alias("source")
    return clean_lines(
        lines, folder, columns=[*CLEAN_COLUMNS, "source"], extras=[source]
    ).orders


def monthly_totals_by_source(orders: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue and distinct customers by month, per source and for ``all`` sources."""
    exploded = orders.withColumn("source", explode(array("source", lit("all"))))
    return exploded.groupBy("source", month_prefix().alias("year_month")).agg(
        count("*").alias("transaction_count"),
        F.sum("quantity").alias("total_quantity"),
        total("revenue").alias("total_revenue"),
        count_distinct("customer_id").alias("unique_customers"),
    )
