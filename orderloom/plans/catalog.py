"""Plans for parsing and auditing the partner's product catalogue."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import audit, pages, products
from orderloom.sources.tables import read_table, store_table
from orderloom.workspace import new_folder


def catalog_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per product on each parseable catalogue page.

    Failed fetches and malformed JSON are skipped and logged to a separate table. Missing or invalid
    fields become null without dropping the product.
    """
    return pages.read_and_log_entries(
        read_table(spark, data_dir, "catalog_pages"), output_dir
    )


def catalog_mapped_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product's latest catalogue entry to the product columns of the order schema.

    Entries missing an id, title, category or price are skipped. Products absent from later crawls
    are retained.
    """
    return products.get_latest_products(_load_catalog_entries(spark, data_dir))


def catalog_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each catalogue product's price history as validity periods (SCD Type 2).

    A period runs from the first crawl that shows a price until a crawl shows a different one, so
    unchanged prices add no rows.
    """
    history = products.price_history(_load_catalog_entries(spark, data_dir))
    return store_table(
        history, output_dir or new_folder(spark, "catalog"), "price_history"
    )


def catalog_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each catalogue order's price against the price in effect on its order date.

    The ``verdict`` is ``match``, ``negated``, ``different``, or the reason no reference price is
    available. Lines are checked as received, without cleaning.
    """
    return products.check_order_prices(
        read_table(spark, data_dir, "catalog_lines"),
        _load_catalog_entries(spark, data_dir),
    )


def catalog_crawl_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each monthly crawl for failed fetches, malformed pages, and new, relisted or removed products.

    Missing pages make products look removed, so both are reported together. The underlying pages and
    product ids are also written.
    """
    return audit.audit_crawls(
        read_table(spark, data_dir, "catalog_pages"),
        output_dir or new_folder(spark, "catalog"),
    )


def _load_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_catalog_entries(read_table(spark, data_dir, "catalog_pages"))
