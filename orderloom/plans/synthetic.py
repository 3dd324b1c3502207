"""Plans for generating synthetic orders and injecting data quality errors."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.inputs import load_orders, load_valid_records
from orderloom.schema import ORDER_COLUMNS
from orderloom.sources.tables import read_table
from orderloom.synthetic import codes
from orderloom.synthetic.dirt import CorruptionRates, corrupt_orders
from orderloom.synthetic.orders import (
    ShopSettings,
    write_catalog_orders,
    write_shop_orders,
)
from orderloom.workspace import new_folder


def generate_raw_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows: int | None = None,
    missing_rate: float = CorruptionRates.missing,
    invalid_rate: float = CorruptionRates.invalid,
    duplicate_rate: float = CorruptionRates.duplicate,
    seed: int = 0,
) -> DataFrame:
    """Generate a raw order CSV with injected errors from the product and city reference tables.

    Intended for load testing the cleaning and reporting jobs. The row count defaults to that of the
    real feed. The same seed produces the same rows on any cluster.
    """
    if rows is None:
        rows = read_table(spark, data_dir, "order_records").count()
    settings = ShopSettings(
        rows=rows,
        dirt=CorruptionRates(missing_rate, invalid_rate, duplicate_rate),
        seed=seed,
    )
    products, cities = (
        read_table(spark, data_dir, name) for name in ("product_list", "city_list")
    )
    return write_shop_orders(
        products, cities, output_dir or new_folder(spark, "generated"), settings
    )


def catalog_ingest_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate a raw order CSV with injected errors from the ingested catalogue.

    Products, prices and ratings come from the partner; dates, customers and locations are randomly
    generated. Defaults to 20 orders per product.
    """
    pages, cities = (
        read_table(spark, data_dir, name) for name in ("catalog_pages", "city_list")
    )
    return write_catalog_orders(
        pages, cities, output_dir or new_folder(spark, "catalog"), rows, seed
    )


def dirty_data_injection(
    spark: SparkSession,
    data_dir: str,
    missing_rate: float = CorruptionRates.missing,
    invalid_rate: float = CorruptionRates.invalid,
    duplicate_rate: float = CorruptionRates.duplicate,
    seed: int = 0,
) -> DataFrame:
    """Inject missing values, invalid values and duplicates into the cleaned orders at the given rates.

    Every order keeps its ``record_id`` and added rows are flagged with ``is_copy``, so a cleaning job's
    output can be checked against the ground truth.
    """
    orders = load_orders(spark, data_dir, "record_id", *ORDER_COLUMNS)
    corrupted_orders = corrupt_orders(
        orders,
        "record_id",
        CorruptionRates(missing_rate, invalid_rate, duplicate_rate),
        seed,
    )
    return corrupted_orders.select("record_id", "is_copy", *ORDER_COLUMNS)


def product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic codes from the names of sold products and report collisions.

    Codes depend only on the name, so no lookup table is needed. ``names_sharing`` above 1 indicates a
    numeric code collision.
    """
    return codes.generate_product_codes(load_valid_records(spark, data_dir))
