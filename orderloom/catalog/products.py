"""Map catalogue entries to the order schema's product columns and track price history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    format_string,
    get,
    lit,
    max_by,
    replace,
    sort_array,
    struct,
    to_date,
)

from orderloom.functions.dates import order_day
from orderloom.functions.text import title_case
from orderloom.operators.joins import join_lookup
from orderloom.operators.parsing import parse_lines
from orderloom.operators.periods import build_validity_periods

_CRAWL_ORDER = ("fetched_at", "page_id", "position")


def _filter_complete_entries(entries: DataFrame) -> DataFrame:
    complete = entries.dropna(subset=["id", "title", "category", "price"])
    return complete.withColumn("unit_price", F.round("price", 2))


def _product_id() -> Column:
    return format_string("P%04d", "id").alias("product_id")


def get_latest_products(entries: DataFrame) -> DataFrame:
    """Return the latest complete entry for each product, mapped to the order schema's product columns.

    Commas are removed from names because raw order lines are split at every comma.
    """
    latest = max_by(
        struct("title", "category", "unit_price", "rating"), struct(*_CRAWL_ORDER)
    )
    return (
        _filter_complete_entries(entries)
        .groupBy("id")
        .agg(latest.alias("latest"))
        .select(
            _product_id(),
            replace("latest.title", lit(",")).alias("product_name"),
            title_case(col("latest.category")).alias("category"),
            "latest.unit_price",
            "latest.rating",
        )
    )


def price_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product. Absence from a crawl does not close a validity period."""
    observations = _filter_complete_entries(entries).select(
        "id", "unit_price", *_CRAWL_ORDER
    )
    return build_validity_periods(
        observations, "id", "unit_price", "fetched_at", _CRAWL_ORDER
    ).select(
        _product_id(),
        "period_no",
        "unit_price",
        col("previous_value").alias("previous_price"),
        "valid_from",
        "valid_to",
        col("observations").alias("sightings"),
    )


def check_order_prices(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare the price on each raw order line with the catalogue price as of the order date.

    Each product's daily closing prices are collected into one array, newest first, with at most one
    element per day. The as-of lookup is then an equi-join that does not fan out order lines.
    """
    closing_prices = (
        _filter_complete_entries(entries)
        .groupBy("id", to_date("fetched_at").alias("day"))
        .agg(max_by("unit_price", struct(*_CRAWL_ORDER)).alias("price"))
    )
    sorted_prices = sort_array(collect_list(struct("day", "price")), asc=False)
    price_lookup = closing_prices.groupBy("id").agg(sorted_prices.alias("prices"))
    priced_lines = parse_lines(lines).where("unit_price IS NOT NULL")
    orders = priced_lines.select(
        "line_id", "product_id", "date", "unit_price", order_day().alias("order_day")
    )

    effective_price = get(
        F.filter("prices", lambda x: x.day <= col("order_day")), 0
    ).price
    verdict = """
        CASE WHEN prices IS NULL THEN 'unknown_product'
             WHEN order_day IS NULL THEN 'undated'
             WHEN catalog_price IS NULL THEN 'not_yet_listed'
             WHEN unit_price = catalog_price THEN 'match'
             WHEN unit_price = -catalog_price THEN 'negated'
             ELSE 'different'
        END AS verdict"""
    return (
        join_lookup(
            orders, price_lookup.select(_product_id(), "prices"), ["product_id"], "left"
        )
        .withColumn("catalog_price", effective_price)
        .selectExpr(
            "line_id", "product_id", "date", "unit_price", "catalog_price", verdict
        )
    )
