"""Generate synthetic raw orders. The same seed produces the same rows on any cluster."""

import datetime
import logging
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    dense_rank,
    lit,
    rank,
    rint,
    row_number,
    when,
    xxhash64,
)

from orderloom.catalog.pages import read_and_log_entries
from orderloom.catalog.products import get_latest_products
from orderloom.functions.draws import DeterministicRandom
from orderloom.functions.text import format_padded_id
from orderloom.operators.joins import Lookup, join_lookup
from orderloom.operators.ordering import with_global_position
from orderloom.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderloom.sources.csv_files import write_csv
from orderloom.sources.tables import create_local_dataframe
from orderloom.synthetic.codes import hash_id
from orderloom.synthetic.dirt import (
    CorruptionRates,
    add_duplicates,
    apply_corruption,
    plan_corruption,
)
from orderloom.workspace import materialize, materialize_with_aggregates

logger = logging.getLogger(__name__)

SHOP_FOLDER = "generated_orders"
CATALOG_FOLDER = "catalog_orders"

# Possible values for generated orders. Weights are percentages.
CATALOG_PAYMENT_METHODS = ("Credit Card", "Debit Card", "PayPal", "UPI", "Net Banking")
SHOP_PAYMENT_METHODS = (*CATALOG_PAYMENT_METHODS, "Cash on Delivery")
CATALOG_STATUSES = ("Delivered", "Shipped", "Processing", "Cancelled")
SHOP_STATUS_WEIGHTS = {
    "Delivered": 55,
    "Shipped": 20,
    "Processing": 10,
    "Cancelled": 10,
    "Returned": 5,
}
SHOP_DISCOUNT_WEIGHTS = {0.0: 35, 0.05: 20, 0.1: 20, 0.15: 10, 0.2: 8, 0.25: 4, 0.3: 3}

_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class ShopSettings:
    """The size, date range and corruption rates of a generated shop dataset."""

    rows: int = 15_000
    first_day: datetime.date = datetime.date(2023, 1, 1)
    last_day: datetime.date = datetime.date(2024, 12, 31)
    customers: int = 3_000
    dirt: CorruptionRates = CorruptionRates()
    seed: int = 0

    def __post_init__(self):
        if self.rows < 0 or self.customers < 1 or self.last_day < self.first_day:
            raise ValueError(f"No data set fits these settings: {self}")


def write_shop_orders(
    products: DataFrame, cities: DataFrame, folder: str, settings: ShopSettings
) -> DataFrame:
    """Generate shop orders with defects, write them in random order as raw CSV under ``folder``, and return them.

    Categories are sampled uniformly, as are the products within each category. Only the order numbers
    are shuffled; all values are generated in the tasks that write them.
    """
    spark = products.sparkSession
    rng = DeterministicRandom(settings.seed, "position")
    corruption_plan = plan_corruption(
        spark, settings.rows, settings.dirt, settings.seed
    )
    # Hash partitioning on the join key also distributes the orders randomly across output files.
    num_partitions = _task_count(spark, settings.rows)
    positions, corruption_plan = (
        df.repartition(num_partitions, "position")
        for df in (_numbered_rows(spark, settings.rows), corruption_plan)
    )
    shuffled = add_duplicates(
        positions.join(corruption_plan.hint("shuffle_hash"), "position", "left")
    )

    product_lookup = products.withColumn("product_id", hash_id()).withColumnRenamed(
        "list_price", "unit_price"
    )
    orders = _join_random_row(
        shuffled, product_lookup, rng, "product", group="category"
    )
    orders = _join_random_row(orders, cities, rng, "city").withColumns(
        {
            "transaction_id": format_padded_id("TXN", col("position"), 7),
            "date": _random_date(rng, settings.first_day, settings.last_day),
            "customer_id": format_padded_id(
                "CUST", rng.between("customer", 1, settings.customers), 5
            ),
            "quantity": rng.between("quantity", 1, 5),
            "discount": rng.weighted("discount", SHOP_DISCOUNT_WEIGHTS),
            "payment_method": rng.choice("payment", SHOP_PAYMENT_METHODS),
            "order_status": rng.weighted("status", SHOP_STATUS_WEIGHTS),
            "rating": rint(10 + 40 * rng.fraction("rating")) / 10,
        }
    )
    random_sort_key = xxhash64(lit(settings.seed), "position", "copy_no")
    corrupted_orders = materialize(
        apply_corruption(orders, settings.seed)
        .sortWithinPartitions(random_sort_key)
        .select(*ORDER_COLUMNS)
    )
    write_csv(corrupted_orders, folder, SHOP_FOLDER)
    logger.info("Generated %d shop orders in %s/%s", settings.rows, folder, SHOP_FOLDER)
    return corrupted_orders


def write_catalog_orders(
    pages: DataFrame,
    cities: DataFrame,
    folder: str,
    num_rows: int | None = None,
    seed: int = 0,
    rows_per_product: int = 20,
) -> DataFrame:
    """Generate orders for a catalog's products, write them as raw CSV under ``folder``, and return them.

    Order dates fall in the year up to the latest crawl. 2% get a negated price and 5% an empty category.
    ``num_rows`` defaults to ``rows_per_product`` times the product count. Nothing is written if there are no products.
    """
    spark = pages.sparkSession
    products, product_count = materialize_with_aggregates(
        get_latest_products(read_and_log_entries(pages)), count(lit(1))
    )
    logger.info("Found %d products in the catalogue", product_count)
    if product_count == 0:
        logger.warning("The catalogue has no products; no orders were written")
        return create_local_dataframe(spark, ORDER_SCHEMA)

    last_crawl_date = pages.agg(F.max("fetched_at").cast("date")).first()[0]
    rng = DeterministicRandom(seed, "position")
    price = col("unit_price")
    orders = _numbered_rows(
        spark, rows_per_product * product_count if num_rows is None else num_rows
    )
    indexed_products = with_global_position(
        products, products.columns
    ).withColumnRenamed("position", "_choice")
    product_index = rng.between("product", 1, product_count)
    orders = join_lookup(
        orders.withColumn("_choice", product_index), indexed_products, ["_choice"]
    ).drop("_choice")
    orders = _join_random_row(orders, cities, rng, "city", group="state").withColumns(
        {
            "transaction_id": format_padded_id("TXN", col("position"), 6),
            "date": _random_date(
                rng, last_crawl_date - datetime.timedelta(days=365), last_crawl_date
            ),
            "customer_id": format_padded_id(
                "C", rng.between("customer", 1000, 9999), 4
            ),
            "category": when(rng.fraction("no category") < 0.05, "").otherwise(
                col("category")
            ),
            "quantity": rng.between("quantity", 1, 5),
            "unit_price": when(rng.fraction("negated") < 0.02, -price).otherwise(price),
            "discount": rint(30 * rng.fraction("discount")) / 100,
            "payment_method": rng.choice("payment", CATALOG_PAYMENT_METHODS),
            "order_status": rng.choice("status", CATALOG_STATUSES),
        }
    )
    generated_orders = materialize(orders.select(*ORDER_COLUMNS))
    write_csv(generated_orders, folder, CATALOG_FOLDER)
    return generated_orders


def _task_count(spark: SparkSession, num_rows: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _ROWS_PER_TASK)
    )


def _numbered_rows(spark: SparkSession, num_rows: int) -> DataFrame:
    return spark.range(
        1, num_rows + 1, numPartitions=_task_count(spark, num_rows)
    ).toDF("position")


def _random_date(
    rng: DeterministicRandom, first_day: datetime.date, last_day: datetime.date
) -> Column:
    offset = rng.between("date", 0, (last_day - first_day).days)
    return date_add(lit(first_day.isoformat()), offset.cast("int")).cast("string")


def _join_random_row(
    orders: DataFrame,
    choices: DataFrame,
    rng: DeterministicRandom,
    name: str,
    group: str | None = None,
) -> DataFrame:
    """Join each order to a uniformly sampled row of ``choices``, a lookup table of bounded size.

    If ``group`` is set, first sample a value of that column, then sample a row within that group.
    """
    row_window = Window.orderBy(
        *sorted(choices.columns, key=lambda column: column != group)
    )
    index_columns = {"_choice": row_number().over(row_window)}
    if group:
        group_window = Window.orderBy(group)
        peer_frame = (Window.currentRow, Window.currentRow)
        index_columns["_span"] = when(
            rank().over(group_window) == index_columns["_choice"],
            dense_rank().over(group_window),
        )
        index_columns["_size"] = count("*").over(group_window.rangeBetween(*peer_frame))
    lookup = Lookup.of(choices.withColumns(index_columns))
    if lookup.row_count == 0 and not orders.isEmpty():
        raise ValueError(f"There is no {name} to draw from.")

    if group:
        group_ranges = lookup.table.where("_span IS NOT NULL").selectExpr(
            "_span", "_choice AS _first", "_size"
        )
        with_group = orders.withColumn(
            "_span", rng.between(f"{name} {group}", 1, max(group_ranges.count(), 1))
        )
        with_range = replace(lookup, table=group_ranges).join_to(with_group, ["_span"])
        with_choice = with_range.select(
            *orders.columns,
            (col("_first") + rng.below(name, col("_size"))).alias("_choice"),
        )
    else:
        with_choice = orders.withColumn(
            "_choice", rng.between(name, 1, max(lookup.row_count, 1))
        )
    return lookup.join_to(with_choice, ["_choice"]).drop(*index_columns)
