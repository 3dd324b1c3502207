"""Order previews and extracts for manual inspection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    flatten,
    sort_array,
    struct,
    transform,
)

from orderloom.functions.money import revenue, total
from orderloom.operators.cleaning import clean_orders, filter_valid_orders
from orderloom.operators.joins import Lookup
from orderloom.operators.ordering import order_within_groups, rank_top_n
from orderloom.operators.reuse import add_pushdown_barrier
from orderloom.workspace import materialize

DIMENSIONS = (
    "category",
    "product_name",
    "payment_method",
    "city",
    "state",
    "order_status",
)


def preview_orders(records: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` clean orders by transaction id, deduplicating only rows with the lowest ``n`` ids."""
    candidates = records.where(col("transaction_id").isin(_get_lowest_ids(records, n)))
    preview_columns = [
        "transaction_id",
        "product_name",
        "category",
        "revenue",
        "order_status",
    ]
    orders = clean_orders(candidates, [*preview_columns, "record_id"])
    return rank_top_n(orders, ["transaction_id", "record_id"], n, "position").drop(
        "record_id"
    )


def _get_lowest_ids(records: DataFrame, n: int) -> list[str]:
    """Return the ``n`` lowest ids of valid orders. Shuffles only if the first pass finds too few distinct ids."""
    ids = filter_valid_orders(records).select("transaction_id")
    lowest = sorted(set(ids.orderBy("transaction_id").take(10 * n)))[:n]
    if len(lowest) < n:
        lowest = ids.distinct().orderBy("transaction_id").take(n)
    return [row.transaction_id for row in lowest]


def filter_by_status(orders: DataFrame, status: str) -> DataFrame:
    """Return the orders whose status exactly matches ``status``."""
    return orders.where(col("order_status") == status)


def largest_orders(records: DataFrame) -> DataFrame:
    """Return the clean orders with the highest revenue in each category, including ties.

    Duplicates cannot change a maximum, so only the few rows that match it are deduplicated.
    """
    with_revenue = add_pushdown_barrier(
        filter_valid_orders(records).withColumn("revenue", revenue()), "revenue"
    )
    category_max = Lookup.of(
        with_revenue.groupBy("category").agg(F.max("revenue").alias("revenue"))
    )
    top_records = category_max.join_to(
        with_revenue, ["category", "revenue"], "left_semi"
    ).drop("revenue")
    orders = clean_orders(
        top_records,
        ["record_id", "transaction_id", "category", "product_name", "revenue"],
    )
    return orders.withColumn(
        "is_overall_max",
        col("revenue") == category_max.table.agg(F.max("revenue")).scalar(),
    )


def count_dimension_values(orders: DataFrame) -> DataFrame:
    """Return each value of each reporting dimension with its order count and the dimension's cardinality."""
    values = orders.unpivot([], list(DIMENSIONS), "dimension", "value")
    counts = materialize(
        values.groupBy("dimension", "value").agg(count("*").alias("order_count"))
    )
    cardinalities = counts.groupBy("dimension").agg(count("*").alias("distinct_values"))
    return counts.join(broadcast(cardinalities), "dimension")


def collect_payment_values(orders: DataFrame) -> DataFrame:
    """Collect the order amounts into one sorted array per payment method and date.

    Equal amounts are shuffled as a single row with a count and expanded only in the result. Each array
    is still a single value, which Spark limits to 2 GB; `payment_value_pages` avoids this limit.
    """
    amount_counts = orders.groupBy("payment_method", "date", "revenue").agg(
        count("*").alias("orders")
    )
    runs = sort_array(collect_list(struct("revenue", "orders")))
    return amount_counts.groupBy("payment_method", "date").agg(
        flatten(transform(runs, _repeat_amount)).alias("revenues"),
        F.sum("orders").alias("transaction_count"),
        total(col("revenue") * col("orders")).alias("total_revenue"),
    )


def _repeat_amount(run: Column) -> Column:
    return array_repeat(run.revenue.cast("double"), run.orders.cast("int"))


def payment_value_pages(orders: DataFrame, page_size: int = 1000) -> DataFrame:
    """Return the same amounts as `collect_payment_values`, in numbered pages of at most ``page_size``."""
    numbered = (
        order_within_groups(
            orders, ["revenue", "record_id"], ["payment_method", "date"]
        )
        .scan(running={"position": "1"})
        .rows
    )
    return numbered.groupBy(
        "payment_method", "date", expr(f"(position - 1) DIV {page_size} + 1 AS page")
    ).agg(
        sort_array(collect_list(col("revenue").cast("double"))).alias("revenues"),
        count("*").alias("transaction_count"),
        total("revenue").alias("total_revenue"),
    )
