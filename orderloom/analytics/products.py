"""Product performance and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    row_number,
    size,
)

from orderloom.functions.money import total
from orderloom.operators.components import connected_components
from orderloom.operators.cooccurrence import find_frequent_pairs
from orderloom.operators.itemsets import find_frequent_itemsets
from orderloom.workspace import materialize


def scorecard(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize sales, buyers, discounts, ratings and returns for every listed product, including unsold ones."""
    sales = orders.groupBy("product_id").agg(
        count("*").alias("transaction_count"),
        F.sum("quantity").alias("total_quantity"),
        total("revenue").alias("total_revenue"),
        count_distinct("customer_id").alias("unique_customers"),
        count_if(col("order_status") == "Returned").alias("returned_count"),
        (F.sum(col("discount") * col("quantity")) / F.sum("quantity")).alias(
            "avg_discount"
        ),
        avg("rating").alias("avg_rating"),
    )
    metrics = products.select("product_id", "product_name", "category").join(
        sales, "product_id", "left"
    )
    fill_columns = [
        "transaction_count",
        "total_quantity",
        "total_revenue",
        "unique_customers",
        "returned_count",
    ]
    rank_window = Window.partitionBy("category").orderBy(
        desc("total_revenue"), "product_id"
    )
    return metrics.fillna(0, fill_columns).withColumn(
        "category_rank", row_number().over(rank_window).cast("bigint")
    )


def bought_together(orders: DataFrame, n: int = 5, min_buyers: int = 2) -> DataFrame:
    """Return each product's top ``n`` co-purchased products by shared buyers, with confidence and lift."""
    purchases = _customer_baskets(orders)
    directed_pairs = find_frequent_pairs(purchases, min_buyers).selectExpr(
        """stack(2, item, item_baskets, other, other_baskets,
                    other, other_baskets, item, item_baskets)
           AS (product_id, buyers, other_product_id, other_buyers)""",
        "shared AS both_buyers",
    )
    rank = row_number().over(
        Window.partitionBy("product_id").orderBy(
            desc("both_buyers"), "other_product_id"
        )
    )
    confidence = col("both_buyers") / col("buyers")
    return (
        directed_pairs.withColumn("rank", rank)
        .where(col("rank") <= n)
        .select(
            "product_id",
            col("rank").cast("bigint"),
            "other_product_id",
            "both_buyers",
            confidence.alias("confidence"),
            (confidence * _count_customers(purchases) / col("other_buyers")).alias(
                "lift"
            ),
        )
    )


def frequent_sets(
    orders: DataFrame, min_customers: int = 10, min_support: float = 0.01
) -> DataFrame:
    """Find frequent product itemsets of any size that meet both ``min_customers`` and ``min_support``."""
    purchases = _customer_baskets(orders)
    customer_count = _count_customers(purchases)
    threshold = max(
        min_customers, math.ceil(Fraction(str(min_support)) * customer_count)
    )
    return find_frequent_itemsets(purchases, threshold).select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("customers"),
        (col("baskets") / customer_count).alias("support"),
    )


def affinity_groups(
    orders: DataFrame, min_buyers: int = 3, min_overlap_percent: int = 15
) -> DataFrame:
    """Group products by connected component of the co-purchase graph; an isolated product is its own group.

    Two products share an edge if they have at least ``min_buyers`` buyers in common and the Jaccard
    similarity of their buyers is at least ``min_overlap_percent`` percent.
    """
    purchases = _customer_baskets(orders)
    has_min_overlap = expr(
        f"shared * 100 >= (item_baskets + other_baskets - shared) * {min_overlap_percent}"
    )
    edges = materialize(
        find_frequent_pairs(purchases, min_buyers)
        .where(has_min_overlap)
        .select("item", "other")
    )

    components = connected_components(edges).toDF("product_id", "group_id")
    component_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    degrees = (
        edges.select(explode(array("item", "other")).alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    nodes = components.join(component_sizes, "group_id").join(degrees, "product_id")
    return (
        purchases.select(col("item").alias("product_id"))
        .distinct()
        .join(nodes, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(group_id, product_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(count, 0) AS link_count",
        )
    )


def _customer_baskets(orders: DataFrame) -> DataFrame:
    """Return distinct (basket, item) pairs, treating each customer's purchase history as one basket."""
    return materialize(
        orders.selectExpr("customer_id AS basket", "product_id AS item").distinct()
    )


def _count_customers(purchases: DataFrame) -> int:
    return purchases.select("basket").distinct().count()
