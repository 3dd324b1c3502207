"""Top-N recommendations of products that each customer hasn't purchased yet.

The score is the customer's affinity for a product's category times the product's share of that
category's buyers. Affinity is the number of products that the customer has purchased in the category,
plus a small prior from the global category distribution.

Within a category all customers share one product ranking, and outside a customer's own categories
the global ranking applies. The exact top ``n`` is therefore among the first ``n`` unpurchased products
of each ranking (identified by the ``shelf`` column), which avoids a customer-product cross join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from orderloom.models.training import materialize_with_age
from orderloom.operators.joins import Lookup
from orderloom.operators.ordering import order_within_groups
from orderloom.operators.skew import repartition_by_row_count, repartition_for_grouping

# Weight of the global category prior in a customer's affinity, as a pseudo-count of purchases.
_PRIOR_PURCHASES = 2

# Sentinel ``shelf`` value for the global ranking. Valid orders never have an empty category.
_ALL_CATEGORIES = ""


def recommend(orders: DataFrame, n: int = 5, held_out_days: int = 90) -> DataFrame:
    """Return each customer's top ``n`` unpurchased products, excluding the last ``held_out_days`` from training."""
    group_keys = ["customer_id", "product_id", "category"]
    first_purchases = (
        repartition_for_grouping(orders, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.min("order_day").alias("order_day"), F.max("order_day").alias("last_day")
        )
    )
    purchases = materialize_with_age(first_purchases, latest="last_day").where(
        col("age") >= held_out_days
    )
    rankings = Lookup.of(_rank_products_by_popularity(purchases))
    total_buyers = rankings.table.agg(F.max("shelf_buyers")).first()[0] or 1

    # Each customer has a row per product, regardless of order count. All later steps reuse one shuffle.
    # Each row can produce ``n`` candidates, so the partition count is based on the candidate count.
    ranked_purchases = rankings.join_to(
        purchases.select("customer_id", "product_id"), ["product_id"]
    ).repartition("customer_id")
    repartitioned = repartition_by_row_count(
        ranked_purchases, ["customer_id"], purchases.count() * n
    )
    purchased_ranks = repartitioned.groupBy("customer_id", "shelf").agg(
        collect_set("place").alias("places")
    )
    candidates = purchased_ranks.selectExpr(
        "customer_id",
        "shelf",
        "size(places) AS purchases",
        f"explode(slice(array_except(sequence(1L, size(places) + {n}), places), 1, {n})) AS place",
    )

    buyers = col("buyers")
    is_global_ranking = col("shelf") == _ALL_CATEGORIES
    affinity_score = when(is_global_ranking, 0).otherwise(
        col("purchases") * buyers / col("shelf_buyers")
    )
    scored = (
        rankings.join_to(candidates, ["shelf", "place"])
        .groupBy("customer_id", "product_id")
        .agg(
            F.max(affinity_score + _PRIOR_PURCHASES * buyers / total_buyers).alias(
                "score"
            )
        )
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    ranked = scored.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= n).select(
        "customer_id", "rank", "product_id", "score"
    )


def _rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) by buyer count, both globally and in its most frequent category."""
    primary_categories = (
        purchases.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(
            F.min(struct(-col("count"), "category")).category.alias("category"),
            F.sum("count").alias("buyers"),
        )
    )
    ranking_key = explode(array("category", lit(_ALL_CATEGORIES)))
    exploded = primary_categories.select(
        "product_id", "buyers", ranking_key.alias("shelf")
    )
    ordered = order_within_groups(exploded, [desc("buyers"), "product_id"], ["shelf"])
    return ordered.scan(running={"place": "1"}, total={"shelf_buyers": "buyers"}).rows
