"""Exact level-wise frequent itemset mining.

Frequent pairs come from `find_frequent_pairs`. After that, each occurrence of a frequent itemset in a
basket tracks the subsequent items as candidate extensions, and counting these gives the next level.
A candidate is pruned unless it also forms a frequent itemset with the shorter prefix, so the row count
drops quickly. Occurrences are never grouped by itemset or by basket, so neither a popular item nor the
choice of threshold concentrates them in one task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
)

from orderloom.operators.cooccurrence import SHARD_ROWS, find_frequent_pairs
from orderloom.operators.joins import join_lookup
from orderloom.workspace import materialize, materialize_with_aggregates


def find_frequent_itemsets(
    basket_items: DataFrame, min_support_count: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return itemsets in at least ``min_support_count`` baskets, as sorted ``items`` and a ``baskets`` count.

    ``basket_items`` must have distinct rows of ``basket`` and ``item``, and is read several times.
    """
    singletons = basket_items.groupBy(array("item").alias("items")).agg(
        count("*").alias("baskets")
    )
    levels = [singletons.where(col("baskets") >= min_support_count)]
    pairs = find_frequent_pairs(
        basket_items, max(min_support_count, 1), shard_rows=shard_rows
    )
    extensions, extension_count = _materialize_with_count(
        pairs.selectExpr("array(item) AS items", "other AS item", "shared AS baskets")
    )
    occurrences = _build_singleton_occurrences(basket_items, extensions)
    while extension_count:
        levels.append(
            extensions.selectExpr("array_append(items, item) AS items", "baskets")
        )
        occurrences = materialize(_extend_occurrences(occurrences, extensions))
        counts = (
            occurrences.select("items", explode("later").alias("item"))
            .groupBy("items", "item")
            .count()
        )
        extensions, extension_count = _materialize_with_count(
            counts.where(col("count") >= min_support_count).withColumnRenamed(
                "count", "baskets"
            )
        )
    return reduce(DataFrame.unionByName, levels)


def _materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_aggregates(df, count(lit(1)))


def _build_singleton_occurrences(
    basket_items: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Build each basket's single-item occurrences, restricted to items in the frequent ``pairs``."""
    paired_items = pairs.select(
        explode(array_append("items", col("item"))).alias("item")
    ).distinct()
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    filtered_df = join_lookup(
        basket_items, paired_items, ["item"], "left_semi"
    ).repartition(num_partitions, "basket")
    baskets = filtered_df.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("later")
    )
    return _explode_extensions(baskets.withColumn("items", F.slice("later", 1, 0)))


def _extend_occurrences(occurrences: DataFrame, extensions: DataFrame) -> DataFrame:
    """Derive the occurrences of the frequent ``extensions`` from the occurrences of their prefixes."""
    extensions_by_prefix = extensions.groupBy("items").agg(
        collect_list("item").alias("allowed")
    )
    matched_df = join_lookup(occurrences, extensions_by_prefix, ["items"])
    return _explode_extensions(
        matched_df.withColumn("later", array_intersect("later", "allowed"))
    )


def _explode_extensions(occurrences: DataFrame) -> DataFrame:
    """Extend the itemset by each candidate in ``later`` except the last, which allows no further extension."""
    exploded_df = occurrences.selectExpr(
        "items", "later", "posexplode(later) AS (place, item)"
    ).where("place + 1 < size(later)")
    return exploded_df.selectExpr(
        "array_append(items, item) AS items",
        "slice(later, place + 2, size(later)) AS later",
    )
