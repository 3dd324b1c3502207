"""Load clean orders into a star schema for dashboards.

A dimension row's surrogate key is its rank by first record id. Later orders have higher ids, so they only
append new keys, and the same orders always produce the same tables.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.functions.dates import order_day
from orderloom.operators.joins import Lookup
from orderloom.operators.ordering import with_global_position
from orderloom.sources.tables import store_table
from orderloom.workspace import run_concurrently, scratch_folder

FACT_TABLE = "order_facts"
DIMENSIONS = {
    "customer": ("customer_id",),
    "product": ("product_id", "product_name", "category"),
    "place": ("city", "state"),
}


def load_mart(orders: DataFrame, folder: str) -> DataFrame:
    """Overwrite the three dimension tables and the fact table under ``folder``, and return the stored facts."""
    spark = orders.sparkSession
    with scratch_folder(spark, "mart") as staging_dir:
        facts = store_table(orders, staging_dir, "orders")
        dimensions = run_concurrently(
            spark,
            *(partial(_store_dimension, facts, folder, name) for name in DIMENSIONS),
        )
        lookups = zip(map(Lookup.of, dimensions), DIMENSIONS.values(), strict=True)
        # Join small dimensions first, so a shuffle for a large one moves their surrogate keys instead of strings.
        for lookup, natural_key_cols in sorted(
            lookups, key=lambda pair: pair[0].size_in_bytes
        ):
            facts = lookup.join_to(facts, natural_key_cols, "left").drop(
                *natural_key_cols
            )
        surrogate_key_cols = [dimension.columns[0] for dimension in dimensions]
        facts = facts.select(
            *facts.drop(*surrogate_key_cols).columns, *surrogate_key_cols
        )
        stored_facts = store_table(
            facts.withColumn("order_day", order_day()), folder, FACT_TABLE
        )
    run_concurrently(
        spark,
        *(partial(check_keys, stored_facts, dimension) for dimension in dimensions),
    )
    return stored_facts


def check_keys(facts: DataFrame, dimension: DataFrame) -> None:
    """Raise unless each fact's foreign key matches exactly one row in ``dimension``, keyed by its first column."""
    key_col = dimension.columns[0]
    match_counts = (
        facts.select(key_col)
        .distinct()
        .join(dimension.groupBy(key_col).count(), key_col, "left")
    )
    if violation := match_counts.where("count IS DISTINCT FROM 1").first():
        raise RuntimeError(
            f"{key_col} {violation[key_col]} has {violation['count'] or 0} dimension rows."
        )


def _store_dimension(orders: DataFrame, folder: str, name: str) -> DataFrame:
    members = orders.groupBy(*DIMENSIONS[name]).agg(
        F.min("record_id").alias("first_record")
    )
    dimension = with_global_position(members, ["first_record"]).select(
        col("position").alias(f"{name}_key"), *DIMENSIONS[name]
    )
    return store_table(dimension, folder, f"{name}_dimension")
