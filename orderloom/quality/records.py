"""Data quality audits of typed order records."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    find_in_set,
    inline,
    length,
    lit,
    struct,
    when,
)

from orderloom.functions.money import ratio_or_zero, total
from orderloom.functions.numbers import is_finite
from orderloom.operators.cleaning import (
    clean_orders,
    flag_duplicate_ids,
    stage_count_aggregates,
    clean_and_count,
    filter_valid_orders,
)
from orderloom.operators.joins import join_lookup
from orderloom.operators.quantiles import compute_medians
from orderloom.operators.skew import repartition_for_grouping
from orderloom.operators.validation import order_rejection_reasons
from orderloom.schema import CLEAN_COLUMNS, ORDER_COLUMNS, ORDER_TYPES
from orderloom.sources.tables import create_local_dataframe
from orderloom.workspace import materialize


def count_stages_by_feed(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows kept and dropped at each cleaning stage, per named feed of records or parsed lines."""

    def count_stages(df: DataFrame) -> DataFrame:
        # Duplicates hash to the same key. Rows without a transaction id are only counted, so any key works.
        partition_key = when(
            col("transaction_id") != "", F.hash("transaction_id")
        ).otherwise(F.hash(*df.columns))
        return clean_and_count(
            repartition_for_grouping(df.withColumn("_lot", partition_key), ["_lot"]),
            by=["_lot"],
        )

    counts = (
        count_stages(df).agg(lit(name).alias("feed"), *stage_count_aggregates())
        for name, df in feeds.items()
    )
    return reduce(DataFrame.unionByName, counts)


def count_rule_failures(records: DataFrame) -> DataFrame:
    """Count the rows that fail each validation rule, and the rows that fail only that rule.

    The second count is the number of rows that fixing that one issue upstream would recover.
    """
    counts_by_reasons = records.groupBy(
        order_rejection_reasons().alias("faults")
    ).count()

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def build_rule_metrics(rule: str) -> Column:
        failed_rows = count_rows_where(find_in_set(lit(rule), "faults") > 0)
        return struct(
            lit(rule).alias("rule"),
            failed_rows.alias("failed_rows"),
            count_rows_where(col("faults") == rule).alias("only_fault_rows"),
            ratio_or_zero(failed_rows, F.sum("count")).alias("failed_share"),
        )

    return counts_by_reasons.agg(
        array(*map(build_rule_metrics, CLEAN_COLUMNS)).alias("rules")
    ).select(inline("rules"))


def conflicting_transactions(records: DataFrame) -> DataFrame:
    """Find transaction ids shared by multiple distinct clean orders, all of which count in the reports."""
    versions = clean_orders(flag_duplicate_ids(records).where("shares_id"))
    differing_columns = (
        expr(
            f"IF(min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        )
        for name in ORDER_COLUMNS
        if name != "transaction_id"
    )
    latest = F.max(struct("received_at", "record_id", "revenue"))
    conflicts = versions.groupBy("transaction_id").agg(
        F.count("*").alias("versions"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        latest.record_id.alias("latest_record_id"),
        (total("revenue") - latest.revenue).alias("overcounted_revenue"),
    )
    return conflicts.where("versions > 1")


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile each order column in one pass: null and distinct counts, range, max length and most frequent string.

    Empty strings, NaN and infinities count as unusable and are excluded from all other statistics.
    """
    value_columns = {"string": "text", "bigint": "whole", "double": "fraction"}
    stack_args = ", ".join(
        f"'{name}', "
        + ", ".join(
            name if dtype == value_type else f"CAST(NULL AS {value_type})"
            for value_type in value_columns
        )
        for name, dtype in ORDER_TYPES.items()
    )
    aliases = ["column_name", *value_columns.values()]
    counts = (
        records.selectExpr(
            f"stack({len(ORDER_TYPES)}, {stack_args}) AS ({', '.join(aliases)})"
        )
        .groupBy(*aliases)
        .count()
    )
    zero_rows = [(name, 0) for name in ORDER_COLUMNS]
    zero_counts = create_local_dataframe(
        records.sparkSession, "column_name string, count bigint", zero_rows
    )

    count = col("count")
    numeric_value = coalesce(col("whole").cast("double"), "fraction")
    is_usable = coalesce(col("text") != "", is_finite(numeric_value))
    most_frequent = F.min(
        when(col("text") != "", struct((-count).alias("rarity"), "text"))
    )
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(is_usable.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(when(~is_usable, count).otherwise(0)).alias("unusable_count"),
            count_if(is_usable).alias("distinct_count"),
            F.min(when(is_usable, numeric_value)).alias("min_value"),
            F.max(when(is_usable, numeric_value)).alias("max_value"),
            F.max(when(is_usable, length("text"))).cast("bigint").alias("max_length"),
            most_frequent.text.alias("top_value"),
            (-most_frequent.rarity).alias("top_count"),
        )
    )


def find_reference_mismatches(
    records: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return one row per mismatch between a clean order and the product and city reference tables.

    Duplicates of an order have the same mismatches, so only the mismatched rows are deduplicated.
    """
    product_lookup = products.selectExpr(
        "product_id", "product_name AS listed_name", "category AS listed_category"
    )
    city_lookup = cities.groupBy("city").agg(F.min("state").alias("listed_state"))
    joined = join_lookup(
        filter_valid_orders(records), product_lookup, ["product_id"], "left"
    )
    joined = join_lookup(joined, city_lookup, ["city"], "left")
    joined = join_lookup(
        joined, cities.withColumn("is_served", lit(True)), ["city", "state"], "left"
    )

    checks = {
        "unknown_product": ("listed_name IS NULL", "product_id", "NULL"),
        "product_name": ("product_name <> listed_name", "product_name", "listed_name"),
        "category": ("category <> listed_category", "category", "listed_category"),
        "unknown_city": ("listed_state IS NULL", "city", "NULL"),
        "state": (
            "listed_state IS NOT NULL AND is_served IS NULL",
            "state",
            "listed_state",
        ),
    }
    check_structs = ", ".join(
        f"struct({condition} AS applies, '{problem}' AS problem, {actual} AS found, string({expected}) AS expected)"
        for problem, (condition, actual, expected) in checks.items()
    )
    mismatches = (
        joined.where(" OR ".join(condition for condition, _, _ in checks.values()))
        .select("record_id", *ORDER_COLUMNS, expr(f"inline(array({check_structs}))"))
        .where("applies")
    )
    deduplicated = mismatches.groupBy(*mismatches.drop("record_id").columns).agg(
        F.min("record_id").alias("record_id")
    )
    return deduplicated.select("record_id", "problem", "found", "expected")


def price_outliers(orders: DataFrame, factor: float = 4.0) -> DataFrame:
    """Find orders priced more than ``factor`` times above or below their product's exact median price."""
    prices = materialize(orders.select("record_id", "product_id", "unit_price"))
    with_medians = join_lookup(
        prices, compute_medians(prices, "unit_price", ["product_id"]), ["product_id"]
    )
    price = col("unit_price")
    median = col("median")
    direction = when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    flagged = with_medians.select(
        *prices.columns, median.alias("median_price"), direction.alias("direction")
    )
    return flagged.where("direction IS NOT NULL")
