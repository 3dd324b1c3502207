"""Approximate analytics with bounded error, using sketches and samples to avoid shuffling order rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
)

from orderloom.functions.dates import month_prefix
from orderloom.functions.draws import DeterministicRandom
from orderloom.operators.joins import join_lookup
from orderloom.workspace import materialize

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14

# A KLL sketch of this size takes about 400 KB. Normalized rank error is below 1/5,000 with 99% confidence.
_QUANTILE_SKETCH_SIZE = 2**14

# Frequent-item count error is below 1/5,000 of the total order count.
_TRACKED_VALUES = 20_000

# Sketches are merged in a two-level tree aggregation so that no task reads every partition's sketch.
_PARTITIONS_PER_MERGE = 256


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customer IDs for each month and category."""
    return orders.groupBy(month_prefix().alias("year_month"), "category").agg(
        count("*").alias("transaction_count"),
        hll_sketch_agg("customer_id", _REGISTER_BITS).alias("sketch"),
    )


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers from `customer_sketches` for every grouping set of month and category."""
    return sketches.cube("year_month", "category").agg(
        F.sum("transaction_count").alias("transaction_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
    )


def order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order revenue percentiles per category and overall. Overall rows have a null category."""
    fractions = [percentile / 100 for percentile in percentiles]
    partial_sketches = (
        _with_merge_branch(orders)
        .groupBy("category", "branch")
        .agg(
            count("*").alias("orders"),
            kll_sketch_agg_double(
                col("revenue").cast("double"), _QUANTILE_SKETCH_SIZE
            ).alias("sketch"),
        )
    )
    merged_sketch = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    category_rollup = partial_sketches.rollup("category").agg(
        F.sum("orders").alias("transaction_count"),
        kll_sketch_get_quantile_double(merged_sketch, lit(fractions)).alias("values"),
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "values")
    quantiles = category_rollup.select(
        "*", explode(by_percentile).alias("percentile", "approx_revenue")
    )
    return quantiles.select(
        "category", "percentile", "transaction_count", "approx_revenue"
    )


def heavy_hitters(
    orders: DataFrame,
    dimensions: Sequence[str] = ("product_name", "customer_id", "city"),
    min_share: float = 0.005,
) -> DataFrame:
    """Return the values that occur in at least ``min_share`` of orders, with estimated counts.

    The threshold is set 10% below ``min_share``, well beyond the sketch's error, to avoid false negatives.
    """
    if not 0.002 <= min_share <= 1:
        raise ValueError(
            "min_share must be from 0.002 to 1; the sketch cannot vouch for smaller shares."
        )
    cutoff = 0.9 * min_share
    partial_sketches = (
        _with_merge_branch(orders)
        .groupBy("branch")
        .agg(
            count("*").alias("orders"),
            *(
                expr(f"approx_top_k_accumulate({dim}, {_TRACKED_VALUES}) AS {dim}")
                for dim in dimensions
            ),
        )
    )
    # Group by a constant so that empty input yields no rows; an empty sketch cannot be estimated.
    estimates = partial_sketches.groupBy(lit("all")).agg(
        F.sum("orders").alias("total_orders"),
        *(
            expr(
                f"approx_top_k_estimate(approx_top_k_combine({dim}, {_TRACKED_VALUES}), {int(2 / cutoff)}) AS {dim}"
            )
            for dim in dimensions
        ),
    )
    return (
        estimates.unpivot("total_orders", list(dimensions), "dimension", "frequent")
        .selectExpr(
            "dimension", "inline(frequent) AS (value, approx_count)", "total_orders"
        )
        .where(col("approx_count") >= col("total_orders") * cutoff)
    )


def weighted_sample(
    orders: DataFrame, rate: float = 0.1, seed: int = 0, min_expected: int = 200
) -> DataFrame:
    """Sample orders at ``rate``, stratified by category.

    Small categories use a higher rate, capped at 1, to reach an expected ``min_expected`` rows.
    ``weight`` is the inverse sampling probability, so weighted sums estimate the population totals.
    """
    orders = materialize(orders)
    probability = least(lit(1.0), greatest(lit(rate), min_expected / count("*")))
    with_probability = join_lookup(
        orders,
        orders.groupBy("category").agg(probability.alias("chance")),
        ["category"],
    )
    sampled = with_probability.where(
        DeterministicRandom(seed, "record_id").fraction("sample") < col("chance")
    )
    return sampled.select(*orders.columns, (1 / col("chance")).alias("weight"))


def _with_merge_branch(orders: DataFrame) -> DataFrame:
    """Add a ``branch`` column that groups partitions for the first level of the tree aggregation."""
    return orders.withColumn(
        "branch", expr(f"spark_partition_id() DIV {_PARTITIONS_PER_MERGE}")
    )
