"""Revenue drill-downs and trends.

All window functions run on rows pre-aggregated by day, month or product, so window partition sizes
are bounded by the number of dates or products rather than the number of orders.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    expr,
    floor,
    lead,
    least,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    unix_date,
    when,
    year,
)

from orderloom.functions.dates import month_label, month_number, month_prefix
from orderloom.functions.money import ratio_or_null, rounded_ratio, ratio_or_zero, total
from orderloom.operators.reuse import enable_shuffle_reuse
from orderloom.operators.skew import repartition_by_row_count
from orderloom.schema import COMPLETED_STATUSES, LOST_STATUSES

CUBE_DIMENSIONS = ("year_month", "category", "state", "payment_method")

# A (customer, cube cell) row expanded to 16 grouping sets uses about as much memory as this many order rows.
_VISIT_WEIGHT = 4


def revenue_cube(orders: DataFrame, order_count: int | None = None) -> DataFrame:
    """Compute sales metrics for every grouping set of month, category, state and payment method.

    Sums are rolled up from the finest grain. Distinct customer counts are not additive, and a plain
    ``cube`` would shuffle 16 copies of every order to compute them. Instead, distinct (customer, cell)
    rows are partitioned by customer, so the 16 copies are deduplicated without another shuffle.

    ``order_count`` determines the partition count and may be an upper bound. Defaults to ``orders.count()``.
    """
    order_count = orders.count() if order_count is None else order_count
    facts = enable_shuffle_reuse(orders).withColumn("year_month", month_prefix())
    base_totals = facts.groupBy(*CUBE_DIMENSIONS).agg(
        count("*").alias("orders"),
        F.sum("quantity").alias("quantity"),
        total("revenue").alias("revenue"),
    )
    keys = ["customer_id", *CUBE_DIMENSIONS]
    customer_cells = (
        repartition_by_row_count(facts.select(*keys), keys, order_count)
        .distinct()
        .repartition("customer_id")
    )
    customer_cells = repartition_by_row_count(
        customer_cells, ["customer_id"], order_count * _VISIT_WEIGHT
    )
    customer_counts = (
        _expand_grouping_sets(customer_cells)
        .distinct()
        .groupBy(*CUBE_DIMENSIONS)
        .agg(count("*").alias("customers"))
    )
    return (
        _expand_grouping_sets(base_totals)
        .unionByName(customer_counts, allowMissingColumns=True)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.sum("orders").alias("transaction_count"),
            F.sum("quantity").alias("total_quantity"),
            total("revenue").alias("total_revenue"),
            rounded_ratio(total("revenue"), F.sum("orders")).alias("avg_order_value"),
            F.sum("customers").alias("unique_customers"),
        )
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row once per grouping set, setting the excluded dimensions to null."""
    expanded = df.withColumn(
        "subset", explode(sequence(lit(0), lit(2 ** len(CUBE_DIMENSIONS) - 1)))
    )
    masked = {
        dim: expr(f"IF(getbit(subset, {bit}) = 1, {dim}, NULL)")
        for bit, dim in enumerate(CUBE_DIMENSIONS)
    }
    return expanded.withColumns(masked).drop("subset")


def seasonality_table(orders: DataFrame) -> DataFrame:
    """Pivot revenue and order count for each category and year into one column per month."""
    monthly = orders.groupBy(
        "category", year("order_day").alias("year"), F.month("order_day").alias("month")
    ).agg(total("revenue").alias("revenue"), count("*").alias("count"))
    metrics = monthly.unpivot(
        ["category", "year", "month"], ["revenue", "count"], "metric", "value"
    )
    return metrics.groupBy("category", "year", "metric").agg(
        *(
            total(expr(f"IF(month = {month}, value, NULL)")).alias(f"m{month:02d}")
            for month in range(1, 13)
        ),
        total("value").alias("total"),
    )


def top_products_by_state_month(orders: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue per state and month, with revenue share and prior-month rank."""
    sales = orders.groupBy(
        "state", month_number("order_day").alias("month"), "product_name"
    ).agg(total("revenue").alias("total_revenue"))
    rank_window = Window.partitionBy("state", "month").orderBy(
        desc("total_revenue"), "product_name"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_month_window = (
        Window.partitionBy("state", "product_name")
        .orderBy("month")
        .rangeBetween(-1, -1)
    )
    ranked = sales.withColumns(
        {
            "rank": row_number().over(rank_window).cast("bigint"),
            "revenue_share": ratio_or_zero(
                col("total_revenue"), F.sum("total_revenue").over(total_window)
            ),
        }
    )
    return (
        ranked.withColumn("previous_rank", F.max("rank").over(prior_month_window))
        .where(col("rank") <= n)
        .select(
            "state",
            month_label(col("month")).alias("year_month"),
            "rank",
            "product_name",
            "total_revenue",
            "revenue_share",
            "previous_rank",
        )
    )


def category_growth(orders: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios per category; null if the prior period is missing."""
    monthly = orders.groupBy("category", month_number("order_day").alias("month")).agg(
        total("revenue").alias("total_revenue")
    )
    revenue = col("total_revenue")
    category_window = Window.partitionBy("category").orderBy("month")
    ytd_window = Window.partitionBy("category", floor(col("month") / 12)).orderBy(
        "month"
    )
    return monthly.select(
        "category",
        month_label(col("month")).alias("year_month"),
        revenue,
        ratio_or_null(
            revenue, F.sum(revenue).over(category_window.rangeBetween(-1, -1))
        ).alias("month_ratio"),
        ratio_or_null(
            revenue, F.sum(revenue).over(category_window.rangeBetween(-12, -12))
        ).alias("year_ratio"),
        F.sum(revenue).over(ytd_window).alias("year_to_date"),
        ratio_or_zero(revenue, F.sum(revenue).over(Window.partitionBy("month"))).alias(
            "month_share"
        ),
    )


def daily_trend(orders: DataFrame) -> DataFrame:
    """Compute daily revenue per state with a 7-day moving average, 28-day distinct customers and a spike flag.

    Each order date opens an active interval that ends after 28 days or on the customer's next order
    date, whichever is earlier. A running sum of interval starts (+1) and ends (-1) gives the exact
    sliding distinct count without replicating each order 28 times.
    """
    customer_days = orders.groupBy(
        "state", "customer_id", unix_date("order_day").alias("day")
    ).agg(count("*").alias("orders"), total("revenue").alias("revenue"))
    next_order_day = lead("day").over(
        Window.partitionBy("state", "customer_id").orderBy("day")
    )
    daily = (
        customer_days.withColumn("until", least(col("day") + 28, next_order_day))
        .selectExpr(
            "state",
            "stack(2, day, 1, orders, revenue, until, -1, 0L, NULL) AS (day, step, orders, revenue)",
        )
        .groupBy("state", "day")
        .agg(
            F.sum("step").alias("step"),
            F.sum("orders").alias("transaction_count"),
            total("revenue").alias("total_revenue"),
        )
    )
    revenue = col("total_revenue")
    state_window = Window.partitionBy("state").orderBy("day")
    prior_28d_revenue = coalesce(
        F.sum(revenue).over(state_window.rangeBetween(-28, -1)), lit(0)
    )
    return daily.select(
        "state",
        date_from_unix_date("day").alias("order_day"),
        "transaction_count",
        revenue,
        (
            F.sum(revenue).over(state_window.rangeBetween(-6, 0)).cast("double") / 7
        ).alias("avg_revenue_7d"),
        F.sum("step").over(state_window).alias("customers_28d"),
        ((prior_28d_revenue > 0) & (revenue * 28 > prior_28d_revenue * 2)).alias(
            "is_spike"
        ),
    ).where("transaction_count > 0")


def fulfilment_rates(orders: DataFrame) -> DataFrame:
    """Compute completion, cancellation and return rates and lost revenue by state and payment method."""
    status = col("order_status")

    def status_rate(*statuses: str) -> Column:
        return count_if(status.isin(*statuses)) / count("*")

    def sum_revenue_if(condition: Column) -> Column:
        return total(when(condition, col("revenue")))

    return orders.groupBy("state", "payment_method").agg(
        count("*").alias("transaction_count"),
        status_rate(*COMPLETED_STATUSES).alias("completed_rate"),
        status_rate("Cancelled").alias("cancelled_rate"),
        status_rate("Returned").alias("returned_rate"),
        sum_revenue_if(status.isin(*COMPLETED_STATUSES)).alias("completed_revenue"),
        sum_revenue_if(status.isin(*LOST_STATUSES)).alias("lost_revenue"),
        sum_revenue_if(~status.isin(*COMPLETED_STATUSES, *LOST_STATUSES)).alias(
            "open_revenue"
        ),
    )


def discount_response(orders: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of quantity on discount for each category.

    Constant columns are detected by comparing min and max, which is exact, unlike a computed variance.
    """
    discount_varies = F.min("discount") < F.max("discount")
    quantity_varies = F.min("quantity") < F.max("quantity")

    def regression_stat(
        agg_func: Callable[[str, str], Column], fallback: Column | float | None
    ) -> Column:
        return when(
            discount_varies,
            when(quantity_varies, agg_func("quantity", "discount")).otherwise(fallback),
        )

    return orders.groupBy("category").agg(
        count("*").alias("transaction_count"),
        regression_stat(regr_intercept, F.min("quantity")).alias("intercept"),
        regression_stat(regr_slope, 0.0).alias("slope"),
        regression_stat(regr_r2, None).alias("r_squared"),
    )
