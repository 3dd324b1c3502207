"""Customer profiles, scores and purchase histories.

Orders are heavily skewed towards the shared guest account. To avoid processing a hot key in a single
task, orders are either pre-aggregated or scanned in slices by `orderloom.operators.ordering`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    unix_date,
)

from orderloom.functions.dates import month_label, month_number, order_day
from orderloom.functions.money import ratio_or_zero, total
from orderloom.operators.ordering import order_within_groups
from orderloom.operators.quantiles import (
    quantile_rank,
    value_at_rank,
    cumulative_value_counts,
)
from orderloom.operators.reuse import enable_shuffle_reuse
from orderloom.schema import TOTAL_TYPE
from orderloom.workspace import materialize_with_aggregates

# SQL expression for each RFM score's measure. Recency is negated so that higher is always better.
_SCORED_MEASURES = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def build_customer_profiles(orders: DataFrame) -> DataFrame:
    """Build one lifetime profile per customer: activity, spend, top category and latest location."""
    orders = enable_shuffle_reuse(orders)
    by_category = (
        orders.withColumn("day", order_day())
        .groupBy("customer_id", "category")
        .agg(
            count("*").alias("orders"),
            total("revenue").alias("spend"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("rating").alias("rating_sum"),
            count("rating").alias("ratings"),
        )
    )
    activity = by_category.groupBy("customer_id").agg(
        F.sum("orders").alias("transaction_count"),
        total("spend").alias("total_spend"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
        F.min(struct(-col("spend"), "category")).category.alias("top_category"),
    )
    latest_order = F.max(struct("received_at", "record_id", "city", "state"))
    products_and_location = orders.groupBy("customer_id").agg(
        count_distinct("product_name").alias("unique_products"),
        latest_order.city.alias("last_city"),
        latest_order.state.alias("last_state"),
    )
    return activity.join(products_and_location.hint("merge"), "customer_id").select(
        "customer_id",
        "transaction_count",
        "total_spend",
        "unique_products",
        "first_day",
        "last_day",
        "avg_rating",
        "top_category",
        "last_city",
        "last_state",
    )


def rfm_measures(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per customer, as of the latest order date in the dataset."""
    customer_totals = orders.groupBy("customer_id").agg(
        F.max("order_day").alias("last_day"),
        count("*").alias("frequency"),
        total("revenue").alias("monetary"),
    )
    customers, as_of_day = materialize_with_aggregates(
        customer_totals, unix_date(F.max("last_day"))
    )
    recency = (lit(as_of_day) - unix_date("last_day")).cast("bigint")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score the `rfm_measures` from 1 to 5 by the exact fraction of customers with a strictly worse value.

    That fraction is at least k/5 if and only if the customer's value is better than the k-th quintile,
    so twelve thresholds replace three global rankings.
    """
    customers = rfm_measures(orders)
    signed_measures = customers.selectExpr(
        *(
            f"CAST({measure} AS {TOTAL_TYPE}) AS {score}"
            for score, measure in _SCORED_MEASURES.items()
        )
    )
    cumulative_counts = cumulative_value_counts(
        signed_measures.unpivot([], None, "score", "value"), "value", ["score"]
    )
    quintiles = array(
        *(value_at_rank("value", quantile_rank(k, 5)) for k in range(1, 5))
    )
    cutoffs = dict(cumulative_counts.groupBy("score").agg(quintiles).collect())
    return customers.withColumns(
        {
            score: sum(
                (
                    (expr(measure) > cutoff).cast("int")
                    for cutoff in cutoffs.get(score, [])
                ),
                lit(1),
            )
            for score, measure in _SCORED_MEASURES.items()
        }
    )


def spend_ranking(orders: DataFrame) -> DataFrame:
    """Rank customers by spend and assign ABC classes: A covers the first 80% of spend and B the next 15%."""
    customer_spend = orders.groupBy("customer_id").agg(
        total("revenue").alias("total_spend")
    )
    ranked = order_within_groups(
        customer_spend, [desc("total_spend"), "customer_id"]
    ).scan(
        running={"rank": "1", "spend_so_far": "total_spend"},
        total={"all_spend": "total_spend"},
    )
    spend_class = """
        CASE WHEN (spend_so_far - total_spend) * 100 < all_spend * 80 THEN 'A'
             WHEN (spend_so_far - total_spend) * 100 < all_spend * 95 THEN 'B'
             ELSE 'C'
        END AS spend_class"""
    cumulative_share = ratio_or_zero(col("spend_so_far"), col("all_spend")).alias(
        "cumulative_share"
    )
    return ranked.rows.select(
        "customer_id", "total_spend", "rank", cumulative_share, expr(spend_class)
    )


def running_spend(orders: DataFrame) -> DataFrame:
    """Return each order with its per-customer sequence number and running spend total."""
    history = order_within_groups(
        orders, ["order_day", "record_id"], ["customer_id"]
    ).scan(
        running={"order_no": "1", "running_spend": "revenue"},
        previous={"previous_day": "order_day", "previous_category": "category"},
    )
    return history.rows.select(
        "record_id",
        "customer_id",
        "order_day",
        "order_no",
        "running_spend",
        datediff("order_day", "previous_day")
        .cast("bigint")
        .alias("days_since_previous"),
        "previous_category",
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first-purchase month."""
    cohort_activity = (
        orders.groupBy("customer_id", month_number("order_day").alias("month"))
        .agg(total("revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active_customers"),
            total("revenue").alias("total_revenue"),
        )
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_activity.select(
        month_label(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "active_customers",
        "cohort_size",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        "total_revenue",
    )


def repurchase_intervals(orders: DataFrame) -> DataFrame:
    """Compute repeat-buyer counts and repurchase interval statistics per category.

    Orders are deduplicated by customer, category and day. Intervals are whole days, so a small
    histogram gives the exact median and 90th percentile.
    """
    purchase_window = Window.partitionBy("customer_id", "category").orderBy("order_day")
    purchase_days = (
        orders.select("customer_id", "category", "order_day")
        .distinct()
        .withColumns(
            {
                "gap": datediff(
                    "order_day", lag("order_day").over(purchase_window)
                ).cast("bigint"),
                "visit": row_number().over(purchase_window),
            }
        )
    )
    histogram = purchase_days.groupBy("category", "gap").agg(
        count("gap").alias("gaps"),
        count_if(col("visit") == 1).alias("first_visits"),
        count_if(col("visit") == 2).alias("second_visits"),
    )
    category_window = Window.partitionBy("category")
    cumulative_counts = histogram.withColumns(
        {
            "last_place": F.sum("gaps").over(category_window.orderBy("gap")),
            "group_size": F.sum("gaps").over(category_window),
        }
    )
    return cumulative_counts.groupBy("category").agg(
        F.sum("first_visits").alias("buyers"),
        F.sum("second_visits").alias("repeat_buyers"),
        F.sum("gaps").alias("gap_count"),
        try_divide(F.sum(col("gap") * col("gaps")), F.sum("gaps")).alias(
            "mean_gap_days"
        ),
        value_at_rank("gap", quantile_rank(1, 2)).alias("median_gap_days"),
        value_at_rank("gap", quantile_rank(9, 10)).alias("p90_gap_days"),
    )
