"""Trend, product, customer and approximate analytics over the cleaned order records.

Analyses based on calendar days or months exclude orders without a valid calendar date.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import bridge, customers, estimates, products, sales
from orderloom.functions.money import cast_totals_to_double
from orderloom.operators.cleaning import filter_dated_orders
from orderloom.plans.inputs import load_dated_orders, load_orders, load_valid_records
from orderloom.sources.tables import read_table, store_table
from orderloom.workspace import new_folder


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for every combination of month, category, state and payment method.

    A null dimension marks a total over all of its values. Distinct customer counts are exact in every
    cell; they are not additive, so a dashboard could not derive them by summing cells.
    """
    dimensions = ("date", "category", "state", "payment_method")
    orders = load_orders(
        spark, data_dir, *dimensions, "customer_id", "quantity", "revenue"
    )
    return cast_totals_to_double(
        sales.revenue_cube(orders, read_table(spark, data_dir, "order_records").count())
    )


def monthly_metric_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue and order count per category and year into one column per month.

    Aligning the years by month makes seasonality visible. Months without orders are filled with 0.
    """
    return cast_totals_to_double(
        sales.seasonality_table(
            load_dated_orders(spark, data_dir, "category", "revenue")
        )
    )


def top_products_by_state_month(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products per state and month, with their previous month's rank.

    The previous rank is computed over all products, so it is also available for new top ``n`` entries.
    """
    orders = load_dated_orders(spark, data_dir, "state", "product_name", "revenue")
    return cast_totals_to_double(sales.top_products_by_state_month(orders, n))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category.

    A ratio is null if the baseline month has no revenue. Rows also include year-to-date revenue and
    the category's share of the monthly total.
    """
    return cast_totals_to_double(
        sales.category_growth(load_dated_orders(spark, data_dir, "category", "revenue"))
    )


def revenue_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year change in each category's monthly revenue.

    The four components (volume, price, new products and lost products) sum exactly to the change.
    """
    orders = load_dated_orders(
        spark, data_dir, "category", "product_id", "quantity", "revenue"
    )
    return cast_totals_to_double(bridge.revenue_bridge(orders))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per state, with a moving average, active customer count and spike flag.

    The average uses a window of 7 calendar days and the customer count uses 28. A day is a spike if
    its revenue exceeds twice the average of the preceding 28 days.
    """
    return cast_totals_to_double(
        sales.daily_trend(
            load_dated_orders(spark, data_dir, "state", "customer_id", "revenue")
        )
    )


def fulfilment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion, cancellation and return rates by state and payment method.

    Revenue is split into completed (delivered or shipped), lost (cancelled or returned) and open, to
    show where sales are lost.
    """
    orders = load_orders(
        spark, data_dir, "state", "payment_method", "order_status", "revenue"
    )
    return cast_totals_to_double(sales.fulfilment_rates(orders))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how order quantity changes with discount in each category.

    Fits a least-squares regression of quantity on discount. The fit is undefined for a category with
    only one distinct discount.
    """
    return sales.discount_response(
        load_orders(spark, data_dir, "category", "quantity", "discount")
    )


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, buyers, discounts, ratings and returns for each product in the product list.

    Products with no sales are included because they most need review. Products are ranked by revenue
    within their category.
    """
    measures = ("quantity", "discount", "rating", "revenue")
    orders = load_orders(
        spark, data_dir, "product_id", "customer_id", "order_status", *measures
    )
    return cast_totals_to_double(
        products.scorecard(orders, read_table(spark, data_dir, "product_list"))
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the top ``n`` co-purchased products for each product.

    A pair needs at least two shared buyers. ``confidence`` is the share of the product's buyers who
    also bought the other product, and ``lift`` compares that with the share among all customers.
    """
    return products.bought_together(load_valid_records(spark, data_dir), n)


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_customers: int = 10,
    min_support: float = 0.01,
) -> DataFrame:
    """Find frequent itemsets in customer purchase histories, as candidates for product bundles.

    An itemset of any size qualifies if at least ``min_customers`` customers, and at least a
    ``min_support`` fraction of all customers, bought every product in it.
    """
    return products.frequent_sets(
        load_valid_records(spark, data_dir), min_customers, min_support
    )


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are connected by overlapping buyers.

    Two products are connected if they share at least three buyers and their buyer sets have a Jaccard
    similarity of at least 15%. Each group is identified by its lowest product id.
    """
    return products.affinity_groups(load_valid_records(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one lifetime profile per customer.

    Includes order count, spend, product variety, first and last order date, mean rating, favourite
    category and latest location.
    """
    columns = (
        "customer_id",
        "date",
        "product_name",
        "category",
        "city",
        "state",
        "rating",
        "revenue",
    )
    return cast_totals_to_double(
        customers.build_customer_profiles(
            load_orders(spark, data_dir, *columns, "record_id", "received_at")
        )
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is the customer's quintile, with 5 being the best. Tied values get the same score.
    """
    return cast_totals_to_double(
        customers.rfm_scores(
            load_dated_orders(spark, data_dir, "customer_id", "revenue")
        )
    )


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend and assign ABC classes by cumulative revenue share.

    Class A accounts for the first 80% of revenue, class B the next 15% and class C the rest.
    """
    return cast_totals_to_double(
        customers.spend_ranking(load_orders(spark, data_dir, "customer_id", "revenue"))
    )


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders and compute their cumulative spend.

    Orders are sequenced by date, then record id. Each row also includes the days since the previous
    order and that order's category.
    """
    orders = load_dated_orders(
        spark, data_dir, "record_id", "customer_id", "category", "revenue"
    )
    return cast_totals_to_double(customers.running_spend(orders))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first-purchase month.

    Comparing cohorts at the same ``months_since`` shows whether newer cohorts have better retention
    than older ones.
    """
    return cast_totals_to_double(
        customers.cohort_retention(
            load_dated_orders(spark, data_dir, "customer_id", "revenue")
        )
    )


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repurchase frequency and intervals per category.

    An interval is the number of days between a customer's consecutive order dates. The mean, median
    and 90th percentile indicate when to send a reminder.
    """
    return customers.repurchase_intervals(
        filter_dated_orders(load_valid_records(spark, data_dir))
    )


def approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per month and category, and roll them up into approximate distinct counts.

    Distinct counts are not additive, but sketches can be merged, so rollups don't need to rescan the
    orders. The typical error is below 1%.
    """
    sketches = estimates.customer_sketches(
        load_orders(spark, data_dir, "date", "category", "customer_id")
    )
    stored_sketches = store_table(
        sketches, output_dir or new_folder(spark, "sketches"), "customer_sketches"
    )
    return estimates.unique_customers(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and upper percentiles of order value, per category and overall.

    Unlike averages, quantiles are robust to a few bulk orders. Overall rows have a null category.
    """
    return estimates.order_value_quantiles(
        load_orders(spark, data_dir, "category", "revenue")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, customers and cities that account for a large share of all orders.

    Every value in at least 0.5% of orders is found, without counting every distinct value. These are
    the hot keys that cause data skew.
    """
    return estimates.heavy_hitters(
        load_orders(spark, data_dir, "product_name", "customer_id", "city")
    )


def weighted_order_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return a reproducible weighted sample of orders, stratified by category.

    Orders are sampled at ``rate``, and small categories are oversampled to an expected 200 orders.
    Sums weighted by ``weight`` estimate the population totals.
    """
    return estimates.weighted_sample(
        load_orders(spark, data_dir, "record_id", "category", "revenue"), rate, seed
    )
