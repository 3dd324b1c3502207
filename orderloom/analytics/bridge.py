"""Year-over-year revenue bridge (price-volume analysis) by category and month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, when

from orderloom.functions.dates import month_label, month_number
from orderloom.functions.money import total
from orderloom.schema import TOTAL_TYPE
from orderloom.workspace import materialize_with_aggregates


def revenue_bridge(orders: DataFrame) -> DataFrame:
    """Decompose year-over-year revenue changes into volume, net price, and gained and lost product effects.

    A month is included only if both it and the same month of the prior year have orders in any category.
    """
    sales = orders.groupBy(
        "category", "product_id", month_number("order_day").alias("month")
    ).agg(
        F.sum(col("quantity").cast("decimal(19,0)")).alias("units"),
        total("revenue").alias("revenue"),
    )
    current, months = materialize_with_aggregates(sales, collect_set("month"))
    prior = current.selectExpr(
        "category",
        "product_id",
        "month + 12 AS month",
        "units AS old_units",
        "revenue AS old_revenue",
    )
    is_comparable = col("month").isin(
        sorted(set(months).intersection(month + 12 for month in months))
    )
    joined = current.where(is_comparable).join(
        prior.where(is_comparable), ["category", "product_id", "month"], "full"
    )

    revenue = col("revenue")
    old_revenue = col("old_revenue")
    expected_revenue = _revenue_at_prior_price()
    return joined.groupBy(
        "category", month_label(col("month")).alias("year_month")
    ).agg(
        total(old_revenue).alias("previous_revenue"),
        total(expected_revenue - old_revenue).alias("volume_effect"),
        total(revenue - expected_revenue).alias("price_effect"),
        total(when(old_revenue.isNull(), revenue)).alias("gained_revenue"),
        total(when(revenue.isNull(), old_revenue)).alias("lost_revenue"),
        total(revenue).alias("total_revenue"),
    )


def _revenue_at_prior_price() -> Column:
    """Return current units valued at the prior-year net price, rounded half up to cents.

    Uses integer arithmetic because a plain decimal division would round twice.
    """
    numerator = expr("units * CAST(old_revenue * 200 AS decimal(29,0)) + old_units")
    denominator = col("old_units") * 2
    return ((numerator - numerator % denominator) / (denominator * 100)).cast(
        TOTAL_TYPE
    )
