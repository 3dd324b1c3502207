"""Imputation of missing order ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, when

from orderloom.functions.dates import order_day
from orderloom.models.training import materialize_with_age
from orderloom.operators.joins import join_lookup

# Damping per effect, in fitting order. Each value is a pseudo-count of zero-residual ratings that
# shrinks the effect towards zero, so rarely seen products and customers stay near the mean.
_EFFECT_DAMPING = {"product_id": 3, "order_status": 10, "customer_id": 4}
_MIDPOINT_RATING = 3.0


def estimate_ratings(orders: DataFrame, test_days: int = 90) -> DataFrame:
    """Estimate ratings for all unrated orders and for the held-out orders of the last ``test_days``.

    An estimate is the mean rating plus product, status and customer effects. Each effect is
    fitted to the residuals of the previous ones, and held-out ratings are excluded from the fit.
    """
    orders_with_age = materialize_with_age(
        orders.withColumn("order_day", order_day()).drop("date")
    )
    df = orders_with_age.withColumn(
        "known", when(col("age").isNull() | (col("age") >= test_days), col("rating"))
    )
    df = df.withColumn(
        "estimate", lit(df.agg(avg("known")).first()[0] or _MIDPOINT_RATING)
    )
    for key, damping in _EFFECT_DAMPING.items():
        effect = F.sum(col("known") - col("estimate")) / (count("*") + damping)
        effects = df.where("known IS NOT NULL").groupBy(key).agg(effect.alias("effect"))
        joined = join_lookup(df, effects, [key], "left")
        df = joined.withColumn("estimate", expr("estimate + coalesce(effect, 0)")).drop(
            "effect"
        )
    predictions = df.where("known IS NULL")
    return predictions.selectExpr(
        "record_id", "rating", "least(greatest(estimate, 1), 5) AS estimated_rating"
    )
