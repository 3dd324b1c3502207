"""Segmentation, prediction and recommendation models trained on the cleaned order records."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics.customers import rfm_measures
from orderloom.functions.money import cast_totals_to_double
from orderloom.models.churn import predict_churn
from orderloom.models.forecast import forecast_category_revenue
from orderloom.models.ratings import estimate_ratings
from orderloom.models.recommendations import recommend
from orderloom.models.returns import score_return_risk
from orderloom.models.segments import Segmentation
from orderloom.operators.cleaning import filter_dated_orders
from orderloom.plans.inputs import load_dated_orders, load_orders, load_valid_records
from orderloom.sources.tables import store_table
from orderloom.workspace import new_folder


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend, and save the model.

    Segments are k-means clusters numbered in ascending order of spend. The saved model can assign
    new customers without refitting.
    """
    customer_rfm = rfm_measures(
        load_dated_orders(spark, data_dir, "customer_id", "revenue")
    )
    model = Segmentation.fit(customer_rfm, seed=seed)
    model.save(spark, output_dir or new_folder(spark, "segments"))
    return cast_totals_to_double(model.assign(customer_rfm))


def churn_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which customers will not order in the next 90 days, evaluating on the last 90 days.

    Returns one row per customer seen before the holdout period, with the predicted and actual
    outcome. Saves the model and logs its evaluation metrics.
    """
    orders = filter_dated_orders(load_valid_records(spark, data_dir))
    return predict_churn(
        orders, f"{output_dir or new_folder(spark, 'models')}/churn_model"
    )


def return_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score how likely an order is to be returned, evaluating on the last 90 days.

    Uses only features available when the order is placed. Saves the model and logs its evaluation
    metrics.
    """
    orders = load_dated_orders(
        spark,
        data_dir,
        "record_id",
        "product_id",
        "quantity",
        "discount",
        "order_status",
    )
    return score_return_risk(
        orders, f"{output_dir or new_folder(spark, 'models')}/return_model"
    )


def rating_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ratings, evaluating on rated orders from the last 90 days.

    Rows with a ``rating`` form the test set. They are held out from training, so they indicate how
    accurate the other estimates are.
    """
    orders = load_orders(
        spark,
        data_dir,
        "record_id",
        "date",
        "customer_id",
        "product_id",
        "order_status",
        "rating",
    )
    return estimate_ratings(orders)


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily revenue per category, backtesting on the last four weeks.

    Each row includes the forecast, the actual revenue and a simple recent-average baseline.
    """
    return forecast_category_revenue(
        load_dated_orders(spark, data_dir, "category", "revenue")
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_days: int = 90,
) -> DataFrame:
    """Write five product recommendations per customer, excluding products they have already bought.

    The latest orders are held out for unbiased evaluation. Set ``held_out_days=0`` to train on all orders.
    """
    recommendations = recommend(
        filter_dated_orders(load_valid_records(spark, data_dir)),
        held_out_days=held_out_days,
    )
    return store_table(
        recommendations, output_dir or new_folder(spark, "models"), "recommendations"
    )
