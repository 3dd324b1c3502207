"""Churn prediction: the probability that a customer places no order within the prediction horizon."""

import logging
import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, when

from orderloom.models.training import (
    LogisticModel,
    evaluate_predictions,
    materialize_with_age,
)
from orderloom.workspace import materialize

logger = logging.getLogger(__name__)

_FEATURES = {
    "log_recency": "ln(1 + recency_days)",
    "log_tenure": "ln(1 + tenure_days)",
    "log_visits": "ln(visits)",
    "log_recent_visits": "ln(1 + recent_visits)",
    "log_missed_visits": "ln(1 + recency_days * visits / (tenure_days - recency_days + 60))",
}


def predict_churn(orders: DataFrame, folder: str, horizon_days: int = 90) -> DataFrame:
    """Score customers as of ``horizon_days`` before the last order day, and evaluate the predictions.

    The model is trained on an earlier snapshot, so all training labels are known by the cutoff. The training
    label window is one horizon or half the history, whichever is shorter. Features count distinct order days,
    so duplicate orders have no effect. The model is saved to ``folder``.
    """
    visits = materialize_with_age(orders.select("customer_id", "order_day").distinct())
    history_days = (visits.agg(F.max("age")).first()[0] or 0) - horizon_days + 1
    train_horizon_days = max(min(horizon_days, history_days // 2), 1)
    snapshots = materialize(
        _snapshots(visits, horizon_days, train_horizon_days)
    ).withColumns({name: expr(expression) for name, expression in _FEATURES.items()})
    fitted_model = LogisticModel.fit(
        snapshots.where("is_trial"), list(_FEATURES), "churned", rescale=False
    )
    if fitted_model is None:
        logger.warning(
            "The history shows no churn to learn from, or nothing else; every customer gets even odds"
        )
        model = LogisticModel(0.0, dict.fromkeys(_FEATURES, 0.0))
    else:
        # If similar customers have exponentially distributed purchase rates, churn odds scale as 1 / horizon.
        model = replace(
            fitted_model,
            intercept=fitted_model.intercept
            - math.log(horizon_days / train_horizon_days),
        )
    model.save(orders.sparkSession, folder)
    predictions = snapshots.where("NOT is_trial").select(
        "customer_id",
        "recency_days",
        "churned",
        model.probability().alias("churn_probability"),
    )
    metrics = evaluate_predictions(predictions, "churn_probability", "churned")
    logger.info(
        "Churn model from a trial of %d days, on the last %d days: %s",
        train_horizon_days,
        horizon_days,
        metrics,
    )
    return predictions


def _snapshots(
    visits: DataFrame, horizon_days: int, train_horizon_days: int
) -> DataFrame:
    """Compute each customer's history aggregates and churn label as of the training and test cutoffs."""
    is_train = col("is_trial")
    days_before_cutoff = (
        col("age") - horizon_days - when(is_train, train_horizon_days).otherwise(0)
    )
    visit_age = when(days_before_cutoff >= 0, days_before_cutoff)
    label_window_days = when(is_train, train_horizon_days).otherwise(horizon_days)
    snapshots = (
        visits.withColumn("is_trial", explode(lit([False, True])))
        .groupBy("customer_id", "is_trial")
        .agg(
            F.min(visit_age).cast("bigint").alias("recency_days"),
            F.max(visit_age).alias("tenure_days"),
            count(visit_age).alias("visits"),
            count_if(visit_age < train_horizon_days).alias("recent_visits"),
            (count_if(days_before_cutoff.between(-label_window_days, -1)) == 0).alias(
                "churned"
            ),
        )
    )
    return snapshots.where("visits > 0")
