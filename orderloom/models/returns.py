"""Return risk prediction from features available at order time."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log

from orderloom.functions.draws import DeterministicRandom
from orderloom.models.training import (
    LogisticModel,
    evaluate_predictions,
    materialize_with_age,
)
from orderloom.operators.joins import join_lookup
from orderloom.sources.tables import store_table
from orderloom.workspace import materialize

logger = logging.getLogger(__name__)

_FOLDS = 5

# Pseudo-count of orders used to smooth each product's return rate towards the global rate.
_PRIOR_ORDERS = 8

_ORDER_FEATURES = (
    "round(discount * 20) / 20 AS discount_step",
    "floor(log2(quantity)) * 1e0 AS quantity_step",
)
_FEATURES = ("product_log_odds", "discount_step", "quantity_step")
_PRODUCT_RATE_BASELINE = LogisticModel(intercept=0.0, weights={"product_log_odds": 1.0})


@dataclass(frozen=True)
class ReturnModel:
    """Per-product ``orders`` and ``returns`` counts, and a regression on return rate, discount and quantity."""

    products: DataFrame
    regression: LogisticModel

    @classmethod
    def fit(cls, orders: DataFrame, folder: str) -> "ReturnModel":
        """Train on orders with a boolean ``returned`` label and save the model to ``folder``.

        The regression is fitted on out-of-fold product return rates to avoid target leakage;
        otherwise the rate would include the order's own label. Orders with identical features are
        aggregated into one weighted example.
        """
        fold = DeterministicRandom(0, "record_id").below("fold", _FOLDS).alias("fold")
        order_counts = materialize(
            orders.groupBy(
                "product_id", fold, *map(expr, _ORDER_FEATURES), "returned"
            ).count()
        )
        agg_exprs = [
            F.sum("count").alias("orders"),
            expr("sum(IF(returned, count, 0)) AS returns"),
        ]
        products = store_table(
            order_counts.groupBy("product_id").agg(*agg_exprs),
            folder,
            "product_returns",
        )

        product_window = Window.partitionBy("product_id")
        out_of_fold_counts = (
            order_counts.groupBy("product_id", "fold")
            .agg(*agg_exprs)
            .withColumns(
                {
                    name: F.sum(name).over(product_window) - col(name)
                    for name in ("orders", "returns")
                }
            )
        )
        joined = join_lookup(order_counts, out_of_fold_counts, ["product_id", "fold"])
        examples = joined.withColumn("product_log_odds", _smoothed_log_odds(products))
        regression = LogisticModel.fit(examples, _FEATURES, "returned", col("count"))
        if regression is None:
            logger.warning(
                "The history lacks returned or kept orders; scores are the products' smoothed return rates"
            )
            regression = _PRODUCT_RATE_BASELINE
        regression.save(orders.sparkSession, folder)
        return cls(products, regression)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ReturnModel":
        """Load a model saved by `fit`."""
        return cls(
            spark.read.parquet(f"{folder}/product_returns"),
            LogisticModel.load(spark, folder),
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add a ``return_probability`` column. Unseen products fall back to the global return rate."""
        joined = join_lookup(orders, self.products, ["product_id"], "left").fillna(
            0, ["orders", "returns"]
        )
        features = joined.selectExpr("*", *_ORDER_FEATURES).withColumn(
            "product_log_odds", _smoothed_log_odds(self.products)
        )
        return features.select(
            *orders.columns, self.regression.probability().alias("return_probability")
        )


def _smoothed_log_odds(products: DataFrame) -> Column:
    """Compute log odds from the ``returns`` and ``orders`` columns, smoothed towards the rate of all ``products``."""
    global_rate = products.selectExpr(
        "coalesce((sum(returns) + 1) / (sum(orders) + 2), 5e-1)"
    ).first()[0]
    returned = col("returns") + _PRIOR_ORDERS * global_rate
    not_returned = col("orders") - col("returns") + _PRIOR_ORDERS * (1 - global_rate)
    return log(returned / not_returned)


def score_return_risk(orders: DataFrame, folder: str, test_days: int = 90) -> DataFrame:
    """Train on delivered and returned orders, holding out the last ``test_days`` for scoring and evaluation."""
    status = col("order_status")
    labeled_orders = orders.where(status.isin("Delivered", "Returned")).withColumn(
        "returned", status == "Returned"
    )
    orders_with_age = materialize_with_age(labeled_orders.drop("order_status"))
    model = ReturnModel.fit(orders_with_age.where(col("age") >= test_days), folder)
    predictions = model.score(orders_with_age.where(col("age") < test_days)).select(
        "record_id", "returned", "return_probability"
    )
    metrics = evaluate_predictions(predictions, "return_probability", "returned")
    logger.info("Return model on the last %d days: %s", test_days, metrics)
    return predictions
