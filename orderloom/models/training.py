"""Shared training utilities: time-based splits, a persistable logistic model and evaluation metrics."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, floor, lit, unix_date

from orderloom.sources.tables import create_local_dataframe, store_table
from orderloom.workspace import materialize_with_aggregates

_INTERCEPT = "(intercept)"
_SCORE_BINS = 10_000


def materialize_with_age(orders: DataFrame, latest: str = "order_day") -> DataFrame:
    """Materialize ``orders`` and add ``age``: the days from ``order_day`` to the maximum of the ``latest`` column."""
    materialized, last_day = materialize_with_aggregates(
        orders, unix_date(F.max(latest))
    )
    return materialized.withColumn(
        "age", lit(last_day).cast("int") - unix_date("order_day")
    )


@dataclass(frozen=True)
class LogisticModel:
    """The weights of a logistic regression. Scoring is a plain column expression."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        weight: Column | None = None,
        rescale: bool = True,
    ) -> "LogisticModel | None":
        """Fit with MLlib, or return None if the boolean ``label_col`` doesn't contain both classes.

        With ``rescale=False``, regularization applies to the unstandardized coefficients. A feature with low variance
        in ``df`` then gets little weight, which is safer if its variance is higher at inference time.
        """
        examples = df.select(
            array_to_vector(array(*feature_cols)).alias("features"),
            col(label_col).cast("double").alias("label"),
            (lit(1.0) if weight is None else weight).alias("weight"),
        )
        if tuple(examples.agg(F.min("label"), F.max("label")).first()) != (0, 1):
            return None
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1e-3,
            standardization=rescale,
            tol=1e-5,
            maxIter=50,
        )
        model = estimator.fit(examples)
        return cls(
            float(model.intercept),
            dict(zip(feature_cols, map(float, model.coefficients))),
        )

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as the table ``<folder>/weights``."""
        terms = {_INTERCEPT: self.intercept, **self.weights}
        store_table(
            create_local_dataframe(
                spark, "term string, weight double", terms.items()
            ).coalesce(1),
            folder,
            "weights",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LogisticModel":
        """Load a model written by `save`."""
        terms = dict(spark.read.parquet(f"{folder}/weights").collect())
        return cls(terms.pop(_INTERCEPT), terms)


@dataclass(frozen=True)
class ClassificationMetrics:
    """Evaluation metrics for a binary classifier. Undefined metrics are NaN."""

    rows: int
    area_under_roc: float
    mean_probability: float
    positive_share: float


def evaluate_predictions(
    predictions: DataFrame, probability_col: str, label_col: str
) -> ClassificationMetrics:
    """Compute metrics in one pass. Scores are binned to four decimal places to keep the ROC curve table small."""
    bins = predictions.groupBy(
        floor(col(probability_col) * _SCORE_BINS).alias("bin")
    ).agg(
        count_if(label_col).cast("double").alias("positives"),
        count_if(~col(label_col)).cast("double").alias("negatives"),
        F.sum(probability_col).alias("expected"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - col("negatives") / 2
    )
    row_count, *metrics = (
        bins.withColumn("outscored", negatives_below)
        .selectExpr(
            "coalesce(sum(positives + negatives), 0)",
            "try_divide(sum(positives * outscored), sum(positives) * sum(negatives))",
            "sum(expected) / sum(positives + negatives)",
            "sum(positives) / sum(positives + negatives)",
        )
        .first()
    )
    return ClassificationMetrics(
        int(row_count), *(math.nan if metric is None else metric for metric in metrics)
    )
