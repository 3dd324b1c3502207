"""K-means customer segmentation by recency, frequency and monetary value (RFM)."""

import logging
from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from orderloom.sources.tables import create_local_dataframe, store_table
from orderloom.workspace import materialize

logger = logging.getLogger(__name__)

MEASURES = ("recency_days", "frequency", "monetary")

_MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)

_POINTS_PER_TASK = 200_000
_MIN_TASKS = 4

# k-means|| initialization steps per attempt. Higher values are tried only if a cluster is empty.
_SEEDING_STEPS = (2, 8, 16)


@dataclass(frozen=True)
class Segmentation:
    """Standardization parameters for ``ln(1 + measure)`` and the segment centroids, in ascending order of spend."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, customers: DataFrame, num_segments: int = 5, seed: int = 0
    ) -> "Segmentation":
        """Cluster the output of `orderloom.analytics.customers.rfm_measures`."""
        log_measures = [log1p(name) for name in MEASURES]
        num_customers, means, stddevs = customers.agg(
            count("*"),
            array(*(coalesce(avg(value), lit(0.0)) for value in log_measures)),
            array(
                *(
                    when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)
                    for value in log_measures
                )
            ),
        ).first()
        if not any(stddevs):
            # MLlib fails on fewer than two distinct points.
            return cls(means, stddevs, [[0.0] * len(MEASURES)])

        # MLlib seeds per partition, so partition and sort deterministically for reproducible results.
        repartitioned = customers.repartition(
            max(_MIN_TASKS, num_customers // _POINTS_PER_TASK), "customer_id"
        )
        feature_vector = array_to_vector(array(*cls(means, stddevs, [])._coordinates()))
        features = materialize(
            repartitioned.sortWithinPartitions("customer_id").select(
                feature_vector.alias("features")
            )
        )
        for attempt, init_steps in enumerate(_SEEDING_STEPS):
            model = KMeans(
                k=num_segments,
                seed=seed + attempt,
                initSteps=init_steps,
                tol=3e-3,
                maxIter=300,
            ).fit(features)
            cluster_sizes = model.summary.clusterSizes
            centroids = [
                centroid.tolist()
                for centroid, size in zip(model.clusterCenters(), cluster_sizes)
                if size
            ]
            if (
                len(centroids) == num_segments
                or len(centroids) == features.distinct().limit(num_segments).count()
            ):
                break
        logger.info(
            "Found %d segments among %d customers", len(centroids), num_customers
        )
        return cls(
            means, stddevs, sorted(centroids, key=lambda centroid: centroid[::-1])
        )._numbered_by_spend(customers)

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the 1-based index of each customer's nearest centroid."""
        feature_cols = dict(zip(("_x", "_y", "_z"), self._coordinates()))
        distances = (
            struct(
                _squared_distance(feature_cols, centroid).alias("distance"),
                lit(segment_id).alias("segment"),
            )
            for segment_id, centroid in enumerate(self.centres, 1)
        )
        return (
            customers.withColumns(feature_cols)
            .withColumn("segment", array_min(array(*distances)).segment)
            .drop(*feature_cols)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as the one-row table ``<folder>/segmentation``."""
        store_table(
            create_local_dataframe(spark, _MODEL_SCHEMA, [astuple(self)]),
            folder,
            "segmentation",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Segmentation":
        """Load a model written by `save`, for assigning segments to new customers."""
        return cls(**spark.read.parquet(f"{folder}/segmentation").first().asDict())

    def _coordinates(self) -> list[Column]:
        return [
            (log1p(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(MEASURES, self.means, self.deviations)
        ]

    def _numbered_by_spend(self, customers: DataFrame) -> "Segmentation":
        """Sort the centroids by their members' mean log spend, which a centroid only approximates."""
        segment_spend = (
            self.assign(customers)
            .groupBy("segment")
            .agg(avg(log1p("monetary")).alias("spend"))
            .collect()
        )
        sorted_segments = sorted(
            segment_spend, key=lambda row: (row.spend, row.segment)
        )
        return Segmentation(
            self.means,
            self.deviations,
            [self.centres[row.segment - 1] for row in sorted_segments],
        )


def _squared_distance(feature_cols: Iterable[str], centroid: list[float]) -> Column:
    diffs = [col(name) - value for name, value in zip(feature_cols, centroid)]
    return sum((diff * diff for diff in diffs), lit(0.0))
