"""Skew handling: detect hot keys and repartition rows into partitions of bounded size.

Hot key detection only affects how work is distributed. Results never depend on which keys it finds.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    spark_partition_id,
    xxhash64,
)

from orderloom.sources.tables import create_local_dataframe

# A key is hot if it has more rows than this and would fill over a quarter of a shuffle partition.
MIN_HOT_ROWS = 50_000
_PIECES_PER_PARTITION = 4

# Expected number of sampled rows for the smallest hot key; determines the sampling fraction.
_SIGHTINGS = 50

# Grouping or sorting this many full order rows takes about 100 MB.
ROWS_PER_TASK = 300_000


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot keys in ``columns``. There are at most four per shuffle partition."""

    columns: Sequence[str]
    table: DataFrame

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``_pieces``, the number of buckets to split the row's key into (1 unless the key is hot)."""
        joined_df = rows.join(
            broadcast(self.table), xxhash64(*self.columns) == col("_hot_key"), "left"
        )
        return joined_df.select(
            *rows.columns, coalesce("_pieces", lit(1)).alias("_pieces")
        )


def find_hot_keys(
    rows: DataFrame, columns: Sequence[str], row_count: int | None = None
) -> HotKeys | None:
    """Detect hot keys from a sample of ``rows``, returning None if there are none.

    Pass a known ``row_count`` to skip detection for small inputs.
    """
    if row_count is not None and row_count <= MIN_HOT_ROWS:
        return None
    spark = rows.sparkSession
    adaptive_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    max_buckets = _PIECES_PER_PARTITION * int(
        adaptive_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(1.0, _SIGHTINGS / MIN_HOT_ROWS)
    counts = (
        rows.select(xxhash64(*columns).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
    )
    top_key_counts = dict(counts.orderBy(desc("count")).take(max_buckets + 1))
    bucket_size = max(
        MIN_HOT_ROWS * fraction, top_key_counts.pop(None, 0) / max_buckets
    )
    buckets_per_key = [
        (key, math.ceil(count / bucket_size))
        for key, count in top_key_counts.items()
        if count > bucket_size
    ]
    return (
        HotKeys(
            columns,
            create_local_dataframe(
                spark, "_hot_key bigint, _pieces int", buckets_per_key
            ),
        )
        if buckets_per_key
        else None
    )


def repartition_for_grouping(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` to bound partition size before grouping by ``key`` and any additional columns.

    Spark partially aggregates each input split in memory before shuffling, and one compressed split can hold
    millions of groups. Once partitioned by ``key``, the rows need no further shuffle. If a key is too large for one
    task, the input partition id is added to the partition key, and the grouping pre-aggregates before its own shuffle.

    Scans the key once to estimate the row count from a sample. Small inputs are returned unchanged.
    """
    fraction = min(1.0, _SIGHTINGS / ROWS_PER_TASK)
    counts = (
        rows.select(xxhash64(*key).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    row_count, max_key_rows = (
        (sample_count or 0) / fraction
        for sample_count in counts.agg(F.sum("count"), F.max("count")).first()
    )
    return repartition_by_row_count(
        rows,
        [*key, spark_partition_id()] if max_key_rows > ROWS_PER_TASK else key,
        row_count,
    )


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[Column | str], row_count: float
) -> DataFrame:
    """Repartition by a non-skewed ``key`` into enough partitions for ``row_count``, unless one task suffices."""
    if fits_one_task(row_count):
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(math.ceil(row_count / ROWS_PER_TASK), parallelism), *key
    )


def fits_one_task(row_count: float) -> bool:
    """Return whether a single task can group or sort ``row_count`` rows."""
    return row_count <= ROWS_PER_TASK
