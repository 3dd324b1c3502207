"""Row numbers, running sums and lag/lead values for groups of any size.

A window sends each group to one task, and an unpartitioned window sends all rows to one task. That is
fine for non-skewed groups, which are hash-partitioned across as many tasks as the row count requires.
Hot groups are range-partitioned into similarly sized partitions instead. Windows run within each
partition, and a small table carries counts, sums and lag/lead values across partition boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from orderloom.operators.skew import find_hot_keys, repartition_by_row_count
from orderloom.workspace import materialize, materialize_with_aggregates

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROWS_PER_PARTITION = 2**33

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class _Scan:
    """The window columns that a scan adds; see `OrderedRows.scan`."""

    running: Mapping[str, str] = field(default_factory=dict)
    total: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)

    @property
    def sums(self) -> dict[str, str]:
        return {**self.running, **self.total}

    def over(self, window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        full_window = window.rowsBetween(*_UNBOUNDED_FRAME)
        return {
            **{
                name: F.sum(F.expr(expr)).over(running_window)
                for name, expr in self.running.items()
            },
            **{
                name: F.sum(F.expr(expr)).over(full_window)
                for name, expr in self.total.items()
            },
            **{
                name: lag(F.expr(expr)).over(window)
                for name, expr in self.previous.items()
            },
            **{
                name: lead(F.expr(expr)).over(window)
                for name, expr in self.following.items()
            },
        }


@dataclass(frozen=True)
class _SingleTaskGroups:
    """Groups that are each known to fit in one task."""

    rows: DataFrame
    by: Sequence[str]
    order: SortOrder

    def scanned(self, scan: _Scan) -> DataFrame:
        return self.rows.withColumns(
            scan.over(Window.partitionBy(*self.by).orderBy(*self.order))
        )


@dataclass(frozen=True)
class _RangePartitionedGroups:
    """A few hot groups from `_materialize_range_partitions`. A *segment* is one group's rows in one partition."""

    rows: DataFrame
    by: Sequence[str]
    slices: int

    def scanned(self, scan: _Scan) -> DataFrame:
        segment_window = Window.partitionBy("_slice", *self.by).orderBy("_row_id")
        partial_df = self.rows.repartitionById(
            max(self.slices, 1), "_slice"
        ).withColumns(scan.over(segment_window))
        if self.slices <= 1:
            return partial_df
        corrected_columns = {
            **{
                name: F.expr(f"coalesce({name} + _carry.{name}, {name}, _carry.{name})")
                for name in scan.sums
            },
            **{
                name: F.expr(f"IF(_row_id = _carry._first, _carry.{name}, {name})")
                for name in scan.previous
            },
            **{
                name: F.expr(f"IF(_row_id = _carry._last, _carry.{name}, {name})")
                for name in scan.following
            },
        }
        join_condition = " AND ".join(
            f"{name} <=> _carry.{name}" for name in ("_slice", *self.by)
        )
        joined_df = partial_df.join(
            broadcast(self._carries(scan)), F.expr(join_condition), "left"
        )
        return joined_df.withColumns(corrected_columns).drop("_carry")

    def _carries(self, scan: _Scan) -> DataFrame:
        """Compute each segment's sum offsets and boundary values. Returns fewer rows than partitions plus groups."""
        segment_stats = self.rows.groupBy(*self.by, "_slice").agg(
            F.min("_row_id").alias("_first"),
            F.max("_row_id").alias("_last"),
            *(F.sum(F.expr(expr)).alias(name) for name, expr in scan.sums.items()),
            *(
                max_by(F.expr(expr), "_row_id").alias(name)
                for name, expr in scan.previous.items()
            ),
            *(
                min_by(F.expr(expr), "_row_id").alias(name)
                for name, expr in scan.following.items()
            ),
        )
        group_window = Window.partitionBy(*self.by).orderBy("_slice")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(*_UNBOUNDED_FRAME)
        carry_columns = (
            *(F.sum(name).over(preceding_window).alias(name) for name in scan.running),
            *(
                (F.sum(name).over(full_window) - coalesce(name, lit(0))).alias(name)
                for name in scan.total
            ),
            *(lag(name).over(group_window).alias(name) for name in scan.previous),
            *(lead(name).over(group_window).alias(name) for name in scan.following),
        )
        return segment_stats.select(
            struct(*self.by, "_slice", "_first", "_last", *carry_columns).alias(
                "_carry"
            )
        )


@dataclass(frozen=True)
class OrderedRows:
    """Rows in a fixed order within their groups; see `order_within_groups`."""

    parts: Sequence[_SingleTaskGroups | _RangePartitionedGroups]

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return reduce(
            DataFrame.unionByName,
            (part.rows.drop("_slice", "_row_id") for part in self.parts),
        )

    def where(self, condition: Column | str) -> "OrderedRows":
        """Filter the rows, preserving their order."""
        return OrderedRows(
            [replace(part, rows=part.rows.where(condition)) for part in self.parts]
        )

    def scan(self, **columns: Mapping[str, str]) -> "OrderedRows":
        """Add window columns; each argument maps new column names to SQL expressions.

        ``running`` sums up to and including the current row, so ``{"position": "1"}`` numbers the rows.
        ``total`` sums the whole group. ``previous`` and ``following`` give the lag and lead values.
        """
        return OrderedRows(
            [replace(part, rows=part.scanned(_Scan(**columns))) for part in self.parts]
        )


def order_within_groups(
    df: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> OrderedRows:
    """Sort ``df`` by ``order`` within each ``by`` group, or globally if ``by`` is empty.

    The input is computed once. Ties are broken arbitrarily.
    """

    def range_partition(hot_rows: DataFrame) -> _RangePartitionedGroups:
        partitioned_df = _materialize_range_partitions(hot_rows, [*by, *order])
        return _RangePartitionedGroups(
            partitioned_df, by, partitioned_df.rdd.getNumPartitions()
        )

    if not by:
        return OrderedRows([range_partition(df)])
    materialized_df, row_count = materialize_with_aggregates(df, count(lit(1)))
    hot_keys = find_hot_keys(materialized_df, by, row_count)
    if hot_keys is None:
        return OrderedRows(
            [
                _SingleTaskGroups(
                    repartition_by_row_count(materialized_df, by, row_count), by, order
                )
            ]
        )
    non_skewed_df, skewed_df = (
        hot_keys.mark(materialized_df).where(condition).drop("_pieces")
        for condition in ("_pieces = 1", "_pieces > 1")
    )
    return OrderedRows(
        [
            _SingleTaskGroups(
                repartition_by_row_count(non_skewed_df, by, row_count), by, order
            ),
            range_partition(skewed_df),
        ]
    )


def with_global_position(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``position``, a 1-based global row number, without running a window over all rows."""
    partitioned_df = _materialize_range_partitions(df, order)
    position = index_in_partition(col("_row_id")) + 1
    if partitioned_df.rdd.getNumPartitions() <= 1:
        return partitioned_df.select(*df.columns, position.alias("position"))
    offset = F.sum("count").over(Window.orderBy("_slice")) - col("count")
    partition_offsets = (
        partitioned_df.groupBy("_slice")
        .count()
        .select("_slice", offset.alias("_offset"))
    )
    joined_df = partitioned_df.join(broadcast(partition_offsets), "_slice")
    return joined_df.select(*df.columns, (position + col("_offset")).alias("position"))


def rank_top_n(
    df: DataFrame, order: SortOrder, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task keeps only its local top ``n``."""
    rank = row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(n).select(rank.alias(rank_col), "*")


def index_in_partition(row_id: Column) -> Column:
    """Extract a row's 0-based index within its partition from its ``monotonically_increasing_id()``."""
    return row_id % _ROWS_PER_PARTITION


def _materialize_range_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort ``df``, adding the partition id as ``_slice`` and an ascending ``_row_id``.

    The result is materialized because range boundaries come from a sample, and every downstream step and
    retried task must see the same partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered_df = sorted_df.withColumns(
        {"_slice": spark_partition_id(), "_row_id": monotonically_increasing_id()}
    )
    return materialize(numbered_df)
