"""Exact item co-occurrence counts, computed as a blocked sparse matrix product.

With A the basket-by-item matrix, the counts are the cells of A'A. A self-join would shuffle one
row for every pair in every basket. Instead, Spark partitions the items into blocks and the baskets
into shards, at least one per core; a task multiplies two blocks of one shard with NumPy and emits
each cell once.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    when,
)

from orderloom.operators.joins import Lookup
from orderloom.operators.ordering import with_global_position
from orderloom.workspace import ship_package

BLOCK_ITEMS = 2048
SHARD_ROWS = 2_000_000

_MAX_SET_ASIDE = 62


def find_frequent_pairs(
    basket_items: DataFrame,
    min_support_count: int,
    block_size: int = BLOCK_ITEMS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return one row per item pair found in at least ``min_support_count`` baskets, with ``item < other``.

    ``basket_items`` must have distinct rows of ``basket`` and ``item`` and is read several times. The
    result has ``item``, ``other``, their co-occurrence count ``shared``, and each item's basket count
    in ``item_baskets`` and ``other_baskets``.

    Up to ``min_support_count - 1`` of the largest baskets are excluded from the product and tracked in
    a bitmask. Any frequent pair also occurs in some other basket, so they can be added to its count
    afterwards. A guest account containing every item thus costs one bit per item instead of all pairs.
    """
    ship_package(basket_items.sparkSession)
    largest_baskets = _get_largest_baskets(
        basket_items, min(min_support_count - 1, _MAX_SET_ASIDE)
    )
    basket_bits = [
        when(col("basket") == basket, 1 << index)
        for index, basket in enumerate(largest_baskets)
    ]
    flagged_df = basket_items.withColumn(
        "bit", coalesce(*basket_bits, lit(0)).cast("bigint")
    )

    item_counts = flagged_df.groupBy("item").agg(
        F.count("*").alias("baskets"), bit_or("bit").alias("bits")
    )
    item_lookup = Lookup.of(
        with_global_position(
            item_counts.where(col("baskets") >= min_support_count), ["item"]
        )
    )
    row_count = item_lookup.table.agg(F.sum("baskets")).first()[0] or 1

    entries = item_lookup.select(item="item", position="position").join_to(
        flagged_df.where("bit = 0"), ["item"]
    )
    basket_blocks = entries.groupBy(
        "basket", expr(f"(position - 1) DIV {block_size} AS block")
    ).agg(collect_list("position").alias("positions"))
    num_shards = max(
        math.ceil(row_count / shard_rows),
        basket_items.sparkSession.sparkContext.defaultParallelism,
        2,
    )
    shard_id = pmod(F.hash("basket", "block", "other_block"), lit(num_shards))
    pair_counts = (
        _pair_item_blocks(
            basket_blocks, several_blocks=item_lookup.row_count > block_size
        )
        .select(
            shard_id.alias("shard"),
            "block",
            "other_block",
            "positions",
            "other_positions",
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard", "block", "other_block")
        .applyInArrow(
            _multiply, "item_position bigint, other_position bigint, shared bigint"
        )
        .groupBy("item_position", "other_position")
        .agg(F.sum("shared").alias("shared"))
    )
    for side in ("item", "other"):
        aliases = {side: "item"} | {
            f"{side}_{name}": name for name in ("position", "baskets", "bits")
        }
        pair_counts = item_lookup.select(**aliases).join_to(
            pair_counts, [f"{side}_position"]
        )
    return pair_counts.selectExpr(
        "item",
        "other",
        "shared + bit_count(item_bits & other_bits) AS shared",
        "item_baskets",
        "other_baskets",
    ).where(col("shared") >= min_support_count)


def _get_largest_baskets(basket_items: DataFrame, count: int) -> list:
    basket_sizes = basket_items.groupBy("basket").count()
    return [
        row.basket for row in basket_sizes.orderBy(desc("count"), "basket").take(count)
    ]


def _pair_item_blocks(strips: DataFrame, several_blocks: bool) -> DataFrame:
    """Pair each item block of a basket with itself and with every later block of that basket."""
    diagonal = strips.selectExpr(
        "*", "block AS other_block", "positions AS other_positions"
    )
    if not several_blocks:
        return diagonal
    other_blocks = strips.selectExpr(
        "basket", "block AS other_block", "positions AS other_positions"
    )
    return diagonal.unionByName(
        strips.join(other_blocks.hint("merge"), "basket").where("block < other_block")
    )


def _multiply(strips: pa.Table) -> pa.Table:
    """Compute one tile of A'A above the diagonal, row by row (Gustavson's sparse product)."""
    left, right = (
        strips[name].combine_chunks() for name in ("positions", "other_positions")
    )
    left_items = left.flatten().to_numpy()
    left_baskets = left.value_parent_indices().to_numpy()
    right_items = right.flatten().to_numpy()
    right_sizes = right.value_lengths().to_numpy().astype(np.int64)
    right_ends = np.cumsum(right_sizes)
    min_right_item = right_items.min()

    sort_indices = np.argsort(left_items, kind="stable")
    items, starts = np.unique(left_items[sort_indices], return_index=True)
    cells = []
    for item, baskets in zip(items, np.split(left_baskets[sort_indices], starts[1:])):
        sizes = right_sizes[baskets]
        right_indices = np.repeat(
            right_ends[baskets] - np.cumsum(sizes), sizes
        ) + np.arange(sizes.sum())
        counts = np.bincount(right_items[right_indices] - min_right_item)
        counts[: max(item - min_right_item + 1, 0)] = 0
        nonzero_indices = np.flatnonzero(counts)
        cells.append(
            np.stack(
                [
                    np.full_like(nonzero_indices, item),
                    nonzero_indices + min_right_item,
                    counts[nonzero_indices],
                ]
            )
        )
    return pa.table(
        list(np.concatenate(cells, axis=1)),
        ["item_position", "other_position", "shared"],
    )
