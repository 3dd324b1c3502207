"""Skew-safe joins between a large DataFrame and a lookup table of unknown size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from orderloom.operators.skew import find_hot_keys
from orderloom.workspace import materialize_with_aggregates

BROADCAST_LIMIT_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32
_BITMAP_WORDS = 2**20
_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "date", "timestamp_ntz")


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size statistics for choosing a join strategy."""

    table: DataFrame
    row_count: int
    size_in_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize ``table``, collecting its row count and estimated size in the same pass."""
        return cls(
            *materialize_with_aggregates(
                table, count(lit(1)), _estimate_size_bytes(table)
            )
        )

    def select(self, **columns: str) -> "Lookup":
        """Select columns, given as ``new_name="old_name"``. The size estimate is kept as an upper bound."""
        return replace(
            self,
            table=self.table.select(
                *(col(old).alias(new) for new, old in columns.items())
            ),
        )

    def join_to(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the table without concentrating a hot key in one task.

        The table is broadcast if it fits `BROADCAST_LIMIT_BYTES`, and otherwise joined by
        `salted_join`. ``how`` is inner, left, left_semi or left_anti, with ``rows`` on the left.
        """
        if self.size_in_bytes <= BROADCAST_LIMIT_BYTES:
            return rows.join(broadcast(self.table), list(on), how)
        return salted_join(rows, self.table, on, how)


def join_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` through a single-use `Lookup`."""
    return Lookup.of(table).join_to(rows, on, how)


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` in proportion to its row count.

    Only the rows of ``table`` with hot keys are replicated. The salt is a hash of the row's contents,
    so partitioning is deterministic across task retries.
    """
    hot_keys = find_hot_keys(rows, on)
    if hot_keys is None:
        return rows.join(table.hint("merge"), list(on), how)
    salt = when(col("_pieces") > 1, pmod(F.hash(*rows.columns), "_pieces")).otherwise(0)
    salted_df = hot_keys.mark(rows).select(*rows.columns, salt.alias("_salt"))
    replicated_df = hot_keys.mark(table).selectExpr(
        *table.columns, "explode(sequence(0, _pieces - 1)) AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def flag_possible_duplicates(rows: DataFrame, key: Column, name: str) -> DataFrame:
    """Add the column ``name``, true for every row with a duplicate ``key``. False positives are possible.

    Only hashes are shuffled, never full rows. Duplicate hashes are broadcast as a bitmap of at most
    8 MB. Tens of millions of them saturate it, in which case every row is flagged.
    """
    hashed_df = rows.withColumn("_hash", xxhash64(key))
    word_index = expr(f"pmod(shiftright(_hash, 6), {_BITMAP_WORDS})")
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    duplicate_hashes = hashed_df.groupBy("_hash").count().where("count > 1")
    bitmap = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = hashed_df.join(broadcast(bitmap), word_index == col("_word"), "left")
    return joined_df.select(
        *rows.columns,
        coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False)).alias(name),
    )


def _estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate estimating memory use: row overhead, 8 bytes per value and variable-width data."""
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(rows.columns)
    width_exprs = [
        f"coalesce(octet_length(CAST({name} AS string)), 0)"
        for name, dtype in rows.dtypes
        if dtype not in _FIXED_WIDTH_TYPES
    ]
    return expr(f"coalesce(sum({' + '.join([f'{fixed_bytes}L', *width_exprs])}), 0)")
