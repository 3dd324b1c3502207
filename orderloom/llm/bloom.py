"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed with built-in functions.

Each key hashes to one 512-bit block and to one bit in each of the block's eight words, so a probe is
a single lookup. The filter is stored as a DataFrame with one row per non-empty block.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from orderloom.workspace import materialize

BITS_PER_KEY = 16

# The filter is broadcast, so cap its bit array at 32 MB: enough for 16 million keys at the default
# false positive rate of about 0.1%. Additional keys only increase that rate.
MAX_BLOCKS = 2**19

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with ``block_count`` blocks, of which only the non-empty ones are stored."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, keys: DataFrame, key_count: int, bits_per_key: float = BITS_PER_KEY
    ) -> "BloomFilter":
        """Build a filter from a single-column DataFrame, sized for approximately ``key_count`` keys."""
        (key,) = keys.columns
        block_count = min(
            max(math.ceil(key_count * bits_per_key / _BLOCK_BITS), 1), MAX_BLOCKS
        )
        words = array(*map(bit_or, _bit_masks(col(key)))).alias("_words")
        return cls(
            materialize(
                keys.groupBy(_block_index(col(key), block_count).alias("_block")).agg(
                    words
                )
            ),
            block_count,
        )

    def mark(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only if ``key`` is null or definitely not in the filter."""
        joined = df.join(
            broadcast(self.blocks),
            _block_index(col(key), self.block_count) == col("_block"),
            "left",
        )
        bit_checks = (
            col("_words")[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(col(key)))
        )
        might_contain = reduce(
            and_, bit_checks, col(key).isNotNull() & col("_words").isNotNull()
        )
        return joined.select(*df.columns, might_contain.alias(output_col))


def _block_index(key: Column, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count))


def _bit_masks(key: Column) -> list[Column]:
    """Return a single-bit mask per word, each derived from six bits of a secondary hash."""
    secondary_hash = xxhash64(xxhash64(key))
    positions = (
        shiftright(secondary_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    )
    return [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    ]
