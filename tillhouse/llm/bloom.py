"""A blocked Bloom filter built on the DataFrame API, for filtering rows before a shuffle.

See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 20

_WORDS_PER_BLOCK = 8


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives.

    A key sets one bit in each word of one block, so a lookup touches a single cache line.

    Attributes:
        columns: The key column names.
        blocks: One row of eight 64-bit words per non-empty block.
        n_blocks: The total number of blocks, an upper bound on the rows broadcast.
    """

    columns: list[str]
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        n_keys: int,
        bits_per_key: int = BITS_PER_KEY,
        max_blocks: int = MAX_BLOCKS,
    ) -> BloomFilter:
        """Build a filter from the rows of ``keys``.

        At 16 bits per key, the false positive rate is about 0.1%. ``max_blocks`` caps the size, at
        64 bytes per block; the false positive rate rises if the keys exceed that capacity.
        """
        n_blocks = min(
            math.ceil((n_keys + 1) * bits_per_key / 64 / _WORDS_PER_BLOCK), max_blocks
        )
        words = (
            bit_or(mask).alias(f"word_{i}")
            for i, mask in enumerate(_bit_masks(keys.columns))
        )
        blocks = keys.groupBy(_block_index(keys.columns, n_blocks).alias("block")).agg(
            *words
        )
        return cls(keys.columns, blocks, n_blocks)

    def possible_members(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._probe(df, "left_semi")

    def strangers(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely absent: the complement of ``possible_members``."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = (
            _block_index(self.columns, self.n_blocks) == self.blocks["block"]
        )
        for i, mask in enumerate(_bit_masks(self.columns)):
            join_condition &= self.blocks[f"word_{i}"].bitwiseAND(mask) != 0
        return df.join(broadcast(self.blocks), join_condition, how)


def _block_index(columns: list[str], n_blocks: int) -> Column:
    return pmod(xxhash64(*columns), lit(n_blocks))


def _bit_masks(columns: list[str]) -> list[Column]:
    key_hash = xxhash64(*columns, lit(1))
    one = lit(1).cast("long")
    return [
        call_function(
            "shiftleft", one, shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        )
        for i in range(_WORDS_PER_BLOCK)
    ]
