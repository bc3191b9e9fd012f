"""Prefilter a large table by a set of ids without shuffling the table.

The ids are hashed into a fixed-size bitmap, which is broadcast as at most a million words. There
are no false negatives. The false positive rate equals the bitmap's fill ratio, about 1/7 for ten
million ids, so an exact check must follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit

# Up to this many rows, a full shuffle costs less than another pass.
LARGE_ROWS = 500_000
# A prime, so that ids with a common stride spread out. Consecutive ids share a word.
_BITMAP_SIZE = 67_108_859


def should_prefilter(row_count: int) -> bool:
    """Return whether ``row_count`` is large enough to justify prefiltering."""
    return row_count > LARGE_ROWS


def split_by_bitmap_filter(
    rows: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``ids`` and definite non-matches.

    ``ids`` has a single integer column that is also in ``rows``. Null keys never match. Each output
    re-reads ``rows``, so it should be a scan or similarly cheap to recompute.
    """
    (key,) = ids.columns
    bit_position = f"pmod(bigint(`{key}`), {_BITMAP_SIZE})"
    word_index = expr(f"shiftright({bit_position}, 6)")
    bit_mask = expr(f"shiftleft(1L, int({bit_position} % 64))")
    bitmap_df = ids.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = rows.join(broadcast(bitmap_df), word_index == col("_word"), "left")
    is_set = col("_bits").bitwiseAND(bit_mask).eqNullSafe(coalesce(bit_mask, lit(0)))
    return joined_df.filter(is_set).drop(*bitmap_df.columns), joined_df.filter(
        ~is_set
    ).drop(*bitmap_df.columns)
