"""Turn a set of ids into a range predicate that can be pushed down to a Parquet scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

_MAX_RANGES = 32
_MAX_CLUSTERS = 4096


def build_key_range_filter(ids_df: DataFrame) -> Column:
    """Build a predicate that covers every non-null value in ``ids_df``'s single integer column.

    The predicate is an OR of id ranges, so a scan of a table sorted by that column can skip other
    data using min/max statistics. An outlier, such as one old id among recent ones, adds only its
    own range.
    """
    (column,) = ids_df.columns
    for shift in range(8, 64, 12):
        bounds_df = (
            ids_df.dropna()
            .groupBy(shiftright(column, shift))
            .agg(F.min(column), F.max(column))
        )
        clusters = sorted(row[1:] for row in bounds_df.take(_MAX_CLUSTERS + 1))
        if len(clusters) <= _MAX_CLUSTERS:
            break
    if not clusters:
        return lit(False)

    widest_gaps = sorted(
        range(1, len(clusters)), key=lambda i: clusters[i - 1][1] - clusters[i][0]
    )
    split_indices = sorted(widest_gaps[: _MAX_RANGES - 1])
    range_predicates = (
        f"`{column}` >= {clusters[start][0]}L AND `{column}` <= {clusters[end - 1][1]}L"
        for start, end in zip(
            [0, *split_indices], [*split_indices, len(clusters)], strict=True
        )
    )
    return expr(" OR ".join(range_predicates))
