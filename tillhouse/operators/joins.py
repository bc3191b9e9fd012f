"""Many-to-one joins that tolerate skewed join keys.

Nothing here forces a broadcast. Spark broadcasts a side that is below the broadcast threshold.
Otherwise it shuffles both sides and splits skewed partitions at run time.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    to_date,
    year,
)


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    when: Column | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed on ``join_key``, to a ``lookup_df`` with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A table just deduplicated or
    aggregated by the key breaks the first condition, and a later ``groupBy`` the second. Joining on
    a one-to-one function of the key gives the same result, but forces a dedicated shuffle.

    Args:
        df: The side that may be skewed.
        lookup_df: The lookup side. Apart from ``join_key``, its column names must differ.
        join_key: The column that both sides share.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``. Where every row has a match,
            ``left`` keeps Spark from broadcasting ``df`` and processing a hot key in one task.
        when: An additional join condition.
    """
    key_type = dict(df.dtypes)[join_key]
    if key_type != dict(lookup_df.dtypes)[join_key]:
        raise TypeError(f"{join_key} must have the same type on both sides.")
    if key_type == "bigint":
        # A single integer join key lets Spark use its fastest hash table.
        condition = expr(f"~`{join_key}` = ~_key")
    else:
        condition = expr(f"`{join_key}` = _key AND hash(`{join_key}`) = hash(_key)")
    lookup_df = lookup_df.withColumnRenamed(join_key, "_key")
    return df.join(
        lookup_df, condition if when is None else condition & when, how
    ).drop("_key")


def join_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    join_key: str,
    attributes: Iterable[Column | str],
    how: str,
    *,
    day: Column,
    today: date,
) -> DataFrame:
    """Add ``attributes`` from the version that is effective on each row's ``day``.

    A version is effective from its start date (inclusive) to its end date (exclusive), so one that
    starts and ends on the same day never matches.

    Versions are exploded into one row per year that they span, and joined on key and year. That
    spreads a hot key over several partitions, and a row is compared with at most a year's versions
    of its key. ``today`` only caps the year range: all later dates use its year's bucket.
    """
    periods_df = (
        versions_df.select(
            join_key,
            to_date("effective_start_date").alias("_from"),
            to_date("effective_end_date").alias("_until"),
            *attributes,
        )
        .filter("_from < _until")
        .withColumn(
            "_year",
            explode(
                sequence(_capped_year("_from", today), _capped_year("_until", today))
            ),
        )
    )
    same_year = _capped_year(day, today) == col("_year")
    is_effective = same_year & (day >= col("_from")) & (day < col("_until"))
    return join_skewed(df, periods_df, join_key, how, when=is_effective).drop(
        "_from", "_until", "_year"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def cross_join_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned_df = union_by_name(aggregate_dfs)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def _capped_year(day: Column | str, today: date) -> Column:
    return least(year(day), lit(today.year))
