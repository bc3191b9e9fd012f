"""Latest rows, top N, ranks and running totals, without single-task sorts of unbounded tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    log1p,
    rank,
    row_number,
    signum,
    spark_partition_id,
)

from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import materialize

# Values within about 0.4% share a bucket, so even 38-digit decimals need under 45,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark plans this as a partial group limit before the shuffle: each input partition emits at
    most ``n`` rows per group, regardless of the group's size.
    """
    ranked_df = df.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )
    return ranked_df.filter(col(rank_column) <= n)


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], recency_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``recency_columns`` values for each key."""
    order_by = [desc(name) for name in recency_columns]
    return top_n_per_group(df, key_columns, order_by, 1, "_place").drop("_place")


def with_single_partition_rank(
    df: DataFrame, measure: str, rank_column: str
) -> DataFrame:
    """Rank like :func:`with_rank`, in one pass and one task. Use only for inputs of bounded size."""
    return df.withColumn(
        rank_column, rank().over(Window.orderBy(desc(measure))).cast("bigint")
    )


def with_rank(df: DataFrame, measure: str, rank_column: str) -> DataFrame:
    """Add ``rank_column``: 1 plus the number of rows with a greater ``measure``.

    ``measure`` must not be null. Only distinct values are ranked, so ties collapse to one row.
    ``df`` is read twice, so it should be a scan or similarly cheap to recompute.
    """
    value = col(measure)
    bucket = -floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    value_counts_df = (
        df.groupBy(measure).agg(count("*").alias("_ties")).withColumn("_band", bucket)
    )
    running_counts_df = _compute_bucketed_running_sums(
        value_counts_df, [value.desc()], {"_reached": col("_ties")}
    )
    ranks_df = running_counts_df.select(
        measure, (col("_reached") - col("_ties") + 1).alias(rank_column)
    )
    return join_skewed(df, ranks_df, measure, "left")


def with_running_sums(
    df: DataFrame, order_by: Sequence[Column], **measures: Column
) -> DataFrame:
    """Add each measure's running sum, including the current row, named after its keyword.

    ``order_by`` must define a total order. Summing the literal 1 gives consecutive row numbers.
    """
    # Range boundaries come from a sample, so materialize the partitioning to keep it stable.
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_band", spark_partition_id()
    )
    return _compute_bucketed_running_sums(
        materialize(partitioned_df), order_by, measures
    )


def grand_total(df: DataFrame, measure: str) -> Column:
    """Return the sum of ``measure`` over all rows as a scalar subquery."""
    return df.agg(F.sum(measure)).scalar()


def _compute_bucketed_running_sums(
    df: DataFrame, order_by: Sequence[Column], measures: dict[str, Column]
) -> DataFrame:
    """Compute running sums per ``_band`` bucket in parallel, then add preceding buckets' totals."""
    offset_window = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        df.groupBy("_band")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "_band",
            *(F.sum(n).over(offset_window).alias(f"_before_{n}") for n in measures),
        )
    )
    running_window = (
        Window.partitionBy("_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(measure).over(running_window) + coalesce(f"_before_{name}", lit(0))
        for name, measure in measures.items()
    }
    # Safe to broadcast: there is one row per bucket, and the bucket count does not grow with the data.
    summed_df = df.join(broadcast(offsets_df), "_band", "left").withColumns(
        running_sums
    )
    return summed_df.drop(*offsets_df.columns)
