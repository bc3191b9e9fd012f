"""Check SCD Type 2 dimensions for gaps and overlaps, which would break point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    to_date,
)

from tillhouse.entities import MASTERS
from tillhouse.functions.amounts import coalesce_zero
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.versions import END_OF_TIME
from tillhouse.plans.mart import Mart


def check_dimensions(mart: Mart) -> DataFrame:
    """Run :func:`check_timelines` on each of the seven dimensions."""
    return union_by_name(
        check_timelines(mart.versions(entity), entity.key).select(
            lit(entity.dimension_table).alias("dimension"), "*"
        )
        for entity in MASTERS
    )


def check_timelines(versions: DataFrame, key_column: str) -> DataFrame:
    """Return a one-row integrity summary of a dimension. The last two counts are 0 if it is valid.

    A version that starts and ends on the same day is valid, but never matches a sale.
    """
    start = col("effective_start_date")
    end = col("effective_end_date")
    next_start = lead(start).over(Window.partitionBy(key_column).orderBy(start))
    is_contiguous = (start < end) & (
        end == coalesce(next_start, timestamp_ntz_literal(END_OF_TIME))
    )
    key_stats = (
        versions.withColumn("meets_next", is_contiguous)
        .groupBy(key_column)
        .agg(
            count("*").alias("versions"),
            count_if(to_date(start) == to_date(end)).alias("same_day"),
            bool_and("meets_next").alias("is_sound"),
            count_if("is_current").alias("current"),
        )
    )
    return key_stats.agg(
        count("*").alias("key_count"),
        coalesce_zero(F.sum("versions")).alias("version_count"),
        coalesce_zero(F.max("versions")).alias("most_versions_per_key"),
        coalesce_zero(F.sum("same_day")).alias("same_day_versions"),
        count_if(~col("is_sound")).alias("broken_timelines"),
        count_if(col("current") != 1).alias("keys_without_one_current"),
    )
