"""Profiling and validation of raw string data before cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillhouse.entities import Entity
from tillhouse.functions.amounts import coalesce_zero
from tillhouse.functions.parsing import is_number, to_integer
from tillhouse.functions.text import is_placeholder
from tillhouse.operators.joins import union_by_name
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.extract import Extract
from tillhouse.sources.summaries import create_small_dataframe

# Maximum string lengths declared by the source database.
DEFAULT_WIDTH = 50
COLUMN_WIDTHS = {"product_name": 255}

# 2^14 HyperLogLog registers keep the standard error of a distinct count under 1%.
SKETCH_PRECISION = 14


def profile_columns(feeds: Mapping[Entity, DataFrame]) -> DataFrame:
    """Compute max length and null, placeholder, integer and approximate distinct counts per column.

    Scans each table's INSERT rows once and shuffles only partial aggregates and HLL sketches.
    """
    value = col("value")
    # Hash the values first, because the HLL sketch ignores empty strings.
    value_hash = when(value.isNotNull(), xxhash64(value))
    profile = _aggregate_per_column(
        {entity: _filter_inserts(raw_df) for entity, raw_df in feeds.items()},
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        count_if(is_placeholder(value)).alias("placeholder_count"),
        count_if(is_number(value) & to_integer(value).isNotNull()).alias(
            "integer_count"
        ),
        F.max(length(value)).cast("bigint").alias("max_length"),
        hll_sketch_estimate(hll_sketch_agg(value_hash, SKETCH_PRECISION)).alias(
            "approx_distinct"
        ),
    )
    return profile.fillna(0, [name for name in profile.columns if name != "max_length"])


def compute_extract_fingerprint(
    spark: SparkSession, extracts: Iterable[Extract]
) -> DataFrame:
    """Return each extract's source row count with the row and character counts of its files."""

    def summarize_extract(extract: Extract) -> DataFrame:
        row_length = sum(coalesce_zero(length(name)) for name in extract.entity.columns)
        return read_csv(spark, extract.entity, extract.folder).agg(
            lit(extract.entity.raw_table).alias("table_name"),
            lit(extract.header).alias("header"),
            lit(extract.rows_extracted).cast("bigint").alias("rows_extracted"),
            count("*").alias("rows_landed"),
            coalesce_zero(F.sum(row_length)).alias("characters_landed"),
        )

    return union_by_name(map(summarize_extract, extracts))


def compute_load_fingerprint(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct and character counts per column for source reconciliation."""
    return _aggregate_per_column(
        tables,
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("null_count"),
        count_distinct("value").alias("distinct_values"),
        F.sum(length("value")).alias("total_characters"),
    ).fillna(0)


def count_source_schema_violations(feeds: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the INSERT rows that violate the source database's schema constraints.

    KEY_NULL and KEY_REPEATED (a duplicate raw key within one load) apply to the first column;
    TOO_LONG applies to every column. Values are checked without casting or trimming.
    """
    violation_counts = union_by_name(
        _count_schema_violations(entity, _filter_inserts(raw_df))
        for entity, raw_df in feeds.items()
    )
    return violation_counts.withColumn("passed", col("violations") == 0)


def _filter_inserts(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter("row_action = 'INSERT'")


def _aggregate_per_column(
    tables: Mapping[Entity, DataFrame], *aggregates: Column
) -> DataFrame:
    """Unpivot the tables and aggregate ``value`` per source column. Empty tables yield nulls."""
    column_metadata, unpivoted_dfs = [], []
    for entity, df in tables.items():
        offset = len(column_metadata)
        column_metadata += [
            {"number": index, "table_name": entity.raw_table, "column_name": name}
            for index, name in enumerate(entity.columns, start=offset)
        ]
        values = df.select(
            posexplode(array(*entity.columns)).alias("position", "value")
        )
        unpivoted_dfs.append(
            values.select((col("position") + offset).alias("number"), "value")
        )
    column_stats = union_by_name(unpivoted_dfs).groupBy("number").agg(*aggregates)
    schema = "number int, table_name string, column_name string"
    metadata_df = create_small_dataframe(
        column_stats.sparkSession, column_metadata, schema
    )
    return metadata_df.join(column_stats, "number", "left").drop("number")


def _count_schema_violations(entity: Entity, df: DataFrame) -> DataFrame:
    key = entity.key
    checks = [
        (key, "KEY_NULL", count_if(col(key).isNull())),
        (key, "KEY_REPEATED", count(key) - count_distinct(key, "loaded_at")),
    ]
    for name in entity.columns:
        is_too_long = length(name) > COLUMN_WIDTHS.get(name, DEFAULT_WIDTH)
        checks.append((name, "TOO_LONG", count_if(is_too_long)))
    check_results = [
        struct(
            lit(column_name).alias("column_name"),
            lit(check_name).alias("check_name"),
            count("*").alias("rows_checked"),
            violation_count.alias("violations"),
        )
        for column_name, check_name, violation_count in checks
    ]
    summary = df.agg(array(*check_results).alias("records"))
    return summary.select(lit(entity.raw_table).alias("table_name"), inline("records"))
