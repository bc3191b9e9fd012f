"""Parse, validate and deduplicate raw text rows, recording a reason for each rejected row."""

from __future__ import annotations

import functools
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_date,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillhouse.entities import Entity
from tillhouse.functions.tiers import first_matching_label
from tillhouse.operators.privacy import alias_with_privacy_tag
from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.sieve import split_by_bitmap_filter

DEAD_LETTER_COLUMNS = ("raw", "rejection_reason", "quarantined_at", "row_id")


def judge(entity: Entity, raw: DataFrame, today: date | None) -> DataFrame:
    """Parse and validate the INSERT rows of a batch or stream.

    Returns the parsed columns, the source text as the struct ``raw``, ``dw_loaded_at``,
    ``row_id`` and ``rejection_reason``, which names the first failed rule and is null for a valid
    row. If ``today`` is None, the rules use the processing date.
    """
    parsed_df = raw.filter("row_action = 'INSERT'").select(*_parsed_columns(entity))
    non_key_columns = [*entity.columns[1:], "raw", "dw_loaded_at", "row_id"]
    return parsed_df.select(_key_and_reason(entity, today), *non_key_columns)


def select_valid_rows(entity: Entity, validated_df: DataFrame) -> DataFrame:
    """Return the valid rows with the clean table's schema. Keys are not yet deduplicated."""
    valid_df = validated_df.filter(
        f"rejection_reason IS NULL AND {entity.key} IS NOT NULL"
    )
    return valid_df.select(*_clean_columns(entity))


def select_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original text in the struct ``raw``."""
    rejected_df = validated_df.filter("rejection_reason IS NOT NULL")
    return rejected_df.withColumnRenamed("dw_loaded_at", "quarantined_at").select(
        *DEAD_LETTER_COLUMNS
    )


def split_duplicate_candidates(
    entity: Entity, raw: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the raw INSERT rows into possible duplicates and rows whose key is known to be unique.

    The split shuffles only the keys, and only the first DataFrame needs deduplication.
    """
    key = coalesce(entity.parsers[entity.key](col(entity.key)), lit(0))
    keyed_df = raw.filter("row_action = 'INSERT'").withColumn("_id", key)
    candidates_df, unique_df = split_by_bitmap_filter(
        keyed_df, keyed_df.groupBy("_id").count().filter("count > 1").select("_id")
    )
    return candidates_df.drop("_id"), unique_df.drop("_id")


def select_latest_and_rejected_rows(
    entity: Entity, validated_df: DataFrame
) -> DataFrame:
    """Return the latest valid row per key and all rejected rows, flagged by ``is_rejected``.

    The result has the columns of both the clean and the dead-letter table, so one pass over the
    raw data can populate both.
    """
    # Give each rejected row a unique id so deduplication keeps them all, even exact duplicates.
    rejected_row_id = when(col("is_rejected"), monotonically_increasing_id())
    flagged_df = select_all_validated_rows(entity, validated_df).withColumn(
        "_alone", rejected_row_id
    )
    return latest_per_key(flagged_df, [entity.key, "_alone"], entity.recency).drop(
        "_alone"
    )


def select_all_validated_rows(entity: Entity, validated_df: DataFrame) -> DataFrame:
    """Return every row, valid or not, with the schema of :func:`select_latest_and_rejected_rows`."""
    is_rejected = col("rejection_reason").isNotNull()
    return validated_df.select(
        *_clean_columns(entity),
        when(is_rejected, col("raw")).alias("raw"),
        "rejection_reason",
        when(is_rejected, col("dw_loaded_at")).alias("quarantined_at"),
        is_rejected.alias("is_rejected"),
    )


def deduplicate_by_key(entity: Entity, valid_df: DataFrame) -> DataFrame:
    """Return the latest row per key across all loads in ``valid_df``."""
    return latest_per_key(valid_df, [entity.key], entity.recency)


def deduplicate_per_load(entity: Entity, valid_df: DataFrame) -> DataFrame:
    """Return the highest-precedence row per key and load, preserving each key's history."""
    return latest_per_key(
        valid_df, [entity.key, "dw_loaded_at"], [*entity.precedence, "row_id"]
    )


# Cache the expressions: they are immutable and take hundreds of JVM calls to build.
@functools.lru_cache(maxsize=64)
def _parsed_columns(entity: Entity) -> tuple[Column, ...]:
    return (
        *(
            alias_with_privacy_tag(parse(col(name)), name, entity.personal.get(name))
            for name, parse in entity.parsers.items()
        ),
        struct(*entity.columns).alias("raw"),
        col("loaded_at").alias("dw_loaded_at"),
        col("row_id"),
    )


@functools.lru_cache(maxsize=64)
def _clean_columns(entity: Entity) -> tuple[Column, ...]:
    return tuple(
        entity.derived[name]().alias(name) if name in entity.derived else col(name)
        for name in entity.clean_columns
    )


@functools.lru_cache(maxsize=64)
def _key_and_reason(entity: Entity, today: date | None) -> Column:
    rules = entity.rules(current_date() if today is None else lit(today))
    failures = {reason: ~rule.eqNullSafe(True) for reason, rule in rules.items()}
    # Catalyst pushes filters below projections, which would parse every value a second time.
    # This one-row generator blocks that predicate pushdown and so halves the work.
    return inline(
        array(
            struct(entity.key, first_matching_label(failures).alias("rejection_reason"))
        )
    )
