"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from tillhouse.llm.bloom import BloomFilter
from tillhouse.operators.joins import union_by_name
from tillhouse.scratch import materialize

MAX_BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions downstream."""
    return docs.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )


def hint_join_build_side(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint that the narrow DataFrame ``rows`` should be the build side of a hash join.

    If ``row_count`` is small, broadcast it to avoid shuffling the other side. Otherwise use a
    shuffle hash join. The hint does not affect the result.
    """
    return rows.hint("broadcast" if row_count <= MAX_BROADCAST_ROWS else "shuffle_hash")


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join wide ``rows`` to a narrow ``lookup`` table that matches only some of them.

    A bounded-size Bloom filter selects candidate rows, and only those are shuffled for the exact
    join. ``how`` is ``inner``, ``left`` or ``left_anti``. The last two scan ``rows`` a second time
    to add the remaining rows without shuffling them. ``lookup`` is read three times, so it should
    be a scan of a materialized table.
    """
    bloom_filter = BloomFilter.of(lookup.select(*on), lookup.count())
    joined = bloom_filter.possible_members(rows).join(
        lookup.hint("shuffle_hash"), on, how
    )
    return (
        joined
        if how == "inner"
        else union_by_name([joined, bloom_filter.strangers(rows)])
    )


def anti_join_on_keys(
    rows: DataFrame, excluded: DataFrame, **key_exprs: Column
) -> DataFrame:
    """Return the rows whose join key is not in ``excluded``, preserving all columns.

    ``key_exprs`` maps each key column in ``excluded`` to the expression that computes it from
    ``rows``. The comparison is null-safe, and ``rows`` may use any column names.
    """
    key_col = f"key_{uuid.uuid4().hex}"
    row_key = struct(*(expr.alias(name) for name, expr in key_exprs.items()))
    excluded_keys = materialize(excluded.select(struct(*key_exprs).alias(key_col)))
    return bloom_filter_join(
        rows.select("*", row_key.alias(key_col)), excluded_keys, [key_col], "left_anti"
    ).drop(key_col)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
