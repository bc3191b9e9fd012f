"""Monitor rejected row counts by feed, week and rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, to_date, trunc
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import TRANSACTIONS
from tillhouse.functions.amounts import percent
from tillhouse.operators.joins import union_by_name
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.runtime import StreamRuntime

OUTCOMES_TABLE = "weekly_feed_outcomes"


def start_rejection_monitor(streams: StreamRuntime) -> StreamingQuery:
    """Track validation outcome counts and shares per transaction feed and week (Monday start)."""
    outcomes_df = union_by_name(
        streams.read_judged(entity).select(
            lit(entity.raw_table).alias("source_table"),
            trunc(to_date("dw_loaded_at"), "week").alias("week_start"),
            coalesce("rejection_reason", lit("VALID")).alias("outcome"),
            lit(1).alias("row_count"),
        )
        for entity in TRANSACTIONS
    )
    return streams.start(OUTCOMES_TABLE, outcomes_df, _add_to_counts)


def _add_to_counts(txn: Transaction, outcomes_df: DataFrame) -> None:
    """Add a batch to the counts. The table has only a few rows per week, so it is rewritten."""
    dfs = (
        [outcomes_df, txn.read(OUTCOMES_TABLE)]
        if OUTCOMES_TABLE in txn.tables
        else [outcomes_df]
    )
    group_cols = ["source_table", "week_start"]
    row_count = F.sum("row_count")
    counts_df = (
        union_by_name(dfs)
        .groupBy(*group_cols, "outcome")
        .agg(row_count.alias("row_count"))
    )
    weekly_total = row_count.over(Window.partitionBy(*group_cols))
    txn.replace(
        OUTCOMES_TABLE,
        counts_df.withColumn("share_pct", percent("row_count", weekly_total)),
    )
