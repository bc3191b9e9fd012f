"""Streaming daily revenue aggregates that handle corrections, returns and any feed interleaving."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import map_concurrently, run_concurrently
from tillhouse.entities import ORDER_ITEMS, ORDERS, RETURNS, Entity
from tillhouse.functions.amounts import to_amount_or_zero, coalesce_zero
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.sieve import should_prefilter
from tillhouse.plans.cleaning import process_batch
from tillhouse.plans.sales import sold_lines
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Snapshot, Transaction
from tillhouse.streaming.runtime import StreamRuntime

TILES_TABLE = "daily_revenue_tiles"
FEEDS = (ORDERS, ORDER_ITEMS, RETURNS)


def start_revenue_tiles(streams: StreamRuntime) -> StreamingQuery:
    """Maintain one row of order and revenue totals for each day with a valid order."""
    return streams.start_feeds(
        TILES_TABLE, FEEDS, partial(update_tiles, today=streams.today)
    )


def update_tiles(
    txn: Transaction, batches: dict[Entity, DataFrame], today: date | None
) -> None:
    """Update daily totals by retracting affected orders' old values and adding their new ones."""
    previous_snapshot = txn.warehouse.snapshot()
    map_concurrently(
        txn.spark,
        lambda e: process_batch(txn, e, batches[e], today, in_order=False),
        FEEDS,
    )
    if TILES_TABLE in txn.tables:
        affected_ids_df = materialize(_find_affected_orders(txn))
        additions_df, retractions_df = run_concurrently(
            txn.spark,
            lambda: _compute_revenue_deltas(txn, affected_ids_df, sign=1),
            lambda: _compute_revenue_deltas(
                previous_snapshot, affected_ids_df, sign=-1
            ),
        )
        dfs = [txn.read(TILES_TABLE), additions_df, retractions_df]
    else:
        for feed in FEEDS:
            txn.take_new(feed.change_table, TILES_TABLE)
        dfs = [_compute_revenue_deltas(txn, None, sign=1)]
    daily_totals_df = (
        union_by_name(dfs)
        .groupBy("reporting_date")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            *(
                to_amount_or_zero(F.sum(name)).alias(name)
                for name in ("gross_revenue", "total_refunds", "net_revenue")
            ),
            coalesce_zero(F.sum("total_units_sold")).alias("total_units_sold"),
        )
    )
    txn.replace(TILES_TABLE, daily_totals_df.filter("total_orders > 0"))


def _find_affected_orders(txn: Transaction) -> DataFrame:
    """Return affected order IDs by propagating changed keys from returns to items to orders.

    The change logs also contain earlier versions of each row, so the previous parent is included
    when a correction changes a foreign key.
    """
    affected_ids_df = None
    for entity, parent in (
        (RETURNS, ORDER_ITEMS),
        (ORDER_ITEMS, ORDERS),
        (ORDERS, None),
    ):
        change_log_df = txn.read(entity.change_table)
        new_changes_df = txn.take_new(entity.change_table, TILES_TABLE)
        keys_df = (
            change_log_df.limit(0) if new_changes_df is None else new_changes_df
        ).select(entity.key)
        affected_ids_df = (
            keys_df
            if affected_ids_df is None
            else keys_df.union(affected_ids_df).distinct()
        )
        if parent is not None:
            if should_prefilter(txn.row_count(entity.change_table)):
                affected_ids_df = materialize(affected_ids_df)
            affected_ids_df = txn.read_matching(
                entity.change_table, affected_ids_df
            ).select(parent.key)
    return affected_ids_df


def _compute_revenue_deltas(
    snapshot: Snapshot, order_ids_df: DataFrame | None, sign: int
) -> DataFrame:
    orders_df, items_df, returns_df = (
        snapshot.read(feed.clean_table) for feed in FEEDS
    )
    if order_ids_df is not None:
        orders_df = snapshot.read_matching(ORDERS.clean_table, order_ids_df)
        items_df = snapshot.read_near(ORDER_ITEMS.clean_table, order_ids_df)
        returns_df = snapshot.read_near(
            RETURNS.clean_table, items_df.select("order_item_id")
        )
    reporting_date = col("order_date").alias("reporting_date")
    use_prefilter = order_ids_df is None and should_prefilter(
        snapshot.row_count(ORDER_ITEMS.clean_table)
    )
    lines_df = sold_lines(items_df, orders_df, returns_df, sifted=use_prefilter).select(
        reporting_date,
        (col("total_transaction") * sign).alias("gross_revenue"),
        (col("refund_amount") * sign).alias("total_refunds"),
        (col("net_revenue") * sign).alias("net_revenue"),
        (col("qty") * sign).alias("total_units_sold"),
    )
    return union_by_name(
        [orders_df.select(reporting_date, lit(sign).alias("total_orders")), lines_df]
    )
