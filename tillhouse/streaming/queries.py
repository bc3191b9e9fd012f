"""Replay a directory of bronze history through a streaming job and return its output table.

History is split into batches at the session's run cutoffs. The job stops after each batch and
resumes from its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, SHIPMENTS, TRANSACTIONS, Entity
from tillhouse.plans.backfill import Backfill
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.history import filter_by_load_time
from tillhouse.streaming import monitoring, payments, revenue, shipments, tables
from tillhouse.streaming.runtime import StreamRuntime, deliver


def stream_silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned order items, upserted batch by batch."""
    feeds = [ORDER_ITEMS]
    streams = _replay_stream(
        spark, data_dir, feeds, lambda s: tables.start_cleaning(s, *feeds)
    )
    return streams.warehouse.read(ORDER_ITEMS.clean_table).drop("row_id")


def stream_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, merged batch by batch."""
    start_query = partial(tables.start_versioning, entity=CUSTOMERS)
    streams = _replay_stream(spark, data_dir, [CUSTOMERS], start_query)
    return streams.warehouse.read(CUSTOMERS.dimension_table).drop("dw_loaded_at")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily order and revenue aggregates."""
    streams = _replay_stream(
        spark, data_dir, revenue.FEEDS, revenue.start_revenue_tiles
    )
    return streams.warehouse.read(revenue.TILES_TABLE)


def stream_shipment_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's first status, latest status and transit time."""
    streams = _replay_stream(
        spark, data_dir, [SHIPMENTS], shipments.start_shipment_tracker
    )
    return streams.warehouse.read(shipments.JOURNEYS_TABLE)


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that were due before today and not paid on time."""
    streams = _replay_stream(
        spark, data_dir, payments.FEEDS, payments.start_unpaid_watch
    )
    with streams.warehouse.transaction() as txn:
        payments.close_day(txn, streams.today)
    return streams.warehouse.read(payments.REPORT_TABLE)


def stream_quarantine_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid and rejected row counts per transaction feed, week and reason."""
    streams = _replay_stream(
        spark, data_dir, TRANSACTIONS, monitoring.start_rejection_monitor
    )
    return streams.warehouse.read(monitoring.OUTCOMES_TABLE)


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    entities: Sequence[Entity],
    start_query: Callable[[StreamRuntime], StreamingQuery],
) -> StreamRuntime:
    backfill = Backfill(spark, data_dir, entities)
    streams = StreamRuntime(
        backfill.warehouse, new_scratch_path(spark, "inbox"), backfill.today
    )
    for since, until in pairwise([None, *backfill.cutoffs, None]):
        run_concurrently(
            spark,
            *(
                partial(
                    deliver,
                    filter_by_load_time(raw_df, since, until),
                    streams.inbox,
                    entity,
                )
                for entity, raw_df in backfill.history.items()
            ),
        )
        start_query(streams).awaitTermination()
    return streams
