"""Track each shipment across its status events, with no state timeout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import SHIPMENTS
from tillhouse.entities.transactions import RESOLVED_STATUSES
from tillhouse.operators.cleaning import deduplicate_per_load
from tillhouse.operators.key_ranges import build_key_range_filter
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.runtime import StreamRuntime

JOURNEYS_TABLE = "shipment_journeys"


def start_shipment_tracker(streams: StreamRuntime) -> StreamingQuery:
    """Maintain one row per shipment. Input must arrive as complete loads in chronological order."""
    return streams.start(JOURNEYS_TABLE, streams.read_valid(SHIPMENTS), track)


def track(txn: Transaction, valid_df: DataFrame) -> None:
    """Upsert the journey summary of each shipment in ``valid_df``."""
    journeys_df = _summarize_journeys(deduplicate_per_load(SHIPMENTS, valid_df))
    if JOURNEYS_TABLE in txn.tables:
        existing_df = txn.read(JOURNEYS_TABLE).filter(
            build_key_range_filter(valid_df.select("shipment_id"))
        )
        journeys_df = _merge_journeys(existing_df, journeys_df)
    # Transit time is unknown for a shipment that was first seen on arrival.
    days_in_transit = when(
        col("first_status") == "SHIPPED", datediff("resolved_at", "first_seen_at")
    )
    txn.upsert(
        JOURNEYS_TABLE,
        journeys_df.withColumn("days_in_transit", days_in_transit),
        "shipment_id",
    )


def _summarize_journeys(events_df: DataFrame) -> DataFrame:
    """Aggregate status events by shipment. Expects at most one event per shipment per load."""
    status = col("status")
    loaded_at = col("dw_loaded_at")
    shipment_window = Window.partitionBy("shipment_id").orderBy(loaded_at)
    flagged_df = events_df.withColumn(
        "changed", status != lag(status).over(shipment_window)
    )
    return flagged_df.groupBy("shipment_id").agg(
        max_by("order_id", loaded_at).alias("order_id"),
        max_by(status, loaded_at).alias("status"),
        min_by(status, loaded_at).alias("first_status"),
        F.min(loaded_at).alias("first_seen_at"),
        F.min(when(status.isin(*RESOLVED_STATUSES), loaded_at)).alias("resolved_at"),
        count_if("changed").alias("status_changes"),
    )


def _merge_journeys(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    previous_df = existing_df.select("shipment_id", struct("*").alias("earlier"))
    changed_between_batches = (col("earlier.status") != col("first_status")).cast(
        "bigint"
    )
    previous_change_count = coalesce(
        col("earlier.status_changes") + changed_between_batches, lit(0)
    )
    return updates_df.join(previous_df.hint("merge"), "shipment_id", "left").select(
        "shipment_id",
        "order_id",
        "status",
        *(
            coalesce(f"earlier.{name}", name).alias(name)
            for name in ("first_status", "first_seen_at", "resolved_at")
        ),
        (previous_change_count + col("status_changes")).alias("status_changes"),
    )
