"""Report orders with no payment within seven days of first being seen, once per order.

Both feeds must arrive in load order, but either may run ahead of the other. An order is reported
only after both watermarks pass its cutoff, so the result does not depend on how feeds interleave.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import ORDERS, PAYMENTS
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.key_ranges import build_key_range_filter
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.runtime import StreamRuntime

PAYMENT_TERM = timedelta(days=7)
REPORT_TABLE = "unpaid_orders"
FEEDS = (ORDERS, PAYMENTS)

_FIRST_SEEN_TABLE = "order_sightings"
# Orders with no on-time payment so far that have not yet been reported as overdue.
_OPEN_ORDERS_TABLE = "open_orders"
_FIRST_SEEN_COLUMNS = {ORDERS: "first_seen_at", PAYMENTS: "first_paid_at"}
_REPORT_CUTOFF_STATE_KEY = f"{REPORT_TABLE}/judged_before"
_INITIAL_WATERMARK = "1900-01-01 00:00:00"


def start_unpaid_watch(streams: StreamRuntime) -> StreamingQuery:
    """Append orders to the report as they become overdue."""
    events_df = union_by_name(
        streams.read_valid(feed).select("order_id", col("dw_loaded_at").alias(column))
        for feed, column in _FIRST_SEEN_COLUMNS.items()
    )
    return streams.start(
        REPORT_TABLE,
        events_df,
        lambda txn, batch_df: _track_unpaid_orders(
            txn, batch_df, streams.today or date.today()
        ),
    )


def close_day(txn: Transaction, today: date) -> None:
    """Report all open orders due before today. Call only after all earlier loads are processed.

    Without this, an idle payment feed would stall the watermark and block the report indefinitely.
    """
    if txn.row_count(_OPEN_ORDERS_TABLE):
        _report_overdue_orders(
            txn,
            txn.read(_OPEN_ORDERS_TABLE),
            seen_before=_midnight(today) - PAYMENT_TERM,
        )


def _track_unpaid_orders(txn: Transaction, events_df: DataFrame, today: date) -> None:
    """Upsert each order's first-seen and first-paid times, then report newly overdue orders."""
    timestamp_cols = _FIRST_SEEN_COLUMNS.values()
    first_seen_df = events_df.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in timestamp_cols)
    )
    if _FIRST_SEEN_TABLE in txn.tables:
        existing_df = txn.read(_FIRST_SEEN_TABLE).filter(
            build_key_range_filter(events_df.select("order_id"))
        )
        existing_df = existing_df.select(
            "order_id", struct(*timestamp_cols).alias("stored")
        ).hint("merge")
        first_seen_df = first_seen_df.join(existing_df, "order_id", "left").select(
            "order_id",
            *(least(name, f"stored.{name}").alias(name) for name in timestamp_cols),
        )
    max_timestamps = {name: F.max(name).cast("string") for name in timestamp_cols}
    result = txn.warehouse.write(_FIRST_SEEN_TABLE, first_seen_df, **max_timestamps)
    txn.upsert(_FIRST_SEEN_TABLE, result, "order_id")

    orders_watermark, payments_watermark = (
        _advance_watermark(txn, name, result.metrics[name]) for name in timestamp_cols
    )
    due_cutoff = min(payments_watermark, _midnight(today))
    _report_overdue_orders(
        txn,
        _get_updated_open_orders(txn, result.rows),
        min(orders_watermark, due_cutoff - PAYMENT_TERM),
    )


def _advance_watermark(
    txn: Transaction, column: str, max_timestamp: str | None
) -> datetime:
    """Update and return a feed's watermark, its latest known load time."""
    watermark_key = f"{REPORT_TABLE}/newest/{column}"
    txn.marks[watermark_key] = max(
        txn.marks.get(watermark_key, _INITIAL_WATERMARK),
        max_timestamp or _INITIAL_WATERMARK,
    )
    return datetime.fromisoformat(txn.marks[watermark_key])


def _get_updated_open_orders(txn: Transaction, updates_df: DataFrame) -> DataFrame:
    """Return the open orders after applying the updated first-seen and first-paid times."""
    first_seen_at = col("first_seen_at")
    unpaid_df = (
        updates_df.filter(
            first_seen_at
            >= timestamp_ntz_literal(
                txn.marks.get(_REPORT_CUTOFF_STATE_KEY, _INITIAL_WATERMARK)
            )
        )
        .withColumn("due_at", first_seen_at + lit(PAYMENT_TERM))
        .filter("first_paid_at IS NULL OR first_paid_at > due_at")
        .select("order_id", "first_seen_at", "due_at")
    )
    if not txn.row_count(_OPEN_ORDERS_TABLE):
        return unpaid_df
    unchanged_df = txn.read(_OPEN_ORDERS_TABLE).join(
        updates_df.hint("merge"), "order_id", "left_anti"
    )
    return unpaid_df.union(unchanged_df)


def _report_overdue_orders(
    txn: Transaction, open_orders_df: DataFrame, seen_before: datetime
) -> None:
    """Move open orders first seen before ``seen_before`` to the report table."""
    flagged_df = open_orders_df.withColumn(
        "is_overdue", col("first_seen_at") < timestamp_ntz_literal(seen_before)
    )
    columns = dict.fromkeys([True, False], open_orders_df.columns)
    partitions = txn.warehouse.write_forked(
        _OPEN_ORDERS_TABLE, flagged_df, "is_overdue", columns
    )
    txn.append(REPORT_TABLE, partitions[True])
    txn.replace(_OPEN_ORDERS_TABLE, partitions[False])
    txn.marks[_REPORT_CUTOFF_STATE_KEY] = max(
        txn.marks.get(_REPORT_CUTOFF_STATE_KEY, _INITIAL_WATERMARK), str(seen_before)
    )


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)
