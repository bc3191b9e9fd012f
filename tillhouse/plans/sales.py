"""Sales facts at two grains: order and order line.

Payments, shipments and returns are each aggregated to one row per parent before joining to avoid
fan-out, so an order that was paid twice or a line that was returned twice still counts once.

These tables keep growing, and they compress so well that their file sizes can fall below the
broadcast threshold when they are too large to broadcast. They therefore always use sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, max_by

from tillhouse.entities import ORDERS
from tillhouse.entities.transactions import RESOLVED_STATUSES, UNSHIPPED_STATUS
from tillhouse.functions.amounts import to_amount, to_amount_or_zero
from tillhouse.operators.joins import join_skewed, union_by_name
from tillhouse.operators.sieve import split_by_bitmap_filter

LINE_FACT_TABLE = "order_item_fact"
ORDER_FACT_TABLE = "order_fact"

_ITEM_COLUMNS = ("order_item_id", "order_id", "product_id", "qty", "total_transaction")


def sold_lines(
    items_df: DataFrame,
    orders_df: DataFrame,
    returns_df: DataFrame,
    how: str = "inner",
    sifted: bool = False,
) -> DataFrame:
    """Join clean order items to their clean orders, adding refund amounts and net revenue.

    With ``how="left"``, items without a clean order are kept, and their ``order_date`` is null.
    Any extra columns on ``orders_df`` are propagated to the lines.

    Set ``sifted`` for large stored item tables: it scans them twice with a bitmap prefilter, so
    items without a return can skip the shuffle for the refund join.
    """
    refunds_df = returns_df.groupBy("order_item_id").agg(
        F.sum("refund").alias("refunded")
    )
    candidates_df, *unmatched_dfs = (
        split_by_bitmap_filter(items_df, returns_df.select("order_item_id"))
        if sifted
        else [items_df]
    )
    lines_df = union_by_name(
        [
            candidates_df.join(refunds_df.hint("merge"), "order_item_id", "left"),
            *unmatched_dfs,
        ]
    )
    extra_columns = [
        name for name in orders_df.columns if name not in ORDERS.clean_columns
    ]
    orders_df = orders_df.select(*ORDERS.columns, *extra_columns)
    lines_df = join_skewed(
        lines_df.select(*_ITEM_COLUMNS, "refunded"),
        orders_df.hint("merge"),
        "order_id",
        how,
    )
    refund_amount = to_amount_or_zero("refunded")
    return lines_df.select(
        *_ITEM_COLUMNS,
        refund_amount.alias("refund_amount"),
        to_amount(col("total_transaction") - refund_amount).alias("net_revenue"),
        col("refunded").isNotNull().alias("is_returned"),
        *orders_df.columns[1:],
    )


def enrich_orders(
    orders_df: DataFrame, payments_df: DataFrame, shipments_df: DataFrame
) -> DataFrame:
    """Add the total payment amount and the latest shipment's status to each clean order."""
    payment_totals_df = payments_df.groupBy("order_id").agg(
        F.sum("payment_amount").alias("paid")
    )
    latest_status_df = shipments_df.groupBy("order_id").agg(
        max_by("status", "shipment_id").alias("status")
    )
    return (
        orders_df.join(payment_totals_df.hint("merge"), "order_id", "left")
        .join(latest_status_df.hint("merge"), "order_id", "left")
        .select(
            *ORDERS.columns,
            to_amount_or_zero("paid").alias("payment_amount"),
            coalesce("status", lit(UNSHIPPED_STATUS)).alias("shipment_status"),
        )
    )


def line_aggregates() -> list[Column]:
    """Return the order line aggregates shared by reports; Spark prunes the unused ones."""
    return [
        expr("count(1) AS lines"),
        expr("count_if(is_returned) AS returned_lines"),
        F.sum("qty").alias("units"),
        to_amount(F.sum("total_transaction")).alias("gross"),
        to_amount(F.sum("refund_amount")).alias("refunds"),
        to_amount(F.sum("net_revenue")).alias("net"),
    ]


def order_aggregates() -> list[Column]:
    """Return the aggregates over enriched orders that are shared by reports."""
    return [
        expr("count(1) AS orders"),
        expr("count_if(shipment_status = 'SHIPPED') AS in_transit"),
        expr("count_if(shipment_status = 'DELIVERED') AS delivered"),
        expr("count_if(shipment_status = 'LATE') AS late"),
        count_if(col("shipment_status").isin(*RESOLVED_STATUSES)).alias("resolved"),
        to_amount(F.sum("payment_amount")).alias("payments"),
    ]
