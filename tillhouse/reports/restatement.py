"""Monthly restatement report: changes to each month's metrics since month-end close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    lead,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from tillhouse.entities import ORDER_ITEMS, ORDERS, RETURNS, Entity
from tillhouse.functions.amounts import to_amount, to_amount_or_zero, coalesce_zero
from tillhouse.operators.joins import join_skewed, union_by_name
from tillhouse.operators.ranking import latest_per_key
from tillhouse.plans.mart import LiveMart

# Final values are modeled as a sentinel closing month that is later than every load.
_MAX_CLOSING_MONTH = date(9999, 11, 1)
_OPEN_END_MONTH = date(9999, 12, 1)


def monthly_restatement(mart: LiveMart) -> DataFrame:
    """Compare each month's order count and net revenue at close with their current values.

    A month closes at 00:00 on the second day of the next month. Each row version is assigned a
    validity range of closing months, so history is cleaned in one pass instead of once per month.
    """
    order_month = trunc("order_date", "month")
    closing_month = col("closing")
    orders = (
        _build_validity_ranges(mart, ORDERS, order_month.alias("month_start"))
        .withColumn("closing", explode(array("month_start", lit(_MAX_CLOSING_MONTH))))
        .filter(_is_effective_at(ORDERS, closing_month))
    )
    items = _build_validity_ranges(
        mart, ORDER_ITEMS, "order_id", "total_transaction"
    ).join(_compute_refund_deltas(mart), "order_item_id", "left")
    lines = join_skewed(
        items, orders, "order_id", when=_is_effective_at(ORDER_ITEMS, closing_month)
    )
    cumulative_refunds = aggregate(
        F.filter("refund_steps", lambda delta: delta["month"] <= closing_month),
        to_amount(lit(0)),
        lambda acc, delta: to_amount(acc + delta["change"]),
    )
    net_revenue = col("total_transaction") - coalesce_zero(cumulative_refunds)
    metrics = union_by_name(
        [
            orders.select("month_start", "closing", lit(1).alias("orders")),
            lines.select("month_start", "closing", net_revenue.alias("net")),
        ]
    )
    is_final = closing_month == _MAX_CLOSING_MONTH
    monthly_totals = metrics.groupBy("month_start").agg(
        coalesce_zero(F.sum(when(~is_final, col("orders")))).alias("reported_orders"),
        coalesce_zero(F.sum(when(is_final, col("orders")))).alias("final_orders"),
        to_amount_or_zero(F.sum(when(~is_final, col("net")))).alias("reported_net"),
        to_amount_or_zero(F.sum(when(is_final, col("net")))).alias("final_net"),
    )
    return monthly_totals.withColumn(
        "restated_by", to_amount(col("final_net") - col("reported_net"))
    )


def _build_validity_ranges(
    mart: LiveMart, entity: Entity, *columns: Column | str
) -> DataFrame:
    """Return each row version in effect at any close, with its ``[since, until)`` month range."""
    first_closing_month = trunc(date_sub(to_date("dw_loaded_at"), 1), "month")
    since_col = f"{entity.name}_since"
    until_col = f"{entity.name}_until"
    versions = mart.valid(entity).withColumn(since_col, first_closing_month)
    latest_versions = latest_per_key(versions, [entity.key, since_col], entity.recency)
    next_since = lead(since_col).over(Window.partitionBy(entity.key).orderBy(since_col))
    return latest_versions.select(
        entity.key,
        *columns,
        since_col,
        coalesce(next_since, lit(_OPEN_END_MONTH)).alias(until_col),
    )


def _compute_refund_deltas(mart: LiveMart) -> DataFrame:
    """Collect the net change in refunds per closing month into an array for each returned item."""
    deltas = _build_validity_ranges(
        mart, RETURNS, "order_item_id", "refund"
    ).selectExpr(
        "order_item_id",
        "stack(2, returns_since, refund, returns_until, -refund) AS (month, change)",
    )
    monthly_deltas = deltas.groupBy("order_item_id", "month").agg(
        F.sum("change").alias("change")
    )
    return monthly_deltas.groupBy("order_item_id").agg(
        collect_list(struct("month", "change")).alias("refund_steps")
    )


def _is_effective_at(entity: Entity, as_of: Column) -> Column:
    return (col(f"{entity.name}_since") <= as_of) & (
        as_of < col(f"{entity.name}_until")
    )
