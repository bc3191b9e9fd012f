"""Reconcile totals and quantify the data that reports silently exclude."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from tillhouse.entities import ORDER_ITEMS, ORDERS, RETURNS, SHIPMENTS
from tillhouse.functions.amounts import (
    to_amount,
    to_amount_or_zero,
    coalesce_zero,
    percent,
)
from tillhouse.functions.tiers import first_matching_label
from tillhouse.operators.joins import cross_join_aggregates, union_by_name
from tillhouse.plans.calendar import check_calendar
from tillhouse.plans.facts import ORDER_ITEM_FACT, Lookup
from tillhouse.plans.mart import LiveMart, Mart
from tillhouse.plans.sales import line_aggregates, order_aggregates, sold_lines


def compare_lookups(mart: Mart) -> DataFrame:
    """Report the order item fact's totals, dropped items and unresolved keys per lookup mode.

    Both modes are applied to the same DataFrame, so the sales data is read only once.
    """
    lines = sold_lines(*map(mart.clean, (ORDER_ITEMS, ORDERS, RETURNS)), how="left")
    has_order = col("order_date").isNotNull()
    mode_results = []
    for lookup in Lookup:
        unresolved_counts = []
        for dimension in ORDER_ITEM_FACT.dimensions:
            match_column = f"{dimension.singular}_{lookup.value}"
            lines = lookup.apply(mart, lines, dimension, lit(True).alias(match_column))
            unresolved_count = count_if(has_order & isnull(match_column))
            unresolved_counts.append(
                unresolved_count.alias(f"missing_{dimension.singular}")
            )
        mode_results.append(
            struct(
                lit(lookup.value).alias("mode"),
                struct(*unresolved_counts).alias("missing"),
            )
        )

    def sum_sales_amount(column_name: str) -> Column:
        return to_amount(F.sum(when(has_order, col(column_name))))

    totals = lines.agg(
        count_if(has_order).alias("total_items"),
        count_if(~has_order).alias("dropped_items"),
        sum_sales_amount("total_transaction").alias("total_gross_revenue"),
        sum_sales_amount("refund_amount").alias("total_refunds"),
        sum_sales_amount("net_revenue").alias("total_net_revenue"),
        count_if(has_order & col("is_returned")).alias("returned_items"),
        array(*mode_results).alias("modes"),
    )
    return totals.select("*", inline("modes")).select(
        col("mode").alias("lookup_mode"),
        *totals.columns[:-1],
        percent("returned_items", "total_items").alias("return_rate_pct"),
        "missing.*",
    )


def diagnose_unresolved_sales(mart: Mart) -> DataFrame:
    """Summarize failed dimension lookups by cause, with the revenue excluded from reports.

    The cause is UNKNOWN if the ID is not in the dimension, or BEFORE_FIRST_VERSION if the sale
    predates its first version. Lines without a promotion are full-price sales, not failed lookups.
    """
    dimensions = ORDER_ITEM_FACT.dimensions
    foreign_keys = mart.sold_lines().unpivot(
        ["order_date", "net_revenue"],
        [dim.key for dim in dimensions],
        "column_name",
        "id",
    )
    # Pre-aggregate to limit join skew: a hot key is reduced to at most one row per day.
    daily_sales = (
        foreign_keys.dropna()
        .groupBy("column_name", "id", "order_date")
        .agg(count("*").alias("lines"), F.sum("net_revenue").alias("net"))
    )
    load_times = union_by_name(
        mart.changes(dim).select(
            lit(dim.key).alias("column_name"), col(dim.key).alias("id"), "dw_loaded_at"
        )
        for dim in dimensions
    )
    first_versions = load_times.groupBy("column_name", "id").agg(
        to_date(F.min("dw_loaded_at")).alias("since")
    )
    first_version_date = col("since")
    cause_conditions = {
        "UNKNOWN": first_version_date.isNull(),
        "BEFORE_FIRST_VERSION": col("order_date") < first_version_date,
    }
    return (
        daily_sales.join(first_versions, ["column_name", "id"], "left")
        .withColumn("cause", first_matching_label(cause_conditions))
        .dropna(subset="cause")
        .groupBy("column_name", "cause")
        .agg(
            count_distinct("id").alias("id_count"),
            F.sum("lines").alias("line_count"),
            to_amount(F.sum("net")).alias("net_revenue"),
        )
    )


def check_calendar_coverage(mart: Mart) -> DataFrame:
    """Validate the calendar and report days without orders and sales outside the calendar."""
    calendar = mart.calendar().select("calendar_date", lit(True).alias("in_calendar"))
    calendar_date = col("order_date").alias("calendar_date")
    daily_dfs = [
        calendar,
        mart.orders().groupBy(calendar_date).agg(*order_aggregates()),
        mart.sold_lines().groupBy(calendar_date).agg(*line_aggregates()),
    ]
    daily_totals = (
        union_by_name(daily_dfs)
        .groupBy("calendar_date")
        .agg(*(F.max(name).alias(name) for name in ("in_calendar", "orders", "net")))
    )
    is_outside_calendar = col("in_calendar").isNull()
    coverage_stats = daily_totals.agg(
        count_if(~is_outside_calendar & col("orders").isNull()).alias(
            "days_without_orders"
        ),
        coalesce_zero(F.sum(when(is_outside_calendar, col("orders")))).alias(
            "orders_outside"
        ),
        to_amount_or_zero(F.sum(when(is_outside_calendar, col("net")))).alias(
            "net_outside"
        ),
    )
    return cross_join_aggregates(check_calendar(calendar), coverage_stats)


def reconcile_payments(mart: Mart) -> DataFrame:
    """Return orders whose net revenue differs from their payments, with the most likely cause."""
    order_sales = mart.sold_lines().groupBy("order_id").agg(*line_aggregates())
    gross_revenue = col("gross")
    payment_amount = col("payment_amount")
    cause_conditions = {
        "NO_ITEMS": gross_revenue.isNull(),
        "NO_PAYMENT": payment_amount == 0,
        "REFUND_ONLY": payment_amount == gross_revenue,
        "UNDERPAID": payment_amount < gross_revenue,
    }
    orders = mart.orders().join(order_sales, "order_id", "left")
    return orders.select(
        "order_id",
        "order_date",
        to_amount_or_zero(gross_revenue).alias("gross_revenue"),
        to_amount_or_zero("refunds").alias("refunds"),
        to_amount_or_zero("net").alias("net_revenue"),
        payment_amount,
        to_amount(coalesce_zero("net") - payment_amount).alias("variance"),
        first_matching_label(cause_conditions, "OVERPAID").alias("cause"),
    ).filter("variance != 0")


def summarize_shipment_statuses(mart: LiveMart) -> DataFrame:
    """Return status counts and shares for clean shipments and quarantined unknown statuses."""
    layers = {
        "clean": mart.clean(SHIPMENTS),
        "dead_letter": mart.judged(SHIPMENTS).filter(
            "rejection_reason = 'UNKNOWN_STATUS_VALUE'"
        ),
    }
    statuses = union_by_name(
        df.select(lit(layer).alias("layer"), "status") for layer, df in layers.items()
    )
    status_counts = statuses.groupBy("layer", "status").agg(
        count("*").alias("row_count")
    )
    layer_totals = status_counts.groupBy("layer").agg(F.sum("row_count").alias("total"))
    # Broadcast the two layer totals; unknown statuses are free text with unbounded cardinality.
    return status_counts.join(broadcast(layer_totals), "layer").select(
        "layer", "status", "row_count", percent("row_count", "total").alias("share_pct")
    )
