"""Chain-wide revenue reports: overall totals, time series and fiscal rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lit,
    unix_date,
)

from tillhouse.entities import CUSTOMERS, PRODUCTS, STORES
from tillhouse.functions.amounts import (
    to_amount,
    to_amount_or_zero,
    growth_percent,
    coalesce_zero,
    percent,
    ratio,
)
from tillhouse.functions.dates import fiscal_quarter, fiscal_year
from tillhouse.functions.tiers import first_matching_label
from tillhouse.operators.joins import cross_join_aggregates, union_by_name
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.plans.mart import Mart
from tillhouse.plans.sales import line_aggregates, order_aggregates


def executive_summary(mart: Mart) -> DataFrame:
    """Return a single row of revenue, basket, return, delivery and payment variance KPIs.

    Delivery rates include only completed shipments, whether on time or late.
    """
    totals = cross_join_aggregates(
        mart.sold_lines().agg(*line_aggregates()),
        mart.orders().agg(*order_aggregates()),
    )
    return totals.select(
        *_revenue_columns(),
        ratio("net", "orders").alias("avg_basket_size"),
        ratio("units", "orders", places=1).alias("avg_items_per_order"),
        percent("returned_lines", "lines").alias("return_rate_pct"),
        percent("delivered", "resolved").alias("true_delivery_success_pct"),
        percent("late", "resolved").alias("late_shipment_pct"),
        col("payments").alias("total_payments_collected"),
        to_amount(col("net") - col("payments")).alias("revenue_vs_payment_variance"),
    )


def annual_revenue(mart: Mart) -> DataFrame:
    """Return revenue per calendar year, with growth over the latest prior year with orders."""
    previous_revenue = lag("net").over(Window.orderBy("calendar_year"))
    return _aggregate_by_period(mart, "calendar_year").select(
        col("calendar_year").alias("reporting_year"),
        *_revenue_columns(),
        ratio("net", "orders").alias("avg_order_value"),
        previous_revenue.alias("previous_year_revenue"),
        growth_percent("net", previous_revenue).alias("yoy_revenue_growth_pct"),
    )


def monthly_revenue(mart: Mart) -> DataFrame:
    """Return revenue per month, with growth over the latest prior month with orders."""
    previous_revenue = lag("net").over(
        Window.orderBy("calendar_year", "calendar_month")
    )
    return _aggregate_by_period(mart, "calendar_year", "calendar_month").select(
        col("calendar_year").alias("reporting_year"),
        col("calendar_month").alias("reporting_month"),
        *_revenue_columns(),
        ratio("net", "orders").alias("avg_order_value"),
        previous_revenue.alias("previous_month_revenue"),
        growth_percent("net", previous_revenue).alias("mom_revenue_growth_pct"),
    )


def daily_revenue(mart: Mart) -> DataFrame:
    """Return daily revenue, a rolling 7-calendar-day sum and growth over the prior trading day."""
    date_window = Window.orderBy("day_number")
    totals = _aggregate_by_period(mart, "calendar_date")
    return totals.withColumn("day_number", unix_date("calendar_date")).select(
        col("calendar_date").alias("reporting_date"),
        *_revenue_columns(),
        ratio("net", "orders").alias("daily_avg_order_value"),
        to_amount(F.sum("net").over(date_window.rangeBetween(-6, 0))).alias(
            "rolling_7_day_revenue"
        ),
        growth_percent("net", lag("net").over(date_window)).alias(
            "dod_revenue_growth_pct"
        ),
    )


def fiscal_rollup(mart: Mart) -> DataFrame:
    """Roll up revenue by fiscal year, quarter and store city, with exact distinct customer counts.

    Distinct orders and customers are counted by flagging their first line in each group. This
    requires two sorts but avoids per-order and per-customer aggregation state.
    """
    order_date = col("order_date")
    group_cols = ("year", "quarter", "city")
    sales = mart.resolve(
        mart.sold_lines().filter(order_date <= mart.today), STORES, "city", how="left"
    )
    lines = sales.withColumns(
        {
            "year": fiscal_year(order_date),
            "quarter": fiscal_quarter(order_date),
            "city": coalesce("city", lit("Unknown")),
        }
    )
    # An order has one date, store and customer, so all its lines share a window partition.
    previous_order = lag("order_id").over(
        Window.partitionBy("customer_id", *group_cols).orderBy("order_id")
    )
    lines = lines.withColumn("previous_order", previous_order)
    # A customer's first lines (one per group, null previous_order) share a window partition.
    # The remaining lines stay distributed to avoid skew.
    customer_window = Window.partitionBy("customer_id", "previous_order").orderBy(
        *group_cols
    )
    lines = lines.withColumns(
        {f"previous_{name}": lag(name).over(customer_window) for name in group_cols[:2]}
    )

    def has_changed(name: str) -> Column:
        return ~col(name).eqNullSafe(col(f"previous_{name}"))

    is_first_line = isnull("previous_order") & isnotnull("customer_id")
    group_totals = lines.groupBy(*group_cols).agg(
        *line_aggregates(),
        expr("count_if(NOT order_id <=> previous_order) AS orders"),
        count_if(is_first_line).alias("new_in_city"),
        count_if(is_first_line & (has_changed("year") | has_changed("quarter"))).alias(
            "new_in_quarter"
        ),
        count_if(is_first_line & has_changed("year")).alias("new_in_year"),
        count_if(is_first_line & isnull("previous_year")).alias("new_in_total"),
    )
    customer_counts = array(
        *(F.sum(f"new_in_{level}") for level in (*reversed(group_cols), "total"))
    )
    rollup_totals = group_totals.rollup(*group_cols).agg(
        to_amount(F.sum("gross")).alias("gross_revenue"),
        to_amount(F.sum("refunds")).alias("refunds"),
        to_amount(F.sum("net")).alias("net_revenue"),
        F.sum("units").alias("units"),
        coalesce_zero(F.sum("orders")).alias("order_count"),
        coalesce_zero(customer_counts[bit_count(grouping_id())]).alias(
            "customer_count"
        ),
    )
    level_conditions = {
        level: col(level).isNotNull() for level in ("city", "quarter", "year")
    }
    return rollup_totals.select(
        first_matching_label(level_conditions, "total").alias("rollup_level"),
        coalesce_zero("year").alias("fiscal_year"),
        coalesce_zero("quarter").alias("fiscal_quarter"),
        coalesce("city", lit("All")).alias("city"),
        *rollup_totals.columns[3:],
    )


def leaderboards(mart: Mart, top_n: int = 15) -> DataFrame:
    """Return the top customers, products and stores by net revenue; ties go to the smaller key."""
    entities = (CUSTOMERS, PRODUCTS, STORES)
    lines = mart.sold_lines()
    for entity in entities:
        lines = mart.resolve(
            lines, entity, col(entity.key).alias(entity.singular), how="left"
        )
    unpivoted = lines.unpivot(
        "net_revenue", [e.singular for e in entities], "board", "business_key"
    )
    # Include keys with no sales, which rank above keys with negative net revenue.
    entity_keys = [
        mart.clean(e).select(
            lit(e.singular).alias("board"), col(e.key).alias("business_key")
        )
        for e in entities
    ]
    totals = (
        union_by_name([unpivoted.dropna(), *entity_keys])
        .groupBy("board", "business_key")
        .agg(to_amount_or_zero(F.sum("net_revenue")).alias("net_revenue"))
    )
    ranked = top_n_per_group(
        totals, ["board"], [desc("net_revenue"), asc("business_key")], top_n
    )
    return ranked.select("board", "place", "business_key", "net_revenue")


def _aggregate_by_period(mart: Mart, *period_cols: str) -> DataFrame:
    """Aggregate totals for each calendar period with orders, excluding sales outside the calendar.

    Lines and orders are aggregated before the join to avoid fan-out. The result has at most one
    row per day, so an unpartitioned window over it is safe.
    """
    calendar_date = col("order_date").alias("calendar_date")
    line_totals = mart.sold_lines().groupBy(calendar_date).agg(*line_aggregates())
    order_totals = mart.orders().groupBy(calendar_date).agg(*order_aggregates())
    daily_totals = order_totals.join(line_totals, "calendar_date", "full").join(
        mart.calendar(), "calendar_date"
    )
    return daily_totals.groupBy(*period_cols).agg(
        *(
            to_amount_or_zero(F.sum(name)).alias(name)
            for name in ("gross", "refunds", "net")
        ),
        *(coalesce_zero(F.sum(name)).alias(name) for name in ("orders", "units")),
    )


def _revenue_columns() -> list[Column]:
    return [
        col("gross").alias("gross_revenue"),
        col("refunds").alias("total_refunds"),
        col("net").alias("net_revenue"),
        col("orders").alias("total_orders"),
        col("units").alias("total_units_sold"),
    ]
