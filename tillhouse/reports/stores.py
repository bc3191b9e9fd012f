"""Store-level reports: sales, labor efficiency, deliveries, top products and revenue anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    first,
    isnotnull,
    unix_date,
    year,
)

from tillhouse.entities import EMPLOYEES, STORES
from tillhouse.functions import tiers
from tillhouse.functions.amounts import (
    to_amount,
    to_amount_or_zero,
    coalesce_zero,
    percent,
    ratio,
)
from tillhouse.functions.masking import ROLE_COLUMN, mask_unless_authorized
from tillhouse.operators.privacy import explode_by_role
from tillhouse.operators.ranking import top_n_per_group, with_single_partition_rank
from tillhouse.plans.mart import Mart
from tillhouse.plans.sales import line_aggregates, order_aggregates
from tillhouse.reports import access

_BASELINE_WINDOW_DAYS = 28
_MIN_BASELINE_DAYS = 7


def labor_efficiency(mart: Mart, roles: Sequence[str]) -> DataFrame:
    """Return revenue per employee and per unit of payroll, masking manager and payroll by role."""
    staff_totals = (
        mart.current(EMPLOYEES)
        .groupBy("store_id")
        .agg(count("*").alias("employees"), F.sum("salary").alias("payroll"))
    )
    stores = _join_store_metrics(
        mart,
        _aggregate_sales_by_store(mart, "net"),
        _aggregate_orders_by_store(mart, "orders"),
        staff_totals,
    )
    stores = stores.withColumn("revenue", to_amount_or_zero("net"))
    authorized_roles = access.LABOR_COST_READERS
    return explode_by_role(
        with_single_partition_rank(stores, "revenue", "revenue_rank"), roles
    ).select(
        ROLE_COLUMN,
        "store_id",
        "city",
        _masked_manager_column(authorized_roles),
        coalesce_zero("employees").alias("active_employees"),
        col("revenue").alias("total_store_revenue"),
        coalesce_zero("orders").alias("total_orders"),
        ratio("revenue", "employees").alias("revenue_per_employee"),
        tiers.labor_efficiency_tier(col("net"), col("employees")).alias(
            "efficiency_tier"
        ),
        "revenue_rank",
        mask_unless_authorized(authorized_roles, col("payroll"), None).alias(
            "total_payroll_cost"
        ),
        mask_unless_authorized(
            authorized_roles, ratio("revenue", "payroll"), None
        ).alias("labor_roi_ratio"),
    )


def store_performance(mart: Mart, roles: Sequence[str]) -> DataFrame:
    """Report revenue, returns, late deliveries, health and rank, masking the manager by role."""
    stores = _join_store_metrics(
        mart,
        _aggregate_sales_by_store(mart, "net", "units", "lines", "returned_lines"),
        _aggregate_orders_by_store(mart, "orders", "late", "resolved"),
    )
    stores = stores.withColumn("net", to_amount_or_zero("net"))
    health_status = tiers.store_health(
        *map(col, ("returned_lines", "lines", "late", "resolved"))
    )
    return explode_by_role(
        with_single_partition_rank(stores, "net", "store_revenue_rank"), roles
    ).select(
        ROLE_COLUMN,
        "store_id",
        "city",
        "pincode",
        _masked_manager_column(access.STORE_MANAGER_READERS),
        col("net").alias("total_revenue"),
        coalesce_zero("units").alias("total_units_sold"),
        coalesce_zero("orders").alias("total_orders"),
        ratio("net", "orders").alias("avg_order_value"),
        percent("returned_lines", "lines").alias("return_rate_pct"),
        percent("late", "resolved").alias("late_shipment_pct"),
        health_status.alias("store_health_status"),
        "store_revenue_rank",
    )


def shipment_performance(mart: Mart, roles: Sequence[str]) -> DataFrame:
    """Return store delivery metrics ranked by late shipment count, masking the manager by role."""
    count_cols = ["orders", "in_transit", "resolved", "delivered", "late"]
    stores = _join_store_metrics(
        mart, _aggregate_orders_by_store(mart, *count_cols)
    ).fillna(0, count_cols)
    return explode_by_role(
        with_single_partition_rank(stores, "late", "bottleneck_severity_rank"), roles
    ).select(
        ROLE_COLUMN,
        "store_id",
        "city",
        "pincode",
        _masked_manager_column(access.DELIVERY_CONTACT_READERS),
        col("orders").alias("total_orders_processed"),
        col("in_transit").alias("active_in_transit_shipments"),
        col("resolved").alias("total_resolved_shipments"),
        col("late").alias("total_late_shipments"),
        percent("delivered", "resolved").alias("on_time_delivery_rate_pct"),
        percent("late", "resolved").alias("late_delivery_rate_pct"),
        tiers.delivery_health(col("late"), col("resolved")).alias(
            "geographic_delivery_health"
        ),
        "bottleneck_severity_rank",
    )


def top_products(mart: Mart, top_n: int = 15) -> DataFrame:
    """Return the top products by net revenue per store and year, with their share of the total."""
    group_cols = ["store_id", "reporting_year"]
    lines = mart.sold_lines().withColumn("reporting_year", year("order_date"))
    # The store subtotal row has a null product_id. It sorts first and passes through the same
    # group limit, so the lines are scanned once and no task processes all of a store's products.
    totals = lines.groupingSets(
        [[*group_cols, "product_id"], group_cols], *group_cols, "product_id"
    ).agg(*line_aggregates())
    sort_order = [isnotnull("product_id"), desc("net"), asc("product_id")]
    ranked = top_n_per_group(totals, group_cols, sort_order, top_n + 1, "row")
    store_net = first("net").over(Window.partitionBy(*group_cols).orderBy("row"))
    ranked_products = ranked.withColumn("store_net", store_net).filter("row > 1")
    return ranked_products.select(
        *group_cols,
        (col("row") - 1).alias("place"),
        "product_id",
        col("net").alias("net_revenue"),
        "units",
        percent("net", "store_net").alias("store_share_pct"),
    )


def revenue_anomalies(mart: Mart) -> DataFrame:
    """Flag daily store revenue that is at least twice or at most half its prior four-week mean."""
    lines = mart.sold_lines().filter(col("order_date") <= mart.today)
    daily_totals = lines.groupBy("store_id", "order_date").agg(*line_aggregates())
    store_window = Window.partitionBy("store_id").orderBy("day_number")
    baseline_window = store_window.rangeBetween(-_BASELINE_WINDOW_DAYS, -1)
    daily_totals = daily_totals.withColumn(
        "day_number", unix_date("order_date")
    ).withColumns(
        {
            "week_net": F.sum("net").over(store_window.rangeBetween(-6, 0)),
            "baseline_net": F.sum("net").over(baseline_window),
            "baseline_days": count("net").over(baseline_window),
        }
    )
    # Comparing sums instead of means keeps the thresholds exact.
    baseline_net = col("baseline_net")
    scaled_net = col("net") * col("baseline_days")
    signal_conditions = {
        "NO_BASELINE": (col("baseline_days") < _MIN_BASELINE_DAYS)
        | (baseline_net <= 0),
        "SPIKE": scaled_net >= baseline_net * 2,
        "DIP": scaled_net * 2 <= baseline_net,
    }
    return daily_totals.select(
        "store_id",
        col("order_date").alias("reporting_date"),
        col("net").alias("net_revenue"),
        to_amount("week_net").alias("rolling_7_day_revenue"),
        "baseline_days",
        ratio("baseline_net", "baseline_days").alias("baseline_revenue"),
        tiers.first_matching_label(signal_conditions, "NORMAL").alias("revenue_signal"),
    )


def _aggregate_sales_by_store(mart: Mart, *metric_cols: str) -> DataFrame:
    per_store = mart.resolve(mart.sold_lines(), STORES).groupBy("store_id")
    return per_store.agg(*line_aggregates()).select("store_id", *metric_cols)


def _aggregate_orders_by_store(mart: Mart, *metric_cols: str) -> DataFrame:
    per_store = mart.resolve(mart.orders(), STORES).groupBy("store_id")
    return per_store.agg(*order_aggregates()).select("store_id", *metric_cols)


def _join_store_metrics(mart: Mart, *metric_dfs: DataFrame) -> DataFrame:
    """Left join each metrics DataFrame to the current stores; unmatched stores get nulls."""
    stores = mart.current(STORES).select("store_id", "city", "pincode", "store_manager")
    for metric_df in metric_dfs:
        stores = stores.join(metric_df, "store_id", "left")
    return stores


def _masked_manager_column(authorized_roles: Sequence[str]) -> Column:
    return mask_unless_authorized(
        authorized_roles, col("store_manager"), access.MASKED
    ).alias("store_manager")
