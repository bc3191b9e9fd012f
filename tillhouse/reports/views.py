"""Expose the dashboard reports as named SQL views."""

from __future__ import annotations

from datetime import date

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.masking import ROLE_COLUMN
from tillhouse.plans.mart import StoredMart
from tillhouse.reports import customers, employees, pricing, products, revenue, stores
from tillhouse.sources.warehouse import Snapshot

# No report authorizes this role, so all sensitive columns are masked for it.
PUBLIC_ROLE = "PUBLIC"

OPEN_VIEWS = {
    "v_executive_kpi": revenue.executive_summary,
    "v_annual_revenue": revenue.annual_revenue,
    "v_monthly_revenue": revenue.monthly_revenue,
    "v_daily_revenue_kpi": revenue.daily_revenue,
    "v_product_performance": products.product_performance,
    "v_category_analysis": products.category_analysis,
    "v_return_analysis": products.return_analysis,
    "v_promotional_lift": pricing.promotional_lift,
}
MASKED_VIEWS = {
    "v_customer_lifetime_value": customers.lifetime_value,
    "v_labor_efficiency_kpi": stores.labor_efficiency,
    "v_store_performance": stores.store_performance,
    "v_shipment_performance": stores.shipment_performance,
    "customers_segmentation_vw": customers.age_segments,
    "employees_secure_vw": employees.directory,
}


def register_views(snapshot: Snapshot, today: date, role: str = PUBLIC_ROLE) -> None:
    """Register the reports as session-scoped temporary views, masked for ``role``.

    No data is read until a view is queried. The views are pinned to ``snapshot`` so that
    dashboards get consistent reads; register them again to pick up a later refresh.
    """
    mart = StoredMart(snapshot, today)

    def register_view(name: str) -> None:
        if name in MASKED_VIEWS:
            report = MASKED_VIEWS[name](mart, [role]).drop(ROLE_COLUMN)
        else:
            report = OPEN_VIEWS[name](mart)
        report.createOrReplaceTempView(name)

    map_concurrently(snapshot.spark, register_view, [*OPEN_VIEWS, *MASKED_VIEWS])


def register_tables(snapshot: Snapshot) -> None:
    """Register every stored table as a temporary view. These views are not masked."""
    for name in snapshot.tables:
        snapshot.read(name).createOrReplaceTempView(name)
