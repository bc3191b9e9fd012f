"""Entry points that compute each report from a directory of bronze tables, without a warehouse.

Masked reports run for one authorized and one unauthorized role, to show unmasked and masked output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.backfill import build_replay_mart
from tillhouse.reports import (
    customers,
    employees,
    pricing,
    products,
    restatement,
    revenue,
    stores,
)


def kpi_executive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of revenue, baskets, returns, delivery and payments."""
    return revenue.executive_summary(build_replay_mart(spark, data_dir))


def kpi_annual_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and growth per year."""
    return revenue.annual_revenue(build_replay_mart(spark, data_dir))


def kpi_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and growth per month."""
    return revenue.monthly_revenue(build_replay_mart(spark, data_dir))


def kpi_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, rolling weekly metrics and growth per trading day."""
    return revenue.daily_revenue(build_replay_mart(spark, data_dir))


def fiscal_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by fiscal year, quarter and city, with subtotals."""
    return revenue.fiscal_rollup(build_replay_mart(spark, data_dir))


def revenue_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 customers, products and stores."""
    return revenue.leaderboards(build_replay_mart(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's metrics at month-end close with their current values."""
    return restatement.monthly_restatement(build_replay_mart(spark, data_dir))


def kpi_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, return risk and rank per product."""
    return products.product_performance(build_replay_mart(spark, data_dir))


def kpi_category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, return risk and rank per category label."""
    return products.category_analysis(build_replay_mart(spark, data_dir))


def kpi_return_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returned lines and refunds per product."""
    return products.return_analysis(build_replay_mart(spark, data_dir))


def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, with cumulative share and ABC class."""
    return products.pareto(build_replay_mart(spark, data_dir))


def category_revenue_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category name as of the sale date and by current category name."""
    return products.category_revenue_as_sold(build_replay_mart(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, returns and rank per supplier and country."""
    return products.supplier_scorecard(build_replay_mart(spark, data_dir))


def kpi_promotional_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promotion with the full-price baseline."""
    return pricing.promotional_lift(build_replay_mart(spark, data_dir))


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare paid prices with catalog prices, by tier."""
    return pricing.price_realization(build_replay_mart(spark, data_dir))


def discount_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental units per percentage point of discount, by category."""
    return pricing.discount_response(build_replay_mart(spark, data_dir))


def kpi_labor_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's revenue per employee and payroll for the finance and marketing roles."""
    roles = ["FINANCE_ROLE", "MARKETING_ROLE"]
    return stores.labor_efficiency(build_replay_mart(spark, data_dir), roles)


def kpi_store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and health status per store for the HR and finance roles."""
    roles = ["HR_ROLE", "FINANCE_ROLE"]
    return stores.store_performance(build_replay_mart(spark, data_dir), roles)


def kpi_shipment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery performance per store for the logistics and HR roles."""
    roles = ["LOGISTICS_ROLE", "HR_ROLE"]
    return stores.shipment_performance(build_replay_mart(spark, data_dir), roles)


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products per store and year."""
    return stores.top_products(build_replay_mart(spark, data_dir))


def store_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store, with dips and spikes flagged."""
    return stores.revenue_anomalies(build_replay_mart(spark, data_dir))


def kpi_customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, tier and rank per customer for the marketing and HR roles."""
    roles = ["MARKETING_ROLE", "HR_ROLE"]
    return customers.lifetime_value(build_replay_mart(spark, data_dir), roles)


def secure_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with their age segments for the compliance and marketing roles."""
    roles = ["COMPLIANCE_ROLE", "MARKETING_ROLE"]
    return customers.age_segments(build_replay_mart(spark, data_dir), roles)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers and payments by sign-up month and tenure."""
    return customers.cohort_retention(build_replay_mart(spark, data_dir))


def secure_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee directory for the HR and manager roles."""
    return employees.directory(
        build_replay_mart(spark, data_dir), ["HR_ROLE", "MANAGER_ROLE"]
    )


def employee_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every employee change with its change type and changed columns."""
    return employees.change_audit(build_replay_mart(spark, data_dir))


def month_end_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount and payroll per store and month end."""
    return employees.month_end_payroll(build_replay_mart(spark, data_dir))
