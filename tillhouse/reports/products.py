"""Sales and returns reports by product, category and supplier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count_distinct, desc, lit, year

from tillhouse.entities import CATEGORIES, PRODUCTS, SUPPLIERS
from tillhouse.functions import tiers
from tillhouse.functions.amounts import (
    to_amount,
    to_amount_or_zero,
    coalesce_zero,
    percent,
    rate_meets_threshold,
    ratio,
)
from tillhouse.operators.ranking import grand_total, with_rank, with_running_sums
from tillhouse.plans.mart import Mart
from tillhouse.plans.sales import line_aggregates


def product_performance(mart: Mart) -> DataFrame:
    """Return revenue, share, selling price, return risk and rank per product, over all versions."""
    product_sales = (
        mart.resolve(mart.sold_lines(), PRODUCTS)
        .groupBy("product_id")
        .agg(*line_aggregates())
    )
    catalog = mart.current(PRODUCTS).select(
        "product_id", "product_name", "product_category", "price"
    )
    products = mart.hold(
        catalog.join(product_sales, "product_id", "left").withColumn(
            "net", to_amount_or_zero("net")
        )
    )
    return with_rank(products, "net", "product_revenue_rank").select(
        "product_id",
        "product_name",
        "product_category",
        col("price").alias("current_catalog_price"),
        coalesce_zero("units").alias("total_units_sold"),
        col("net").alias("total_lifetime_revenue"),
        ratio("net", "units").alias("avg_actual_selling_price"),
        percent("net", grand_total(products, "net")).alias("revenue_contribution_pct"),
        coalesce_zero("returned_lines").alias("total_returns"),
        percent("returned_lines", "lines").alias("return_rate_pct"),
        _return_health().alias("return_health_status"),
        "product_revenue_rank",
    )


def category_analysis(mart: Mart) -> DataFrame:
    """Return revenue, share, return risk and rank per category label as of the sale date."""
    category_label = coalesce("product_category", lit("Unassigned / Orphan SKU"))
    lines = mart.resolve(mart.sold_lines(), PRODUCTS, "product_category")
    category_sales = mart.hold(
        lines.groupBy(category_label.alias("product_category")).agg(*line_aggregates())
    )
    health_status = tiers.category_return_health(col("returned_lines"), col("lines"))
    return with_rank(category_sales, "net", "category_rank").select(
        "product_category",
        col("units").alias("total_units_sold"),
        col("net").alias("total_revenue"),
        percent("net", grand_total(category_sales, "net")).alias(
            "category_revenue_contribution_pct"
        ),
        ratio("net", "units").alias("avg_revenue_per_unit"),
        col("returned_lines").alias("total_returns"),
        percent("returned_lines", "lines").alias("category_return_rate_pct"),
        health_status.alias("category_health_status"),
        "category_rank",
    )


def return_analysis(mart: Mart) -> DataFrame:
    """Summarize refunds for each product with returns, including products not in the catalog."""
    product_sales = mart.sold_lines().groupBy("product_id").agg(*line_aggregates())
    return product_sales.filter("returned_lines > 0").select(
        "product_id",
        col("lines").alias("total_items"),
        col("returned_lines").alias("returned_items"),
        col("gross").alias("gross_revenue"),
        col("refunds").alias("total_refunds"),
        percent("refunds", "gross").alias("refund_pct"),
        percent("returned_lines", "lines").alias("return_rate_pct"),
        _return_health().alias("return_health_status"),
    )


def pareto(mart: Mart) -> DataFrame:
    """Rank products with positive net revenue into ABC classes (A: top 80% of it, B: next 15%)."""
    product_sales = mart.sold_lines().groupBy("product_id").agg(*line_aggregates())
    products_with_revenue = mart.hold(
        product_sales.filter("net > 0").select("product_id", "net")
    )
    ranked = with_running_sums(
        products_with_revenue,
        [desc("net"), asc("product_id")],
        place=lit(1),
        running=col("net"),
    ).withColumn("total", grand_total(products_with_revenue, "net"))
    preceding_revenue = col("running") - col("net")
    class_conditions = {
        "A": ~rate_meets_threshold(preceding_revenue, "total", 80),
        "B": ~rate_meets_threshold(preceding_revenue, "total", 95),
    }
    return ranked.select(
        "product_id",
        "place",
        col("net").alias("net_revenue"),
        to_amount("running").alias("cumulative_revenue"),
        percent("running", "total").alias("cumulative_pct"),
        tiers.first_matching_label(class_conditions, "C").alias("abc_class"),
    )


def category_revenue_as_sold(mart: Mart) -> DataFrame:
    """Return annual revenue by category name as of the sale date and by current category name."""
    lines = mart.resolve(mart.sold_lines(), PRODUCTS, "category_id", how="left")
    lines = mart.as_of_sale(lines, CATEGORIES, "category_name", how="left")
    category_name = coalesce("category_name", lit("Unknown"))
    annual_sales = lines.groupBy(
        year("order_date").alias("reporting_year"),
        category_name.alias("category_at_sale"),
        "product_id",
    ).agg(*line_aggregates())

    with_current_category_id = mart.as_of_today(
        annual_sales, PRODUCTS, "category_id", how="left"
    )
    with_current_category_name = mart.as_of_today(
        with_current_category_id, CATEGORIES, "category_name", how="left"
    )
    return with_current_category_name.groupBy(
        "reporting_year", "category_at_sale", category_name.alias("category_today")
    ).agg(
        F.sum("lines").alias("line_count"),
        F.sum("units").alias("units"),
        to_amount(F.sum("net")).alias("net_revenue"),
    )


def supplier_scorecard(mart: Mart) -> DataFrame:
    """Summarize sales and returns per supplier and country, attributed as of the sale date."""
    lines = mart.resolve(mart.sold_lines(), PRODUCTS, "supplier_id")
    lines = mart.as_of_sale(lines, SUPPLIERS, "country_code", "is_domestic")
    supplier_sales = lines.groupBy("supplier_id", "country_code", "is_domestic").agg(
        count_distinct("product_id").alias("products_sold"), *line_aggregates()
    )
    with_vendor_name = mart.hold(
        mart.as_of_today(supplier_sales, SUPPLIERS, "vendor_name")
    )
    return with_rank(with_vendor_name, "net", "revenue_rank").select(
        "supplier_id",
        "country_code",
        "is_domestic",
        "vendor_name",
        "products_sold",
        col("lines").alias("line_count"),
        "units",
        col("net").alias("net_revenue"),
        "refunds",
        percent("returned_lines", "lines").alias("return_rate_pct"),
        "revenue_rank",
    )


def _return_health() -> Column:
    return tiers.product_return_health(col("returned_lines"), col("lines"))
