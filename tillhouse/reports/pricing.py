"""Pricing reports: promotional lift, price realization and discount response."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tillhouse.entities import PRODUCTS, PROMOTIONS
from tillhouse.functions.amounts import coalesce_zero, percent, ratio, to_wide_decimal
from tillhouse.operators.ranking import with_single_partition_rank
from tillhouse.plans.mart import Mart
from tillhouse.plans.sales import line_aggregates


def promotional_lift(mart: Mart) -> DataFrame:
    """Compare unit prices with the full-price baseline, with one row per promotion and discount.

    The baseline covers all lines with no matching promotion, including unknown promotion IDs.
    """
    lines = mart.resolve(
        mart.sold_lines(), PROMOTIONS, "discount", "discount_tier", how="left"
    )
    matched_promotion_id = when(col("discount").isNotNull(), col("promotion_id")).alias(
        "promotion_id"
    )
    sales_by_promotion = lines.groupBy(
        matched_promotion_id, "discount", "discount_tier"
    ).agg(*line_aggregates())
    global_window = Window.partitionBy()
    baseline_price = F.max(when(isnull("discount"), ratio("gross", "units"))).over(
        global_window
    )
    promoted_sales = sales_by_promotion.withColumn("baseline", baseline_price).filter(
        "discount IS NOT NULL"
    )

    ranked = with_single_partition_rank(promoted_sales, "net", "promotion_rank")
    revenue_lift = col("gross") - col("baseline") * col("units")
    return ranked.withColumn("promoted_net", F.sum("net").over(global_window)).select(
        "promotion_id",
        col("discount").alias("discount_percent"),
        "discount_tier",
        col("units").alias("total_promoted_units"),
        col("lines").alias("total_promoted_transactions"),
        col("gross").alias("gross_revenue_driven"),
        col("net").alias("net_revenue_driven"),
        ratio("gross", "units").alias("avg_promoted_per_unit"),
        col("baseline").alias("avg_baseline_per_unit"),
        ratio(revenue_lift, "units").alias("lift_per_unit_vs_baseline"),
        percent("returned_lines", "lines").alias("promoted_return_rate_pct"),
        percent("net", "promoted_net").alias("promo_revenue_contribution_pct"),
        "promotion_rank",
    )


def price_realization(mart: Mart) -> DataFrame:
    """Compute the markdown from the catalog price on the sale date, by price and discount tier.

    A line is off-price if its total differs from the discounted list value by more than one cent.
    """
    lines = mart.resolve(mart.sold_lines(), PRODUCTS, "price", "price_tier")
    lines = mart.resolve(lines, PROMOTIONS, "discount", "discount_tier", how="left")
    list_value = col("qty") * col("price")
    variance_cents = col("total_transaction") * 100 - list_value * (
        100 - coalesce_zero("discount")
    )
    discount_tier = coalesce("discount_tier", lit("No Promotion")).alias(
        "discount_tier"
    )
    sales_by_tier = lines.groupBy("price_tier", discount_tier).agg(
        *line_aggregates(),
        to_wide_decimal(F.sum(list_value)).alias("list_value"),
        count_if(F.abs(variance_cents) > 1).alias("off_price_lines"),
    )
    return sales_by_tier.select(
        "price_tier",
        "discount_tier",
        col("lines").alias("line_count"),
        "units",
        col("gross").alias("gross_revenue"),
        "list_value",
        percent(col("list_value") - col("gross"), "list_value").alias("markdown_pct"),
        "off_price_lines",
    )


def discount_response(mart: Mart) -> DataFrame:
    """Fit a least-squares regression of units per line on discount percentage for each category."""
    lines = mart.resolve(mart.sold_lines(), PRODUCTS, "category_id").dropna(
        subset="category_id"
    )
    lines = mart.resolve(lines, PROMOTIONS, "discount", how="left")
    units = col("qty")
    discount = coalesce_zero("discount")
    discount_varies = F.min(discount) < F.max(discount)
    both_vary = discount_varies & (F.min(units) < F.max(units))
    return lines.groupBy("category_id").agg(
        count("*").alias("line_count"),
        when(discount_varies, regr_intercept(units, discount)).alias("base_units"),
        when(discount_varies, regr_slope(units, discount)).alias("units_per_point"),
        when(both_vary, regr_r2(units, discount)).alias("r_squared"),
    )
