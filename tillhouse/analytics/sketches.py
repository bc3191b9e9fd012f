"""Approximate aggregations using mergeable sketches whose size is independent of group size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    year,
)

from tillhouse.functions.amounts import to_amount
from tillhouse.plans.mart import Mart

# 2^14 HyperLogLog registers keep the standard error of a distinct count under 1%.
_DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Counters per top-k candidate. This keeps the error below a fifth of the threshold.
_COUNTERS_PER_CANDIDATE = 20


def estimate_active_customers(mart: Mart) -> DataFrame:
    """Count orders and estimate distinct customers per store and chain, by month, year and overall.

    One HyperLogLog sketch is built per store and month. Rollups merge those sketches, so a
    customer who appears in several of them is counted only once.
    """
    monthly_sketches_df = (
        mart.orders()
        .groupBy("store_id", trunc("order_date", "month").alias("month"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", _DISTINCT_PRECISION).alias("customers"),
        )
    )
    scopes = array(col("store_id").cast("string"), lit("chain"))
    iso_date = col("month").cast("string")
    periods = array(iso_date.substr(1, 7), iso_date.substr(1, 4), lit("all"))
    return (
        monthly_sketches_df.withColumn("scope", explode(scopes))
        .withColumn("period", explode(periods))
        .groupBy("scope", "period")
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def estimate_order_value_quantiles(mart: Mart) -> DataFrame:
    """Compute exact min/max and approximate quantiles of paid order values per store and year."""
    order_value = col("payment_amount")
    paid_orders_df = mart.orders().filter(order_value > 0)
    quantiles = percentile_approx(
        order_value, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return paid_orders_df.groupBy(
        "store_id", year("order_date").alias("reporting_year")
    ).agg(
        count("*").alias("order_count"),
        F.min(order_value).alias("min_value"),
        *(
            to_amount(quantiles[index]).alias(name)
            for index, name in enumerate(_QUANTILES)
        ),
        F.max(order_value).alias("max_value"),
    )


def estimate_frequent_products(mart: Mart, min_share: float = 0.0015) -> DataFrame:
    """Return products whose estimated share of a year's sold lines is at least ``min_share``."""
    num_candidates = math.ceil(1.5 / min_share)
    top_k = expr(
        f"approx_top_k(product_id, {num_candidates}, {num_candidates * _COUNTERS_PER_CANDIDATE})"
    )
    yearly_df = (
        mart.sold_lines()
        .groupBy(year("order_date").alias("reporting_year"))
        .agg(top_k.alias("frequent"), count("*").alias("total_lines"))
    )
    candidates_df = yearly_df.select(
        "reporting_year",
        inline("frequent").alias("product_id", "approx_lines"),
        "total_lines",
    )
    return candidates_df.filter(col("approx_lines") >= col("total_lines") * min_share)
