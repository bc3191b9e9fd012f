"""Entry points that run each analysis on a directory of bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, identity, sketches
from tillhouse.entities import CUSTOMERS, ORDER_ITEMS
from tillhouse.plans.backfill import build_replay_mart


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets."""
    return baskets.compute_association_rules(
        build_replay_mart(spark, data_dir).clean(ORDER_ITEMS)
    )


def product_anchor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's distinct co-purchased product count and PageRank."""
    return baskets.compute_product_pagerank(
        build_replay_mart(spark, data_dir).clean(ORDER_ITEMS)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer id to its resolved identity group."""
    return identity.resolve_customer_identities(
        build_replay_mart(spark, data_dir).clean(CUSTOMERS)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ordering customers per scope and period."""
    return sketches.estimate_active_customers(build_replay_mart(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per store and year."""
    return sketches.estimate_order_value_quantiles(build_replay_mart(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent products in each year's order lines."""
    return sketches.estimate_frequent_products(build_replay_mart(spark, data_dir))
