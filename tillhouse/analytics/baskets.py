"""Market basket analysis. A basket is the set of distinct products in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.cooccurrence import (
    compute_basket_pagerank,
    find_frequent_pairs,
    build_memberships,
    count_distinct_partners,
)
from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import materialize


def compute_association_rules(
    order_items_df: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Compute lift and two-way confidence for product pairs in at least ``min_baskets`` baskets."""
    memberships_df = build_memberships(order_items_df, "order_id", "product_id")
    item_counts_df = memberships_df.groupBy("item").count()
    pairs_df = find_frequent_pairs(memberships_df, min_baskets).toDF(
        "product_a", "product_b", "baskets_both"
    )
    pairs_df = join_skewed(
        pairs_df, item_counts_df.toDF("product_a", "baskets_a"), "product_a", "left"
    )
    pairs_df = join_skewed(
        pairs_df, item_counts_df.toDF("product_b", "baskets_b"), "product_b", "left"
    )
    total_baskets = memberships_df.agg(count_distinct("basket")).scalar()
    pair_count = col("baskets_both")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return pairs_df.select(
        "product_a",
        "product_b",
        pair_count,
        count_a,
        count_b,
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        (
            pair_count.cast("double")
            * total_baskets
            / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def compute_product_pagerank(
    order_items_df: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph. Scores sum to 1."""
    memberships_df = build_memberships(order_items_df, "order_id", "product_id")
    partner_counts_df, scores_df = run_concurrently(
        order_items_df.sparkSession,
        lambda: materialize(count_distinct_partners(memberships_df)),
        lambda: compute_basket_pagerank(memberships_df, iterations, damping),
    )
    return partner_counts_df.join(scores_df, "item").toDF(
        "product_id", "partner_count", "anchor_score"
    )
