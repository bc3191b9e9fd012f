"""Recommend products that each customer has not yet purchased.

A product's score is the probability that it is the customer's next non-returned purchase: the
customer's preference for its category times its popularity within that category. Both are
estimated from non-returned order lines, and popularity is weighted by recency. Preferences of
customers with little history are smoothed toward a chain-wide prior.

Product ranking within a category is the same for every customer. The top N unpurchased products
are therefore among the top N + (number purchased) of each category the customer buys from and of
the full catalog. Scoring only those candidates gives the same result as scoring every product.

Most customers have few purchases, so their candidates are generated, scored and ranked within the
customer's partition without a shuffle. Candidates for the rest are distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.entities import CUSTOMERS, PRODUCTS
from tillhouse.functions.amounts import coalesce_zero
from tillhouse.operators.joins import join_skewed, union_by_name
from tillhouse.operators.ranking import grand_total, top_n_per_group, with_running_sums
from tillhouse.plans.mart import Mart
from tillhouse.scratch import materialize

# Weight of the chain-wide prior, as a pseudo-count of purchased products.
PRIOR_PRODUCTS = 4.0
POPULARITY_HALF_LIFE_DAYS = 365
# Popularity uses integer points so that sums are deterministic regardless of aggregation order.
POINTS_PER_SALE = 1000

_WHOLE_CATALOG = "all"
_RANKS_PER_CHUNK = 1000
_FEW_PRODUCTS = 200
_CANDIDATES_PER_TASK = 1_000_000


def recommend_products(mart: Mart, offers: int = 10) -> DataFrame:
    """Return each clean customer's top unpurchased products with rank (``place``) and ``score``."""
    catalog = mart.clean(PRODUCTS).select(
        "product_id",
        coalesce(col("category_id").cast("string"), lit("none")).alias("shelf"),
    )
    purchases = materialize(
        join_skewed(_aggregate_purchases(mart), catalog, "product_id")
    )
    rankings, preferences = run_concurrently(
        purchases.sparkSession,
        lambda: materialize(_rank_products_by_popularity(catalog, purchases)),
        lambda: materialize(
            _compute_category_preferences(
                mart.clean(CUSTOMERS).select("customer_id"), purchases
            )
        ),
    )
    is_low_volume = col("all_bought") <= _FEW_PRODUCTS
    candidates = join_skewed(
        _generate_candidate_ranks(preferences.filter(~is_low_volume), offers),
        rankings,
        "slot",
    )
    unpurchased_dfs = [
        _get_unpurchased_candidates(
            preferences.filter(is_low_volume), rankings, purchases, offers
        ),
        candidates.join(purchases, ["customer_id", "product_id"], "left_anti"),
    ]
    return union_by_name(_select_top_candidates(df, offers) for df in unpurchased_dfs)


def _select_top_candidates(candidates: DataFrame, offers: int) -> DataFrame:
    affinity = col("kept") * col("shelf_share") + PRIOR_PRODUCTS * col("catalog_share")
    # A product can appear in both its category ranking and the catalog-wide ranking. Take the max,
    # since only the category score includes the customer's preference.
    scored = candidates.groupBy("customer_id", "product_id").agg(
        F.max(affinity / (col("all_kept") + PRIOR_PRODUCTS)).alias("score")
    )
    top_n = top_n_per_group(
        scored, ["customer_id"], [desc("score"), asc("product_id")], offers
    )
    return top_n.select("customer_id", "place", "product_id", "score")


def _aggregate_purchases(mart: Mart) -> DataFrame:
    """Sum popularity points per customer and product, and flag pairs with a non-returned line."""
    age_days = datediff(lit(mart.today), "order_date")
    points = ceil(POINTS_PER_SALE * F.pow(0.5, age_days / POPULARITY_HALF_LIFE_DAYS))
    not_returned = ~col("is_returned")
    return (
        mart.sold_lines()
        .groupBy("customer_id", "product_id")
        .agg(
            bool_or(not_returned).alias("is_kept"),
            F.sum(when(not_returned, points)).alias("points"),
        )
    )


def _rank_products_by_popularity(catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rank products by descending popularity, per category and catalog-wide, keyed by ``slot``."""
    product_points = purchases.groupBy("product_id").agg(
        F.sum("points").alias("points")
    )
    popularity = materialize(
        catalog.join(product_points, "product_id", "left").select(
            "product_id",
            (coalesce_zero("points") + 1).alias("appeal"),
            explode(array("shelf", lit(_WHOLE_CATALOG))).alias("shelf"),
        )
    )
    order_by = [asc("shelf"), desc("appeal"), asc("product_id")]
    numbered = with_running_sums(popularity, order_by, number=lit(1))
    category_totals = numbered.groupBy("shelf").agg(
        F.min("number").alias("first_number"), F.sum("appeal").alias("shelf_appeal")
    )
    catalog_total = grand_total(
        popularity.filter(col("shelf") == _WHOLE_CATALOG), "appeal"
    )
    return join_skewed(numbered, category_totals, "shelf", "left").select(
        struct("shelf", (col("number") - col("first_number")).alias("place")).alias(
            "slot"
        ),
        "product_id",
        (col("appeal") / col("shelf_appeal")).alias("shelf_share"),
        (col("appeal") / catalog_total).alias("catalog_share"),
    )


def _compute_category_preferences(
    customers: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Count each customer's purchased and non-returned products, per category and overall."""
    category_counts = purchases.groupBy("customer_id", "shelf").agg(
        count("*").alias("bought"), count_if("is_kept").alias("kept")
    )
    total_counts = purchases.groupBy("customer_id").agg(
        count("*").alias("bought"), count_if("is_kept").alias("all_kept")
    )
    customer_totals = customers.join(total_counts, "customer_id", "left").fillna(0)
    customer_totals = customer_totals.withColumn("all_bought", col("bought"))
    return union_by_name(
        [
            join_skewed(
                category_counts.filter("kept > 0"),
                customer_totals.drop("bought"),
                "customer_id",
            ),
            customer_totals.withColumns({"shelf": lit(_WHOLE_CATALOG), "kept": lit(0)}),
        ]
    )


def _get_unpurchased_candidates(
    preferences: DataFrame, rankings: DataFrame, purchases: DataFrame, offers: int
) -> DataFrame:
    """Return unpurchased candidates for low-volume customers, partitioned by customer."""
    n_candidates = col("bought") + offers
    n_partitions = max(
        (preferences.agg(F.sum(n_candidates)).first()[0] or 0) // _CANDIDATES_PER_TASK
        + 1,
        preferences.sparkSession.sparkContext.defaultParallelism,
    )
    customers = preferences.filter(col("shelf") == _WHOLE_CATALOG).select("customer_id")
    purchased_products = (
        join_skewed(purchases, customers, "customer_id", "left_semi")
        .repartition(n_partitions, "customer_id")
        .groupBy("customer_id")
        .agg(collect_list("product_id").alias("owned"))
    )
    candidate_ranks = (
        preferences.repartition(n_partitions, "customer_id")
        .join(purchased_products.hint("merge"), "customer_id", "left")
        .withColumn("place", explode(sequence(lit(0), n_candidates - 1)))
        .select("customer_id", "kept", "all_kept", "owned", "shelf", "place")
    )
    top_rankings = rankings.filter(col("slot.place") < _FEW_PRODUCTS + offers)
    top_products = materialize(
        top_rankings.select("slot.*", *rankings.drop("slot").columns)
    )
    is_purchased = array_contains("owned", col("product_id")).eqNullSafe(True)
    return candidate_ranks.join(top_products, ["shelf", "place"]).filter(~is_purchased)


def _generate_candidate_ranks(preferences: DataFrame, offers: int) -> DataFrame:
    """Generate the top ``offers + bought`` ranks per category, in chunks to limit array size."""
    last_rank = col("bought") + (offers - 1)
    start = col("start")
    chunks = preferences.withColumn(
        "start", explode(sequence(lit(0), last_rank, lit(_RANKS_PER_CHUNK)))
    )
    ranks = explode(sequence(start, least(start + (_RANKS_PER_CHUNK - 1), last_rank)))
    # Repartition explicitly, or Spark would coalesce this small input before the explode.
    n_partitions = int(
        preferences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = chunks.repartition(n_partitions, "customer_id", "start")
    return repartitioned.withColumn("place", ranks).select(
        "customer_id", "kept", "all_kept", struct("shelf", "place").alias("slot")
    )
