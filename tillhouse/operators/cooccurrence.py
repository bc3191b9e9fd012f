"""Exact item co-occurrence statistics, without expanding the largest baskets into pairs.

A basket of n items has n * (n - 1) / 2 pairs, so one wholesale order could dominate the cost.
Only small baskets are therefore expanded into item pairs. Items in exactly the same large baskets
form an equivalence class with one representative, so two identical baskets of any size reduce to
a single class.

Each class's largest baskets are also excluded from pair generation. Their contribution is computed
from their sizes, and by probing them for the candidate pairs generated from other baskets. This is
the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning"
(2006). Nothing is capped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
)

from tillhouse.functions.amounts import coalesce_zero
from tillhouse.operators.joins import join_skewed, union_by_name
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.scratch import materialize

# Up to this size, pairing a basket's items is cheaper than probing it. Results do not depend on it.
SMALL_BASKET_THRESHOLD = 64
# For pair generation, larger baskets are split into blocks of about this many classes.
_BLOCK_SIZE = 256
# Beyond this many iterations, optimizing the plan takes longer than materializing its result.
_ITERATIONS_PER_PLAN = 5
_CLASS_PAIR_COLUMNS = ("item_class", "partner_class")


def build_memberships(df: DataFrame, basket_column: str, item_column: str) -> DataFrame:
    """Build this module's input: distinct ``basket`` and ``item`` rows with the basket ``size``."""
    memberships_df = df.select(
        col(basket_column).alias("basket"), col(item_column).alias("item")
    ).distinct()
    sizes_df = memberships_df.groupBy("basket").agg(count("*").alias("size"))
    return materialize(join_skewed(memberships_df, sizes_df, "basket", "left"))


def find_frequent_pairs(
    memberships_df: DataFrame,
    min_support: int,
    size_threshold: int = SMALL_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the pairs ``item`` < ``partner`` that co-occur in at least ``min_support`` baskets.

    ``shared`` holds the basket count. Each class's ``min_support - 1`` largest baskets are excluded
    from pair generation. If two classes share more than that, the smallest shared basket is
    excluded for neither, so no frequent pair is missed.
    """
    frequent_items_df = (
        memberships_df.groupBy("item").count().filter(col("count") >= min_support)
    )
    memberships_df = materialize(
        join_skewed(memberships_df, frequent_items_df, "item", "left_semi")
    )
    classes_df, large_baskets_df = _build_equivalence_classes(
        memberships_df, size_threshold
    )
    small_counts_df = (
        _generate_small_basket_pairs(memberships_df, size_threshold)
        .filter("item < partner")
        .groupBy("item", "partner")
        .count()
    )
    small_counts_df = _with_classes(small_counts_df, classes_df)
    both_in_large = expr("item_class IS NOT NULL AND partner_class IS NOT NULL")
    small_counts_df = materialize(
        small_counts_df.filter((col("count") >= min_support) | both_in_large)
    )

    candidates_df = (
        small_counts_df.filter(both_in_large)
        .select(*_CLASS_PAIR_COLUMNS)
        .toDF("item", "partner")
    )
    large_counts_df = materialize(
        _count_shared_large_baskets(large_baskets_df, candidates_df, min_support - 1)
    )
    combined_counts_df = _join_on_class_pair(
        small_counts_df, large_counts_df, "left"
    ).select(
        "item", "partner", (col("count") + coalesce_zero("shared")).alias("shared")
    )
    frequent_in_large_df = large_counts_df.filter(col("shared") >= min_support).toDF(
        *_CLASS_PAIR_COLUMNS, "shared"
    )
    for side in ("item", "partner"):
        frequent_in_large_df = join_skewed(
            frequent_in_large_df,
            classes_df.toDF(side, f"{side}_class"),
            f"{side}_class",
        )
    grouped_pairs = union_by_name(
        [combined_counts_df, frequent_in_large_df.filter("item < partner")]
    ).groupBy("item", "partner")
    return grouped_pairs.agg(F.max("shared").alias("shared")).filter(
        col("shared") >= min_support
    )


def count_distinct_partners(
    memberships_df: DataFrame, size_threshold: int = SMALL_BASKET_THRESHOLD
) -> DataFrame:
    """Count the distinct co-occurring items (``partners``) of each ``item`` that has any.

    A class's largest basket is counted from its size. Its other large baskets add the classes
    missing from that basket, and an item's small baskets add the partners not yet counted.
    """
    memberships_df = memberships_df.filter("size > 1")
    classes_df, large_baskets_df = _build_equivalence_classes(
        memberships_df, size_threshold
    )
    largest_df, remaining_df = _split_largest_baskets(large_baskets_df, 1)
    class_pairs_df = _generate_pairs_by_block(remaining_df, large_baskets_df).distinct()
    probes_df = join_skewed(
        class_pairs_df, largest_df.select("item", "basket"), "item", "left"
    )
    extra_pairs_df = _with_membership_flag(
        probes_df, large_baskets_df, "partner"
    ).filter("has_partner IS NULL")
    extra_pairs_df = materialize(extra_pairs_df.select("item", "partner"))

    class_sizes_df = classes_df.groupBy(col("class").alias("partner")).count()
    large_counts_df = union_by_name(
        [
            largest_df.select("item", (col("items") - 1).alias("count")),
            join_skewed(extra_pairs_df, class_sizes_df, "partner", "left"),
        ]
    )
    large_counts_df = large_counts_df.groupBy(col("item").alias("class")).agg(
        F.sum("count").alias("count")
    )

    small_pairs_df = _with_classes(
        _generate_small_basket_pairs(memberships_df, size_threshold)
        .filter("item != partner")
        .distinct(),
        classes_df,
    )
    small_pairs_df = join_skewed(
        small_pairs_df,
        largest_df.selectExpr("item AS item_class", "basket"),
        "item_class",
        "left",
    )
    small_pairs_df = _with_membership_flag(
        small_pairs_df, large_baskets_df, "partner_class"
    ).filter("has_partner_class IS NULL")
    partial_counts = [
        _join_on_class_pair(small_pairs_df, extra_pairs_df, "left_anti").select(
            "item", lit(1).alias("count")
        ),
        join_skewed(classes_df, large_counts_df, "class", "left"),
    ]
    return (
        union_by_name(partial_counts)
        .groupBy("item")
        .agg(F.sum("count").alias("partners"))
    )


def compute_basket_pagerank(
    memberships_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item``, weighting edges by shared basket count.

    Item-to-item edges are never built. Contributions are summed per basket, and each item receives
    its baskets' totals minus its own contributions, so an iteration takes time linear in the number
    of memberships.
    """
    links_df = memberships_df.filter("size > 1")
    items_df = materialize(
        links_df.groupBy("item").agg(
            F.sum(col("size") - 1).alias("weight"), count("*").alias("baskets")
        )
    )
    # Besides its basket groups, each item gets its own group that subtracts its self-contribution.
    # That way an iteration reads the previous scores only once, and the plan grows linearly.
    basket_groups_df = join_skewed(links_df, items_df, "item", "left").selectExpr(
        "item", "weight", "basket AS pool", "false AS private", "1L AS draws"
    )
    self_groups_df = items_df.selectExpr(
        "item", "weight", "item AS pool", "true AS private", "-baskets AS draws"
    )
    groups_df = materialize(union_by_name([basket_groups_df, self_groups_df]))

    uniform_score = 1.0 / max(items_df.count(), 1)
    scores_df = items_df.select("item", lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores_df = materialize(scores_df)
        totals_df = (
            join_skewed(groups_df, scores_df, "item", "left")
            .groupBy("pool", col("private").alias("of_private"))
            .agg(expr("sum(score / weight) AS paid"))
        )
        contributions_df = join_skewed(
            groups_df, totals_df, "pool", "left", when=expr("private = of_private")
        )
        score = (1 - damping) * uniform_score + damping * expr("sum(draws * paid)")
        scores_df = contributions_df.groupBy("item").agg(score.alias("score"))
    return scores_df


def _build_equivalence_classes(
    memberships_df: DataFrame, size_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``class`` of each item in a large basket, and those baskets' memberships by class.

    In the memberships, ``size`` counts a basket's classes and ``items`` its items. An item may have
    too many baskets to collect, so its basket set is fingerprinted with two sums of 64-bit hashes.
    """
    large_baskets_df = memberships_df.filter(col("size") > size_threshold)
    hash_sums = (
        expr(f"sum(CAST(xxhash64({seed}, basket) AS decimal(28, 0)))")
        for seed in (0, 1)
    )
    fingerprints_df = large_baskets_df.groupBy("item").agg(
        concat_ws(":", *hash_sums).alias("baskets")
    )
    representatives_df = fingerprints_df.groupBy("baskets").agg(
        F.min("item").alias("class")
    )
    classes_df = materialize(
        join_skewed(fingerprints_df, representatives_df, "baskets", "left").drop(
            "baskets"
        )
    )

    class_memberships_df = join_skewed(
        large_baskets_df, classes_df.filter("item = class"), "item", "left_semi"
    )
    sizes_df = class_memberships_df.groupBy("basket").agg(count("*").alias("size"))
    class_memberships_df = class_memberships_df.withColumnRenamed("size", "items")
    return classes_df, materialize(
        join_skewed(class_memberships_df, sizes_df, "basket", "left")
    )


def _generate_small_basket_pairs(
    memberships_df: DataFrame, size_threshold: int
) -> DataFrame:
    """Generate all ordered item pairs within each small basket, including self-pairs."""
    grouped_baskets = memberships_df.filter(col("size") <= size_threshold).groupBy(
        "basket"
    )
    items_df = grouped_baskets.agg(collect_list("item").alias("items"))
    items_df = items_df.withColumn("item", explode("items"))
    return items_df.select("item", explode("items").alias("partner"))


def _with_classes(pairs_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Add ``item_class`` and ``partner_class``, null for an item that is in no large basket."""
    for side in ("item", "partner"):
        pairs_df = join_skewed(
            pairs_df, classes_df.toDF(side, f"{side}_class"), side, "left"
        )
    return pairs_df


def _join_on_class_pair(
    pairs_df: DataFrame, class_pairs_df: DataFrame, how: str
) -> DataFrame:
    """Join item pairs to a table whose ``item`` and ``partner`` columns hold their classes."""
    lookup_df = class_pairs_df.withColumnsRenamed(
        {"item": "item_class", "partner": "_other"}
    )
    partner_matches = expr("partner_class = _other")
    return join_skewed(
        pairs_df, lookup_df, "item_class", how, when=partner_matches
    ).drop("_other")


def _count_shared_large_baskets(
    large_baskets_df: DataFrame, candidates_df: DataFrame, num_excluded: int
) -> DataFrame:
    """Count the large baskets ``shared`` by class pairs.

    Covers every pair in ``candidates_df`` and every pair sharing more than ``num_excluded`` baskets.
    """
    largest_df, remaining_df = _split_largest_baskets(large_baskets_df, num_excluded)
    cooccurrences_df = union_by_name(
        [
            _generate_pairs_by_block(remaining_df, remaining_df).withColumn(
                "met", lit(True)
            ),
            candidates_df,
        ]
    )
    pairs_df = cooccurrences_df.groupBy("item", "partner").agg(
        count("met").alias("count")
    )

    excluded_baskets_df = largest_df.groupBy("item").agg(
        collect_list("basket").alias("held")
    )
    pairs_df = join_skewed(pairs_df, excluded_baskets_df, "item", "left")
    pairs_df = join_skewed(
        pairs_df, excluded_baskets_df.toDF("partner", "also_held"), "partner", "left"
    )
    probe_basket = explode_outer(array_union("held", "also_held")).alias("basket")
    probes_df = pairs_df.select("item", "partner", "count", probe_basket)
    flagged_df = _with_membership_flag(
        _with_membership_flag(probes_df, large_baskets_df, "item"),
        large_baskets_df,
        "partner",
    )
    shared_count = F.max("count") + count_if(col("has_item") & col("has_partner"))
    return flagged_df.groupBy("item", "partner").agg(shared_count.alias("shared"))


def _split_largest_baskets(
    large_baskets_df: DataFrame, baskets_per_class: int
) -> tuple[DataFrame, DataFrame]:
    """Split the memberships into each class's largest baskets and the remainder."""
    largest_df = top_n_per_group(
        large_baskets_df, ["item"], [desc("size"), desc("basket")], baskets_per_class
    )
    return largest_df, large_baskets_df.join(
        largest_df, ["basket", "item"], "left_anti"
    )


def _generate_pairs_by_block(items_df: DataFrame, partners_df: DataFrame) -> DataFrame:
    """Pair items with partners in the same basket, using blocks to spread it across tasks."""
    num_blocks = ceil(col("size") / _BLOCK_SIZE)
    block_ids = explode(sequence(lit(0), num_blocks - 1))
    left_df = items_df.select("basket", "item", block_ids.alias("block"))
    right_df = partners_df.select(
        "basket",
        col("item").alias("partner"),
        pmod(F.hash("item"), num_blocks).alias("block"),
    )
    return left_df.join(right_df, ["basket", "block"]).select("item", "partner")


def _with_membership_flag(
    probes_df: DataFrame, memberships_df: DataFrame, column: str
) -> DataFrame:
    """Add ``has_<column>``: true if the row's basket contains the item in ``column``, else null."""
    lookup_df = memberships_df.select(
        "basket", col("item").alias("member"), lit(True).alias(f"has_{column}")
    )
    is_member = col(column) == col("member")
    return join_skewed(probes_df, lookup_df, "basket", "left", when=is_member).drop(
        "member"
    )
