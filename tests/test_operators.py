"""Tests that compare operators with brute-force results on small inputs."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit

from tests.support import TODAY, create_df, collect_sorted_tuples
from tillhouse.operators import cooccurrence
from tillhouse.operators.changes import apply_changes, compute_net_changes
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_skewed, join_as_of, cross_join_aggregates
from tillhouse.operators.privacy import (
    explode_by_role,
    get_privacy_tags,
    alias_with_privacy_tag,
    nullify_pii_columns,
)
from tillhouse.operators.ranking import with_rank, with_running_sums


def test_rank_is_one_plus_count_of_greater_values(spark):
    rng = random.Random(1)
    values = [
        Decimal(scale * rng.randint(-300, 300)) for scale in [0, 1, 1, 1000] * 225
    ]
    ranked = with_rank(
        create_df(spark, "id int, v decimal(18,2)", enumerate(values)), "v", "rank"
    )
    expected = [
        (i, 1 + sum(other > value for other in values))
        for i, value in enumerate(values)
    ]
    assert collect_sorted_tuples(ranked, "id", "rank") == expected


def test_running_sums_continue_across_partitions(spark, uncoalesced):
    rows = [(i, i * 7 % 5) for i in range(500)]
    order_by = [desc("v"), asc("id")]
    result = with_running_sums(
        create_df(spark, "id int, v int", rows), order_by, n=lit(1), s=col("v")
    )
    ids, values = zip(*sorted(rows, key=lambda row: (-row[1], row[0])), strict=True)
    expected = list(zip(range(1, 501), ids, accumulate(values), strict=True))
    assert collect_sorted_tuples(result, "n", "id", "s") == expected


def test_as_of_join_uses_half_open_date_ranges_and_matches_future_dates(spark):
    starts = [
        datetime(2019, 6, 1, 18),
        datetime(2021, 1, 1, 6),
        datetime(2021, 1, 1, 18),
    ]
    ends = [*starts[1:], datetime(9999, 12, 31)]
    versions = create_df(
        spark,
        "name string, effective_start_date timestamp_ntz, effective_end_date timestamp_ntz",
        zip(["old", "brief", "new"], starts, ends, strict=True),
    ).selectExpr("1L AS k", "*")
    expected = [
        (None, date(2022, 1, 1), None),
        (1, date(2019, 5, 31), None),
        (1, date(2019, 6, 1), "old"),
        (1, date(2020, 12, 31), "old"),
        (1, date(2021, 1, 1), "new"),
        (1, date(2031, 1, 1), "new"),
        (2, date(2022, 1, 1), None),
    ]
    sales = create_df(spark, "k bigint, d date", [row[:2] for row in expected])
    joined = join_as_of(
        sales, versions, "k", ["name"], "left", day=col("d"), today=TODAY
    )
    assert collect_sorted_tuples(joined) == expected


def test_join_skewed_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        join_skewed(
            create_df(spark, "k int", []), create_df(spark, "k bigint", []), "k"
        )


def test_cross_join_aggregates_preserves_null_totals(spark):
    empty_df = create_df(spark, "v int", [])
    assert collect_sorted_tuples(
        cross_join_aggregates(empty_df.agg(F.sum("v")), empty_df.agg(F.count("v")))
    ) == [(None, 0)]


def test_applying_net_changes_reproduces_target_snapshot(spark):
    before = create_df(spark, "k int, v string", [(1, None), (2, None), (3, "gone")])
    after = create_df(spark, "k int, v string", [(1, None), (2, "set"), (4, None)])
    changes = compute_net_changes(before, after, "k")
    assert collect_sorted_tuples(changes) == [
        ("DELETE", False, 3, "gone"),
        ("DELETE", True, 2, None),
        ("INSERT", False, 4, None),
        ("INSERT", True, 2, "set"),
    ]
    assert collect_sorted_tuples(
        apply_changes(before, changes, "k")
    ) == collect_sorted_tuples(after)


def test_privacy_tag_enables_column_masking(spark):
    df = create_df(spark, "id int, city string", [(1, "Thilekot")])
    tagged = df.select(
        "id", alias_with_privacy_tag(col("city"), "city", "PII:SENSITIVE")
    )
    assert get_privacy_tags(tagged) == {"city": "PII:SENSITIVE"}
    assert collect_sorted_tuples(nullify_pii_columns(df)) == [(1, "Thilekot")]
    assert collect_sorted_tuples(nullify_pii_columns(tagged)) == [(1, None)]


@pytest.mark.parametrize("roles", [[], "HR_ROLE"])
def test_explode_by_role_requires_non_empty_role_list(spark, roles):
    with pytest.raises(ValueError, match="role"):
        explode_by_role(create_df(spark, "id int", []), roles)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(900, 990)),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    edges += [(700, 700), (-5, 701), (701, -5)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(group)) for node, group in components.items() if node > min(group)
    )
    assert (
        collect_sorted_tuples(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


@pytest.fixture(scope="module")
def baskets():
    """Generate many small baskets and a few large, overlapping ones that span multiple blocks."""
    rng = random.Random(3)
    small_baskets = [rng.choices(range(40), k=rng.randint(1, 5)) for _ in range(300)]
    large_baskets = [
        rng.sample(range(330), size) for size in (20, 20, 60, 270, 280, 300)
    ]
    return [*small_baskets, *large_baskets, [999]]


@pytest.fixture(scope="module")
def members(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return cooccurrence.build_memberships(
        create_df(spark, "b bigint, i bigint", rows), "b", "i"
    )


@pytest.fixture(scope="module")
def shared(baskets):
    return Counter(pair for basket in baskets for pair in permutations(set(basket), 2))


@pytest.mark.parametrize(("min_baskets", "small"), [(3, 16), (3, 0), (1, 16), (5, 3)])
def test_frequent_pairs_are_exact_for_any_basket_size_threshold(
    members, shared, min_baskets, small
):
    expected = sorted(
        (a, b, n) for (a, b), n in shared.items() if a < b and n >= min_baskets
    )
    assert (
        collect_sorted_tuples(
            cooccurrence.find_frequent_pairs(members, min_baskets, small)
        )
        == expected
    )


@pytest.mark.parametrize("small", [0, 16])
def test_partner_counts_are_exact_for_any_basket_size_threshold(members, shared, small):
    expected = sorted(Counter(item for item, _ in shared).items())
    assert (
        collect_sorted_tuples(cooccurrence.count_distinct_partners(members, small))
        == expected
    )


def test_basket_pagerank_matches_pairwise_pagerank(members, shared):
    out_weights = Counter()
    for (item, _), count in shared.items():
        out_weights[item] += count
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(10):
        contributions = defaultdict(float)
        for (src, dst), count in shared.items():
            contributions[dst] += scores[src] * count / out_weights[src]
        scores = {
            item: 0.15 / len(out_weights) + 0.85 * contributions[item]
            for item in out_weights
        }
    ranked = cooccurrence.compute_basket_pagerank(members, 10, 0.85)
    assert dict(collect_sorted_tuples(ranked)) == pytest.approx(scores, rel=1e-9)
