"""Sketch estimates stay within their stated error, and graph queries match brute force."""

from collections import Counter, defaultdict

import pytest

from tests.support import TODAY, collect_dicts, run_sql, collect_sorted_tuples
from tillhouse import sqlspec
from tillhouse.analytics import queries
from tillhouse.entities import CUSTOMERS, ORDER_ITEMS
from tillhouse.plans.mart import LiveMart
from tillhouse.quality.queries import bronze_column_profile


@pytest.fixture(params=["empty", "awkward", "sf0.01"])
def data_dir(request):
    if request.param.startswith("sf"):
        return str(request.getfixturevalue("data_root") / request.param)
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.mark.parametrize(
    ("query", "package", "slack"),
    [
        (bronze_column_profile, "quality", 2),
        (queries.approx_active_customers, "analytics", 3),
    ],
)
def test_distinct_counts_are_within_five_percent(
    spark, data_dir, query, package, slack
):
    def by_exact_columns(rows: list[dict]) -> dict[tuple, int]:
        return {tuple(row.values())[:-1]: tuple(row.values())[-1] for row in rows}

    exact = run_sql(sqlspec.statement(f"tillhouse.{package}", query.__name__), data_dir)
    estimated = by_exact_columns(collect_dicts(query(spark, data_dir)))
    assert estimated == pytest.approx(by_exact_columns(exact), rel=0.05, abs=slack)


def test_quantiles_are_actual_values_within_one_percent_of_their_rank(spark, data_dir):
    groups = defaultdict(list)
    orders = LiveMart.open(spark, data_dir, TODAY).orders()
    for order in orders.filter("payment_amount > 0").collect():
        groups[order.store_id, order.order_date.year].append(order.payment_amount)
    for row in queries.approx_order_value_quantiles(spark, data_dir).collect():
        values = groups.pop((row.store_id, row.reporting_year))
        assert row.order_count == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert estimate in values
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)
    assert not groups


def test_frequent_products_include_all_heavy_ones_and_no_light_ones(spark, data_dir):
    lines = LiveMart.open(spark, data_dir, TODAY).sold_lines().collect()
    exact = Counter((line.order_date.year, line.product_id) for line in lines)
    totals = Counter(line.order_date.year for line in lines)
    frequent = queries.approx_frequent_products(spark, data_dir)
    reported = {row[:2]: row[2:] for row in frequent.collect()}
    for (year, product), (estimate, total) in reported.items():
        assert total == totals[year]
        assert (
            exact[year, product]
            >= 0.001 * total
            >= abs(estimate - exact[year, product])
        )
    assert reported.keys() >= {
        key for key, n in exact.items() if n >= 0.002 * totals[key[0]]
    }


def test_identity_groups_equal_repeated_merging(spark, data_dir):
    holders, group_of = defaultdict(set), {}
    for person in LiveMart.open(spark, data_dir, TODAY).clean(CUSTOMERS).collect():
        group_of[person.customer_id] = {person.customer_id}
        if len(set(person.phone_number or "")) > 1:
            holders[person.phone_number].add(person.customer_id)
        if person.customer_name:
            holders[person.dob, person.customer_name.lower()].add(person.customer_id)
    for linked in holders.values():
        merged = set().union(*(group_of[customer] for customer in linked))
        group_of.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (customer, min(group), len(group)) for customer, group in group_of.items()
    )
    assert (
        collect_sorted_tuples(queries.customer_identity_groups(spark, data_dir))
        == expected
    )


def test_anchor_scores_add_up_and_partners_are_counted_exactly(spark, tables_dir):
    baskets = defaultdict(set)
    partners = defaultdict(set)
    for item in LiveMart.open(spark, tables_dir, TODAY).clean(ORDER_ITEMS).collect():
        baskets[item.order_id].add(item.product_id)
    for basket in baskets.values():
        for product in basket:
            partners[product] |= basket - {product}
    anchors = collect_sorted_tuples(queries.product_anchor_rank(spark, tables_dir))
    expected = sorted((product, len(met)) for product, met in partners.items() if met)
    assert [row[:2] for row in anchors] == expected
    assert sum(row[2] for row in anchors) == pytest.approx(1 if anchors else 0)
