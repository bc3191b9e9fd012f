"""Tests that large-table optimizations preserve results while reducing shuffle and I/O."""

import re
import uuid
from pathlib import Path

import pytest

from tests.support import (
    TODAY,
    assert_matches_sql,
    create_df,
    settings,
    collect_sorted_tuples,
)
from tillhouse.entities import (
    CATEGORIES,
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    RETURNS,
)
from tillhouse.models import recommendations
from tillhouse.operators import sieve
from tillhouse.plans import queries
from tillhouse.plans.cleaning import clean_new_rows
from tillhouse.plans.mart import LiveMart
from tillhouse.reports.revenue import fiscal_rollup
from tillhouse.sources.arrivals import Deliveries
from tillhouse.streaming import revenue


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(sieve, "LARGE_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def shuffled(spark):
    """Yield a function that returns the number of rows shuffled since its last call."""
    spark_context = spark.sparkContext._jsc.sc()
    seen_stage_ids = set()

    def count_shuffled_rows() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stage_ids = {
            stage_id for job in jobs for stage_id in job.stageIds
        } - seen_stage_ids
        seen_stage_ids.update(stage_ids)
        attempts = map(
            spark_context.statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, stage_ids),
        )
        return sum(attempt.shuffleWriteRecords() for attempt in attempts)

    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    yield count_shuffled_rows
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_bitmap_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    matched_keys = [-(2**63), -1, 0, 63, 64, 2**63 - 1]
    unmatched_keys = [None, 1, 62, 65]
    df = create_df(spark, "k long", [(k,) for k in matched_keys + unmatched_keys])
    matched_df, unmatched_df = sieve.split_by_bitmap_filter(
        df, create_df(spark, "k long", [(k,) for k in [*matched_keys, 0, None]])
    )
    assert (collect_sorted_tuples(matched_df), collect_sorted_tuples(unmatched_df)) == (
        [(k,) for k in matched_keys],
        [(k,) for k in unmatched_keys],
    )
    assert [
        split_df.count() for split_df in sieve.split_by_bitmap_filter(df, df.limit(0))
    ] == [0, 10]


def test_sorted_keys_compress_to_under_one_byte_each(spark, warehouse):
    part = warehouse.write("t", spark.range(0, 300_000, 3, 1))
    assert part.rows.groupBy().sum().first()[0] == sum(range(0, 300_000, 3))
    assert (
        sum(file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet"))
        < 100_000
    )


def generate_bronze_df(
    spark, entity, ids, load_date: str = "2024-01-01", **column_exprs: str
):
    """Generate valid bronze rows, filling source columns with ``column_exprs`` SQL or the ID."""
    column_exprs = {
        "order_date": "'01-01-2024'",
        "signup_date": "'01-01-2020'",
    } | column_exprs
    return spark.range(ids.start, ids.stop, ids.step, 2).selectExpr(
        *(
            f"string({column_exprs.get(name, 'id')}) AS {name}"
            for name in entity.columns
        ),
        "'INSERT' AS row_action",
        f"TIMESTAMP_NTZ '{load_date}' AS loaded_at",
        "id AS row_id",
    )


def test_rows_with_unique_keys_are_cleaned_without_shuffle(
    spark, warehouse, as_if_large, uncoalesced
):
    initial_df = generate_bronze_df(spark, PAYMENTS, range(1, 2001))
    corrected_df = generate_bronze_df(
        spark, PAYMENTS, range(7, 8), "2024-01-02", payment_id="'07'", order_id="1"
    )
    invalid_df = generate_bronze_df(
        spark, PAYMENTS, range(9, 10), "2024-01-02", payment_amount="0"
    )
    with warehouse.transaction() as txn:
        feed = Deliveries.of(initial_df, corrected_df, invalid_df, invalid_df)
        (counts,) = clean_new_rows(txn, {PAYMENTS: feed}, TODAY)

    assert (counts.clean_rows, counts.rows_rejected, counts.rows_superseded) == (
        2000,
        2,
        1,
    )
    clean_df = warehouse.read(PAYMENTS.clean_table)
    assert collect_sorted_tuples(
        clean_df.filter("payment_id != order_id"), "payment_id", "order_id"
    ) == [(7, 1)]
    assert collect_sorted_tuples(
        clean_df.groupBy("_metadata.file_name").count(), "count"
    )[-2:] == [(998,), (1000,)]


def test_sparse_upserts_avoid_full_table_shuffle(
    spark, warehouse, as_if_large, shuffled
):
    sparse_keys_df = spark.range(0, 50_000, 100)
    with warehouse.transaction() as txn:
        txn.append("t", spark.range(50_000).selectExpr("id", "0 AS v"))
        for value in (1, 2):
            assert (
                txn.upsert(
                    "t", sparse_keys_df.selectExpr("id", f"{value} AS v"), "id"
                ).inserted
                == 0
            )
        assert (
            collect_sorted_tuples(txn.read_matching("t", sparse_keys_df), "v")
            == [(2,)] * 500
        )
    assert collect_sorted_tuples(warehouse.read("t").groupBy("v").count()) == [
        (0, 49_500),
        (2, 500),
    ]
    assert 0 < shuffled() < 25_000


def test_fiscal_rollup_does_not_aggregate_by_order_or_customer(
    spark, awkward_dir, executed_plan
):
    rollup_df = fiscal_rollup(LiveMart.open(spark, awkward_dir, TODAY))
    assert not re.search(
        r"Aggregate\(keys?=\[[^]]*(customer_id|order_id)", executed_plan(rollup_df)
    )
    assert_matches_sql(
        rollup_df, "tillhouse.reports", "fiscal_revenue_rollup", awkward_dir
    )


def test_transaction_defaults_to_small_splits_and_restores_session_conf(
    spark, warehouse
):
    key = "spark.sql.files.maxPartitionBytes"
    with pytest.raises(ZeroDivisionError), warehouse.transaction():
        assert spark.conf.get(key) == "32m"
        raise ZeroDivisionError
    assert spark.conf.get(key, None) is None
    with settings(spark, {key: "1g"}), warehouse.transaction():
        assert spark.conf.get(key) == "1g"


def test_sparse_batch_updates_tiles_without_shuffling_history(
    spark, warehouse, as_if_large, shuffled
):
    for ids, day, qty in ((range(1, 30_001), 1, "1"), (range(1, 30_001, 200), 2, "3")):
        shuffled()
        batch = {
            e: generate_bronze_df(spark, e, ids, f"2024-01-0{day}", qty=qty)
            for e in revenue.FEEDS
        }
        with warehouse.transaction() as txn:
            revenue.update_tiles(txn, batch, TODAY)
    assert 0 < shuffled() < 20_000
    tiles_df = warehouse.read(revenue.TILES_TABLE)
    assert collect_sorted_tuples(
        tiles_df, "total_orders", "total_units_sold", "net_revenue"
    ) == [(30_000, 30_300, 0)]


def test_recommendations_match_with_and_without_candidate_shuffle(
    spark, awkward_dir, monkeypatch, shuffled
):
    def run_recommendations(product_threshold: int) -> tuple[list, int]:
        monkeypatch.setattr(recommendations, "_FEW_PRODUCTS", product_threshold)
        mart = LiveMart.open(spark, awkward_dir, TODAY)
        return sorted(recommendations.recommend_products(mart).collect()), shuffled()

    (
        (distributed_result, distributed_shuffle_rows),
        (mixed_result, _),
        (local_result, local_shuffle_rows),
    ) = map(run_recommendations, (-1, 3, 200))
    assert distributed_result and distributed_result == mixed_result == local_result
    assert local_shuffle_rows < distributed_shuffle_rows
