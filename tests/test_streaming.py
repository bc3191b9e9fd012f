"""Tests for streaming jobs with out-of-order data, lagging feeds and crashes."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    TODAY,
    assert_matches_sql,
    create_bronze_df,
    collect_sorted_tuples,
)
from tillhouse.entities import ORDER_ITEMS, ORDERS, PAYMENTS, RETURNS, TRANSACTIONS
from tillhouse.operators.cleaning import judge, select_rejected_rows
from tillhouse.sources.history import filter_by_load_time, read_history, read_raw
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import payments, revenue, tables
from tillhouse.streaming.runtime import StreamRuntime, deliver

SPLIT_TIMESTAMP = datetime(2024, 1, 1, 18)


@pytest.fixture
def streams(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), rows_per_file=100)
    return StreamRuntime(warehouse, str(tmp_path / "inbox"), TODAY)


def test_cleaning_handles_out_of_order_rows_and_quarantines_every_invalid_row(
    spark, streams, awkward_dir
):
    raw_df = read_raw(spark, awkward_dir, ORDER_ITEMS)
    for batch_df in raw_df.randomSplit([1.0, 1.0, 1.0], seed=1):
        deliver(batch_df, streams.inbox, ORDER_ITEMS)
        tables.start_cleaning(streams, ORDER_ITEMS).awaitTermination()
    tables.start_cleaning(streams, ORDER_ITEMS).awaitTermination()

    snapshot = streams.warehouse.snapshot()
    assert snapshot.version == 3
    clean_df = snapshot.read("clean_order_items").drop("row_id")
    assert_matches_sql(clean_df, "tillhouse.plans", "silver_order_items", awkward_dir)
    rejected_df = select_rejected_rows(judge(ORDER_ITEMS, raw_df, TODAY))
    assert collect_sorted_tuples(
        snapshot.read("rejected_order_items")
    ) == collect_sorted_tuples(rejected_df)


def test_batch_is_written_exactly_once_on_crash_before_or_after_commit(spark, streams):
    deliver(
        create_bronze_df(spark, PAYMENTS, ("2024-01-01", "1", "1", "5")),
        streams.inbox,
        PAYMENTS,
    )
    calls = []

    def append_and_fail_once(txn, batch_df):
        calls.append(txn.append("log", batch_df))
        if len(calls) == 1:
            raise OSError("executor lost")

    def run_query():
        query = streams.start("log", streams.read(PAYMENTS), append_and_fail_once)
        query.awaitTermination()
        return query.lastProgress.batchId

    with pytest.raises(StreamingQueryException):
        run_query()
    assert run_query() == 0
    # Deleting the checkpoint's commit log makes Spark replay the completed batch.
    for commit_file in Path(streams.warehouse.root, "streams/log/commits").iterdir():
        commit_file.unlink()
    assert run_query() == 0
    assert (len(calls), streams.warehouse.read("log").count()) == (2, 1)


def test_one_job_cleans_all_five_feeds_into_one_warehouse(spark, streams, awkward_dir):
    for since, until in [(SPLIT_TIMESTAMP, None), (None, SPLIT_TIMESTAMP)]:
        for entity, raw_df in read_history(spark, awkward_dir, TRANSACTIONS).items():
            deliver(filter_by_load_time(raw_df, since, until), streams.inbox, entity)
        tables.start_cleaning(streams, *TRANSACTIONS).awaitTermination()
    for entity in TRANSACTIONS:
        clean_df = streams.warehouse.read(entity.clean_table).drop("row_id")
        assert_matches_sql(
            clean_df, "tillhouse.plans", f"silver_{entity.name}", awkward_dir
        )
    with pytest.raises(StreamingQueryException, match="is kept by the job"):
        tables.start_cleaning(streams, PAYMENTS).awaitTermination()


def test_job_fails_when_checkpoint_is_lost_after_first_batch(spark, streams):
    deliver(
        create_bronze_df(spark, PAYMENTS, ("2024-01-01", "1", "1", "5")),
        streams.inbox,
        PAYMENTS,
    )
    tables.start_cleaning(streams, PAYMENTS).awaitTermination()
    shutil.rmtree(Path(streams.warehouse.root, "streams"))
    deliver(
        create_bronze_df(spark, PAYMENTS, ("2024-01-02", "2", "1", "5")),
        streams.inbox,
        PAYMENTS,
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        tables.start_cleaning(streams, PAYMENTS).awaitTermination()


def test_job_fails_on_stale_checkpoint_instead_of_skipping_batches(spark, streams):
    with streams.warehouse.transaction() as txn:
        txn.marks["clean_payments/last_batch"] = 5
    deliver(
        create_bronze_df(spark, PAYMENTS, ("2024-01-01", "1", "1", "5")),
        streams.inbox,
        PAYMENTS,
    )
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        tables.start_cleaning(streams, PAYMENTS).awaitTermination()


def test_running_job_uses_current_date_and_processes_new_files(
    spark, warehouse, tmp_path
):
    runtime = StreamRuntime(
        warehouse, str(tmp_path / "inbox"), trigger={"processingTime": "1 second"}
    )
    query = tables.start_cleaning(runtime, ORDERS)
    try:
        for order_id, day in [("1", f"{date.today():%d-%m-%Y}"), ("2", "01-01-2999")]:
            order = create_bronze_df(
                spark, ORDERS, ("2024-01-01", order_id, "1", "1", day, "")
            )
            deliver(order, runtime.inbox, ORDERS)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(warehouse.read("clean_orders"), "order_id") == [(1,)]
    assert collect_sorted_tuples(warehouse.read("rejected_orders"), "raw.order_id") == [
        ("2",)
    ]


def test_daily_revenue_is_correct_when_child_rows_arrive_before_parents(
    spark, streams, awkward_dir
):
    feeds = read_history(spark, awkward_dir, revenue.FEEDS)
    for entity, since, until in [
        (RETURNS, None, SPLIT_TIMESTAMP),
        (ORDER_ITEMS, None, SPLIT_TIMESTAMP),
        (ORDERS, None, None),
        (ORDER_ITEMS, SPLIT_TIMESTAMP, None),
        (RETURNS, SPLIT_TIMESTAMP, None),
    ]:
        deliver(filter_by_load_time(feeds[entity], since, until), streams.inbox, entity)
        revenue.start_revenue_tiles(streams).awaitTermination()
    daily_revenue = streams.warehouse.read(revenue.TILES_TABLE)
    assert_matches_sql(
        daily_revenue, "tillhouse.streaming", "stream_daily_revenue", awkward_dir
    )


def test_daily_revenue_drops_dates_with_no_remaining_orders(spark, streams):
    for loaded_at, day in [("2024-01-02", "01-01-2024"), ("2024-01-03", "02-01-2024")]:
        deliver(
            create_bronze_df(spark, ORDERS, (loaded_at, "1", "1", "1", day, "")),
            streams.inbox,
            ORDERS,
        )
        revenue.start_revenue_tiles(streams).awaitTermination()
    (row,) = streams.warehouse.read(revenue.TILES_TABLE).collect()
    assert (row.reporting_date.day, row.total_orders, row.net_revenue) == (2, 1, 0)


@pytest.mark.parametrize(
    ("ahead", "behind"), [(ORDERS, PAYMENTS), (PAYMENTS, ORDERS)], ids=repr
)
def test_unpaid_orders_are_independent_of_feed_arrival_order(
    spark, streams, awkward_dir, ahead, behind
):
    feeds = read_history(spark, awkward_dir, payments.FEEDS)
    batches = [
        (ahead, None, None),
        (behind, None, SPLIT_TIMESTAMP),
        (behind, SPLIT_TIMESTAMP, None),
    ]
    for entity, since, until in batches:
        deliver(filter_by_load_time(feeds[entity], since, until), streams.inbox, entity)
        payments.start_unpaid_watch(streams).awaitTermination()
    report = streams.warehouse.read(payments.REPORT_TABLE)
    assert_matches_sql(
        report, "tillhouse.streaming", "stream_unpaid_orders", awkward_dir
    )


def test_close_day_reports_unpaid_orders_when_payment_feed_is_idle(spark, streams):
    order = create_bronze_df(
        spark, ORDERS, ("2024-03-05 06:00", "1", "1", "1", "04-03-2024", "")
    )
    deliver(order, streams.inbox, ORDERS)
    payments.start_unpaid_watch(streams).awaitTermination()
    assert streams.warehouse.read(payments.REPORT_TABLE).isEmpty()
    for _ in range(2):
        with streams.warehouse.transaction() as txn:
            payments.close_day(txn, TODAY)
    report = streams.warehouse.read(payments.REPORT_TABLE)
    assert collect_sorted_tuples(report) == [
        (1, datetime(2024, 3, 5, 6), datetime(2024, 3, 12, 6))
    ]
