"""Tests for incremental stages under arbitrary batch boundaries, reruns and partial failures."""

from datetime import date, datetime

import pytest

from tests.awkward_history import LOAD_TIMESTAMPS
from tests.support import (
    TODAY,
    assert_matches_sql,
    create_feed,
    create_df,
    create_bronze_df,
    collect_sorted_tuples,
)
from tillhouse.entities import (
    CATEGORIES,
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PAYMENTS,
    SHIPMENTS,
)
from tillhouse.errors import LateDataError
from tillhouse.operators.privacy import get_privacy_tags, alias_with_privacy_tag
from tillhouse.operators.versions import VALIDITY_COLUMNS
from tillhouse.plans import change_feed
from tillhouse.plans.approvals import approve_statuses
from tillhouse.plans.calendar import check_calendar, refresh_calendar
from tillhouse.plans.cleaning import clean_new_rows, get_cleaning_backlog
from tillhouse.plans.dimensions import refresh_dimensions
from tillhouse.plans.mart import LiveMart
from tillhouse.plans.quarantine import replay_dead_letters
from tillhouse.quality.governance import build_privacy_catalog, publish_analyst_copies
from tillhouse.quality.timelines import check_timelines
from tillhouse.sources.arrivals import Deliveries
from tillhouse.sources.history import (
    build_folder_feeds,
    read_history,
    build_replay_feeds,
)
from tillhouse.sources.warehouse import Warehouse


def test_incremental_runs_match_full_load(spark, tmp_path, awkward_dir):
    warehouse = Warehouse(spark, str(tmp_path), rows_per_file=30)
    feeds = read_history(spark, awkward_dir, [ORDERS, CUSTOMERS])
    cutoffs = [
        LOAD_TIMESTAMPS[0],
        LOAD_TIMESTAMPS[3],
        LOAD_TIMESTAMPS[7],
        LOAD_TIMESTAMPS[8],
        None,
    ]
    previous_keys = set()
    for run_no in range(1, 7):
        with warehouse.transaction() as txn:
            clean_new_rows(txn, build_replay_feeds(feeds, cutoffs[:run_no]), TODAY)
            refresh_dimensions(txn, [CUSTOMERS])
        versions = warehouse.read("dim_customers")
        keys = set(
            collect_sorted_tuples(
                versions, "customer_sk", "customer_id", "effective_start_date"
            )
        )
        assert keys >= previous_keys
        assert len({key[0] for key in keys} - {None}) == versions.count()
        previous_keys = keys

    snapshot = warehouse.snapshot()
    assert snapshot.version == 5
    versions = versions.drop("dw_loaded_at")
    assert_matches_sql(versions, "tillhouse.plans", "dim_customers", awkward_dir)
    for entity in feeds:
        clean_df = snapshot.read(entity.clean_table).drop("row_id")
        assert_matches_sql(
            clean_df, "tillhouse.plans", f"silver_{entity.name}", awkward_dir
        )
    assert all(
        snapshot.read(name).count() == snapshot.row_count(name)
        for name in snapshot.tables
    )
    for table in ("clean_customers", "dim_customers"):
        assert get_privacy_tags(snapshot.read(table)) == CUSTOMERS.personal


def test_correction_overwrites_only_current_version_and_preserves_signup_date(
    spark, warehouse
):
    # Synthetic customer data.
    raw_df = create_bronze_df(
        spark,
        CUSTOMERS,
        (
            "2024-01-01",
            "7",
            "thilekot",
            "01-01-2020",
            "Ana",
            "01-01-1990",
            "5550100001",
            "Lane 1",
        ),
        (
            "2024-02-01",
            "07",
            "THILEKOT",
            "02-02-2020",
            "Anna",
            "01-01-1990",
            None,
            "Lane  1",
        ),
        (
            "2024-03-01",
            "7.0",
            "Thilekot",
            "03-03-2020",
            "Anne",
            "01-01-1990",
            None,
            "NA",
        ),
    )
    with warehouse.transaction() as txn:
        clean_new_rows(txn, {CUSTOMERS: Deliveries.of(raw_df)}, TODAY)
        (counts,) = refresh_dimensions(txn, [CUSTOMERS])
    columns = [
        "effective_end_date",
        "signup_date",
        "customer_name",
        "phone_number",
        "address",
    ]
    assert collect_sorted_tuples(warehouse.read("dim_customers"), *columns) == [
        (datetime(2024, 3, 1), date(2020, 1, 1), "Anna", None, "Lane 1"),
        (datetime(9999, 12, 31), date(2020, 3, 3), "Anne", None, None),
    ]
    assert (counts.new_keys, counts.versions_opened, counts.versions_closed) == (
        1,
        2,
        1,
    )


def test_dead_letter_replay_is_idempotent_and_preserves_newer_rows(spark, warehouse):
    raw_df = create_bronze_df(
        spark,
        SHIPMENTS,
        ("2024-01-01", "1", "1", "cancelled"),
        ("2024-01-02", "1", "1", "shipped"),
        ("2024-01-01", "2", "2", "shipped"),
        ("2024-01-02", "2", "2", " Cancelled"),
        ("2024-01-02", "3", "3", "lost"),
    )
    with warehouse.transaction() as txn:
        clean_new_rows(txn, {SHIPMENTS: Deliveries.of(raw_df)}, TODAY)
        approve_statuses(txn, ["cancelled"])
    for expected_count in (2, 0):
        with warehouse.transaction() as txn:
            released = replay_dead_letters(txn, SHIPMENTS, TODAY)
        assert released.count() == expected_count
        shipments = warehouse.read("clean_shipments")
        assert collect_sorted_tuples(shipments, "shipment_id", "status") == [
            (1, "SHIPPED"),
            (2, "CANCELLED"),
        ]
        assert collect_sorted_tuples(
            warehouse.read("rejected_shipments"), "raw.status"
        ) == [("lost",)]

    next_batch = create_bronze_df(
        spark, SHIPMENTS, ("2024-01-03", "1", "1", "cancelled")
    )
    with Warehouse(spark, warehouse.root).transaction() as txn:
        (counts,) = clean_new_rows(
            txn, {SHIPMENTS: Deliveries.of(raw_df, next_batch)}, TODAY
        )
    assert (counts.keys_updated, counts.rows_rejected) == (1, 0)


def test_change_feed_publishing_is_idempotent(spark, warehouse):
    feed = Deliveries.of(
        create_bronze_df(spark, PAYMENTS, ("2024-01-01", "1", "1", "5"))
    )
    for run_no, expected_count in enumerate([1, 0]):
        with warehouse.transaction() as txn:
            assert (
                change_feed.publish_changes(txn, PAYMENTS, feed, TODAY, run_no)
                == expected_count
            )


def test_late_file_appears_in_backlog_and_is_cleaned_exactly_once(
    spark, warehouse, tmp_path
):
    feeds = build_folder_feeds(str(tmp_path), [PAYMENTS])

    def write_and_clean(*rows) -> int:
        create_bronze_df(spark, PAYMENTS, *rows).write.parquet(
            f"{tmp_path}/raw_payments.parquet", "append"
        )
        backlog = get_cleaning_backlog(warehouse.snapshot(), feeds).first()
        with warehouse.transaction() as txn:
            (counts,) = clean_new_rows(txn, feeds, TODAY)
        assert backlog.pending_rows == counts.rows_read
        assert backlog.refresh_due == counts.had_new_rows
        return counts.rows_read

    assert write_and_clean(("2024-02-01", "1", "1", "20")) == 1
    late_rows = [("2024-02-01", "2", "2", "5"), ("2024-01-01", "1", "1", "10")]
    late_rows.append(("2024-01-01", "", "", ""))
    assert (write_and_clean(*late_rows), write_and_clean()) == (3, 0)
    clean_df = warehouse.read("clean_payments")
    assert collect_sorted_tuples(clean_df, "payment_id", "payment_amount") == [
        (1, 20),
        (2, 5),
    ]
    assert warehouse.read("rejected_payments").count() == 1


def test_late_master_data_is_merged_or_raises(spark, warehouse):
    first_batch = [("2024-01-01", "1", "Tea"), ("2024-03-01", "1", "Teas")]
    compatible_batch = [first_batch[0], ("2024-01-01", "2", "Pots")]
    for batches in ([first_batch], [first_batch, compatible_batch]):
        with warehouse.transaction() as txn:
            clean_new_rows(txn, create_feed(spark, CATEGORIES, *batches), TODAY)
            (counts,) = refresh_dimensions(txn, [CATEGORIES])
    assert (counts.new_keys, counts.total_rows) == (1, 3)
    out_of_order_feed = create_feed(
        spark, CATEGORIES, first_batch, compatible_batch, [("2024-02-01", "1", "Chai")]
    )
    with pytest.raises(
        LateDataError, match="category_id 1"
    ), warehouse.transaction() as txn:
        clean_new_rows(txn, out_of_order_feed, TODAY)


def test_calendar_start_tracks_earliest_order_date_in_both_directions(spark, warehouse):
    batches = []
    for order_id, day, first_day in [
        (1, 20, 20),
        (2, 10, 10),
        (1, 25, 10),
        (2, 28, 25),
    ]:
        loaded_at = f"2024-08-0{len(batches) + 1}"
        batches.append([(loaded_at, str(order_id), "1", "1", f"{day}-07-2024", "")])
        with warehouse.transaction() as txn:
            clean_new_rows(txn, create_feed(spark, ORDERS, *batches), TODAY)
            refresh_calendar(txn, TODAY)
        assert collect_sorted_tuples(warehouse.read("dim_date"), "calendar_date")[
            0
        ] == (
            date(2024, 7, first_day),
        )


def test_mart_uses_current_date_unless_overridden(spark, tmp_path):
    order = create_bronze_df(
        spark, ORDERS, ("2025-03-02", "1", "1", "1", f"{date.today():%d-%m-%Y}", "")
    )
    order.write.parquet(f"{tmp_path}/raw_orders.parquet")
    assert LiveMart.open(spark, str(tmp_path)).clean(ORDERS).count() == 1
    assert LiveMart.open(spark, str(tmp_path), TODAY).clean(ORDERS).count() == 0


def test_tagged_column_is_masked_in_analyst_copy(spark, warehouse):
    # Synthetic customer data.
    row = (
        "2024-01-01",
        "7",
        "thilekot",
        "01-01-2020",
        "Ana",
        "01-01-1990",
        None,
        "Lane 1",
    )
    with warehouse.transaction() as txn:
        clean_new_rows(txn, create_feed(spark, CUSTOMERS, [row]), TODAY)
        clean_df = txn.read("clean_customers")
        other_columns = (name for name in clean_df.columns if name != "city")
        txn.replace(
            "clean_customers",
            clean_df.select(
                *other_columns, alias_with_privacy_tag(clean_df.city, "city", "PII:NEW")
            ),
        )
        publish_analyst_copies(txn, [CUSTOMERS])
    catalog_df = build_privacy_catalog(warehouse.snapshot(), [CUSTOMERS])
    catalog = {row[1]: row[2:] for row in collect_sorted_tuples(catalog_df)}
    assert (catalog["city"], catalog["signup_date"]) == (
        ("PII:NEW", 1, 0),
        (None, 1, 1),
    )


def test_timeline_check_finds_gaps_overlaps_and_missing_current_versions(spark):
    jan, feb, mar, open_end = (
        *(datetime(2024, m, 1) for m in (1, 2, 3)),
        datetime(9999, 12, 31),
    )
    valid = [(jan, feb), (feb, open_end)]
    gap = [(jan, feb), (mar, open_end)]
    overlap = [(jan, open_end), (feb, open_end)]
    closed = [(jan, feb)]
    rows = [
        (key, start, end, end == open_end)
        for key, timeline in enumerate([valid, gap, overlap, closed])
        for start, end in timeline
    ]
    versions = create_df(
        spark, "k int, s timestamp_ntz, e timestamp_ntz, c boolean", rows
    )
    result = check_timelines(versions.toDF("k", *VALIDITY_COLUMNS), "k").first()
    assert (
        result.key_count,
        result.broken_timelines,
        result.keys_without_one_current,
    ) == (4, 3, 2)


@pytest.mark.parametrize(
    ("days", "outcome"),
    [
        ([1, 2], ("PASS", "PASS")),
        ([1, 3], ("FAIL: MISSING DATES", "PASS")),
        ([1, 1, 3], ("PASS", "FAIL: DUPLICATES FOUND")),
    ],
)
def test_calendar_check_finds_gaps_and_duplicates(spark, days, outcome):
    calendar = create_df(
        spark, "calendar_date date", [(date(2024, 1, day),) for day in days]
    )
    assert check_calendar(calendar).first()[-2:] == outcome
