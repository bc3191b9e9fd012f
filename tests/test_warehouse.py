"""Tests for atomic warehouse transactions and append-only upserts."""

from urllib.parse import unquote

import pytest

from tests.support import create_df, collect_sorted_tuples
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(
        spark, "v string, k bigint", [(v, k) for k, v in pairs]
    ).coalesce(1)


def test_writes_are_isolated_until_commit(warehouse, rows):
    with warehouse.transaction() as txn:
        txn.append("a", rows((1, "x")))
        txn.append("b", rows())
        assert txn.read("a").count() == 1
        assert not warehouse.snapshot().tables
    assert collect_sorted_tuples(warehouse.read("a")) == [("x", 1)]
    assert warehouse.read("b").columns == ["v", "k"]


def test_failed_transaction_rolls_back_tables_and_marks(warehouse, rows):
    with warehouse.transaction() as txn:
        txn.append("a", rows((1, "x")))
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as txn:
        txn.upsert("a", rows((1, "y")), "k")
        txn.marks["position"] = 1
        raise ZeroDivisionError
    assert collect_sorted_tuples(warehouse.read("a")) == [("x", 1)]
    assert warehouse.snapshot().marks == {}


def test_second_concurrent_commit_is_rejected(warehouse, rows):
    with pytest.raises(FileExistsError), warehouse.transaction() as slow_txn:
        slow_txn.append("a", rows((1, "slow")))
        with warehouse.transaction() as fast_txn:
            fast_txn.append("a", rows((1, "fast")))
    assert collect_sorted_tuples(warehouse.read("a"), "v") == [("fast",)]


def test_old_snapshots_stay_readable_and_empty_transactions_add_no_version(
    warehouse, rows
):
    for value in ("first", "second"):
        with warehouse.transaction(start_empty=True) as txn:
            txn.append(value, rows((1, value)))
    with warehouse.transaction():
        pass
    assert (warehouse.snapshot().version, list(warehouse.snapshot().tables)) == (
        2,
        ["second"],
    )
    assert collect_sorted_tuples(warehouse.snapshot(1).read("first"), "v") == [
        ("first",)
    ]


def test_upsert_is_append_only_and_compaction_preserves_rows(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "with blank"), rows_per_file=2)
    with warehouse.transaction() as txn:
        txn.append("t", rows(*((k, "old") for k in range(8))))
    original_files = set(warehouse.read("t").inputFiles())
    with warehouse.transaction() as txn:
        mixed_counts = txn.upsert("t", rows((3, "new"), (9, "new")), "k")
        insert_counts = txn.upsert("t", rows((10, "new")), "k")

    assert (
        mixed_counts.inserted,
        mixed_counts.replaced,
        insert_counts.inserted,
        insert_counts.replaced,
    ) == (1, 1, 1, 0)
    assert (
        len(original_files),
        len(original_files - set(warehouse.read("t").inputFiles())),
    ) == (4, 0)
    expected = [(k, "new" if k in (3, 9, 10) else "old") for k in (*range(8), 9, 10)]
    assert collect_sorted_tuples(warehouse.read("t"), "k", "v") == expected
    assert warehouse.snapshot().row_count("t") == 10

    with warehouse.transaction() as txn:
        assert (
            txn.delete("t", rows((2, ""), (3, ""), (5, ""), (99, "")).select("k")) == 3
        )
        assert txn.upsert("t", rows((3, "back")), "k").inserted == 1
    live_rows = collect_sorted_tuples(warehouse.read("t"), "k", "v")
    assert [k for k, _ in live_rows] == [0, 1, 3, 4, 6, 7, 9, 10] and (
        3,
        "back",
    ) in live_rows

    with warehouse.transaction() as txn:
        txn.compact("t", "k")
    assert collect_sorted_tuples(warehouse.read("t"), "k", "v") == live_rows
    assert (
        spark.read.parquet(*map(unquote, warehouse.read("t").inputFiles())).count() == 8
    )


def test_upsert_can_delete_additional_keys(warehouse, rows):
    with warehouse.transaction() as txn:
        txn.append("t", rows((1, "a"), (2, "b"), (3, "c")))
        txn.upsert("t", rows((1, "z")), "k", retire=rows((1, ""), (2, "")))
    assert collect_sorted_tuples(warehouse.read("t")) == [("c", 3), ("z", 1)]


def test_each_consumer_reads_log_rows_exactly_once(warehouse, rows):
    with warehouse.transaction() as txn:
        txn.append("log", rows((1, "a")))
        assert collect_sorted_tuples(txn.take_new("log", "early"), "k") == [(1,)]
    with warehouse.transaction() as txn:
        assert txn.take_new("log", "early") is None
        txn.append("log", rows((2, "b")))
        assert collect_sorted_tuples(txn.take_new("log", "early"), "k") == [(2,)]
        assert collect_sorted_tuples(txn.take_new("log", "late"), "k") == [(1,), (2,)]
