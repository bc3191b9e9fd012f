"""Tests for the physical plan properties needed to scale to large, skewed datasets."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.support import TODAY, create_df, create_bronze_df, settings
from tillhouse.entities import ORDER_ITEMS, ORDERS
from tillhouse.operators import cooccurrence
from tillhouse.operators.cleaning import select_latest_and_rejected_rows
from tillhouse.operators.joins import join_skewed, join_as_of
from tillhouse.operators.key_ranges import build_key_range_filter
from tillhouse.operators.ranking import latest_per_key
from tillhouse.plans.mart import LiveMart
from tillhouse.reports import revenue, stores
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.arrivals import consume_new_batches
from tillhouse.sources.history import build_folder_feeds

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def lopsided(spark):
    """Return skewed sales data in which a third of the rows have key 0."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0L, id) AS k",
        "xxhash64(id) AS payload",
        "DATE '2024-05-01' AS day",
    )


@pytest.fixture
def deduplicated(spark):
    """Return a DataFrame already partitioned by its key, like the output of the cleaning stage."""
    df = spark.range(90_000).selectExpr(
        "id div 2 AS k",
        "id AS v",
        "TIMESTAMP_NTZ '2024-01-01' AS effective_start_date",
        "TIMESTAMP_NTZ '9999-12-31' AS effective_end_date",
    )
    return latest_per_key(df, ["k"], ["v"])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_joins_split_skewed_partitions(
    spark, lopsided, deduplicated, executed_plan, how
):
    equi_joined = join_skewed(lopsided, deduplicated, "k", how)
    as_of_joined = join_as_of(
        lopsided, deduplicated, "k", ["v"], how, day=col("day"), today=TODAY
    )
    with settings(spark, LARGE_TABLE_CONF):
        for joined in (equi_joined, as_of_joined):
            assert "skew=true" in executed_plan(joined.groupBy("k").max("payload", "v"))


def test_deduplication_and_top_n_apply_group_limit_before_shuffle(
    spark, awkward_dir, executed_plan
):
    mart = LiveMart.open(spark, awkward_dir, TODAY)
    latest_and_rejected = select_latest_and_rejected_rows(
        ORDER_ITEMS, mart.judged(ORDER_ITEMS)
    )
    for df in (mart.clean(ORDERS), latest_and_rejected, stores.top_products(mart)):
        assert re.search(
            r"Exchange hash.*\n.*WindowGroupLimit.*Partial", executed_plan(df)
        )


def test_report_scans_each_source_once_with_pruning_and_pushdown(
    spark, awkward_dir, executed_plan
):
    plan = executed_plan(
        revenue.daily_revenue(LiveMart.open(spark, awkward_dir, TODAY))
    )
    assert plan.count("FileScan parquet") == 3
    assert plan.count("EqualTo(row_action,INSERT)") == 3
    assert not re.search("product_name|Python|NestedLoop|Cartesian", plan)


def test_incremental_run_scans_only_new_files(spark, warehouse, tmp_path):
    for day in (1, 2, 3):
        order = create_bronze_df(
            spark, ORDERS, (f"2024-01-0{day}", str(day), "1", "1", "01-01-2024", "")
        )
        order.write.mode("append").parquet(str(tmp_path / "raw_orders.parquet"))
        with warehouse.transaction() as txn:
            feeds = build_folder_feeds(str(tmp_path), [ORDERS])
            new_rows = consume_new_batches(txn, feeds, "reader")[ORDERS].rows
        assert [row.order_id for row in new_rows.collect()] == [str(day)]
        scan = new_rows._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numFiles").value() == 1


def test_key_range_filter_covers_sparse_keys(spark):
    ids = (
        spark.range(6000)
        .selectExpr("xxhash64(id) AS k")
        .union(create_df(spark, "k long", [(None,)]))
    )
    assert ids.filter(build_key_range_filter(ids)).count() == 6000
    assert ids.filter(build_key_range_filter(ids.limit(0))).isEmpty()


def test_fact_tables_are_not_broadcast(spark, awkward_dir, executed_plan):
    mart = LiveMart.open(spark, awkward_dir, TODAY)
    assert "Broadcast" not in executed_plan(mart.sold_lines()) + executed_plan(
        mart.orders()
    )


def test_large_baskets_are_not_expanded_into_pairs(spark):
    # Expanding either large basket into item pairs would produce five billion rows.
    large_baskets = spark.range(200_000).selectExpr("id % 2 AS b", "id div 2 AS i")
    small_basket = spark.range(3).selectExpr("2L AS b", "id AS i")
    memberships = cooccurrence.build_memberships(
        large_baskets.union(small_basket), "b", "i"
    )
    assert cooccurrence.find_frequent_pairs(memberships, 3).count() == 3
    partner_counts = cooccurrence.count_distinct_partners(memberships)
    assert partner_counts.agg(F.min("partners"), count("*")).first() == (
        99_999,
        100_000,
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first_path = new_scratch_path(spark, "step")
    second_path = new_scratch_path(spark, "step")
    assert first_path != second_path
    assert checkpoint_dir is None or first_path.startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")
