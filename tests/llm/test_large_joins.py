"""Test that Bloom filter joins on the corpus shuffle only candidate matches and lose no rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, create_df, collect_dicts, settings
from tillhouse.llm import queries, tables
from tillhouse.llm.bloom import BloomFilter


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("id", "string(id) AS key")
    bloom = BloomFilter.of(df.filter("id < 3200").select("key"), 3200)
    candidates_df = bloom.possible_members(df)
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 3200)", "count_if(id >= 3200)"
    ).first()
    assert true_positives == 3200 and 0 < false_positives < 300
    assert bloom.strangers(df).count() == 100_000 - true_positives - false_positives


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("n_notes", [0, 3000])
def test_bloom_filter_join_matches_regular_join(spark, how, n_notes):
    left_df = spark.range(30_000).selectExpr(
        "nullif(id div 2, 7) AS key", "string(id) AS text"
    )
    right_df = spark.range(n_notes).selectExpr(
        "nullif(id div 3, 9) AS key", "id AS note"
    )
    expected = Counter(left_df.join(right_df, "key", how).collect())
    assert (
        Counter(tables.bloom_filter_join(left_df, right_df, ["key"], how).collect())
        == expected
    )


def test_bloom_filter_is_applied_before_single_shuffle(spark, executed_plan):
    df = spark.range(1000).selectExpr("id AS key", "string(id) AS text")
    plan = executed_plan(
        tables.bloom_filter_join(df, spark.range(10).toDF("key"), ["key"])
    )
    plan_above_filter = plan[: plan.index("LeftSemi")]
    assert plan_above_filter.count("Exchange") == 1
    assert "Exchange" not in plan[len(plan_above_filter) : plan.index("Range (0, 1000")]


def test_anti_join_handles_arbitrary_column_names(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:-1]).withColumns(
        {"block": lit(1), "a.b": lit(2)}
    )
    excluded_keys_df = create_df(
        spark, "key long, size int", [(None, None), (2, 0), (2, 0), (1, 0)]
    )
    result_df = tables.anti_join_on_keys(
        docs, excluded_keys_df, key=col("doc_id"), size=length("text")
    )
    assert result_df.columns == docs.columns
    actual = Counter(tuple(row[:2]) for row in result_df.collect())
    assert actual == Counter(EDGE_CASE_ROWS[:-1]) - Counter([(None, None), (2, "")])


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.pseudonymized_documents,
        queries.quality_scores,
        queries.token_counts,
        queries.url_verdicts,
    ],
)
def test_result_does_not_depend_on_broadcast_joins(
    spark, data_root, monkeypatch, query
):
    data_dir = str(data_root / "sf0.001")
    expected = collect_dicts(query(spark, data_dir))
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(collect_dicts(query(spark, data_dir)), expected)
