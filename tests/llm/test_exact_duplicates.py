"""Test that streaming deduplication persists state across restarts and handles hash collisions."""

from pathlib import Path

import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import collect_sorted_tuples
from tillhouse.llm.exact_duplicates import StreamingDeduplicator


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to the source and runs a new deduplicator on it."""

    def append_and_run(rows, **options) -> StreamingDeduplicator:
        docs = documents(spark, rows)
        source_dir = str(tmp_path / "in box [1]")
        docs.write.mode("append").parquet(source_dir)
        deduplicator = StreamingDeduplicator(
            spark, source_dir, docs.schema, str(tmp_path / "job"), **options
        )
        deduplicator.catch_up()
        return deduplicator

    return append_and_run


def test_keeps_one_row_per_text_for_edge_cases(deliver):
    deduplicator = deliver([*EDGE_CASE_ROWS, (7, LONG_TEXT), (8, f"{LONG_TEXT} ")])
    assert collect_sorted_tuples(
        deduplicator.groups().filter("group_size > 1"), "doc_id", "keep_id", "kept"
    ) == [
        (None, 2, False),
        (1, 2, False),
        (2, 2, True),
        (4, 4, False),
        (4, 4, True),
        (7, 2**63 - 1, False),
        (2**63 - 1, 2**63 - 1, True),
    ]
    deduplicated_df = deduplicator.kept_rows()
    texts = [row.text for row in deduplicated_df.collect()]
    assert deduplicated_df.columns == deduplicator.schema.names
    assert sorted(texts) == sorted(
        {text or "" for _, text in EDGE_CASE_ROWS} | {f"{LONG_TEXT} "}
    )


def test_state_persists_across_restarts_and_hash_collisions_are_not_merged(deliver):
    def weak_digest(text):
        return length(text).cast("string")

    deliver([(5, "aa"), (6, "bb"), (9, "c")], digest=weak_digest)
    deduplicator = deliver([(1, "aa"), (7, "bb"), (8, "Aa")], digest=weak_digest)
    # Delete the commit log entry so that Spark replays the micro-batch.
    for commit_file in Path(deduplicator.folder, "checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    deduplicator.catch_up()

    assert "RocksDB" in Path(deduplicator.folder, "checkpoint/offsets/1").read_text()
    assert collect_sorted_tuples(
        deduplicator.decisions().filter("is_copy"), "doc_id", "first_id"
    ) == [(1, 5)]
    assert collect_sorted_tuples(
        deduplicator.groups(), "doc_id", "keep_id", "group_size"
    ) == [
        (1, 5, 2),
        (5, 5, 2),
        (6, 7, 2),
        (7, 7, 2),
        (8, 8, 1),
        (9, 9, 1),
    ]


def test_empty_table(deliver):
    deduplicator = deliver([])
    assert deduplicator.groups().collect() == deduplicator.kept_rows().collect() == []
