"""Test that each stage drops only the injected row it targets and handles edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_random_words
from tillhouse.scratch import materialize


def collect_document_counts(docs) -> Counter:
    return Counter(
        (row.doc_id, row.text) for row in docs.select("doc_id", "text").collect()
    )


def test_chained_stages_each_drop_their_injected_row(
    spark, corpus_dir, given, given_texts
):
    labels = given("labels", "doc_id", "quality")
    high_quality_texts = [
        text for doc_id, text in given_texts.items() if labels.get(doc_id)
    ]
    # Reversing the words of each line gives text that still scores well but is not a duplicate.
    unique_texts = [
        "\n".join(
            " ".join(reversed(line.rstrip(".").split())) + "."
            for line in text.split("\n")
        )
        for text in high_quality_texts
        if len(text) > 3000
    ]
    benchmark_text = max(given("benchmark", "item_id", "text").values(), key=len)
    injected_by_stage = {
        "quality_classifier": (5001, " | ".join(unique_texts[0].split())),
        "exact_dedup": (5002, unique_texts[1]),
        "near_dedup": (5005, replace_random_words(unique_texts[2], 1, 2)),
        "decontamination": (5006, f"{unique_texts[3]}\n{benchmark_text}"),
    }
    clean_rows = [
        (5003, unique_texts[1]),
        (5004, unique_texts[2]),
        (5007, unique_texts[4]),
    ]

    docs = documents(
        spark, [*given_texts.items(), *injected_by_stage.values(), *clean_rows]
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, corpus_dir))
        before, after = collect_document_counts(docs), collect_document_counts(
            filtered_df
        )
        assert filtered_df.columns == docs.columns and after <= before
        assert [row for row in before - after if row[0] > 5000] == [
            injected_by_stage[name]
        ]
        docs = filtered_df
    chunks_df = corpus_pipeline.pack(spark, docs, corpus_dir)
    assert {row.doc_id for row in chunks_df.select("doc_id").collect()} == {
        row[0] for row in after
    }


@pytest.mark.parametrize(
    ("name", "n_dropped"),
    [("exact_dedup", 3), ("near_dedup", 0), ("decontamination", 0)],
)
def test_stages_handle_edge_case_rows(spark, corpus_dir, name, n_dropped):
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, EDGE_CASE_ROWS), corpus_dir
    )
    after = collect_document_counts(filtered_df)
    assert (
        after <= Counter(EDGE_CASE_ROWS)
        and after.total() == len(EDGE_CASE_ROWS) - n_dropped
    )


@pytest.mark.parametrize(
    ("rows", "n_packed"), [([], 0), (EDGE_CASE_ROWS, 8)], ids=["empty", "odd"]
)
def test_pipeline_runs_with_empty_labels_and_benchmark(
    spark, tmp_path, corpus_dir, rows, n_packed
):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{corpus_dir}/{table}").limit(0).write.parquet(
            f"{tmp_path}/{table}"
        )
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").count()
        == n_packed
    )
