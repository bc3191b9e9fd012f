"""Test benchmark overlap against brute-force n-gram matching, and its spans in the source text."""

import hashlib
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, collect_dicts
from tillhouse.llm import queries
from tillhouse.llm.decontamination import with_benchmark_overlap


def split_words(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_overlap(items, size: int = 10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - size, 0) + 1 if words else 0):
            item_ids_by_ngram[words[start : start + size]].add(str(item_id))
    ngram_lengths = set(map(len, item_ids_by_ngram))

    def compute_overlap(text: str | None) -> tuple[int, int, list[str]]:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
        return len(words), len(matched_positions), sorted(matched_item_ids - {"None"})

    return compute_overlap


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id long, text string", items)


def test_query_matches_brute_force(spark, corpus_dir, given, given_texts):
    compute_overlap = brute_force_overlap(given("benchmark", "item_id", "text").items())
    rows = queries.benchmark_overlap(spark, corpus_dir).drop("spans").collect()
    assert len(rows) == len(given_texts) and any(row.contaminated for row in rows)
    for doc_id, *actual in rows:
        n_words, n_hit, item_ids = compute_overlap(given_texts[doc_id])
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual == [n_words, n_hit, len(item_ids), digest, n_hit > 0]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 150])
def test_edge_cases_and_overlapping_ngrams_with_single_or_sharded_automaton(
    spark, automaton_bytes
):
    items = [(n, generate_text(n, n, vocabulary=3)) for n in range(3, 12)]
    items += [
        (20, None),
        (21, "?!"),
        (None, "É\xa0ß"),
        (22, "😀 İ"),
        *[(23, LONG_TEXT[-60:])] * 2,
    ]
    rows = EDGE_CASE_ROWS + [
        (n, generate_text(n, 40, vocabulary=3)) for n in range(30, 60)
    ]
    docs = documents(spark, rows)
    overlap_df = with_benchmark_overlap(
        docs,
        create_benchmark_df(spark, items),
        window_words=5,
        automaton_bytes=automaton_bytes,
    )
    compute_overlap = brute_force_overlap(items, size=5)
    results = overlap_df.select("text", "overlap").collect()
    assert (overlap_df.columns, len(results)) == (docs.columns, len(rows))
    assert [actual[:3] for _, actual in results] == [
        compute_overlap(text) for text, _ in results
    ]


def test_spans_use_original_code_point_offsets_and_do_not_cross_fields(spark):
    benchmark_df = create_df(
        spark, "item_id int, q string, a string", [(7, "Why is it so?", "Größe zählt")]
    )
    text = "😀 WHY -- is\n\nit, so; nobody knows (Größe   zählt). Whyis it so? Größe zählte"
    overlap_df = with_benchmark_overlap(
        documents(spark, [(1, text)]), benchmark_df, item_text_cols="qa"
    )
    spans = overlap_df.first().overlap.spans
    assert [text[s.start : s.end] for s in spans] == [
        "WHY -- is\n\nit, so",
        "Größe   zählt",
    ]


def test_empty_tables(spark):
    benchmark_df = create_benchmark_df(spark, [(1, "a")])
    docs = documents(spark, [(1, "a b")])
    assert with_benchmark_overlap(documents(spark, []), benchmark_df).collect() == []
    assert collect_dicts(
        with_benchmark_overlap(docs, benchmark_df.limit(0)).select("overlap.*")
    ) == [{"n_words": 2, "n_hit": 0, "item_ids": [], "spans": []}]
