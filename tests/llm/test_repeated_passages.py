"""Test passage deduplication with partitioned suffix trees against a brute-force n-gram index."""

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tillhouse.llm.repeated_passages import remove_repeated_passages


def brute_force_remove_passages(rows, ngram_size: int) -> list[tuple]:
    def iter_ngrams(doc_id, words):
        starts = range(len(words) - ngram_size + 1) if doc_id is not None else ()
        return (
            (tuple(words[start : start + ngram_size]), (doc_id, start))
            for start in starts
        )

    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_occurrence = {}
    for row in tokenized_docs:
        for ngram, location in iter_ngrams(*row):
            first_occurrence[ngram] = min(
                location, first_occurrence.get(ngram, location)
            )

    result = []
    for doc_id, words in tokenized_docs:
        removed_indices = set()
        for ngram, location in iter_ngrams(doc_id, words):
            if location > first_occurrence[ngram]:
                removed_indices.update(range(location[1], location[1] + ngram_size))
        boundaries = sorted(removed_indices ^ {index + 1 for index in removed_indices})
        removed_spans = list(zip(boundaries[::2], boundaries[1::2], strict=True))
        deduplicated_text = b" ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        result.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                removed_spans,
                deduplicated_text.decode(),
            )
        )
    return sorted(result, key=repr)


def assert_matches_brute_force(spark, rows, ngram_size: int, **options) -> None:
    actual = remove_repeated_passages(
        documents(spark, rows), ngram_size, **options
    ).collect()
    actual = [(*row[:3], list(map(tuple, row.removed)), row.text) for row in actual]
    assert sorted(actual, key=repr) == brute_force_remove_passages(rows, ngram_size)


def test_edge_case_rows_and_repeats_at_boundaries(spark):
    passage = generate_text(2, 20)
    short_passage = generate_text(3, 19)
    texts = [
        passage,
        passage.replace(" ", "\n\t"),
        passage.upper(),
        f"{short_passage} x {short_passage}",
        f"y {passage} z {passage} {passage}",
        "a " * 21,
        "a b c " * 40,
        LONG_TEXT[-2000:],
        generate_text(107, 30),
    ]
    assert_matches_brute_force(spark, [*EDGE_CASE_ROWS, *enumerate(texts, 10)], 20)


@pytest.mark.parametrize(
    ("size", "vocabulary"), [(1, 3000), (3, 20), (7, 3), (20, 2), (50, 2)]
)
def test_matches_brute_force_on_small_vocabularies(spark, size, vocabulary):
    texts = [generate_text(seed, seed * 7 % 300, vocabulary) for seed in range(80)]
    texts += [
        replace_random_words(text, seed, 2) for seed, text in enumerate(texts[10:40])
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), size)


def test_handles_skew_from_frequent_passage(spark):
    passage = generate_text(2, 60)
    phrase = generate_text(3, 12)
    shared_texts = [passage, phrase, ""]
    texts = (
        f"{generate_text(n, n % 25)} {shared_texts[n % 3]} {generate_text(9000 + n, 15)}"
        for n in range(10, 910)
    )
    assert_matches_brute_force(spark, list(enumerate(texts)), 20, group_words=6000)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
