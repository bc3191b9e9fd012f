"""Test that the chosen-path join finds the same connected components as all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, count, expr, lit, when

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tillhouse.llm.minwise import ChosenPathSearch, compute_one_bit_sketches
from tillhouse.llm.near_duplicates import find_near_duplicate_groups


def extract_shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = tuple((text or "").encode().lower().split())
    return {words[start : start + 5] for start in range(max(len(words) - 4, 1))} - {()}


def brute_force_duplicate_groups(rows, threshold_percent: int) -> list[tuple]:
    shingle_sets = [extract_shingles(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            for index in (merged := components[a] | components[b]):
                components[index] = merged
    result = []
    for (doc_id, _), shingles, component in zip(
        rows, shingle_sets, components, strict=True
    ):
        min_doc_id = min({rows[index][0] for index in component} - {None}, default=None)
        result.append((doc_id, len(shingles), min_doc_id, doc_id == min_doc_id))
    return sorted(result, key=repr)


def assert_matches_brute_force(spark, rows, search: ChosenPathSearch) -> None:
    actual = find_near_duplicate_groups(documents(spark, rows), search).collect()
    assert sorted(map(tuple, actual), key=repr) == brute_force_duplicate_groups(
        rows, search.percent
    )


def test_edge_cases_short_texts_transitive_matches_and_threshold_boundary(spark):
    words = generate_text(2, 104).split()
    chain_words = generate_text(3, 400).split()
    texts = [
        *("a b", "A\tB", "b a", "É", "é", "a b a b a b a b", "b a b a b a"),
        # The slices share 85 and 84 of the 100 shingles: at and just below the threshold.
        *(" ".join(part) for part in (words, words[:89], words[16:])),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 200, 10)),
        replace_random_words(LONG_TEXT, 1, 100),
        generate_text(107, 30),
    ]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts, 10)], ChosenPathSearch(percent=85)
    )


def test_dense_clusters_stay_connected_across_blocks(spark):
    base_text = generate_text(4, 200)
    passage = generate_text(5, 100)
    outliers = [
        replace_random_words(base_text, seed, 4 + seed % 4)
        for seed in range(1000, 1040)
    ]
    texts = [
        *(replace_random_words(base_text, seed, seed % 4) for seed in range(150)),
        *outliers,
        # Each of these is a near-duplicate of one outlier, which may be in any block.
        *(
            replace_random_words(text, seed, 1)
            for seed, text in enumerate(outliers[:20], 2000)
        ),
        *(
            f"{passage} {generate_text(seed, 3 + seed % 40)}"
            for seed in range(3000, 3080)
        ),
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(
        spark,
        list(enumerate(texts)),
        ChosenPathSearch(block_shingles=4000, small_node=3),
    )


def test_skewed_group_is_not_expanded_into_pairs(spark):
    # A third of the rows are near-duplicates, so enumerating their pairs would take 50 million rows.
    unique_text = expr(
        "array_join(transform(sequence(1, 30), n -> id || 'x' || n), ' ')"
    )
    near_duplicate_text = concat_ws(" ", lit(generate_text(6, 60)), "id")
    text = (
        when(col("id") % 3 == 0, near_duplicate_text)
        .otherwise(unique_text)
        .alias("text")
    )
    groups_df = find_near_duplicate_groups(
        spark.range(30_000).select("id", text), id_col="id"
    )
    n_correct = expr("count_if(component_id = if(doc_id % 3 = 0, 0, doc_id))")
    assert groups_df.agg(n_correct, count("*")).first() == (30_000, 30_000)


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_search_reaches_target_recall_at_threshold(recall):
    search = ChosenPathSearch(percent=80, recall=recall)
    n_pairs = 4000
    unions = np.random.default_rng(0).integers(0, 2**64, (n_pairs, 100), np.uint64)
    left = search.tokens(unions[:, :90])
    right = search.tokens(unions[:, 10:])
    path_matches = search.paths(left, search.n_trees()) == search.paths(
        right, search.n_trees()
    )
    differing_bits = np.bitwise_count(
        (compute_one_bit_sketches(left) ^ compute_one_bit_sketches(right)).view(
            np.uint64
        )
    )
    is_candidate = path_matches.all(axis=2).any(axis=1) & (
        differing_bits.sum(1) <= search.max_differing_bits()
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.005)
    assert is_candidate.mean() >= recall - 2 * np.sqrt(recall * (1 - recall) / n_pairs)


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
