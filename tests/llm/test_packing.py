"""Test that sequence packing preserves all tokens, respects capacity and is close to optimal."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import create_df
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    build_packed_sequences,
    assign_chunks_to_sequences,
    tokenize_and_chunk,
)
from tillhouse.llm.packing_plan import plan_packing
from tillhouse.llm.tokenization import TokenizerFile


def expected_pieces(rows, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    chunks = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            chunks[
                doc_id,
                chunk_index,
                start,
                end - start,
                zlib.crc32(token_ids[start:end]),
            ] += 1
    return chunks


def count_used_sequences(chunks, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


def count_planned_sequences(
    histogram: Counter, capacity: int, small_threshold: int, n_groups: int
) -> int:
    runs = plan_packing(histogram, capacity, small_threshold, n_groups)
    packed_histogram = Counter()
    for run in runs:
        assert 0 < sum(length * count for length, count in run.content) <= capacity
        for length, count in run.content:
            packed_histogram[length] += count * run.sequences
    assert packed_histogram == histogram
    return sum(run.sequences for run in runs)


def test_query_packs_all_tokens_within_one_percent_of_lower_bound(
    spark, corpus_dir, given_texts
):
    chunks = queries.packing_layout(spark, corpus_dir).collect()
    assert Counter(row[:5] for row in chunks) == expected_pieces(
        given_texts.items(), 2048
    )
    assert (
        count_used_sequences(chunks, 2048)
        <= 1.01 * sum(row.length for row in chunks) / 2048 + 1
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [*EDGE_CASE_ROWS, *((n, " a" * n) for n in (62, 63, 64, 127, 128))]
    tokenizer = TokenizerFile.load(spark, "byte_bpe_50k.json")
    layout_df = assign_chunks_to_sequences(
        tokenize_and_chunk(documents(spark, rows), tokenizer, 64, 0), 64
    )
    chunks = layout_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in build_packed_sequences(layout_df).collect()
    }
    assert count_used_sequences(chunks, 64) == len(sequences)
    assert expected_pieces(rows, 64) == Counter(
        (
            *chunk[:4],
            zlib.crc32(
                sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
            ),
        )
        for chunk in chunks
    )


def test_packing_plan_beats_best_fit_on_its_worst_case():
    # Best fit alone needs 11 sequences for every 9 in the optimal packing.
    scale = 10**9
    histogram = Counter({51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale})
    assert count_planned_sequences(histogram, 100, 20, 5) <= 9 * scale + 2


@pytest.mark.parametrize("seed", range(25))
def test_random_histograms_are_fully_packed(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 100, 512])
    histogram = Counter(
        rng.randint(1, capacity) for _ in range(rng.choice([0, 1, 30, 5000]))
    )
    count_planned_sequences(
        histogram, capacity, capacity // rng.choice([2, 4, 16]), rng.choice([1, 8, 64])
    )


def test_preserves_columns_that_conflict_with_internal_names(spark):
    schema = "length int, row int, lane int, first int, offset int"
    chunks_df = create_df(spark, schema, [(3, 1, 2, 3, 9)] * 2)
    assert sorted(assign_chunks_to_sequences(chunks_df, 6).collect()) == [
        (3, 1, 2, 3, 0, 0),
        (3, 1, 2, 3, 0, 3),
    ]


def test_empty_table_and_invalid_lengths(spark):
    tokenizer = TokenizerFile.load(spark, "byte_bpe_50k.json")
    assert (
        assign_chunks_to_sequences(
            tokenize_and_chunk(documents(spark, []), tokenizer, 8, 0), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        assign_chunks_to_sequences(
            create_df(spark, "length long", [(0,), (9,), (None,), (8,)]), 8
        )
