"""Tests that token IDs and counts match the reference libraries and caching avoids re-encoding."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenization import TokenizerFile

FRAGMENTS = [
    *" \n\t\r.,'▁\xa0\x85\x1c\x00\u2003\u3000\u1680\u205f",
    *[
        "  ",
        "a",
        "The",
        "s",
        "'ll",
        "é",
        "а",
        "😀",
        "世界",
        "12",
        "...",
        "<s>",
        "<|endoftext|>",
    ],
]


def load_reference_encoder(name: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"]
)
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    encoder = TokenizerFile.load(spark, name).encoder()
    reference_encode = load_reference_encoder(name)

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        encoded = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert encoded == [reference_encode(text) for text in texts]

    assert_matches_reference()


def test_query_token_counts_match_reference(spark, corpus_dir, given_texts):
    encode = load_reference_encoder(queries.COUNTING_TOKENIZER)
    counts = {doc_id: len(encode(text)) for doc_id, text in sorted(given_texts.items())}
    assert collect_sorted_tuples(queries.token_counts(spark, corpus_dir)) == [
        (doc_id, len(given_texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in counts.items()
    ]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    cache_path = str(tmp_path / "cache")
    piece_tokenizer, word_tokenizer = (
        TokenizerFile.load(spark, name)
        for name in ("piece_bpe_32k.model", "word_bpe_49k.json")
    )
    encode = load_reference_encoder("piece_bpe_32k.model")
    expected = [
        (i, len((t or "").encode()), len(encode(t or "")), False)
        for i, t in EDGE_CASE_ROWS
    ]
    actual = count_tokens(
        documents(spark, EDGE_CASE_ROWS), piece_tokenizer, cache_path
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    n_texts = len({text or "" for _, text in EDGE_CASE_ROWS})
    assert spark.read.parquet(cache_path).count() == n_texts

    next_batch_df = documents(
        spark, [(20, EDGE_CASE_ROWS[3][1]), (21, "new"), (22, "new")]
    )
    for tokenizer, expected_hits, expected_cache_size in [
        (piece_tokenizer, [True, False, False], n_texts + 1),
        (piece_tokenizer, [True, True, True], n_texts + 1),
        (word_tokenizer, [False, False, False], n_texts + 3),
    ]:
        assert [
            row[-1]
            for row in collect_sorted_tuples(
                count_tokens(next_batch_df, tokenizer, cache_path)
            )
        ] == expected_hits
        assert spark.read.parquet(cache_path).count() == expected_cache_size


def test_empty_table(spark, tmp_path):
    tokenizer = TokenizerFile.load(spark, "piece_bpe_32k.model")
    assert count_tokens(documents(spark, []), tokenizer, str(tmp_path)).collect() == []
