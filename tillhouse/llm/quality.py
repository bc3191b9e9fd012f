"""Score document quality with gradient-boosted trees trained on text statistics."""

from __future__ import annotations

import math
import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, crc32, xxhash64

from tillhouse.llm.boosting import GradientBoostingTrainer, BoostedTreesModel
from tillhouse.llm.tables import hint_join_build_side, select_id_and_text, text_or_empty

# The most common function words (stop words) in English, German, French and Spanish.
_FUNCTION_WORDS = frozenset(
    b"the of and to a in is that it for was with on as be "
    b"der die und den von zu das mit im nicht auf ein "
    b"de la le et les des en un du une que est pour "
    b"el y los del se las por con para no".split()
)
_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(class_bytes))
        for class_bytes in (
            string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            string.whitespace.encode(),
            b".",
            b",;:",
            b"!?",
            b"#$%&*+<=>@[\\]^_`{|}~",
        )
    ],
    float,
)


class TextStatistics(NamedTuple):
    """Input features of the quality model. Each share is a fraction of bytes, words or lines."""

    lower_case_share: float
    upper_case_share: float
    digit_share: float
    white_space_share: float
    full_stop_share: float
    comma_share: float
    exclamation_share: float
    symbol_share: float
    log_words: float
    bytes_per_word: float
    words_per_line: float
    distinct_word_share: float
    top_word_share: float
    doubled_word_share: float
    function_word_share: float
    distinct_line_share: float
    finished_line_share: float


def compute_text_statistics(text: bytes) -> TextStatistics:
    """Compute statistics over a full UTF-8 text. All values are zero for an empty text."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    n_bytes, n_words, n_lines = (max(len(items), 1) for items in (text, words, lines))
    return TextStatistics(
        *_BYTE_CLASSES
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes,
        log_words=math.log1p(len(words)),
        bytes_per_word=len(text) / n_words,
        words_per_line=len(words) / n_lines,
        distinct_word_share=len(word_counts) / n_words,
        top_word_share=max(word_counts.values(), default=0) / n_words,
        doubled_word_share=sum(map(bytes.__eq__, words, words[1:])) / n_words,
        function_word_share=sum(word_counts.get(word, 0) for word in _FUNCTION_WORDS)
        / n_words,
        distinct_line_share=len(set(lines)) / n_lines,
        finished_line_share=sum(line[-1] in b'.!?"' for line in lines) / n_lines,
    )


def is_held_out(doc_id: Column, n_folds: int = 5) -> Column:
    """Check whether a document is in the held-out evaluation fold. Null ids are never held out."""
    return (crc32(doc_id.cast("string")) % n_folds).eqNullSafe(0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 50_000,
    trainer: GradientBoostingTrainer | None = None,
) -> BoostedTreesModel:
    """Train a binary quality classifier on at most ``max_examples`` labelled documents.

    Examples are sampled by smallest id hash, so the model does not depend on how the inputs are
    partitioned. Only their features are collected to the driver, never their texts.

    Labels other than 0 and 1, labels with a null id or no matching document, and ids with
    conflicting labels are ignored. Duplicate rows count once. With no training examples, every
    score is 0.5.
    """
    typed_labels = labels.select(
        col(id_col).cast("long").alias("doc_id"),
        col(label_col).cast("int").alias("label"),
    )
    sampled_labels = (
        typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(
            select_id_and_text(docs, id_col, text_col).select("doc_id"),
            "doc_id",
            "left_semi",
        )
        .sort(xxhash64("doc_id"))
        .limit(max_examples)
    )

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))

    examples = (
        select_id_and_text(docs, id_col, text_col)
        .join(hint_join_build_side(sampled_labels, max_examples), "doc_id")
        .select(
            "doc_id",
            "label",
            extract_features(col("text").cast("binary")).alias("statistics"),
        )
        .distinct()
        .sort(xxhash64("doc_id"), "statistics")
        .limit(max_examples)
        .toArrow()
    )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, len(TextStatistics._fields))
    return (trainer or GradientBoostingTrainer()).fit(
        features, examples["label"].to_numpy()
    )


def quality_score(model: BoostedTreesModel, text_col: str = "text") -> Column:
    """Predict the probability of label 1 from the full text alone, treating null as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    return score(text_or_empty(text_col).cast("binary"))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    features = [compute_text_statistics(text.as_py()) for text in texts]
    return np.array(features, float).reshape(-1, len(TextStatistics._fields))
