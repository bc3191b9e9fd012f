"""Find benchmark questions and answers in training text with one Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.automaton import Automaton
from tillhouse.llm.batches import (
    TokenizedTexts,
    get_bytes_and_offsets,
    concat_ranges,
    split_text_batches,
)
from tillhouse.llm.tables import text_or_empty
from tillhouse.scratch import materialize

OVERLAP_TYPE = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)

# A word is a sequence of ASCII alphanumeric or non-ASCII characters.
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    output_col: str = "overlap",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a column with the spans where each document matches a window of a benchmark item.

    Texts are compared word by word, ignoring ASCII case, punctuation and whitespace. A window is
    ``window_words`` consecutive words of an item's text, or the whole text if it is shorter. All
    windows are compiled into one automaton, which scans each document once without a shuffle.

    Null or empty text has no words, in either input. Rows are processed independently, so IDs may
    be duplicated or null. Items that share an ID count as one; items with a null ID still match
    but are omitted from ``item_ids``. Other columns are preserved, except that an existing
    ``output_col`` is overwritten.

    Args:
        docs: The corpus to scan.
        benchmark: The benchmark items.
        text_col: The document text column.
        output_col: The result column, of type ``OVERLAP_TYPE``. Holds the total and matched word
            counts, the matched item IDs sorted as strings, and the matched spans as both word
            positions and code point offsets into the original text. End offsets are exclusive.
        item_id_col: The item ID column.
        item_text_cols: The item text columns, such as question and answer. Windows never span
            columns.
        window_words: The number of words per window.
        automaton_bytes: The target size of the item text broadcast per automaton. The automaton
            uses about 40 times as much memory. A larger benchmark is split into shards, and the
            corpus is scanned once per shard.
    """
    texts = explode(array(*map(text_or_empty, item_text_cols)))
    items = benchmark.select(
        col(item_id_col).cast("string").alias("id"), texts.alias("text")
    )
    items = items.distinct()
    item_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "id", "text")))).first()[0] or 1
    )
    n_shards = math.ceil(item_bytes / automaton_bytes)

    previous_overlap = lit(None).cast(OVERLAP_TYPE)
    for shard in range(n_shards):
        if shard:
            docs = materialize(docs)
            previous_overlap = col(output_col)
        shard_items = items.where(
            pmod(xxhash64("id", "text"), n_shards) == shard
        ).collect()
        broadcast = docs.sparkSession.sparkContext.broadcast(
            {"items": list(map(tuple, shard_items))}
        )
        scan_udf = _make_overlap_scanner(broadcast, window_words)
        docs = docs.withColumn(
            output_col,
            scan_udf(text_or_empty(text_col).cast("binary"), previous_overlap),
        )
    return docs


def _make_overlap_scanner(broadcast: Broadcast, window_words: int):
    """Build a UDF that scans text against one shard and merges in earlier shards' overlaps."""
    arrow_type = to_arrow_type(DataType.fromDDL(OVERLAP_TYPE))

    @arrow_udf(OVERLAP_TYPE)
    def scan(texts: pa.Array, previous_overlaps: pa.Array) -> pa.Array:
        # Each worker process builds the automaton once and caches it across tasks.
        cache = broadcast.value
        if "windows" not in cache:
            cache["windows"] = _BenchmarkWindowIndex(cache["items"], window_words)
        batches = split_text_batches(
            [pa.record_batch({"text": texts, "earlier": previous_overlaps})]
        )
        overlaps = [
            overlap for batch in batches for overlap in cache["windows"].overlaps(batch)
        ]
        return pa.array(overlaps, arrow_type)

    return scan


class _BenchmarkWindowIndex:
    """An automaton over benchmark windows, with window lengths and items indexed by state."""

    def __init__(
        self, items: Sequence[tuple[str | None, str]], window_words: int
    ) -> None:
        words = _normalize_and_tokenize(
            pa.array([text for _, text in items], pa.large_string())
        )
        n_words = np.diff(words.offsets)
        n_windows = np.maximum(n_words - window_words + 1, n_words > 0)
        item_indices = np.repeat(np.arange(len(items)), n_windows)
        lengths = np.minimum(n_words, window_words)[item_indices]
        starts = concat_ranges(words.offsets[:-1], n_windows)

        self._item_ids = np.array([item_id for item_id, _ in items], object)
        self._vocabulary = words.values.unique()
        self._automaton, states = Automaton.of(self._symbols(words), starts, lengths)
        _, unique_indices = np.unique(
            states * len(items) + item_indices, return_index=True
        )
        self._states = states[unique_indices]
        self._lengths = lengths[unique_indices]
        self._owners = item_indices[unique_indices]

    def overlaps(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield each ``text``'s overlap with the indexed items, merged with ``earlier``."""
        words = _normalize_and_tokenize(batch["text"])
        # Append sentinel symbol 0 to each text so that matches cannot cross document boundaries.
        symbols = np.insert(self._symbols(words), words.offsets[1:], 0)
        doc_offsets = words.offsets + np.arange(len(words.offsets))
        last_positions, states = self._automaton.matches(symbols)
        start_positions = (
            last_positions + 1 - self._lengths[np.searchsorted(self._states, states)]
        )
        matches = np.stack([start_positions, last_positions + 1], axis=1)

        n_words = np.diff(words.offsets).tolist()
        previous_overlaps = batch["earlier"].to_pylist()
        for row, (start, end) in enumerate(
            pairwise(np.searchsorted(last_positions, doc_offsets).tolist())
        ):
            previous = previous_overlaps[row] or {"spans": [], "item_ids": []}
            word_spans = [
                [span["first_word"], span["end_word"]] for span in previous["spans"]
            ]
            item_ids = set(previous["item_ids"])
            if end > start:
                word_spans += (matches[start:end] - doc_offsets[row]).tolist()
                item_ids |= self._items_at(np.unique(states[start:end]))
            spans = (
                _located(_merge_intervals(word_spans), batch["text"][row].as_py())
                if word_spans
                else []
            )
            yield n_words[row], sum(span[1] - span[0] for span in spans), sorted(
                item_ids
            ), spans

    def _symbols(self, words: TokenizedTexts) -> np.ndarray:
        return pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy() + 1

    def _items_at(self, states: np.ndarray) -> set[str]:
        starts, ends = (
            np.searchsorted(self._states, states, side) for side in ("left", "right")
        )
        return set(
            self._item_ids[self._owners[concat_ranges(starts, ends - starts)]]
        ) - {None}


def _normalize_and_tokenize(texts: pa.Array) -> TokenizedTexts:
    data, offsets = get_bytes_and_offsets(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(_BYTE_NORMALIZATION_TABLE)),
    ]
    return TokenizedTexts.of(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )


def _located(
    word_spans: list[list[int]], text: bytes
) -> list[tuple[int, int, int, int]]:
    """Extend each word span with its code point offsets in the original text."""
    char_spans = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
    return [
        (start, end, char_spans[start][0], char_spans[end - 1][1])
        for start, end in word_spans
    ]


def _merge_intervals(intervals: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
