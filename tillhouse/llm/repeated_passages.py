"""Deduplicate passages across the corpus using prefix-partitioned suffix trees.

See Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction" (2011).

1. Count, in one pass, how many suffixes start with each short word prefix.
2. Key each suffix by its shortest prefix that is not hot, and partition the prefixes into groups
   that fit in a task's memory. Each group then holds complete subtrees of the corpus suffix tree.
3. Build the subtrees in each task and find the repeats from their deep internal nodes.
4. Merge each document's repeats into maximal spans and remove them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    octet_length,
    shiftleft,
    shiftright,
)

from tillhouse.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    hash_ngrams,
    concat_ranges,
    mark_run_starts,
    split_text_batches,
)
from tillhouse.llm.suffix_trees import SUFFIX_DTYPE, WindowConfig
from tillhouse.llm.tables import (
    select_id_and_text,
    get_shuffle_partitions,
    bloom_filter_join,
)
from tillhouse.scratch import materialize

_ANCHOR_WORDS = 4
_SLICE_BYTES = 4 << 20
# A prefix is hot if it accounts for more than this fraction of a group's suffixes.
_HOT_PREFIX_SHARE = 1 / 8
# The broadcast bitmap uses one bit per counter, so it is at most 128 MB.
_COUNTER_BOUNDS = (1 << 15, 1 << 30)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_words: int = 5_000_000,
) -> DataFrame:
    """Remove passages that already occurred earlier in the corpus.

    Text is split on ASCII whitespace and words are compared without normalization. A word is
    removed if it is in a window of ``window_words`` words that also occurs earlier: in a document
    with a smaller id, or at an earlier position under the same id. Windows are always matched
    against the original input.

    Null text is treated as empty. Each input row produces one output row, and duplicate rows get
    identical results. Rows with a null id are excluded from matching and have no words removed.
    Other columns are ignored.

    Args:
        docs: Input documents. They are read several times, so this should be a table scan.
        window_words: Minimum length of a repeat to remove, from 1 to 255 words.
        id_col: Name of the integer document id column.
        text_col: Name of the text column.
        group_words: Approximate number of passage words sent to each task with its suffixes.

    Returns:
        A DataFrame with ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the maximal removed
        spans as end-exclusive word positions) and ``text`` (the remaining words joined by single
        spaces).
    """
    if not 1 <= window_words <= 255:
        raise ValueError("window_words must be from 1 to 255.")
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "variant", F.hash("text")
    )
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    config = WindowConfig(window_words, min(window_words, _ANCHOR_WORDS))
    groups = _plan_prefix_groups(texts_with_id, config, group_words)

    blocks = texts_with_id.mapInArrow(
        groups.deal, "group int, suffixes binary, passages binary"
    )
    repeats = blocks.repartitionById(groups.count, "group").mapInArrow(
        groups.find_repeats, "doc_id long, variant int, first_word int, end_word int"
    )
    spans = repeats.groupBy("doc_id", "variant").agg(
        collect_set(
            shiftleft(col("first_word").cast("long"), 32) + col("end_word")
        ).alias("spans")
    )
    texts_with_spans = bloom_filter_join(
        texts, materialize(spans), ["doc_id", "variant"], "left"
    )
    return texts_with_spans.mapInArrow(
        _remove_spans,
        "doc_id long, n_words long, n_removed long,"
        " removed array<struct<first_word: long, end_word: long>>, text string",
    )


def _plan_prefix_groups(
    texts: DataFrame, config: WindowConfig, group_words: int
) -> _PrefixGroups:
    """Count prefixes in hashed counters to choose the number of groups and detect hot prefixes.

    Hash collisions can overestimate a prefix's frequency, which only causes a longer prefix to be
    used. Hot prefixes are never missed.
    """
    spark = texts.sparkSession
    suffixes_per_group = max(group_words / (1.5 * config.words), 1)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_counters = int(np.clip(4 * text_bytes / suffixes_per_group, *_COUNTER_BOUNDS))

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            words = TokenizedTexts.of(batch["text"])
            hashes = words.hashes()
            anchors, _, _ = config.anchor_runs(hashes, words.offsets)
            buckets = _hash_prefixes(hashes, anchors, config) % np.uint64(n_counters)
            counter_ids, suffix_counts = np.unique(
                buckets.astype(np.int32), return_counts=True
            )
            yield pa.record_batch({"counter": counter_ids, "suffixes": suffix_counts})

    counts = texts.mapInArrow(count_prefixes, "counter int, suffixes long").groupBy(
        "counter"
    )
    counts = materialize(counts.agg(F.sum("suffixes").alias("suffixes")))
    n_suffixes = (counts.agg(F.sum("suffixes")).first()[0] or 0) / config.anchor_words
    n_groups = max(
        math.ceil(n_suffixes / suffixes_per_group), get_shuffle_partitions(spark)
    )

    bitmap_words = (
        counts.filter(col("suffixes") > _HOT_PREFIX_SHARE * n_suffixes / n_groups)
        .groupBy(shiftright("counter", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, counter & 63)) AS bits"))
        .toArrow()
    )
    hot_bitmap = np.zeros(n_counters // 64 + 1, np.int64)
    hot_bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return _PrefixGroups(
        config, n_groups, n_counters, spark.sparkContext.broadcast(hot_bitmap)
    )


def _hash_prefixes(
    hashes: np.ndarray, anchors: np.ndarray, config: WindowConfig
) -> np.ndarray:
    """Hash each suffix's prefixes of 1 to ``anchor_words`` words, with one row per length."""
    lengths = range(1, config.anchor_words + 1)
    return np.array([hash_ngrams(hashes, length)[anchors] for length in lengths])


@dataclass(frozen=True)
class _PrefixGroups:
    """Partitions suffixes into ``count`` groups by prefix and finds the repeats in each group."""

    windows: WindowConfig
    count: int
    n_counters: int
    crowded: Broadcast

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one compressed block of suffixes and passages per batch slice and group."""
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in split_text_batches(batches, _SLICE_BYTES):
            group_ids, suffixes, passages = self._settle_copies(*self._suffixes(batch))
            if not len(group_ids):
                continue
            offsets = np.append(
                np.flatnonzero(mark_run_starts(group_ids)), len(group_ids)
            )
            passages_by_group = pa.LargeListArray.from_arrays(offsets, passages)
            blocks = pc.binary_join(passages_by_group, pa.scalar("\n", passages.type))
            suffixes_by_group = np.split(suffixes, offsets[1:-1])
            yield pa.record_batch(
                {
                    "group": group_ids[offsets[:-1]].astype(np.int32),
                    "suffixes": [
                        compress(_to_byte_planes(group)) for group in suffixes_by_group
                    ],
                    "passages": [compress(block.as_buffer()) for block in blocks],
                }
            )

    def find_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the word ranges of the repeated windows in one group."""
        decompress = zstandard.ZstdDecompressor().decompress
        suffixes, passages = [], []
        for batch in batches:
            for suffix_blob, passage_blob in zip(
                batch["suffixes"], batch["passages"], strict=True
            ):
                suffixes.append(_from_byte_planes(decompress(suffix_blob.as_buffer())))
                block = pa.array([decompress(passage_blob.as_buffer())]).view(
                    pa.string()
                )
                passages.append(pc.split_pattern(block, "\n").values)
        if not suffixes:
            return
        suffixes = np.concatenate(suffixes)
        passages = pa.chunked_array(passages)

        # Skip suffixes with a unique anchor: they branch off too early in the tree to be repeats.
        is_known_repeat = pc.binary_length(passages).to_numpy() == 0
        _, anchor_ids, counts = np.unique(
            suffixes["anchor"], return_inverse=True, return_counts=True
        )
        is_candidate = (counts[anchor_ids] > 1) & ~is_known_repeat
        repeats = suffixes[is_known_repeat]
        if is_candidate.any():
            passages = passages.filter(is_candidate).combine_chunks()
            repeats = np.append(
                repeats, self.windows.repeated_spans(suffixes[is_candidate], passages)
            )
        ends = repeats["start"] + repeats["windows"] + np.int32(self.windows.words - 1)
        columns = [repeats["doc_id"], repeats["variant"], repeats["start"], ends]
        yield pa.record_batch(
            list(map(np.ascontiguousarray, columns)),
            names=["doc_id", "variant", "first_word", "end_word"],
        )

    def _suffixes(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the group id, metadata record and passage of each sampled suffix in a batch."""
        words = TokenizedTexts.of(batch["text"])
        hashes = words.hashes()
        anchors, starts, counts = self.windows.anchor_runs(hashes, words.offsets)
        prefix_hashes = _hash_prefixes(hashes, anchors, self.windows)
        counter_ids = (prefix_hashes % np.uint64(self.n_counters)).astype(np.int64)
        is_cold = self.crowded.value[counter_ids >> 6] >> (counter_ids & 63) & 1 == 0
        cold_indices = np.flatnonzero(is_cold.any(axis=0))
        shortest_prefixes = prefix_hashes[
            is_cold.argmax(axis=0)[cold_indices], cold_indices
        ]

        # If even the full anchor is hot, emit a separate suffix for each of its windows and use
        # the entire window as the prefix.
        hot_starts = concat_ranges(
            np.delete(starts, cold_indices), np.delete(counts, cold_indices)
        )
        window_hashes = hash_ngrams(hashes, self.windows.words)[hot_starts]
        passage_starts = np.append(starts[cold_indices], hot_starts)

        suffixes = np.zeros(len(passage_starts), SUFFIX_DTYPE)
        row_indices = np.searchsorted(words.offsets, passage_starts, side="right") - 1
        suffixes["doc_id"] = batch["doc_id"].to_numpy()[row_indices]
        suffixes["variant"] = batch["variant"].to_numpy()[row_indices]
        suffixes["start"] = passage_starts - words.offsets[row_indices]
        suffixes["anchor"] = (
            np.append(prefix_hashes[-1, cold_indices], window_hashes) >> 32
        )
        suffixes["lead"][: len(cold_indices)] = (anchors - starts)[cold_indices]
        suffixes["windows"] = np.append(counts[cold_indices], np.ones_like(hot_starts))
        lengths = suffixes["windows"].astype(np.int64) + self.windows.words - 1
        passages = words.joined(
            concat_ranges(passage_starts, lengths), lengths_to_offsets(lengths)
        )
        group_ids = (np.append(shortest_prefixes, window_hashes) >> 1).astype(
            np.int64
        ) % self.count
        return group_ids, suffixes, passages

    def _settle_copies(
        self, group_ids: np.ndarray, suffixes: np.ndarray, passages: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Deduplicate identical passages before the shuffle and sort the result by group.

        Only the earliest occurrence goes to its prefix group. Later ones are known repeats, so
        they are spread evenly across groups without their passage text. This avoids skew even
        when a passage appears in a large fraction of the corpus.
        """
        passage_ids = passages.dictionary_encode().indices.to_numpy()
        sort_keys = [
            passage_ids,
            suffixes["doc_id"],
            suffixes["start"],
            suffixes["variant"],
        ]
        order = np.lexsort(sort_keys[::-1])
        order = order[mark_run_starts(*(key[order] for key in sort_keys))]
        ranks = np.cumsum(mark_run_starts(*(key[order] for key in sort_keys[:3])))
        is_repeat = ranks > np.maximum.accumulate(
            ranks * mark_run_starts(passage_ids[order])
        )

        group_ids = np.where(
            is_repeat, suffixes["variant"][order] % self.count, group_ids[order]
        )
        group_order = np.argsort(group_ids, kind="stable")
        masked_passages = passages.take(
            pa.array(order[group_order], mask=is_repeat[group_order])
        )
        return (
            group_ids[group_order],
            suffixes[order[group_order]],
            masked_passages.fill_null(""),
        )


def _to_byte_planes(suffixes: np.ndarray) -> bytes:
    """Transpose records into byte planes (grouped by byte position) to improve compression."""
    return suffixes.view(np.uint8).reshape(-1, SUFFIX_DTYPE.itemsize).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    rows = np.frombuffer(planes, np.uint8).reshape(SUFFIX_DTYPE.itemsize, -1).T
    return np.frombuffer(rows.tobytes(), SUFFIX_DTYPE)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        row_indices = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
        )
        starts, ends = np.divmod(batch["spans"].flatten().to_numpy(), 1 << 32)
        order = np.lexsort((starts, row_indices))
        starts = starts[order] + words.offsets[row_indices]
        max_ends = np.maximum.accumulate(ends[order] + words.offsets[row_indices])

        is_new_span = mark_run_starts(row_indices) | (starts > np.roll(max_ends, 1))
        row_indices = row_indices[is_new_span]
        starts = starts[is_new_span]
        ends = max_ends[np.roll(is_new_span, -1)]
        is_kept = np.ones(len(words.values), bool)
        is_kept[concat_ranges(starts, ends - starts)] = False
        kept_offsets = lengths_to_offsets(is_kept)[words.offsets]
        merged_spans = pa.StructArray.from_arrays(
            [starts - words.offsets[row_indices], ends - words.offsets[row_indices]],
            ["first_word", "end_word"],
        )
        span_offsets = lengths_to_offsets(
            np.bincount(row_indices, minlength=len(batch))
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(words.offsets) - np.diff(kept_offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, merged_spans),
                "text": words.joined(np.flatnonzero(is_kept), kept_offsets),
            }
        )
