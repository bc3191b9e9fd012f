"""Pack tokenized documents into fixed-length training sequences, splitting as few as possible."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.batches import lengths_to_offsets, concat_ranges, split_text_batches
from tillhouse.llm.packing_plan import SequenceRun, plan_packing
from tillhouse.llm.tables import (
    hint_join_build_side,
    select_id_and_text,
    get_shuffle_partitions,
)
from tillhouse.llm.tokenization import SLICE_BYTES, TokenizerFile
from tillhouse.scratch import materialize
from tillhouse.sources.summaries import create_small_dataframe

_SLOTS_SCHEMA = "length long, first long, end long, copies long, first_sequence long, first_offset long"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int,
    eos_token_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split it if it exceeds ``capacity``.

    Each output chunk has a ``doc_id``, a chunk index ``piece``, its ``start`` and ``length`` within
    the document's tokens, and its token ``ids`` as little-endian 32-bit integers. Every chunk after
    the first is full length. A null or empty text yields one chunk containing only
    ``eos_token_id``. Each row is treated as a separate document, even if its id is null or
    duplicated. Other columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in split_text_batches(batches, SLICE_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            end = (
                doc_lengths[doc_index]
                - (n_chunks[doc_index] - 1 - chunk_index) * capacity
            )
            length = np.minimum(end, capacity)
            buffers = [
                None,
                pa.py_buffer(4 * lengths_to_offsets(length)),
                pa.py_buffer(token_ids),
            ]
            chunk_bytes = pa.Array.from_buffers(pa.large_binary(), len(length), buffers)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": chunk_bytes.cast(pa.binary()),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs, id_col, text_col).mapInArrow(chunk_batches, schema)


def assign_chunks_to_sequences(
    chunks: DataFrame,
    capacity: int,
    *,
    small_chunk_ratio: float = 1 / 3,
    n_groups: int = 512,
) -> DataFrame:
    """Bin-pack chunks by ``length``, adding a ``sequence_id`` and an ``offset`` to each row.

    Only the length histogram (at most ``capacity`` rows) is collected to the driver. The resulting
    plan maps the n-th chunk of each length to a position, so chunks can be numbered and assigned in
    parallel. Sequences are numbered from 0 and filled contiguously from offset 0.

    Other columns pass through. Any existing ``sequence_id`` or ``offset`` is replaced.

    Args:
        chunks: Chunks to pack. Duplicate rows are treated as separate chunks.
        capacity: Sequence length in tokens.
        small_chunk_ratio: Chunks up to this fraction of ``capacity`` are reserved for filling gaps.
        n_groups: Number of sizes that longer chunks are rounded to. More groups waste less space.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not between 1 and {capacity} long."
        )
    slots = list(
        _iter_slots(
            plan_packing(
                histogram, capacity, int(small_chunk_ratio * capacity), n_groups
            )
        )
    )

    plan = hint_join_build_side(
        create_small_dataframe(chunks.sparkSession, slots, _SLOTS_SCHEMA), len(slots)
    )
    assigned_chunks = (
        _number_chunks_by_length(chunks)
        .join(plan, "length")
        .filter("first <= number AND number < end")
    )
    return assigned_chunks.selectExpr(
        "row.*",
        "first_sequence + (number - first) div copies AS sequence_id",
        "first_offset + (number - first) % copies * length AS offset",
    )


def build_packed_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its token ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = assigned_chunks.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _iter_slots(runs: Iterable[SequenceRun]) -> Iterator[dict[str, int]]:
    """Yield the range of chunk numbers assigned to each length in each run."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for run in runs:
        offset = 0
        for length, copies in run.content:
            first_chunk = assigned_counts[length]
            assigned_counts[length] += copies * run.sequences
            yield {
                "length": length,
                "first": first_chunk,
                "end": assigned_counts[length],
                "copies": copies,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            offset += copies * length
        first_sequence += run.sequences


def _number_chunks_by_length(chunks: DataFrame) -> DataFrame:
    """Number the chunks of each length from 0, salting the window since lengths may be skewed."""
    n_buckets = get_shuffle_partitions(chunks.sparkSession)
    salted = chunks.select(
        struct("*").alias("row"),
        "length",
        pmod(xxhash64("*"), lit(n_buckets)).alias("lane"),
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_sizes = salted.groupBy("length", "lane").count()
    bucket_offsets = bucket_sizes.select(
        "length", "lane", (running_count - col("count")).alias("base")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("row")
    )
    return salted.join(bucket_offsets, ["length", "lane"]).withColumn(
        "number", col("base") + row_number - 1
    )
