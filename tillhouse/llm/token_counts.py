"""Count tokens, caching by content hash and tokenizer version so each text is encoded only once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, octet_length, sha2, unhex, xxhash64

from tillhouse.llm.batches import split_text_batches
from tillhouse.llm.tables import select_id_and_text, bloom_filter_join
from tillhouse.llm.tokenization import SLICE_BYTES, TokenizerFile
from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import materialize
from tillhouse.sources.files import Folder
from tillhouse.sources.summaries import create_small_dataframe

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_version string"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for each document.

    Normalization never changes a token count: nulls become empty strings and all text is UTF-8.
    Documents are joined on their SHA-256 digest to the cached counts for this tokenizer version.
    For each cache miss, one document is encoded in full and its count is appended to the cache.

    Each input row produces one output row, even if its ID is null or duplicated. Other columns
    are ignored.

    Args:
        docs: Input documents.
        tokenizer: Tokenizer to use. Each file and library version has separate cache entries.
        cache_dir: Path to an append-only Parquet table on shared storage, created on first use.
            Duplicate entries from concurrent runs are harmless.
        id_col: Name of the integer document ID column.
        text_col: Name of the text column.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "content_digest", _content_digest()
    )
    doc_digests = materialize(
        texts.withColumn("n_bytes", octet_length("text")).drop("text")
    )

    # Pick one row per digest and add its tag to the join key, so duplicate texts do not cause skew.
    unique_digests = doc_digests.groupBy("content_digest").agg(
        F.min(_doc_id_hash()).alias("row_tag")
    )
    cached_counts = _read_cached_counts(spark, cache_dir, tokenizer)
    misses = materialize(
        unique_digests.join(cached_counts, "content_digest", "left_anti")
    )
    if not misses.isEmpty():
        uncached = bloom_filter_join(
            texts.withColumn("row_tag", _doc_id_hash()), misses, misses.columns
        )
        counts = _compute_token_counts(
            uncached.drop("doc_id").dropDuplicates(misses.columns), tokenizer
        )
        counts.write.mode("append").partitionBy("tokenizer_version").parquet(cache_dir)

    counts = _read_cached_counts(spark, cache_dir, tokenizer).join(
        misses, "content_digest", "left"
    )
    return join_skewed(doc_digests, counts, "content_digest", "left").select(
        "doc_id",
        col("n_bytes").cast("long"),
        "n_tokens",
        isnull("row_tag").alias("was_cached"),
    )


def _content_digest() -> Column:
    return unhex(sha2("text", 256))


def _doc_id_hash() -> Column:
    return xxhash64("doc_id")


def _read_cached_counts(
    spark: SparkSession, cache_dir: str, tokenizer: TokenizerFile
) -> DataFrame:
    if Folder(spark, cache_dir).last_match("tokenizer_version=*") is None:
        cache = create_small_dataframe(spark, [], CACHE_SCHEMA)
    else:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    version_counts = cache.filter(col("tokenizer_version") == tokenizer.version)
    return version_counts.groupBy("content_digest").agg(
        F.min("n_tokens").alias("n_tokens")
    )


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in split_text_batches(batches, SLICE_BYTES):
            _, offsets = encoder.encode(batch["text"])
            yield batch.select(["content_digest"]).append_column(
                "n_tokens", np.diff(offsets)
            )

    counts = texts.mapInArrow(
        count_batch_tokens, "content_digest binary, n_tokens long"
    )
    return counts.withColumn("tokenizer_version", lit(tokenizer.version))
