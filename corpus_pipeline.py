"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last filters the documents and preserves
all input columns, regardless of their names. Null text is treated as an empty string, and empty
input produces empty output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillhouse.llm import queries
from tillhouse.llm.decontamination import with_benchmark_overlap
from tillhouse.llm.exact_duplicates import StreamingDeduplicator
from tillhouse.llm.near_duplicates import remove_near_duplicates
from tillhouse.llm.packing import assign_chunks_to_sequences, tokenize_and_chunk
from tillhouse.llm.quality import fit_quality_model, is_held_out, quality_score
from tillhouse.llm.tables import read_table
from tillhouse.llm.tokenization import TokenizerFile
from tillhouse.scratch import materialize, new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. With no labels, all are kept."""
    train_labels = read_table(spark, sf_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    return docs.filter(
        quality_score(fit_quality_model(docs, train_labels))
        >= queries.QUALITY_THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Identical rows collapse to one."""
    scratch_dir = new_scratch_path(spark, "duplicates")
    docs.write.parquet(f"{scratch_dir}/inbox", compression="zstd")
    deduplicator = StreamingDeduplicator(
        spark, f"{scratch_dir}/inbox", docs.schema, scratch_dir
    )
    deduplicator.catch_up()
    return deduplicator.kept_rows()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with any benchmark item."""
    overlap_col = f"overlap_{uuid.uuid4().hex}"
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    overlap_df = with_benchmark_overlap(docs, benchmark_df, output_col=overlap_col)
    return overlap_df.filter(col(overlap_col).n_hit == 0).drop(overlap_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and training sequence position."""
    tokenizer = TokenizerFile.load(spark, queries.PACKING_TOKENIZER)
    chunks_df = tokenize_and_chunk(
        docs, tokenizer, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )
    return assign_chunks_to_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
