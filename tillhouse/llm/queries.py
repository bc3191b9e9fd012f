"""Corpus operators configured with production settings, each reading from a data directory.

The directory contains the tables ``documents`` (doc_id, text), ``pages`` (page_id, url),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality). Queries return a digest in place
of large operator outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    size,
    transform,
)

from tillhouse.llm.decontamination import with_benchmark_overlap
from tillhouse.llm.exact_duplicates import StreamingDeduplicator, sha256
from tillhouse.llm.minwise import ChosenPathSearch
from tillhouse.llm.near_duplicates import find_near_duplicate_groups
from tillhouse.llm.packing import assign_chunks_to_sequences, tokenize_and_chunk
from tillhouse.llm.quality import fit_quality_model, is_held_out, quality_score
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.secret_scan import find_secrets
from tillhouse.llm.surrogates import replace_personal_data
from tillhouse.llm.tables import read_table, table_path
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenization import TokenizerFile
from tillhouse.llm.url_filter import classify_urls
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.summaries import create_small_dataframe

QUALITY_THRESHOLD = 0.3
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
URL_RULES = (
    {"host": "com", "path": "/", "verdict": "allow"},
    {"host": "example.com", "path": "/en/", "verdict": "block"},
    {"host": "www.example.com", "path": "/en/", "verdict": "allow"},
    {"host": "net", "path": "/es/", "verdict": "block"},
    {"host": "net", "path": "/fr/", "verdict": "block"},
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the words in each document that match a benchmark item's 10-grams."""
    docs = read_table(spark, data_dir, "documents")
    return with_benchmark_overlap(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        size("overlap.item_ids").cast("long").alias("n_items"),
        sha256(array_join("overlap.item_ids", ",")).alias("items_sha256"),
        (col("overlap.n_hit") > 0).alias("contaminated"),
        "overlap.spans",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with personal data replaced by surrogates.

    The secret key is read from ``spark.tillhouse.surrogates.secret``. The default is public and
    only suitable for testing.
    """
    secret_key = spark.conf.get("spark.tillhouse.surrogates.secret", "trial")
    return replace_personal_data(read_table(spark, data_dir, "documents"), secret_key)


def url_verdicts(
    spark: SparkSession, data_dir: str, block_list: DataFrame | None = None
) -> DataFrame:
    """Classify pages as allowed or blocked using ``URL_RULES``, falling back to ``block_list``."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules, block_list)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 85% similarity threshold on five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), ChosenPathSearch(percent=85)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus all secrets' spans."""
    docs = read_table(spark, data_dir, "documents")
    findings = docs.select("doc_id", find_secrets().alias("findings"))
    findings = findings.withColumn(
        "plain", F.filter("findings", lambda f: size(f.layers) == 0)
    )
    return findings.select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(plain, f -> f.kind = '{kind}'))) AS n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha256(_format_spans("plain")).alias("base_sha256"),
        _format_spans("findings").alias("spans"),
        expr("bigint(size(findings) - size(plain)) AS n_decoded"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with byte-identical text, choosing the largest id as the one to keep."""
    schema = read_table(spark, data_dir, "documents").schema
    source = table_path(data_dir, "documents")
    deduplicator = StreamingDeduplicator(
        spark, source, schema, new_scratch_path(spark, "duplicates")
    )
    deduplicator.catch_up()
    return (
        deduplicator.groups()
        .drop("file", "row")
        .withColumnRenamed("digest", "text_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context length.

    Counts are cached in the directory set by ``spark.tillhouse.countCache``. If it is unset, the
    cache only lasts for this run.
    """
    cache_dir = spark.conf.get("spark.tillhouse.countCache", None) or new_scratch_path(
        spark, "counts"
    )
    tokenizer = TokenizerFile.load(spark, COUNTING_TOKENIZER)
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer, cache_dir
    )
    return counts.drop("was_cached").withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = TokenizerFile.load(spark, PACKING_TOKENIZER)
    chunks = tokenize_and_chunk(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using a model trained with 20% of the labels held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(col("doc_id"))
    model = fit_quality_model(docs, labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 20 or more words; return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha256(col("text")).alias("kept_sha256")
    )


def _format_spans(findings_col: str) -> Column:
    spans = transform(findings_col, lambda f: concat_ws(":", f.kind, f.start, f.end))
    return array_join(spans, ",")
