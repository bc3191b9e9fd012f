"""Detect exact duplicate documents incrementally, using keyed streaming state on disk.

The state store holds one small entry per digest, with no expiry: the ID and source location of the
first document with that digest. A later document with the same digest is marked as a duplicate
only after a byte-for-byte comparison. Only the DataFrame API is used; no task runs Python.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    expr,
    nth_value,
    sha2,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.llm.tables import bloom_filter_join, text_or_empty, anti_join_on_keys
from tillhouse.operators.joins import join_skewed, union_by_name
from tillhouse.scratch import materialize
from tillhouse.sources.files import Folder, escape_glob

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # All state stores on an executor share one block cache and write buffer.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every store preallocates megabytes of disk, regardless of its key count.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_DECISIONS_SCHEMA = (
    "doc_id long, file string, row long, digest string, first_id long, is_copy boolean,"
    " colliding_text string"
)
_ROWS_PER_COMPARISON = 256
_MAX_LISTED_FILES = 10_000


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of UTF-8 text as lowercase hex."""
    return sha2(text, 256)


@dataclass(frozen=True)
class StreamingDeduplicator:
    """A resumable job that checks each row of an append-only Parquet table for duplicates once.

    Texts are compared byte for byte, with null treated as empty. Rows are identified by file path
    and row index, so IDs may be null or duplicated. Columns other than the ID and text are
    ignored, regardless of their names.

    Attributes:
        spark: The Spark session.
        source: A Parquet file, or a directory that receives new files. Files must be immutable.
        schema: The source schema.
        folder: A directory on shared storage for the job's state and decision log.
        id_col: The integer document ID column.
        text_col: The document text column.
        digest: Hashes a text to its state key. A weak hash is slower but yields the same groups.
        batch_bytes: The maximum number of source bytes read per micro-batch.
    """

    spark: SparkSession
    source: str
    schema: StructType
    folder: str
    id_col: str = "doc_id"
    text_col: str = "text"
    digest: Callable[[Column], Column] = sha256
    batch_bytes: int = 1 << 40

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the job, passing keyword arguments to ``DataStreamWriter.trigger``."""
        reader = self.spark.readStream.schema(self.schema)
        reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        docs = self._located(reader.parquet(_path_to_glob(self.source)))
        new_rows = docs.withColumn("digest", self.digest(col("text"))).drop("text")

        # Order by batch timestamp first, so a later batch never replaces an existing state entry.
        first_seen = F.min(struct("seen_at", "doc_id", "file", "row")).alias("first")
        state = (
            new_rows.withColumn("seen_at", current_timestamp())
            .groupBy("digest")
            .agg(first_seen)
        )
        writer = (
            union_by_name([new_rows, state])
            .writeStream.outputMode("update")
            .trigger(**trigger)
        )
        with _temporary_spark_conf(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.foreachBatch(self._decide).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def decisions(self) -> DataFrame:
        """Return the deduplication decision for each row processed so far.

        ``first_id`` is the first document with the row's ``digest``, and ``is_copy`` flags later
        rows with identical bytes. On a hash collision, ``colliding_text`` holds the row's text.
        """
        log_dir = Folder(self.spark, f"{self.folder}/decisions")
        reader = self.spark.read.schema(_DECISIONS_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(log_dir.location) if log_dir.exists() else reader.parquet()
        )

    def groups(self) -> DataFrame:
        """Return each processed row with its ``keep_id``, ``group_size`` and ``kept`` flag.

        Exactly one row is kept per distinct text: the one with the largest ID. Null IDs sort
        lowest, and ties are broken by keeping the last row in the source.
        """
        decisions = self.decisions().withColumn(
            "content", concat_ws(":", "digest", "colliding_text")
        )
        sort_key = struct("doc_id", "file", "row")
        group_stats = decisions.groupBy("content").agg(
            F.max(sort_key).alias("keeper"), count("*").alias("group_size")
        )
        return join_skewed(decisions, group_stats, "content", "left").select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            expr("file = keeper.file AND row = keeper.row AS kept"),
            "digest",
            "file",
            "row",
        )

    def kept_rows(self) -> DataFrame:
        """Return the source with all its columns, excluding the duplicates found by ``groups``."""
        duplicates = self.groups().filter("NOT kept")
        source_df = self.spark.read.schema(self.schema).parquet(
            _path_to_glob(self.source)
        )
        metadata = source_df.metadataColumn("_metadata")
        return anti_join_on_keys(
            source_df, duplicates, file=metadata.file_path, row=metadata.row_index
        )

    def _located(self, source_df: DataFrame) -> DataFrame:
        metadata = source_df.metadataColumn("_metadata")
        return source_df.select(
            col(self.id_col).cast("long").alias("doc_id"),
            text_or_empty(self.text_col).alias("text"),
            metadata.file_path.alias("file"),
            metadata.row_index.alias("row"),
        )

    def _decide(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the decisions for a micro-batch, which holds new rows and their state entries."""
        batch_df = materialize(batch_df)
        log_dir = Folder(self.spark, f"{self.folder}/decisions")
        batch_name = f"batch-{batch_id}"
        if log_dir.last_match(batch_name) is not None:
            return

        state_entries = batch_df.filter("first IS NOT NULL").select("digest", "first")
        # Spark's file source emits duplicate rows for files whose paths contain glob characters.
        new_rows = batch_df.filter("first IS NULL").drop("first").distinct()
        new_rows = materialize(join_skewed(new_rows, state_entries, "digest", "left"))
        comparisons = self._compare_bytes(
            new_rows.filter("file != first.file OR row != first.row")
        )
        decisions = new_rows.join(comparisons, ["file", "row"], "left").selectExpr(
            "doc_id",
            "file",
            "row",
            "digest",
            "first.doc_id AS first_id",
            "is_equal IS TRUE AS is_copy",
            "colliding_text",
        )
        staging_name = f"_draft-{uuid.uuid4().hex}"
        decisions.write.parquet(f"{log_dir.location}/{staging_name}")
        log_dir.rename(staging_name, batch_name)

    def _compare_bytes(self, candidates: DataFrame) -> DataFrame:
        """Fetch each candidate duplicate's text and compare it with the first text for its digest.

        To avoid skew, the digest is salted by bucketing neighboring rows. Each bucket gets its own
        copy of the first text, so a text with millions of duplicates is spread across all tasks.
        """
        lookups = candidates.selectExpr(
            "digest",
            f"xxhash64(file, row div {_ROWS_PER_COMPARISON}) AS lane",
            "stack(2, true, file, row, false, first.file, first.row) AS (is_hit, file, row)",
        )
        lookups = materialize(lookups.distinct())
        texts = self._texts_in(lookups.select("file").distinct())
        joined = bloom_filter_join(texts, lookups, ["file", "row"])
        window = Window.partitionBy("digest", "lane").orderBy("is_hit")
        first_text = nth_value("text", 1).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            joined.withColumn("is_equal", col("text") == first_text)
            .filter("is_hit")
            .selectExpr(
                "file", "row", "is_equal", "if(is_equal, NULL, text) AS colliding_text"
            )
        )

    def _texts_in(self, files: DataFrame) -> DataFrame:
        """Read the texts in ``files``, or the whole source if there are too many files to list."""
        file_paths = [unquote(row.file) for row in files.take(_MAX_LISTED_FILES + 1)]
        paths = (
            file_paths if 0 < len(file_paths) <= _MAX_LISTED_FILES else [self.source]
        )
        source_df = files.sparkSession.read.schema(self.schema).parquet(
            *map(_path_to_glob, paths)
        )
        return self._located(source_df).drop("doc_id")


def _path_to_glob(path: str) -> str:
    """Return a glob matching only ``path``. Streaming reads accept a single file only as a glob."""
    parent, slash, name = escape_glob(path.rstrip("/")).rpartition("/")
    return parent + slash + "{" + name.replace(",", r"\,") + "}"


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
