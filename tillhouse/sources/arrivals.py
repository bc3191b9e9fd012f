"""Read bronze feeds incrementally, exactly once per consumer, including late-arriving rows.

A consumer's offset tracks the batches or files it has consumed, never a load timestamp. Polling a
feed that has no new data does not open any data files.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillhouse.concurrency import map_concurrently
from tillhouse.entities import Entity
from tillhouse.operators.joins import union_by_name
from tillhouse.sources.files import LISTING_SCHEMA, escape_glob, list_files
from tillhouse.sources.summaries import create_small_dataframe
from tillhouse.sources.warehouse import Snapshot, Transaction


class Feed(ABC):
    """A source of one entity's raw rows. ``offset_key`` identifies a consumer's stored offset."""

    @abstractmethod
    def unread(self, snapshot: Snapshot, offset_key: str) -> DataFrame | None:
        """Return the rows after the stored offset, or None if there is no new data."""

    @abstractmethod
    def take(self, txn: Transaction, offset_key: str) -> DataFrame | None:
        """Return the same rows as :meth:`unread` and advance the offset past them."""


Feeds = Mapping[Entity, Feed]


@dataclass(frozen=True)
class Deliveries(Feed):
    """A feed backed by an append-only sequence of batches.

    Attributes:
        count: The total number of batches.
        rows_after: Returns the rows of all batches after the first ``n``.
    """

    count: int
    rows_after: Callable[[int], DataFrame]

    @classmethod
    def of(cls, *batches: DataFrame) -> Deliveries:
        """Create a feed from the given batches."""
        return cls(len(batches), lambda offset: union_by_name(batches[offset:]))

    def unread(self, snapshot: Snapshot, offset_key: str) -> DataFrame | None:
        offset = snapshot.marks.get(offset_key, 0)
        return self.rows_after(offset) if offset < self.count else None

    def take(self, txn: Transaction, offset_key: str) -> DataFrame | None:
        if (df := self.unread(txn, offset_key)) is not None:
            txn.marks[offset_key] = self.count
        return df


@dataclass(frozen=True)
class ParquetFiles(Feed):
    """A Parquet table that an external loader appends to. Its offset is a table of files read."""

    entity: Entity
    location: str

    def unread(self, snapshot: Snapshot, offset_key: str) -> DataFrame | None:
        return self._scan(snapshot, self._new_files(snapshot, offset_key))

    def take(self, txn: Transaction, offset_key: str) -> DataFrame | None:
        if files := self._new_files(txn, offset_key):
            txn.append(
                offset_key,
                create_small_dataframe(
                    txn.spark, map(Row.asDict, files), LISTING_SCHEMA
                ),
            )
        return self._scan(txn, files)

    def _new_files(self, snapshot: Snapshot, offset_key: str) -> list[Row]:
        files = list_files(snapshot.spark, self.location)
        if offset_key not in snapshot.tables:
            return files.collect()
        consumed = snapshot.read(offset_key)
        consumed_paths = consumed.select("path", lit(True).alias("was_read"))
        files = (
            files.join(consumed, consumed.columns, "left_anti")
            .join(consumed_paths, "path", "left")
            .collect()
        )
        for file in files:
            if file.was_read:
                raise ValueError(f"{file.path} was changed after it had been read.")
        return files

    def _scan(self, snapshot: Snapshot, files: list[Row]) -> DataFrame | None:
        reader = snapshot.spark.read.schema(self.entity.raw_schema)
        return (
            reader.parquet(*(escape_glob(file.path) for file in files))
            if files
            else None
        )


@dataclass(frozen=True)
class IncrementalBatch:
    """A batch of feed rows that the consumer has not processed before.

    Attributes:
        rows: The new rows.
        inserts: The number of INSERT rows.
        in_order: Whether every row was loaded after the consumer's high watermark.
    """

    rows: DataFrame
    inserts: int
    in_order: bool


def consume_new_batches(
    txn: Transaction, feeds: Feeds, consumer: str
) -> dict[Entity, IncrementalBatch]:
    """Read each feed's new rows and advance the consumer's offsets. Omit feeds with no new rows."""
    results = map_concurrently(
        txn.spark, lambda e: feeds[e].take(txn, _offset_key(consumer, e)), feeds
    )
    new_rows = {
        entity: df for entity, df in zip(feeds, results, strict=True) if df is not None
    }
    if not new_rows:
        return {}
    per_feed = union_by_name(
        _select_load_metadata(*item) for item in new_rows.items()
    ).groupBy("source_table")
    load_stats = per_feed.agg(
        F.min("loaded_at"), F.max("loaded_at"), expr("count_if(row_action = 'INSERT')")
    )

    entities_by_table = {entity.raw_table: entity for entity in new_rows}
    batches = {}
    for table, min_loaded_at, max_loaded_at, insert_count in load_stats.collect():
        entity, watermark_key = (
            entities_by_table[table],
            f"{consumer}/newest_load/{table}",
        )
        watermark = datetime.fromisoformat(
            txn.marks.get(watermark_key, str(datetime.min))
        )
        txn.marks[watermark_key] = str(max(watermark, max_loaded_at))
        batches[entity] = IncrementalBatch(
            new_rows[entity], insert_count, in_order=min_loaded_at > watermark
        )
    return batches


def get_backlog(snapshot: Snapshot, feeds: Feeds, consumer: str) -> DataFrame:
    """Return each feed's pending row count and oldest load time, without advancing offsets."""
    source_tables = [{"source_table": entity.raw_table} for entity in feeds]
    pending = [
        create_small_dataframe(
            snapshot.spark,
            source_tables,
            "source_table string, loaded_at timestamp_ntz",
        )
    ]
    for entity, feed in feeds.items():
        if (df := feed.unread(snapshot, _offset_key(consumer, entity))) is not None:
            pending.append(_select_load_metadata(entity, df))
    has_data = F.count("loaded_at") > 0
    per_feed = union_by_name(pending).groupBy("source_table")
    return per_feed.agg(
        has_data.alias("has_data"),
        F.count("loaded_at").alias("pending_rows"),
        F.min("loaded_at").alias("oldest_pending"),
        F.max(has_data).over(Window.partitionBy()).alias("refresh_due"),
    )


def _offset_key(consumer: str, entity: Entity) -> str:
    return f"{consumer}_position_in_{entity.raw_table}"


def _select_load_metadata(entity: Entity, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"'{entity.raw_table}' AS source_table", "loaded_at", "row_action"
    )
