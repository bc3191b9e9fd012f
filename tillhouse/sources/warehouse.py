"""Parquet tables with atomic, multi-table transactions.

Spark writes each batch to a new directory. A stage commits by publishing a small versioned
manifest that lists each table's directories and each input's read offset. Readers use the latest
manifest, so they never see writes from a failed stage, and a failed stage reprocesses the same
input on restart. Files are never overwritten or deleted.

Upserts are merge-on-read: they append new rows plus tombstones for the replaced rows, which reads
remove with an anti join. ``compact`` merges these into one table, range-partitioned by its key.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.types import StructType

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.key_ranges import build_key_range_filter
from tillhouse.operators.sieve import should_prefilter, split_by_bitmap_filter
from tillhouse.scratch import new_scratch_path
from tillhouse.session import small_splits
from tillhouse.sources.files import Folder

# Files are sorted by key, and Parquet v2 delta encoding stores sorted columns compactly.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class Table:
    """A table's manifest entry.

    Attributes:
        schema: The table schema, including column metadata.
        paths: The data directories, oldest first.
        row_count: The number of live rows.
        retired: The tombstone directories, which list deleted or replaced rows.
        retired_count: The number of tombstones.
        key: The key column that the tombstones refer to.
    """

    schema: dict[str, Any]
    paths: list[str] = field(default_factory=list)
    row_count: int = 0
    retired: list[str] = field(default_factory=list)
    retired_count: int = 0
    key: str | None = None


@dataclass(frozen=True)
class WriteResult:
    """The location and schema of a written batch, and the metrics observed during the write."""

    warehouse: Warehouse
    path: str
    schema: StructType
    row_count: int
    metrics: dict[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        """A DataFrame over the written files."""
        return self.warehouse.scan(self.schema, [self.path])


@dataclass(frozen=True)
class UpsertCounts:
    """The number of rows an upsert wrote and of existing rows it replaced or deleted."""

    written: int = 0
    replaced: int = 0

    @property
    def inserted(self) -> int:
        """The net number of rows added to the table."""
        return self.written - self.replaced


class Warehouse:
    """The tables under one root directory. Supports a single writer and concurrent readers.

    Args:
        spark: The session used for reads and writes.
        root: A directory accessible to every executor.
        rows_per_file: The maximum number of rows per file.
    """

    def __init__(
        self, spark: SparkSession, root: str, rows_per_file: int = 5_000_000
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_file = rows_per_file
        self._manifests = Folder(spark, f"{self.root}/manifests")
        self._known_version = 0

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of a committed version, by default the latest."""
        version = self._newest_version() if version is None else version
        if not version:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self._manifests.read_text(_manifest_file_name(version)))
        tables = {table: Table(**entry) for table, entry in manifest["tables"].items()}
        return Snapshot(self, manifest["version"], tables, manifest["marks"])

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(
        self, now: datetime | None = None, start_empty: bool = False
    ) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits and is discarded if it raises.

        ``now`` is the timestamp written to rows, by default the current UTC time. With
        ``start_empty``, the transaction starts with no tables and replaces all existing state.

        Raises:
            FileExistsError: If another writer has committed since the transaction began.
        """
        base = self.snapshot()
        tables, state = (
            ({}, {}) if start_empty else (dict(base.tables), dict(base.marks))
        )
        version = base.version + 1
        now = now or datetime.now(UTC).replace(tzinfo=None)
        with small_splits(self.spark):
            yield Transaction(self, version, tables, state, now)
        if (tables, state) != (base.tables, base.marks):
            entries = {name: asdict(table) for name, table in tables.items()}
            manifest = {"version": version, "tables": entries, "marks": state}
            self._manifests.publish_text(
                _manifest_file_name(version), json.dumps(manifest, sort_keys=True)
            )

    def write(
        self, table: str, rows: DataFrame, *partition_cols: str, **metrics: Column
    ) -> WriteResult:
        """Write rows to a new directory, computing ``metrics`` in the same pass.

        The output is partitioned by ``partition_cols``, if given.
        """
        path = f"tables/{table}/{uuid.uuid4().hex}"
        observation = Observation()
        aggregates = [aggregate.alias(name) for name, aggregate in metrics.items()]
        observed_df = rows.observe(
            observation, expr("count(1) AS row_count"), *aggregates
        )
        writer = observed_df.write.options(
            **_PARQUET_WRITE_OPTIONS, maxRecordsPerFile=self.rows_per_file
        )
        writer.parquet(f"{self.root}/{path}", partitionBy=list(partition_cols) or None)
        metric_values = dict(observation.get)
        return WriteResult(
            self, path, rows.schema, metric_values.pop("row_count"), metric_values
        )

    def write_forked(
        self,
        table: str,
        rows: DataFrame,
        flag_col: str,
        columns: Mapping[bool, Sequence[str]],
    ) -> dict[bool, WriteResult]:
        """Write two partitions in one pass, split by ``flag_col``, each exposing its ``columns``.

        Files are sorted by the first column, which should be the key.
        """
        rows = rows.sortWithinPartitions(flag_col, rows.columns[0])
        result = self.write(table, rows, flag_col, flagged=count_if(flag_col))
        counts = {
            True: result.metrics["flagged"],
            False: result.row_count - result.metrics["flagged"],
        }
        return {
            value: WriteResult(
                warehouse=self,
                path=f"{result.path}/{flag_col}={str(value).lower()}",
                schema=StructType([result.schema[name] for name in columns[value]]),
                row_count=row_count,
                metrics={},
            )
            for value, row_count in counts.items()
        }

    def scan(self, schema: StructType | str, paths: list[str]) -> DataFrame:
        """Read Parquet data from paths relative to the warehouse root."""
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{path}" for path in paths)
        )

    def _newest_version(self) -> int:
        """Return the latest version, listing manifests once and then probing for newer ones."""
        version = self._known_version
        if not version and (name := self._manifests.last_match("*.json")):
            version = int(name.removesuffix(".json"))
        while self._manifests.exists(_manifest_file_name(version + 1)):
            version += 1
        self._known_version = version
        return version


@dataclass(frozen=True)
class Snapshot:
    """A consistent view of all tables, isolated from later commits.

    Attributes:
        marks: Read offsets and counters, committed atomically with the tables.
    """

    warehouse: Warehouse
    version: int
    tables: dict[str, Table]
    marks: dict[str, Any]

    @property
    def spark(self) -> SparkSession:
        """The warehouse's Spark session."""
        return self.warehouse.spark

    def read(self, table: str) -> DataFrame:
        """Read a table's live rows, excluding deleted and replaced ones."""
        if table not in self.tables:
            raise LookupError(
                f"The warehouse at {self.warehouse.root} has no table {table}."
            )
        if self.tables[table].retired:
            return self._with_files(table).drop("_file")
        return self.read_after(table, 0)

    def read_matching(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching ``keys_df``, which holds one of the table's integer columns."""
        return self._matching(table, self.read(table), keys_df)

    def read_near(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows from :meth:`read_matching` without shuffling the table."""
        return self._near(table, self.read(table), keys_df)

    def read_after(self, log_table: str, offset: int) -> DataFrame:
        """Read everything written to a table after its first ``offset`` appends."""
        entry = self.tables[log_table]
        return self.warehouse.scan(
            StructType.fromJson(entry.schema), entry.paths[offset:]
        )

    def appends(self, log_table: str) -> int:
        """Return the number of non-empty appends to a table, or 0 if it does not exist."""
        return len(self.tables[log_table].paths) if log_table in self.tables else 0

    def row_count(self, table: str) -> int:
        """Return a table's row count as recorded at write time, or 0 if it does not exist."""
        return self.tables[table].row_count if table in self.tables else 0

    def _with_files(self, table: str) -> DataFrame:
        """Read live rows with a ``_file`` column, which distinguishes versions of the same key."""
        entry = self.tables[table]
        rows = self.read_after(table, 0).withColumn("_file", col("_metadata.file_name"))
        if not entry.retired:
            return rows
        tombstones_df = self.warehouse.scan("_key bigint, _from string", entry.retired)
        # An equality would make the long file name a join key, hashed or sorted for every row.
        is_deleted = expr(f"`{entry.key}` = _key AND startswith(_file, _from)")
        if not should_prefilter(entry.retired_count):
            return rows.join(tombstones_df.hint("broadcast"), is_deleted, "left_anti")
        candidates_df, unmatched_df = split_by_bitmap_filter(
            rows, tombstones_df.select(col("_key").alias(entry.key))
        )
        return candidates_df.join(
            tombstones_df.hint("merge"), is_deleted, "left_anti"
        ).union(unmatched_df)

    def _near(self, table: str, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        rows = rows.filter(build_key_range_filter(keys_df))
        return (
            split_by_bitmap_filter(rows, keys_df)[0]
            if should_prefilter(self.row_count(table))
            else rows
        )

    def _matching(self, table: str, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        # Key files are small on disk, so Spark may try to broadcast key sets that are too large.
        lookup_df = (
            keys_df.hint("merge")
            if should_prefilter(self.row_count(table))
            else keys_df
        )
        return join_skewed(
            self._near(table, rows, keys_df), lookup_df, keys_df.columns[0], "left_semi"
        )


@dataclass(frozen=True)
class Transaction(Snapshot):
    """An uncommitted snapshot that reads its own writes. Threads may write to different tables.

    Attributes:
        now: The run timestamp, which stages store as a row's last-modified time.
    """

    now: datetime

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(table, Table(schema.jsonValue()))

    def append(self, table: str, rows: DataFrame | WriteResult) -> WriteResult:
        """Append rows to a table, creating it if needed."""
        result = self._written(table, rows)
        self.create(table, result.schema)
        entry = self.tables[table]
        self.tables[table] = dataclasses.replace(
            entry,
            schema=result.schema.jsonValue(),
            paths=[*entry.paths, result.path] if result.row_count else entry.paths,
            row_count=entry.row_count + result.row_count,
        )
        return result

    def replace(self, table: str, rows: DataFrame | WriteResult) -> WriteResult:
        """Replace a table's contents with the given rows."""
        result = self._written(table, rows)
        self.tables[table] = Table(result.schema.jsonValue())
        return self.append(table, result)

    def truncate(self, table: str) -> None:
        """Remove all rows from a table, keeping its schema."""
        self.tables[table] = Table(self.tables[table].schema)

    def upsert(
        self,
        table: str,
        rows: DataFrame | WriteResult,
        key: str,
        retire: DataFrame | None = None,
    ) -> UpsertCounts:
        """Insert rows, replacing any existing rows with the same key.

        Args:
            table: The target table, created if needed.
            rows: The rows to upsert, at most one per key.
            key: The integer primary key column.
            retire: The keys to delete, which must include all keys in ``rows``. Passing them lets
                the delete run concurrently with the write.
        """
        if isinstance(rows, DataFrame):
            rows = rows.sortWithinPartitions(key)
        if retire is None:
            result = self._written(table, rows)
            can_match = result.row_count and self.row_count(table)
            replaced_count = (
                self.delete(table, result.rows.select(key)) if can_match else 0
            )
        else:
            result, replaced_count = run_concurrently(
                self.spark,
                lambda: self._written(table, rows),
                lambda: self.delete(table, retire.select(key)),
            )
        self.append(table, result)
        return UpsertCounts(result.row_count, replaced_count)

    def delete(self, table: str, keys_df: DataFrame) -> int:
        """Tombstone the rows matching the single-column ``keys_df`` and return their count."""
        if not self.row_count(table):
            return 0
        entry, (key,) = self.tables[table], keys_df.columns
        if entry.key not in (None, key):
            raise ValueError(
                f"Rows of {table} are identified by {entry.key}, not by {key}."
            )
        matched_df = self._matching(
            table, self._with_files(table), keys_df
        ).sortWithinPartitions(key)
        tombstones = self.warehouse.write(
            f"retired_{table}",
            matched_df.selectExpr(f"bigint(`{key}`) AS _key", "_file AS _from"),
        )
        if tombstones.row_count:
            self.tables[table] = dataclasses.replace(
                entry,
                row_count=entry.row_count - tombstones.row_count,
                retired=[*entry.retired, tombstones.path],
                retired_count=entry.retired_count + tombstones.row_count,
                key=key,
            )
        return tombstones.row_count

    def compact(self, table: str, key: str) -> None:
        """Rewrite a table's live rows, range-partitioned by ``key``. Do not use on log tables."""
        self.replace(table, self.read(table).sort(key))

    def unread_appends(self, log_table: str, consumer: str) -> int:
        """Return the number of appends to a log that ``consumer`` has not yet read."""
        return self.appends(log_table) - self.marks.get(
            f"{consumer}/read/{log_table}", 0
        )

    def take_new(self, log_table: str, consumer: str) -> DataFrame | None:
        """Return the log rows that ``consumer`` has not yet read, and advance its offset.

        Returns None if there are no new rows. A new consumer always gets a DataFrame, because it
        still needs to create its output.
        """
        offset_key = f"{consumer}/read/{log_table}"
        offset = self.marks.get(offset_key)
        if offset == self.appends(log_table):
            return None
        self.marks[offset_key] = self.appends(log_table)
        return self.read_after(log_table, offset or 0)

    def _written(self, table: str, rows: DataFrame | WriteResult) -> WriteResult:
        return (
            rows if isinstance(rows, WriteResult) else self.warehouse.write(table, rows)
        )


def _manifest_file_name(version: int) -> str:
    return f"{version:012d}.json"
